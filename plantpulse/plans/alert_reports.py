"""Jobs over the archived alert topic ``alert_messages``."""

from __future__ import annotations

from plantpulse.operators import alert_topic
from plantpulse.sources.tables import read_curated_table, read_messages

TABLE = "alert_messages"


def alert_readback(spark, folder):
    return alert_topic.alert_readback(read_messages(spark, folder, TABLE))


def alert_dedup(spark, folder):
    return alert_topic.alert_dedup(read_messages(spark, folder, TABLE))


def alert_history_by_device(spark, folder):
    return alert_topic.alert_history_by_device(alert_dedup(spark, folder))


def alert_latency_quantiles(spark, folder):
    return alert_topic.alert_latency_quantiles(read_messages(spark, folder, TABLE))


def alert_kpi_reconciliation(spark, folder):
    """Check the alert topic against the stored KPIs."""
    return alert_topic.reconcile_with_kpis(alert_dedup(spark, folder), read_curated_table(spark, folder))
