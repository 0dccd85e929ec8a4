"""Batch jobs over the archived source topic ``sensor_messages``.

Each job reads the archive, turns records into readings (one JSON parse per record) and applies
the same transforms the streaming job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantpulse.config import Thresholds
from plantpulse.operators import alerts, codec, curated, kpis, quality, topic_health
from plantpulse.sources.tables import read_curated_table, read_messages

SOURCE = "sensor_messages"
TH = Thresholds()


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_messages(spark, folder, SOURCE)


def _readings(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return codec.readings(_messages(spark, folder), keep=keep)


def _clean(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return quality.clean(_readings(spark, folder, keep), TH)


def _anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.anomalies(_clean(spark, folder), TH)


# Decoding and parsing

def decode_envelope(spark, folder):
    return codec.decode_envelope(_messages(spark, folder))


def parse_events(spark, folder):
    return codec.parse_events(_messages(spark, folder))


def resolve_event_time(spark, folder):
    return codec.resolve_event_time(codec.parse_events(_messages(spark, folder)))


def readings(spark, folder):
    return _readings(spark, folder)


# Cleaning and data quality

def filter_event_time(spark, folder):
    return quality.filter_event_time(_readings(spark, folder))


def filter_temperature(spark, folder):
    return quality.filter_temperature(_readings(spark, folder), TH)


def filter_vibration(spark, folder):
    return quality.filter_vibration(_readings(spark, folder), TH)


def clean_readings(spark, folder):
    return _clean(spark, folder)


def quarantine_invalid_temp(spark, folder):
    return quality.quarantine_invalid_temp(_readings(spark, folder), TH)


def quarantine_missing_key(spark, folder):
    return quality.quarantine_missing_key(_readings(spark, folder))


def dq_summary(spark, folder):
    return quality.dq_summary(_readings(spark, folder), TH)


def rejected_readings(spark, folder):
    return quality.rejected_readings(_readings(spark, folder), TH)


def dq_by_device(spark, folder):
    return quality.dq_by_device(_readings(spark, folder), TH)


def dq_hourly(spark, folder):
    return quality.dq_hourly(_messages(spark, folder), TH)


# Alerts

def anomalies(spark, folder):
    return _anomalies(spark, folder)


def alert_payloads(spark, folder):
    return codec.encode_alerts(_anomalies(spark, folder))


def classify_status(spark, folder):
    return alerts.classify_status(_readings(spark, folder), TH)


def status_consistency(spark, folder):
    return alerts.status_consistency(_clean(spark, folder), TH)


def alert_rate(spark, folder):
    return alerts.alert_rate(_clean(spark, folder), TH)


def alert_rate_by_hour(spark, folder):
    return alerts.alert_rate_by_hour(_clean(spark, folder), TH)


def tail_topic_rows(spark, folder, n: int = 5):
    """The newest ``n`` records of every topic partition."""
    return topic_health.newest_records(_messages(spark, folder), n)


def alert_episodes(spark, folder, gap_seconds: float = 60.0):
    return alerts.alert_episodes(_anomalies(spark, folder), gap_seconds)


# KPIs

def device_kpis(spark, folder, window_seconds: float = 30):
    return kpis.device_kpis(_clean(spark, folder), window_seconds)


def device_kpis_1min(spark, folder):
    return device_kpis(spark, folder, 60)


def device_kpis_5min(spark, folder):
    return device_kpis(spark, folder, 300)


def device_kpis_daily(spark, folder):
    return device_kpis(spark, folder, 86400)


def kpi_partitions(spark, folder):
    return kpis.kpi_partitions(device_kpis(spark, folder))


def site_line_hourly_kpis(spark, folder):
    return kpis.site_line_hourly_kpis(_clean(spark, folder), TH)


def device_daily_summary(spark, folder):
    return kpis.device_daily_summary(_readings(spark, folder), TH)


def hottest_devices_daily(spark, folder, top: int = 10):
    return kpis.hottest_devices_daily(device_kpis_daily(spark, folder), top)


def device_activity(spark, folder):
    return kpis.device_activity(_clean(spark, folder))


def device_gaps(spark, folder, gap_seconds: float = 600.0):
    return kpis.device_gaps(_clean(spark, folder), gap_seconds)


def approx_device_count_hourly(spark, folder):
    return kpis.approx_device_count_hourly(_clean(spark, folder))


def temperature_quantiles_by_site(spark, folder):
    return kpis.temperature_quantiles_by_site(_clean(spark, folder))


# Topic health

def payload_field_profile(spark, folder):
    return topic_health.payload_field_profile(_messages(spark, folder))


def partition_offset_ranges(spark, folder):
    return topic_health.partition_offset_ranges(_messages(spark, folder))


def duplicate_messages(spark, folder):
    return topic_health.duplicate_messages(_messages(spark, folder))


def topic_throughput(spark, folder):
    return topic_health.topic_throughput(_messages(spark, folder))


def clock_skew_readings(spark, folder):
    return topic_health.clock_skew_readings(_messages(spark, folder), 300.0, TH)


def ingest_lag_quantiles(spark, folder):
    return topic_health.ingest_lag_quantiles(_clean(spark, folder, keep=("timestamp",)))


def encode_events(spark, folder, key_by: str = "device_id"):
    return codec.encode_events(_clean(spark, folder), key_by)


def dead_letter_rows(spark, folder):
    return quality.dead_letters(_messages(spark, folder))


def device_line_mismatch(spark, folder):
    return kpis.device_line_mismatch(_clean(spark, folder))


def device_temperature_drift(spark, folder):
    """Daily mean temperatures against each device's stored history."""
    return curated.temperature_drift(device_kpis_daily(spark, folder), read_curated_table(spark, folder))


def schema_violations(spark, folder):
    return quality.schema_violations(_messages(spark, folder))
