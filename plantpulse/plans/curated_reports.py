"""Reports and audits over the stored curated KPI table ``curated_kpis``."""

from __future__ import annotations

from plantpulse.operators import curated
from plantpulse.sources.tables import read_curated_table

TABLE = "curated_kpis"


def curated_partition_scan(spark, folder, date: str = "2026-02-26", hour: str = "00"):
    return curated.partition(read_curated_table(spark, folder, TABLE), date, hour)


def curated_report_hour(spark, folder, date: str = "2026-02-26", hour: str = "07", limit: int = 50):
    return curated.latest_kpis(curated.partition(read_curated_table(spark, folder, TABLE), date, hour), limit)


def latest_kpis(spark, folder, limit: int = 50):
    return curated.latest_kpis(read_curated_table(spark, folder, TABLE), limit)


def curated_partition_inventory(spark, folder):
    return curated.partition_inventory(read_curated_table(spark, folder, TABLE))


def curated_duplicate_windows(spark, folder):
    return curated.duplicate_windows(read_curated_table(spark, folder, TABLE))


def curated_daily_rollup(spark, folder):
    return curated.daily_rollup(read_curated_table(spark, folder, TABLE))
