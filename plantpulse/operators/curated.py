"""Reports and audits over the curated KPI table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from plantpulse.functions.time import utc_date, utc_date_text, utc_hour_text

REPORT_COLUMNS = ("window_start", "window_end", "device_id", "n_events", "avg_temperature_c", "max_vibration_g")


def partition(curated: DataFrame, date: str, hour: str) -> DataFrame:
    """Rows stored under one ``date``/``hour`` partition, compared as text. On a table partitioned
    by these columns the filter prunes the scan to the one folder."""
    return curated.where((F.col("date") == F.lit(date)) & (F.col("hour") == F.lit(hour)))


def latest_kpis(curated: DataFrame, limit: int = 50) -> DataFrame:
    """The latest KPI rows, newest window first then device in binary order with NULL first,
    mean temperature rounded to 2 decimals (half away from zero on the shortest decimal text).
    Spark plans this as a top-k per task merged on the driver, so it never sorts the table."""
    return (curated.orderBy(F.col("window_start").desc(), F.col("device_id").asc_nulls_first())
            .limit(limit)
            .select("window_start", "window_end", "device_id", "n_events",
                    F.round("avg_temperature_c", 2).alias("avg_temperature_c"), "max_vibration_g"))


def partition_inventory(curated: DataFrame) -> DataFrame:
    """Per stored date/hour: rows, distinct device windows, time range and misfiled rows."""
    misfiled = ((F.col("date") != utc_date_text(F.col("window_start")))
                | (F.col("hour") != utc_hour_text(F.col("window_start"))))
    return curated.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(F.struct("device_id", "window_start")).alias("n_keys"),
        F.min("window_start").alias("min_window_start"),
        F.max("window_start").alias("max_window_start"),
        F.count_if(F.coalesce(misfiled, F.lit(True))).alias("n_misfiled"),
    )


def duplicate_windows(curated: DataFrame) -> DataFrame:
    """Device windows stored more than once, with the number of distinct versions."""
    others = F.struct("n_events", "avg_temperature_c", "max_vibration_g", "window_end", "date", "hour")
    return (curated.groupBy("device_id", "window_start")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct(others).alias("n_versions"),
                 F.min("n_events").alias("min_n_events"),
                 F.max("n_events").alias("max_n_events"))
            .where(F.col("n_rows") > 1))


def resolve_replays(curated: DataFrame) -> DataFrame:
    """One row per (device, window): the version with the most events, ties to the higher mean
    temperature (NULL lowest). An aggregate, not a sort, so a hot device stays cheap."""
    best = F.max(F.struct("n_events", "avg_temperature_c", "max_vibration_g", "window_end"))
    return (curated.groupBy("device_id", "window_start").agg(best.alias("b"))
            .select("device_id", "window_start", "b.*"))


def repaired(curated: DataFrame) -> DataFrame:
    """One row per (device, window), see :func:`resolve_replays`, with the true ``date`` and ``hour``."""
    start = F.col("window_start")
    return resolve_replays(curated).withColumns({"date": utc_date_text(start), "hour": utc_hour_text(start)})


def device_baselines(curated: DataFrame) -> DataFrame:
    """The mean temperature in each device's stored history, over windows that have one, weighted by
    their events. Sums are exact decimals, so neither order nor partial sums change the result."""
    mean = F.col("avg_temperature_c").try_cast("decimal(20,12)")
    known = resolve_replays(curated).withColumn("mean", mean).where("device_id is not null and mean is not null")
    events = F.sum("n_events")
    weighted = F.sum(F.col("mean") * F.col("n_events").cast("decimal(10,0)"))
    return (known.groupBy("device_id").agg(weighted.alias("total"), events.alias("n")).where("n > 0")
            .select("device_id", (F.col("total").cast("double") / F.col("n")).alias("baseline_c")))


def temperature_drift(daily: DataFrame, curated: DataFrame) -> DataFrame:
    """How far each device's daily mean temperature is from that of its stored history. Devices are
    compared as exact text; those without an id, a mean or a history are left out."""
    return (daily.where("avg_temperature_c is not null").join(device_baselines(curated), "device_id")
            .select("device_id", utc_date(F.col("window_start")).alias("day"), "n_events", "avg_temperature_c",
                    "baseline_c", (F.col("avg_temperature_c") - F.col("baseline_c")).alias("drift_c")))


def daily_rollup(curated: DataFrame) -> DataFrame:
    """Stored 30-second KPIs rolled up to device and UTC day, after resolving replays. The daily
    mean weights each window's mean by its events, over windows that have a mean."""
    kpi = resolve_replays(curated)
    has_avg = F.col("avg_temperature_c").isNotNull()
    weighted = F.sum(F.when(has_avg, F.col("avg_temperature_c") * F.col("n_events")))
    weight = F.sum(F.when(has_avg, F.col("n_events")))
    return (kpi.groupBy("device_id", utc_date(F.col("window_start")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_windows"),
                 F.sum("n_events").alias("n_events"),
                 (weighted / weight).alias("avg_temperature_c"),
                 F.max("max_vibration_g").alias("max_vibration_g")))
