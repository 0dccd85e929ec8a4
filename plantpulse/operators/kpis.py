"""Windowed KPIs over clean readings, and device-level summaries.

``device_kpis`` is the pipeline's central aggregate. It runs unchanged on a batch of readings
and, with a watermark, as the stateful streaming query. Count, mean and max all merge, so Spark
aggregates partially before the shuffle and a hot device costs no more than a quiet one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from plantpulse.config import Thresholds, spark_interval
from plantpulse.functions.predicates import is_anomaly, is_clean, out_of_range_temperature
from plantpulse.functions.time import utc_date, utc_date_text, utc_hour_text
from plantpulse.operators import sessions
from plantpulse.schemas import KPI_COLUMNS

_DEFAULT = Thresholds()


def kpi_aggregates():
    return [
        F.count(F.lit(1)).alias("n_events"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.max("vibration_g").alias("max_vibration_g"),
    ]


def with_partition_columns(kpi: DataFrame) -> DataFrame:
    """``date`` and ``hour`` of the window start in UTC, the curated table's partition values."""
    return (kpi.withColumn("date", utc_date_text(F.col("window_start")))
               .withColumn("hour", utc_hour_text(F.col("window_start"))))


def device_kpis(clean: DataFrame, window_seconds: float = 30, watermark_seconds: float | None = None,
                more: Sequence[Column] = ()) -> DataFrame:
    """Per device and tumbling event-time window ``[window_start, window_end)`` aligned to the
    epoch: readings, mean temperature and peak vibration. NULL and '' are devices of their own.
    With a watermark (streaming), a window is final once the watermark passes its end. ``more`` are
    further named aggregates, whose columns come last."""
    src = clean if watermark_seconds is None else clean.withWatermark("event_ts", spark_interval(watermark_seconds))
    agg = (src.groupBy(F.window("event_ts", spark_interval(window_seconds)).alias("w"), F.col("device_id"))
              .agg(*kpi_aggregates(), *more))
    flat = agg.select("device_id", "n_events", "avg_temperature_c", "max_vibration_g",
                      F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *agg.columns[5:])
    return with_partition_columns(flat).select(*KPI_COLUMNS, *agg.columns[5:])


def kpi_partitions(kpi: DataFrame) -> DataFrame:
    """The date/hour partitions a KPI output fills, with rows, windows, devices and events."""
    return kpi.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("window_start").alias("n_windows"),
        F.countDistinct("device_id").alias("n_devices"),
        F.sum("n_events").alias("n_events"),
    )


def site_line_hourly_kpis(clean: DataFrame, th: Thresholds = _DEFAULT) -> DataFrame:
    """Plant-level hourly KPIs per site and line."""
    return (clean.groupBy(F.window("event_ts", "1 hour").alias("w"), "site", "line")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.countDistinct("device_id").alias("n_devices"),
                 F.avg("temperature_c").alias("avg_temperature_c"),
                 F.max("vibration_g").alias("max_vibration_g"),
                 F.count_if(is_anomaly(th)).alias("n_alerts"))
            .select(F.col("w.start").alias("window_start"), "site", "line", "n_events", "n_devices",
                    "avg_temperature_c", "max_vibration_g", "n_alerts"))


def device_daily_summary(readings: DataFrame, th: Thresholds = _DEFAULT) -> DataFrame:
    """One line per device and UTC day over readings with an event time: received, clean,
    alerting and out-of-range counts, with extremes over the clean ones."""
    clean_ = is_clean(th)
    t_clean = F.when(clean_, F.col("temperature_c"))
    return (readings.where(F.col("event_ts").isNotNull())
            .groupBy("device_id", utc_date(F.col("event_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.count_if(clean_).alias("n_clean"),
                 F.count_if(clean_ & is_anomaly(th)).alias("n_alerts"),
                 F.count_if(out_of_range_temperature(th)).alias("n_invalid_temp"),
                 F.avg(t_clean).alias("avg_temperature_c"),
                 F.min(t_clean).alias("min_temperature_c"),
                 F.max(t_clean).alias("max_temperature_c"),
                 F.max(F.when(clean_, F.col("vibration_g"))).alias("max_vibration_g")))


def hottest_devices_daily(daily_kpis: DataFrame, top: int = 10) -> DataFrame:
    """Per day, the devices with the highest mean temperature, from 1-day KPIs. The ranking
    window sees one row per device and day, so its size is bounded by the device count."""
    ranked = (daily_kpis.where(F.col("device_id").isNotNull() & F.col("avg_temperature_c").isNotNull())
              .withColumn("day", utc_date(F.col("window_start")))
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("day").orderBy(F.col("avg_temperature_c").desc(), F.col("device_id").asc()))))
    return ranked.where(F.col("rank") <= top).select("day", "rank", "device_id", "avg_temperature_c", "n_events")


def device_activity(clean: DataFrame) -> DataFrame:
    """When each device was first and last heard from, and how much it sent."""
    return clean.groupBy("device_id").agg(
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("n_clean"),
        F.countDistinct(utc_date(F.col("event_ts"))).alias("n_days"),
        F.countDistinct("site").alias("n_sites"),
    )


def device_gaps(clean: DataFrame, gap_seconds: float = 600.0, bucket_seconds: float = 3600.0) -> DataFrame:
    """Silences: consecutive clean event times of a device more than ``gap_seconds`` apart."""
    rows = clean.where(F.col("device_id").isNotNull()).select("device_id", "event_ts")
    found = sessions.gaps(rows, ["device_id"], "event_ts", gap_seconds, bucket_seconds)
    return found.withColumn(
        "gap_seconds", (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1_000_000.0))


def approx_device_count_hourly(clean: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct devices per site and UTC hour (HyperLogLog++), exact event counts."""
    return (clean.where(F.col("device_id").isNotNull())
            .groupBy("site", F.window("event_ts", "1 hour").start.alias("hour_start"))
            .agg(F.approx_count_distinct("device_id", rsd).alias("n_devices"),
                 F.count(F.lit(1)).alias("n_events")))


def temperature_quantiles_by_site(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1st, 50th and 99th temperature percentiles per site."""
    q = F.percentile_approx("temperature_c", [0.01, 0.5, 0.99], accuracy)
    return (clean.where(F.col("temperature_c").isNotNull())
            .groupBy("site").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("site", "n", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99")))


def device_line_mismatch(clean: DataFrame) -> DataFrame:
    """Per device, the line it reports most often and how many clean readings name another one,
    to catch misrouted or mislabelled devices. Ties for the usual line go to the smaller text.
    Works on (device, line) counts, so its size is bounded by devices times lines."""
    n, named = F.col("n"), F.col("line").isNotNull()
    counts = (clean.where(F.col("device_id").isNotNull())
              .groupBy("device_id", "line").agg(F.count(F.lit(1)).alias("n")))
    usual = F.min(F.when(named, F.struct((-n).alias("neg"), F.col("line"))))
    return (counts.groupBy("device_id")
            .agg(usual.alias("u"), F.sum("n").alias("n_clean"),
                 F.coalesce(F.sum(F.when(named, n)), F.lit(0)).alias("_named"))
            .select("device_id", F.col("u.line").alias("usual_line"), "n_clean",
                    (F.col("_named") + F.coalesce("u.neg", F.lit(0))).alias("n_other_line"))
            .withColumn("other_share", F.col("n_other_line") / F.col("n_clean")))
