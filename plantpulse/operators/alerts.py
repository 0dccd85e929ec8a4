"""Threshold alerts over clean readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from plantpulse.config import Thresholds
from plantpulse.functions.labels import status_label
from plantpulse.functions.predicates import is_anomaly
from plantpulse.functions.time import floor_time
from plantpulse.operators import sessions

_DEFAULT = Thresholds()


def anomalies(clean: DataFrame, th: Thresholds = _DEFAULT) -> DataFrame:
    """Clean readings above either threshold; status is ignored and repeats are kept."""
    return clean.where(is_anomaly(th))


def classify_status(readings: DataFrame, th: Thresholds = _DEFAULT) -> DataFrame:
    return readings.withColumn("label", status_label(F.col("temperature_c"), F.col("vibration_g"), th))


def status_consistency(clean: DataFrame, th: Thresholds = _DEFAULT) -> DataFrame:
    """Sent status against the label the values imply, with counts, to find mislabelling firmware."""
    labelled = classify_status(clean, th)
    return (labelled.groupBy("status", "label").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("matches", F.coalesce(F.col("status") == F.col("label"), F.lit(False))))


def alert_rate(clean: DataFrame, th: Thresholds = _DEFAULT) -> DataFrame:
    """Share of clean readings that alert, per site and line."""
    return (clean.groupBy("site", "line")
            .agg(F.count(F.lit(1)).alias("n_clean"), F.count_if(is_anomaly(th)).alias("n_alerts"))
            .withColumn("alert_share", F.col("n_alerts") / F.col("n_clean")))


def alert_rate_by_hour(clean: DataFrame, th: Thresholds = _DEFAULT) -> DataFrame:
    """Share of clean readings that alert, per UTC hour of their event time and site."""
    return (clean.groupBy(floor_time(F.col("event_ts"), 3600).alias("hour_start"), "site")
            .agg(F.count(F.lit(1)).alias("n_clean"), F.count_if(is_anomaly(th)).alias("n_alerts"))
            .withColumn("alert_share", F.col("n_alerts") / F.col("n_clean")))


def alert_episodes(anomalies_df: DataFrame, gap_seconds: float = 60.0, bucket_seconds: float = 600.0) -> DataFrame:
    """Each device's alerts grouped into episodes separated by more than ``gap_seconds``."""
    rows = anomalies_df.where(F.col("event_ts").isNotNull())
    found = sessions.sessions(
        rows, ["device_id"], "event_ts", gap_seconds,
        partial_aggs=[F.count(F.lit(1)).alias("_n"),
                      F.max("temperature_c").alias("_t"), F.max("vibration_g").alias("_v")],
        combine_aggs=[F.sum("_n").alias("_n"), F.max("_t").alias("_t"), F.max("_v").alias("_v")],
        merge_aggs=[F.sum("_n").alias("n_alerts"),
                    F.max("_t").alias("max_temperature_c"), F.max("_v").alias("max_vibration_g")],
        bucket_seconds=bucket_seconds)
    return found.select("device_id", "start_ts", "end_ts", F.col("n_alerts").cast("long").alias("n_alerts"),
                        "max_temperature_c", "max_vibration_g")
