"""Reading back the alert topic: typed alerts, replay removal and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from plantpulse.functions.time import floor_time, seconds_between, utc_date
from plantpulse.operators.codec import parse_alerts, utf8_text
from plantpulse.schemas import READING_COLUMNS


def alert_readback(messages: DataFrame) -> DataFrame:
    """Every alert record as partition, offset, key text and the seven reading columns."""
    keyed = messages.select("partition", "offset", utf8_text(F.col("key")).alias("key"), "value")
    return parse_alerts(keyed, keep=("partition", "offset", "key"))


def alert_dedup(messages: DataFrame) -> DataFrame:
    """Alerts published more than once by replays collapsed by their exact key and value bytes,
    with the number of copies and the first broker time. Parsing happens after the grouping,
    once per distinct alert."""
    grouped = messages.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("n_copies"), F.min("timestamp").alias("first_ts"))
    keyed = grouped.select(utf8_text(F.col("key")).alias("key"), "value", "n_copies", "first_ts")
    return parse_alerts(keyed, keep=("key", "n_copies", "first_ts")).select(
        "key", *READING_COLUMNS, "n_copies", "first_ts")


def alert_history_by_device(deduped: DataFrame, hot: float = 85.0, vibrating: float = 0.5) -> DataFrame:
    """Daily alert counts per device over deduplicated alerts."""
    return (deduped.groupBy("device_id", utc_date(F.col("event_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_alerts"),
                 F.count_if(F.col("temperature_c") > F.lit(hot)).alias("n_hot"),
                 F.count_if(F.col("vibration_g") > F.lit(vibrating)).alias("n_vib"),
                 F.min("event_ts").alias("first_ts"),
                 F.max("event_ts").alias("last_ts")))


def reconcile_with_kpis(deduped: DataFrame, stored: DataFrame, window_seconds: float = 30) -> DataFrame:
    """Does each alert with a time have a stored KPI window that reflects it?

    ``outcome`` is ``missing`` without a stored row for the alert's device and window, ``peak_too_low`` if
    the stored peak vibration is below the alert's, else ``ok``. A null device matches a null one, and NaN
    is above every number. Stored rows are summed up by window first, so that each alert meets one row.
    """
    alerts = deduped.where("event_ts is not null").select(
        "device_id", "event_ts", "temperature_c", "vibration_g",
        floor_time(F.col("event_ts"), window_seconds).alias("window_start"))
    windows = stored.groupBy(F.col("window_start").alias("stored_start"), F.col("device_id").alias("stored_id")).agg(
        F.count(F.lit(1)).alias("n_stored"), F.max("max_vibration_g").alias("stored_peak_g"))
    met = alerts.join(windows, (F.col("window_start") == F.col("stored_start"))
                      & F.col("device_id").eqNullSafe(F.col("stored_id")), "left")
    vibration, peak = F.col("vibration_g"), F.col("stored_peak_g")
    too_low = vibration.isNotNull() & F.coalesce(peak < vibration, F.lit(True))
    return met.select(*alerts.columns, F.coalesce("n_stored", F.lit(0).cast("long")).alias("n_stored"), "stored_peak_g",
                      F.when(F.col("n_stored").isNull(), "missing").when(too_low, "peak_too_low").otherwise("ok")
                      .alias("outcome"))


def alert_latency_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of reading-to-publication latency per UTC day."""
    typed = parse_alerts(messages.select("timestamp", "value"), keep=("timestamp",))
    lat = (typed.where(F.col("event_ts").isNotNull())
           .select(utc_date(F.col("event_ts")).alias("day"),
                   seconds_between(F.col("timestamp"), F.col("event_ts")).alias("latency")))
    q = F.percentile_approx("latency", [0.5, 0.99], accuracy)
    return (lat.groupBy("day").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99")))
