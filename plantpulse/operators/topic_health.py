"""Monitoring of the source topic itself: offsets, duplicates, throughput, schema drift, lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from plantpulse.config import Thresholds
from plantpulse.functions.predicates import is_clean
from plantpulse.functions.time import floor_time, seconds_between
from plantpulse.operators.codec import payload_fields, readings, utf8_text
from plantpulse.schemas import WIRE_FIELDS

_DEFAULT = Thresholds()


def partition_offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, records, distinct offsets, missing offsets, time range."""
    return (messages.groupBy("topic", "partition")
            .agg(F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count(F.lit(1)).alias("n_records"), F.countDistinct("offset").alias("n_distinct"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
            .withColumn("n_missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_distinct"))
            .select("topic", "partition", "min_offset", "max_offset", "n_records", "n_distinct",
                    "n_missing", "first_ts", "last_ts"))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Records sent more than once: the same key and value bytes (NULL key equal to NULL key)."""
    return (messages.where(F.col("value").isNotNull())
            .groupBy("key", "value")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("partition", "offset").alias("n_offsets"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
            .where(F.col("n_rows") > 1)
            .select(utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"),
                    "n_rows", "n_offsets", "first_ts", "last_ts"))


def topic_throughput(messages: DataFrame) -> DataFrame:
    """Records, payload bytes and keyed records per partition and UTC minute of arrival."""
    return (messages.groupBy("partition", floor_time(F.col("timestamp"), 60).alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("long").alias("n_bytes"),
                 F.count("key").alias("n_keyed")))


def payload_field_profile(messages: DataFrame) -> DataFrame:
    """Top-level JSON fields the payloads carry: records with the field, records where it is
    JSON null, and whether it belongs to the wire schema."""
    parsed = messages.select(payload_fields(F.col("value")).alias("fields"))
    # A name that a payload repeats counts once.
    names = F.explode(F.array_distinct(F.map_keys("fields")))
    fields = parsed.select("fields", names.alias("field")).select(
        "field", F.try_element_at("fields", F.col("field")).alias("raw"))
    return (fields.groupBy("field")
            .agg(F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("raw").isNull()).alias("n_null"))
            .withColumn("declared", F.col("field").isin(*WIRE_FIELDS)))


def clock_skew_readings(messages: DataFrame, ahead_seconds: float = 300.0, th: Thresholds = _DEFAULT) -> DataFrame:
    """Readings whose event time is more than ``ahead_seconds`` after their broker time."""
    rd = readings(messages, keep=("partition", "offset", "timestamp"))
    ahead = seconds_between(F.col("event_ts"), F.col("timestamp"))
    return (rd.where(F.col("event_ts").isNotNull())
            .withColumn("ahead_seconds", ahead)
            .where(F.col("ahead_seconds") > F.lit(float(ahead_seconds)))
            .select("partition", "offset", "timestamp", "device_id", "event_ts", "ahead_seconds",
                    is_clean(th).alias("clean")))


def ingest_lag_quantiles(clean_with_arrival: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate ingest-lag percentiles per UTC hour of arrival, over clean readings that carry
    their broker ``timestamp``."""
    lag = seconds_between(F.col("timestamp"), F.col("event_ts"))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (clean_with_arrival.groupBy(floor_time(F.col("timestamp"), 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("hour_start", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def newest_records(messages: DataFrame, n: int = 5) -> DataFrame:
    """The records with the ``n`` largest offsets of each topic partition, decoded, copies once."""
    newest = Window.partitionBy("topic", "partition").orderBy(F.desc("offset"))
    offsets = (messages.select("topic", "partition", "offset").distinct()
               .withColumn("_place", F.row_number().over(newest)).where(F.col("_place") <= n))
    record = ["topic", "partition", "offset"]
    return (messages.join(offsets.drop("_place"), record, "left_semi").dropDuplicates(record)
            .select(*record, "timestamp", utf8_text(F.col("key")).alias("key"),
                    utf8_text(F.col("value")).alias("value")))
