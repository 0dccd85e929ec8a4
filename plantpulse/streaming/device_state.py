"""The latest known reading of every device, merged into a table while the stream runs.

The table is split by a hash of the device, and a merge rewrites the parts that its devices fall in. Which
of two readings is later depends on nothing but the readings, so batches can come in any order, or twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from plantpulse.config import Thresholds
from plantpulse.functions.labels import status_label
from plantpulse.functions.time import seconds_between
from plantpulse.operators import codec, quality
from plantpulse.schemas import READING_SCHEMA
from plantpulse.sources.versions import VersionedTable

BUCKETS = 64
AHEAD_SECONDS = 300.0  # a reading from further in the future would freeze its device's state
# What makes a reading the latest one, and where it came from.
ORDER = ["event_ts", "received_ts", "topic", "partition", "offset"]
VALUES = ["temperature_c", "vibration_g", "status", "site", "line"]
STATE_SCHEMA = T.StructType([
    *READING_SCHEMA.fields,
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("bucket", T.IntegerType()),
])


def state_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, STATE_SCHEMA, ("bucket",))


def latest_readings(messages: DataFrame, th: Thresholds = Thresholds()) -> DataFrame:
    """Clean readings that can become a device's state, with the record they came in."""
    kept = ("topic", "partition", "offset", "timestamp")
    clean = quality.clean(codec.readings(messages, keep=kept), th).withColumnRenamed("timestamp", "received_ts")
    in_time = seconds_between(F.col("event_ts"), F.col("received_ts")) <= F.lit(AHEAD_SECONDS)
    bucket = F.pmod(F.xxhash64("device_id"), F.lit(BUCKETS)).cast("int")
    return clean.where(F.col("device_id").isNotNull() & in_time).withColumn("bucket", bucket)


def latest(readings: DataFrame) -> DataFrame:
    """One reading for each device, the latest. Takes part of the work before the shuffle, so that a hot
    device costs no more than others."""
    return (readings.groupBy("bucket", "device_id").agg(F.max(F.struct(*ORDER, *VALUES)).alias("best"))
            .select("bucket", "device_id", "best.*").select(*STATE_SCHEMA.names))


def merge_state(table: VersionedTable, readings: DataFrame, batch: tuple[str, int] | None = None) -> None:
    changes = latest(readings).persist()
    try:
        touched = {f"bucket={row.bucket}" for row in changes.select("bucket").distinct().collect()}
        parts = tuple(p for p in table.version().parts if p.rsplit("/", 1)[-1] in touched)
        table.replace_partitions(latest(table.read_parts(parts).unionByName(changes)), "merge", batch)
    finally:
        changes.unpersist()


def device_state(table: VersionedTable, th: Thresholds = Thresholds()) -> DataFrame:
    """The state as dashboards read it, with a label by the measured values."""
    label = status_label(F.col("temperature_c"), F.col("vibration_g"), th).alias("label")
    return table.read().select(*READING_SCHEMA.names, label, "received_ts")
