"""Synthetic load runs from the settings table ``load_runs``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantpulse.config import fresh_dir
from plantpulse.operators import codec, quality, synthetic
from plantpulse.sources.tables import read_messages, read_table
from plantpulse.sources.topic import TopicSink

RUNS = "load_runs"


def synthetic_readings(spark: SparkSession, folder: str) -> DataFrame:
    return synthetic.generate_readings(read_table(spark, folder, RUNS)).drop("topic", "key_by")


def synthetic_topic(spark: SparkSession, folder: str, brokers: str | None = None) -> DataFrame:
    """Generate, label and encode every run, and publish each run's records to its topic
    (Kafka with ``brokers``; otherwise a per-topic archive under a fresh folder)."""
    messages = synthetic.encode_run_messages(synthetic.generate_readings(read_table(spark, folder, RUNS)))
    if brokers:
        (messages.select("topic", "key", "value").write.format("kafka")
         .options(**{k: v for k, v in TopicSink("", brokers).kafka_options().items() if k != "topic"}).save())
        return messages
    root = fresh_dir(spark, "load")
    messages.write.partitionBy("topic").parquet(root)
    return spark.read.schema("run_id long, seq long, key binary, value binary, topic string").parquet(root).select(
        "run_id", "seq", "topic", "key", "value")


def synthetic_stream(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """One run emitted as a stream, ten seconds of event time per micro-batch, collected from a
    file sink once all of the run's rows are out. Without ``run_id`` the first run is used."""
    runs = read_table(spark, folder, RUNS).orderBy("run_id")
    run = (runs.where(F.col("run_id") == run_id) if run_id is not None else runs).limit(1).collect()[0].asDict()
    n = int(run["rate"] * run["duration_s"])
    out = fresh_dir(spark, "paced")
    query = (synthetic.paced_stream(spark, run).writeStream.format("parquet")
             .option("path", f"{out}/rows").option("checkpointLocation", f"{out}/_chk")
             .trigger(processingTime="0 seconds").start())
    try:
        while query.isActive:
            progress = query.lastProgress
            end = progress["sources"][0].get("endOffset") if progress else None
            if end is not None and int(re.search(r"offset\D+(\d+)", str(end)).group(1)) >= n:
                break
            query.awaitTermination(0.5)
    finally:
        query.stop()
    rows = spark.read.schema(
        "run_id long, seq long, device_id string, event_ts timestamp, temperature_c double, "
        "vibration_g double, status string, site string, line string").parquet(f"{out}/rows")
    return rows


def inject_anomalies(spark: SparkSession, folder: str, p_hot: float = 0.05, p_vib: float = 0.05, key: int = 0) -> DataFrame:
    """Clean readings of the archived source topic with injected anomalies."""
    clean = quality.clean(codec.readings(read_messages(spark, folder, "sensor_messages"), keep=("partition", "offset")))
    return synthetic.inject_anomalies(clean, p_hot, p_vib, key)
