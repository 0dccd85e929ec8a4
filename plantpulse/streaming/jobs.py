"""The live streaming job: one source topic feeding independent, checkpointed queries.

* alerts: clean anomalies published to the alert topic (stateless, at least once);
* curated: watermarked window KPIs appended as Parquet partitioned by date and hour
  (exactly once, as each version of the table knows its last micro-batch);
* DQ: per-batch summary and quarantines over unfiltered readings (idempotent per epoch);
* debug, only when switched on: clean readings and a complete-mode KPI snapshot on the console.

Each query reads and parses the topic itself, so each fails and recovers on its own, from its
own checkpoint folder.

Over an archive of the topic, the queries take ``batches`` from ``streaming.replay``. They then leave
out what the live job would have dropped as late, and write data quality per epoch of the live job.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from plantpulse.config import PipelineConfig, Thresholds
from plantpulse.operators import alerts, codec, kpis, quality
from plantpulse.sources.curated import curated_table
from plantpulse.sources.topic import TopicSink, TopicSource, publish_stream, read_topic_stream
from plantpulse.sources.versions import VersionedTable
from plantpulse.streaming.archive import ArchiveWriter, archive_table
from plantpulse.streaming.device_state import latest_readings, merge_state, state_table
from plantpulse.streaming.dq import DQBackfillWriter, DQBatchWriter
from plantpulse.streaming.replay import is_late, with_batch
from plantpulse.streaming.upsert import UpsertBatchWriter, table_exists


def source_of(cfg: PipelineConfig) -> TopicSource:
    return TopicSource(
        topic=cfg.source_topic, brokers=cfg.brokers, archive=cfg.source_archive,
        starting_offsets=cfg.starting_offsets, fail_on_data_loss=False,
        max_records_per_trigger=cfg.max_offsets_per_trigger, max_files_per_trigger=cfg.max_files_per_trigger)


def start_time(cfg: PipelineConfig):
    """The moment from which ``latest`` counts on an archive: as set, or now."""
    return F.lit(cfg.started_at).cast("timestamp") if cfg.started_at else F.current_timestamp()


def first_start(spark: SparkSession, cfg: PipelineConfig) -> int:
    """When the job first started, in microseconds; kept with the checkpoints, so that a restart goes on
    where the job stopped and doesn't skip what arrived in between."""
    path = f"{cfg.checkpoints}/started_at"
    if not table_exists(spark, f"{path}/_SUCCESS"):
        spark.range(1).select(F.unix_micros(start_time(cfg)).alias("micros")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first().micros


def source_records(spark: SparkSession, cfg: PipelineConfig, micros: int | None = None) -> DataFrame:
    """The source topic as a stream. Kafka itself knows its latest offsets; of an archive, ``latest``
    takes the records that reached the topic after ``micros``, or after the job first started."""
    records = read_topic_stream(spark, source_of(cfg))
    if cfg.brokers or cfg.starting_offsets != "latest":
        return records
    start = first_start(spark, cfg) if micros is None else micros
    return records.where(F.col("timestamp") >= F.timestamp_micros(F.lit(start)))


def alert_sink_of(cfg: PipelineConfig) -> TopicSink:
    return TopicSink(topic=cfg.alert_topic, brokers=cfg.brokers,
                     archive=None if cfg.brokers else f"{cfg.root}/topics/{cfg.alert_topic}")


def clean_stream(records: DataFrame, th: Thresholds) -> DataFrame:
    return quality.clean(codec.readings(records), th)


def alert_messages(records: DataFrame, th: Thresholds) -> DataFrame:
    return codec.encode_alerts(alerts.anomalies(clean_stream(records, th), th))


def kpi_stream(records: DataFrame, cfg: PipelineConfig, batches: DataFrame | None = None) -> DataFrame:
    clean = quality.clean(codec.readings(records, keep=("timestamp",)), cfg.thresholds)
    if batches is not None:
        clean = with_batch(clean, batches, cfg).where(~is_late(cfg))
    return kpis.device_kpis(clean, cfg.window_seconds, cfg.watermark_seconds)


def start_alerts(spark: SparkSession, cfg: PipelineConfig, available_now: bool = False) -> StreamingQuery:
    records = source_records(spark, cfg)
    writer = publish_stream(alert_messages(records, cfg.thresholds), alert_sink_of(cfg), f"{cfg.checkpoints}/alerts")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.queryName("alerts").start()


def start_curated(spark: SparkSession, cfg: PipelineConfig, available_now: bool = False,
                  batches: DataFrame | None = None) -> StreamingQuery:
    records = source_records(spark, cfg)
    writer = (kpi_stream(records, cfg, batches).writeStream.outputMode("append")
              .foreachBatch(append_batches(curated_table(spark, cfg.curated)))
              .option("checkpointLocation", f"{cfg.checkpoints}/curated"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=cfg.trigger)
    return writer.queryName("curated").start()


def append_batches(table: VersionedTable):
    """A batch writer that adds each micro-batch to a table once, also if it is run again."""
    return lambda batch, epoch: table.append(batch, "stream", batch_name(batch, epoch))


def batch_name(batch: DataFrame, epoch: int) -> tuple[str, int]:
    """What a restart calls the same micro-batch again: the id that its query keeps in the checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"), epoch


def start_archive(spark: SparkSession, cfg: PipelineConfig, path: str, available_now: bool = False) -> StreamingQuery:
    """Store every record of the source topic once, by hour of arrival; see ``streaming.archive``."""
    write = ArchiveWriter(archive_table(spark, path))
    writer = (source_records(spark, cfg).writeStream
              .foreachBatch(lambda batch, epoch: write(batch, batch_name(batch, epoch)))
              .option("checkpointLocation", f"{cfg.checkpoints}/archive"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=cfg.trigger)
    return writer.queryName("archive").start()


def start_device_state(spark: SparkSession, cfg: PipelineConfig, available_now: bool = False) -> StreamingQuery:
    """Keep ``<root>/device_state`` current: the latest clean reading of each device."""
    table = state_table(spark, f"{cfg.root}/device_state")
    latest = latest_readings(source_records(spark, cfg), cfg.thresholds)
    writer = (latest.writeStream.foreachBatch(lambda batch, epoch: merge_state(table, batch, batch_name(batch, epoch)))
              .option("checkpointLocation", f"{cfg.checkpoints}/device_state"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=cfg.trigger)
    return writer.queryName("device_state").start()


def start_upsert(spark: SparkSession, cfg: PipelineConfig, available_now: bool = False,
                 batches: DataFrame | None = None) -> StreamingQuery:
    """Keep ``<root>/kpis`` current: windows that changed in a micro-batch, open ones included, replace
    their earlier versions."""
    writer = (kpi_stream(source_records(spark, cfg), cfg, batches).writeStream.outputMode("update")
              .foreachBatch(UpsertBatchWriter(f"{cfg.root}/kpis"))
              .option("checkpointLocation", f"{cfg.checkpoints}/upsert"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=cfg.trigger)
    return writer.queryName("upsert").start()


def start_dq(spark: SparkSession, cfg: PipelineConfig, available_now: bool = False,
             batches: DataFrame | None = None) -> StreamingQuery:
    if batches is None:
        write = DQBatchWriter(cfg.dq_root, cfg.thresholds)
    elif cfg.max_files_per_trigger:
        raise ValueError("a cap on files could split an epoch of the archive between micro-batches")
    else:
        write = DQBackfillWriter(cfg, batches)
    readings = codec.readings(source_records(spark, cfg), keep=() if batches is None else ("timestamp",))
    writer = readings.writeStream.foreachBatch(write).option("checkpointLocation", f"{cfg.checkpoints}/dq/summary")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.queryName("dq").start()


def start_debug(spark: SparkSession, cfg: PipelineConfig, folder: str | None = None) -> list[StreamingQuery]:
    """The two debug queries, started only when ``cfg.debug_sinks`` is on: clean readings in
    append mode, shown untruncated, and a complete KPI snapshot per trigger that includes open
    windows and late rows. The complete-mode state grows without bound, so keep it off in
    production. With ``folder`` the outputs go to files instead of the console: clean readings
    appended under ``folder/clean`` and the latest snapshot rewritten under ``folder/kpis``."""
    if not cfg.debug_sinks:
        return []
    clean = clean_stream(source_records(spark, cfg), cfg.thresholds)
    snapshot = kpis.device_kpis(clean_stream(source_records(spark, cfg), cfg.thresholds),
                                cfg.window_seconds)
    clean_w = clean.writeStream.outputMode("append").queryName("debug_clean")
    kpi_w = snapshot.writeStream.outputMode("complete").queryName("debug_kpis")
    if folder is None:
        clean_w, kpi_w = clean_w.foreachBatch(show_rows(20)), kpi_w.foreachBatch(show_rows(20))
    else:
        clean_w = (clean_w.format("parquet").option("path", f"{folder}/clean")
                   .option("checkpointLocation", f"{cfg.checkpoints}/debug/clean").trigger(availableNow=True))
        kpi_w = (kpi_w.foreachBatch(lambda df, _: df.write.mode("overwrite").parquet(f"{folder}/kpis"))
                 .option("checkpointLocation", f"{cfg.checkpoints}/debug/kpis").trigger(availableNow=True))
    return [clean_w.start(), kpi_w.start()]


def show_rows(n: int):
    """A batch writer that prints ``n`` rows untruncated; only these reach the driver."""
    def write(batch: DataFrame, epoch: int) -> None:
        print(f"Batch {epoch}")
        batch.show(n, truncate=False)
    return write


def start_pipeline(spark: SparkSession, cfg: PipelineConfig, available_now: bool = False,
                   batches: DataFrame | None = None) -> list[StreamingQuery]:
    """Start every query of the job; debug queries only when switched on."""
    queries = [start_alerts(spark, cfg, available_now), start_curated(spark, cfg, available_now, batches),
               start_dq(spark, cfg, available_now, batches)]
    return queries + ([] if available_now else start_debug(spark, cfg))


def await_queries(queries: list[StreamingQuery], all_of_them: bool) -> None:
    """Wait until one query ends, or all of them, or one fails. Then stop the others, and raise the
    failure, if any."""
    go_on = any if all_of_them else all
    try:
        while go_on(q.isActive for q in queries) and not any(q.exception() for q in queries):
            time.sleep(0.2)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed") from q.exception()


def run_pipeline(spark: SparkSession, cfg: PipelineConfig, available_now: bool = False,
                 batches: DataFrame | None = None) -> None:
    """Run the job until any query ends or, with ``available_now``, until all have read what is there."""
    await_queries(start_pipeline(spark, cfg, available_now, batches), available_now)


def tail(spark: SparkSession, cfg: PipelineConfig, num_rows: int = 5, available_now: bool = False) -> StreamingQuery:
    """Print each new micro-batch's decoded key and value, ``num_rows`` rows per batch. From ``latest``,
    that is what arrives from now on, whenever the job itself started."""
    now = spark.range(1).select(F.unix_micros(start_time(cfg))).first()[0]
    records = source_records(spark, cfg, now)
    writer = codec.decode_envelope(records).writeStream.foreachBatch(show_rows(num_rows)).queryName("tail")
    return (writer.trigger(availableNow=True) if available_now else writer).start()
