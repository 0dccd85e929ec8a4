"""The streaming job run over the archived source topic.

Every job starts the live job's own streaming queries and lets them read the archive to its end. What
depends on the order of arrival (late readings, epochs) follows a table of the micro-batches that the
live job would have run; see ``streaming.replay``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantpulse.config import PipelineConfig, fresh_dir
from plantpulse.operators import codec, kpis, quality, recovery
from plantpulse.schemas import CURATED_SCHEMA, READING_COLUMNS, READING_SCHEMA
from plantpulse.sources.curated import compact, curated_table, read_curated, repair, replace_partitions
from plantpulse.sources.tables import read_curated_table, read_messages, table_path
from plantpulse.streaming import dq, jobs, metrics, replay
from plantpulse.streaming.archive import archive_table
from plantpulse.streaming.device_state import device_state, state_table
from plantpulse.streaming.hourly import HourlyRuns
from plantpulse.streaming.upsert import merge_kpis

SOURCE = "sensor_messages"


def archive_config(spark: SparkSession, folder: str, name: str, **changes) -> PipelineConfig:
    """Job settings for an offline run over an archived topic, writing under a fresh folder."""
    root = fresh_dir(spark, name)
    base = PipelineConfig(brokers=None, source_topic="plant_telemetry", alert_topic="plant_alerts",
                          root=root, starting_offsets="earliest",
                          source_archive=table_path(folder, SOURCE))
    return base.with_(**changes)


def _drain(*queries) -> None:
    jobs.await_queries(list(queries), all_of_them=True)


def write_batches(spark: SparkSession, messages: DataFrame, cfg: PipelineConfig,
                  stop_after_batch: int | None = None) -> DataFrame:
    """The micro-batches of an archived topic as a small table, which several queries then read."""
    path = f"{cfg.root}/batches"
    replay.plan_batches(messages, cfg, stop_after_batch).write.parquet(path)
    return spark.read.parquet(path)


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every record delivered once, decoded, with partition and offset, read as a stream from the
    earliest offsets with checkpointed progress."""
    cfg = archive_config(spark, folder, "ingest")
    records = jobs.source_records(spark, cfg)
    decoded = records.select(codec.utf8_text(F.col("key")).alias("key"), codec.utf8_text(F.col("value")).alias("value"),
                             "partition", "offset")
    out = f"{cfg.root}/ingested"
    _drain(decoded.writeStream.format("parquet").option("path", out)
           .option("checkpointLocation", f"{cfg.checkpoints}/ingest").trigger(availableNow=True).start())
    return spark.read.schema("key string, value string, partition int, offset long").parquet(out)


def stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alert query over the whole archive; returns the published alert records."""
    cfg = archive_config(spark, folder, "alerts")
    _drain(jobs.start_alerts(spark, cfg, available_now=True))
    return spark.read.schema("key string, value string").parquet(jobs.alert_sink_of(cfg).archive)


def stream_clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The debug stream of clean readings, switched on, written to files."""
    cfg = archive_config(spark, folder, "debug", debug_sinks=True)
    out = f"{cfg.root}/debug"
    queries = jobs.start_debug(spark, cfg, folder=out)
    _drain(*queries)
    return spark.read.schema(READING_SCHEMA).parquet(f"{out}/clean")


def stream_kpis_complete(spark: SparkSession, folder: str) -> DataFrame:
    """The complete-mode debug snapshot after the whole archive."""
    cfg = archive_config(spark, folder, "debug", debug_sinks=True)
    out = f"{cfg.root}/debug"
    _drain(*jobs.start_debug(spark, cfg, folder=out))
    return spark.read.schema(CURATED_SCHEMA).parquet(f"{out}/kpis")


def stream_curated_kpis(spark: SparkSession, folder: str, **settings) -> DataFrame:
    """The curated table that the append-mode KPI query writes. ``settings`` are fields of
    ``PipelineConfig``, such as ``window``, ``watermark`` and ``trigger``."""
    cfg = archive_config(spark, folder, "curated", **settings)
    batches = write_batches(spark, read_messages(spark, folder, SOURCE), cfg)
    _drain(jobs.start_curated(spark, cfg, available_now=True, batches=batches))
    return read_curated(spark, cfg.curated)


def stream_kpis_1min_watermark_2min(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table with 1-minute windows, which wait two minutes for late readings."""
    return stream_curated_kpis(spark, folder, window="1 minute", watermark="2 minutes", trigger="30 seconds")


def stream_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings that came too late for the curated table."""
    return replay.late_readings(read_messages(spark, folder, SOURCE), archive_config(spark, folder, "late"))


def _arrivals(spark: SparkSession, folder: str, cfg: PipelineConfig) -> tuple[DataFrame, DataFrame]:
    """Counts of what arrived in each trigger interval, and the micro-batches, both as stored tables."""
    tables = f"{cfg.root}/arrivals", f"{cfg.root}/batches"
    metrics.count_arrivals(read_messages(spark, folder, SOURCE), cfg).write.parquet(tables[0])
    metrics.number_batches(spark.read.parquet(tables[0]), cfg).write.parquet(tables[1])
    return spark.read.parquet(tables[0]), spark.read.parquet(tables[1])


def stream_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch of the KPI query: throughput, watermark, late readings, windows held in state, and
    how long results waited. Shows when the job fell behind or a wrong clock closed windows early."""
    cfg = archive_config(spark, folder, "metrics")
    return metrics.batch_metrics(*_arrivals(spark, folder, cfg), cfg.watermark_seconds)


def watermark_tuning(spark: SparkSession, folder: str, delays: tuple[int, ...] = (0, 30, 120, 600, 3600)
                     ) -> DataFrame:
    """What each watermark delay would lose, and how long results would wait, to choose one for production."""
    cfg = archive_config(spark, folder, "watermarks")
    return metrics.compare_delays(*_arrivals(spark, folder, cfg), delays)


def stream_restart(spark: SparkSession, folder: str, stop_after_batch: int = 100) -> DataFrame:
    """The curated table after a stop and a restart from the same checkpoints. The topic first holds
    the records up to ``stop_after_batch``; the others arrive while the job is down."""
    cfg = archive_config(spark, folder, "restart")
    cfg = cfg.with_(source_archive=f"{cfg.root}/topic")
    messages = read_messages(spark, folder, SOURCE)
    batches = write_batches(spark, messages, cfg, stop_after_batch)
    last = batches.where(F.col("batch") <= stop_after_batch).agg(F.max("interval")).first()[0]
    before = F.coalesce(replay.trigger_interval(cfg) <= F.lit(last), F.lit(True))
    for arrived in (before, ~before):
        messages.where(arrived).write.mode("append").parquet(cfg.source_archive)
        _drain(jobs.start_curated(spark, cfg, available_now=True, batches=batches),
               jobs.start_dq(spark, cfg, available_now=True, batches=batches))
    return read_curated(spark, cfg.curated)


def _dq_outputs(spark: SparkSession, folder: str) -> str:
    """Run the data-quality query over the archive; returns the root of what it wrote."""
    cfg = archive_config(spark, folder, "dq")
    batches = write_batches(spark, read_messages(spark, folder, SOURCE), cfg)
    _drain(jobs.start_dq(spark, cfg, available_now=True, batches=batches))
    return cfg.dq_root


def stream_dq_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality summaries per epoch, read back from one JSON folder each."""
    return dq.read_summary(spark, _dq_outputs(spark, folder))


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Both quarantine tables, read back and tagged with their rule."""
    root = _dq_outputs(spark, folder)
    parts = [dq.read_quarantine(spark, root, rule).select(F.lit(rule).alias("rule"), "epoch_id", *READING_COLUMNS)
             for rule in dq.RULES]
    return parts[0].unionByName(parts[1])


def topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The source topic archived by hour of arrival, each record once."""
    cfg = archive_config(spark, folder, "archive")
    path = table_path(cfg.root, SOURCE)
    _drain(jobs.start_archive(spark, cfg, path, available_now=True))
    return archive_table(spark, path).read()


def archive_hourly_run(spark: SparkSession, folder: str, hours_at_once: int = 12) -> DataFrame:
    """KPIs that grow with the archive, some hours of arrival at a time."""
    cfg = archive_config(spark, folder, "hourly")
    path = table_path(cfg.root, SOURCE)
    _drain(jobs.start_archive(spark, cfg, path, available_now=True))
    runs = HourlyRuns(spark, archive_table(spark, path), cfg.root, cfg.window_seconds, cfg.thresholds)
    while runs.run(hours_at_once):
        pass
    return runs.kpis()


def stream_device_state(spark: SparkSession, folder: str) -> DataFrame:
    """The latest known reading of each device after the whole archive."""
    cfg = archive_config(spark, folder, "state")
    _drain(jobs.start_device_state(spark, cfg, available_now=True))
    return device_state(state_table(spark, f"{cfg.root}/device_state"), cfg.thresholds)


def kpi_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The upserted KPI table: every window with an on-time reading, open ones included."""
    cfg = archive_config(spark, folder, "upsert")
    batches = write_batches(spark, read_messages(spark, folder, SOURCE), cfg)
    _drain(jobs.start_upsert(spark, cfg, available_now=True, batches=batches))
    return read_curated(spark, f"{cfg.root}/kpis")


def telemetry_stream_job(spark: SparkSession, folder: str, **settings) -> DataFrame:
    """The whole job: alerts, the curated table, data-quality summaries and quarantines, all under one
    root with a checkpoint each. Returns the curated table."""
    cfg = archive_config(spark, folder, "job", **settings)
    messages = read_messages(spark, folder, SOURCE)
    if cfg.starting_offsets == "latest":
        messages = messages.where(F.col("timestamp") >= F.timestamp_micros(F.lit(jobs.first_start(spark, cfg))))
    jobs.run_pipeline(spark, cfg, available_now=True, batches=write_batches(spark, messages, cfg))
    return read_curated(spark, cfg.curated)


def stream_job_from_latest(spark: SparkSession, folder: str, start: str = "2026-03-03T00:00:00Z") -> DataFrame:
    """The whole job deployed at ``start`` on a topic in use: it handles only records that arrive from
    then on. Returns the curated table."""
    return telemetry_stream_job(spark, folder, starting_offsets="latest", started_at=start)


def curated_backfill(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Rebuild curated partitions from the archive in one batch run: 30-second KPIs over all
    clean readings, nothing dropped as late, replacing only the partitions produced. Returns the rows
    written."""
    path = path or f"{fresh_dir(spark, 'backfill')}/curated"
    rows = kpis.device_kpis(quality.clean(codec.readings(read_messages(spark, folder, SOURCE))))
    return curated_table(spark, path).added(replace_partitions(rows, path, "backfill"))


def quarantine_reprocess(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Recover readings that were quarantined only for the form of their time. They are kept as a table of
    their own, and their windows replace the old versions in the curated table at ``path``. Returns these
    windows; a second run changes nothing."""
    path = path or f"{fresh_dir(spark, 'recovered')}/curated"
    readings = recovery.with_recovered_times(read_messages(spark, folder, SOURCE))
    readings.where("recovered").drop("recovered").write.parquet(f"{fresh_dir(spark, 'recovered')}/readings")
    return _merged(recovery.rebuilt_windows(readings, F.col("recovered"), "n_recovered"), path)


def device_id_repair(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Give readings sent under a misspelt device id back to their motor. The misspelt ids are listed in a
    table of their own and leave the curated table at ``path``, where the motors' windows are rebuilt.
    Returns these windows; a second run changes nothing."""
    path = path or f"{fresh_dir(spark, 'reassigned')}/curated"
    readings = recovery.with_proper_ids(read_messages(spark, folder, SOURCE))
    names = f"{fresh_dir(spark, 'reassigned')}/misspelt"
    (readings.where("sent_as is not null").groupBy("sent_as", "device_id").agg(F.count(F.lit(1)).alias("n_readings"))
     .write.parquet(names))
    table = curated_table(spark, path)
    misspelt = spark.read.parquet(names).select(F.col("sent_as").alias("device_id"))
    if not table.read().join(misspelt, "device_id", "left_semi").isEmpty():
        table.rewrite(lambda rows: rows.join(misspelt, "device_id", "left_anti"), "drop misspelt ids")
    return _merged(recovery.rebuilt_windows(readings, F.col("sent_as").isNotNull(), "n_reassigned"), path)


def _merged(windows: DataFrame, path: str) -> DataFrame:
    """Write rebuilt windows once, and merge them into a curated table."""
    spark = windows.sparkSession
    result = f"{fresh_dir(spark, 'windows')}/rebuilt"
    windows.write.parquet(result)
    windows = spark.read.schema(windows.schema).parquet(result)
    merge_kpis(spark, windows, path)
    return windows


def curated_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The stored KPI table, taken over into a versioned one and repaired there: one row for each device
    window, in the partition where it belongs."""
    path = f"{fresh_dir(spark, 'repair')}/curated"
    curated_table(spark, path).append(read_curated_table(spark, folder), "initial")
    repair(spark, path)
    return read_curated(spark, path)


def curated_table_history(spark: SparkSession, folder: str) -> DataFrame:
    """One table through its life: taken over, appended to by the streaming job, compacted, repaired and
    backfilled. Returns the rows and events of each partition after each of these, all read back from the
    table's versions in the end."""
    cfg = archive_config(spark, folder, "history")
    batches = write_batches(spark, read_messages(spark, folder, SOURCE), cfg)
    table = curated_table(spark, cfg.curated)
    jobs_in_order = [
        ("initial", lambda: table.append(read_curated_table(spark, folder), "initial")),
        ("stream", lambda: _drain(jobs.start_curated(spark, cfg, available_now=True, batches=batches))),
        ("compaction", lambda: compact(spark, cfg.curated)),
        ("repair", lambda: repair(spark, cfg.curated)),
        ("backfill", lambda: curated_backfill(spark, folder, cfg.curated)),
    ]
    ends = []
    for _, job in jobs_in_order:
        job()
        ends.append(table.version().number)
    states = [table.read(end).groupBy("date", "hour").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("n_events").alias("n_events"))
              .select(F.lit(i).alias("version"), F.lit(name).alias("operation"), "date", "hour", "n_rows", "n_events")
              for i, (end, (name, _)) in enumerate(zip(ends, jobs_in_order))]
    return reduce(DataFrame.unionByName, states)


def dead_letter_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose payload cannot be parsed, written as a quarantine table of raw records."""
    path = f"{fresh_dir(spark, 'dead_letter')}/dq/quarantine/dead_letter"
    quality.dead_letters(read_messages(spark, folder, SOURCE)).write.parquet(path)
    return spark.read.schema("partition int, offset long, timestamp timestamp, key string, value string, reason string").parquet(path)




def tail_topic(spark: SparkSession, folder: str, num_rows: int = 5) -> DataFrame:
    """Tail the archived topic on the console, ``num_rows`` decoded records per micro-batch,
    until it is drained; returns the decoded records the tail went through."""
    cfg = archive_config(spark, folder, "tail")
    _drain(jobs.tail(spark, cfg, num_rows, available_now=True))
    return codec.decode_envelope(read_messages(spark, folder, SOURCE))
