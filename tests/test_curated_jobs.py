"""Backfill, compaction and partition-level writes of the curated table."""

import math

import pytest
from pyspark.sql import functions as F

from plantpulse.sources.curated import compact, curated_table, file_counts, read_curated, repair, replace_partitions
from plantpulse.sources.tables import read_curated_table
from tests.conftest import folder


def test_backfill_replaces_only_its_partitions(spark, scratch):
    from plantpulse.plans import streams, telemetry
    path = f"{scratch}/curated"
    stored = read_curated_table(spark, folder("sf0.001"))
    stored.write.partitionBy("date", "hour").parquet(path)
    before = read_curated(spark, path).count()
    first_count = streams.curated_backfill(spark, folder("sf0.001"), path).count()
    again = streams.curated_backfill(spark, folder("sf0.001"), path)
    kpi = telemetry.device_kpis(spark, folder("sf0.001"))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, kpi.collect()))
    assert first_count == kpi.count()
    untouched = stored.join(kpi.select("date", "hour").distinct(), ["date", "hour"], "left_anti").count()
    assert read_curated(spark, path).count() == untouched + kpi.count()
    assert before == stored.count()


def test_compaction_keeps_rows_and_reduces_files(spark, scratch):
    path = f"{scratch}/small"
    stored = read_curated_table(spark, folder("sf0.001"))
    stored.repartition(6).write.partitionBy("date", "hour").parquet(path)
    files_before = sum(file_counts(spark, path).values())
    compact(spark, path)
    counts = file_counts(spark, path)
    assert max(counts.values()) == 1 and sum(counts.values()) < files_before
    assert read_curated(spark, path).exceptAll(stored).count() == 0
    assert stored.exceptAll(read_curated(spark, path)).count() == 0


def test_replace_partitions_is_idempotent(spark, scratch):
    path = f"{scratch}/kpi"
    rows = read_curated_table(spark, folder("sf0.001")).where(F.col("date") == "2026-02-26")
    replace_partitions(rows, path)
    replace_partitions(rows, path)
    assert read_curated(spark, path).count() == rows.count()


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_stream_and_upkeep_share_a_table(spark, scratch):
    """The live sink, compaction, a restart of the stream, repair and a backfill, one after another."""
    from plantpulse.plans import streams
    from plantpulse.streaming import jobs
    data = folder("sf0.001")
    cfg = streams.archive_config(spark, data, "shared").with_(source_archive=f"{scratch}/topic")
    messages = streams.read_messages(spark, data)
    batches = streams.write_batches(spark, messages, cfg)
    half = F.col("timestamp") < F.lit("2026-03-03T00:00:00Z").cast("timestamp")
    table = curated_table(spark, cfg.curated)

    def run_stream(arrived):
        messages.where(arrived).write.mode("append").parquet(cfg.source_archive)
        jobs.start_curated(spark, cfg, available_now=True, batches=batches).awaitTermination()

    run_stream(half)
    first = _rows(table.read())
    before = table.version().number
    compact(spark, cfg.curated)
    assert _rows(table.read()) == first and len(first) > 0
    run_stream(~half)
    whole = table.read()
    assert set(first) < set(_rows(whole))
    assert whole.select("device_id", "window_start").distinct().count() == whole.count()
    repair(spark, cfg.curated)
    streams.curated_backfill(spark, data, cfg.curated)
    assert _rows(table.read()) == _rows(streams.curated_backfill(spark, data))
    assert _rows(table.read(before)) == first


def test_failed_and_repeated_writes_change_nothing(spark, scratch):
    stored = read_curated_table(spark, folder("odd"))
    table = curated_table(spark, f"{scratch}/t")
    table.append(stored, batch=("query", 3))
    table.append(stored, batch=("query", 3))
    assert table.read().count() == stored.count()
    with pytest.raises(Exception, match="broken on purpose"):
        table.rewrite(lambda rows: rows.withColumn("hour", F.raise_error(F.lit("broken on purpose")).cast("string")), "x")
    assert table.read().exceptAll(stored).isEmpty() and table.versions() == [0]


def test_repair_keeps_one_version_of_each_window(spark):
    from plantpulse.operators.curated import duplicate_windows, partition_inventory
    from plantpulse.plans import streams
    for data in ("sf0.001", "odd"):
        got = streams.curated_repair(spark, folder(data))
        best = {}
        for r in read_curated_table(spark, folder(data)).collect():
            rank = [(-math.inf, 0) if v is None else (math.inf, 1) if v != v else (v, 0)
                    for v in (r.n_events, r.avg_temperature_c, r.max_vibration_g)] + [r.window_end]
            key = r.device_id, r.window_start
            if key not in best or rank > best[key][0]:
                best[key] = rank, r
        assert {(r.device_id, r.window_start): repr(r[:6]) for r in got.collect()} == {
            key: repr(r[:6]) for key, (_, r) in best.items()}
        assert duplicate_windows(got).isEmpty() and partition_inventory(got).where("n_misfiled > 0").isEmpty()


def test_history_reads_back_every_state(spark):
    from plantpulse.plans import streams
    rows = streams.curated_table_history(spark, folder("odd")).collect()
    sums = {v: (sum(r.n_rows for r in rows if r.version == v), sum(r.n_events for r in rows if r.version == v)) for v in range(5)}
    stored = read_curated_table(spark, folder("odd"))
    assert sums[0] == (stored.count(), stored.agg(F.sum("n_events")).first()[0])
    assert sums[0] < sums[1] == sums[2] > sums[3]
    assert [r.operation for r in rows if r.version == 4][:1] == ["backfill"]
