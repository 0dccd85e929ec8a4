"""The streaming queries, run live and over an archive.

Live, records come one file per micro-batch (maxFilesPerTrigger=1). Each batch's records carry broker
times inside their own 10-second interval, so an archive of them all must give the same result.
"""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from plantpulse.config import PipelineConfig
from plantpulse.schemas import MESSAGE_SCHEMA
from plantpulse.operators import codec, quality
from plantpulse.streaming import jobs
from plantpulse.sources.curated import read_curated
from plantpulse.sources.tables import read_messages
from plantpulse.streaming.upsert import merge_kpis

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# Event times (seconds after the epoch) per micro-batch: the schedule of a late-data check.
SCHEDULE = [[5, 20, 100], [10, 200], [15, 130, 175], [260]]


def _records(batches, device="MTR-00001"):
    rows = []
    offset = 0
    for b, times in enumerate(batches):
        for t in times:
            body = {"device_id": device, "ts": (EPOCH + dt.timedelta(seconds=t)).strftime("%Y-%m-%dT%H:%M:%S.000Z"),
                    "temperature_c": 70.0 + t / 100, "vibration_g": 0.1}
            arrival = EPOCH + dt.timedelta(days=1, seconds=10 * b + 1)
            rows.append((b, (None, json.dumps(body).encode(), "t", 0, offset, arrival, 0)))
            offset += 1
    return rows


def _stage(spark, rows, folder, batches):
    for b in batches:
        part = [r for bb, r in rows if bb == b]
        spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/b{b:04d}")
        time.sleep(0.05)
    return folder


def _counts(df):
    return {int(r.w): r.n for r in df.select((F.unix_seconds("window_start")).alias("w"), F.col("n_events").alias("n")).collect()}


def _cfg(scratch, archive):
    return PipelineConfig(brokers=None, root=f"{scratch}/out", source_archive=f"{archive}/*",
                          max_files_per_trigger=1, starting_offsets="earliest")


def test_alerts_and_clean_streams_equal_batch(spark, scratch):
    from tests.conftest import folder
    from plantpulse.plans import streams, telemetry
    data = folder("sf0.001")
    got = sorted(map(repr, streams.stream_alerts(spark, data).collect()))
    want = sorted(map(repr, telemetry.alert_payloads(spark, data).collect()))
    assert got == want
    assert streams.stream_clean_readings(spark, data).count() == telemetry.clean_readings(spark, data).count()


def test_upsert_is_idempotent(spark, scratch):
    from tests.conftest import folder
    from plantpulse.plans import telemetry
    rows = telemetry.device_kpis(spark, folder("sf0.001"))
    path = f"{scratch}/upsert"
    first = rows.where("hour < '12'")
    merge_kpis(spark, first, path)
    merge_kpis(spark, rows, path)
    merge_kpis(spark, rows, path)
    got = sorted(map(repr, read_curated(spark, path).collect()))
    assert got == sorted(map(repr, rows.collect()))


def test_late_readings_and_windows_add_up(spark):
    from tests.conftest import folder
    from plantpulse.plans import streams
    data = folder("sf0.001")
    readings = codec.readings(read_messages(spark, data))
    on_time = streams.kpi_upsert(spark, data).agg(F.sum("n_events")).first()[0]
    assert on_time + streams.stream_late_data(spark, data).count() == quality.clean(readings).count()


def test_upsert_merges_every_batch(spark, scratch):
    archive = _stage(spark, _records(SCHEDULE), f"{scratch}/archive", range(len(SCHEDULE)))
    cfg = _cfg(scratch, archive)
    jobs.start_upsert(spark, cfg, available_now=True).awaitTermination()
    assert _counts(read_curated(spark, f"{cfg.root}/kpis")) == {0: 3, 90: 1, 120: 1, 150: 1, 180: 1, 240: 1}


def test_a_failing_query_stops_the_others(spark, scratch):
    archive = _stage(spark, _records(SCHEDULE), f"{scratch}/archive", range(len(SCHEDULE)))
    cfg = _cfg(scratch, archive)
    with open(f"{scratch}/file", "w"):
        pass

    class Broken(PipelineConfig):
        dq_root = f"{scratch}/file"  # a file where folders should go

    with pytest.raises(RuntimeError, match="dq"):
        jobs.run_pipeline(spark, Broken(**vars(cfg)))
    assert not spark.streams.active


def test_tail_prints_the_first_rows_of_each_batch(spark, scratch, capsys):
    archive = _stage(spark, _records(SCHEDULE), f"{scratch}/archive", range(2))
    jobs.tail(spark, _cfg(scratch, archive), num_rows=1, available_now=True).awaitTermination()
    printed = capsys.readouterr().out
    assert "Batch 0" in printed and "Batch 1" in printed and printed.count("MTR-00001") == 2
