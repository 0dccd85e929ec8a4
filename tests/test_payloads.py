"""Payloads that aren't one JSON object, repeated fields and copies; all made up for the tests."""

from datetime import datetime

import pytest

from plantpulse.operators import codec, kpis, synthetic, topic_health
from plantpulse.schemas import MESSAGE_SCHEMA
from plantpulse.sources.curated import compact, replace_partitions

NOW = datetime(2026, 3, 2)


def messages(spark, *values, offsets=None):
    return spark.createDataFrame(
        [(b"k", bytearray(v.encode()) if v is not None else None, "t", 0,
          offsets[i] if offsets else i, NOW, 0) for i, v in enumerate(values)], MESSAGE_SCHEMA)


@pytest.mark.parametrize("text, device", [
    ('{"device_id":"d","temperature_c":1.5}', "d"),
    ('  {"device_id":"d"}  ', "d"),
    ('{"device_id":"d"} tail', None),
    ('{"device_id":"d"}}', None),
    ('{"device_id":"d"},{"device_id":"e"}', None),
    ('{"device_id":"d"}{"device_id":"e"}', None),
    ("{'device_id':'d'}", None),
    ("", None),
    (None, None),
])
def test_only_one_object_is_a_payload(spark, text, device):
    assert codec.parse_events(messages(spark, text)).first()["device_id"] == device


def test_wrongly_typed_field_is_null_alone(spark):
    row = codec.parse_events(messages(spark, '{"device_id":"d","temperature_c":"hot"}')).first()
    assert row["device_id"] == "d" and row["temperature_c"] is None


def test_repeated_field_counts_once_per_record(spark):
    rows = topic_health.payload_field_profile(
        messages(spark, '{"ts":"a","ts":"b","fw":null}', '{"ts":"a"}', '{"ts":"a"} x')).collect()
    assert {r.field: (r.n_records, r.n_null, r.declared) for r in rows} == {
        "ts": (2, 0, True), "fw": (1, 1, False)}


def test_newest_records_leave_out_copies(spark):
    rows = topic_health.newest_records(
        messages(spark, "a", "b", "b", "c", None, offsets=[1, 2, 2, 3, 4]), n=3).collect()
    assert sorted((r.offset, r.value) for r in rows) == [(2, "b"), (3, "c"), (4, None)]


def test_line_mismatch_counts_other_lines(spark):
    clean = spark.createDataFrame(
        [("d", "L1"), ("d", "L1"), ("d", "L2"), ("d", None), ("e", None)], "device_id string, line string")
    rows = {r.device_id: (r.usual_line, r.n_clean, r.n_other_line)
            for r in kpis.device_line_mismatch(clean).collect()}
    assert rows == {"d": ("L1", 4, 1), "e": (None, 1, 0)}


def test_pool_beyond_the_id_space_fails(spark):
    run = spark.createDataFrame(
        [(1, "t", 1.0, 2, 100_001, ["h"], ["l"], "none", 0.0, 0.0, 1, NOW)],
        "run_id long, topic string, rate double, duration_s int, n_devices int, sites array<string>, "
        "lines array<string>, key_by string, p_hot double, p_vib double, replay_key long, "
        "start_ts timestamp")
    with pytest.raises(Exception, match="five digits"):
        synthetic.generate_readings(run).collect()


def test_batch_jobs_refuse_the_table_of_a_stream(spark, scratch):
    source, path = f"{scratch}/in", f"{scratch}/curated"
    kpi = spark.createDataFrame(
        [("d", 1, 1.0, 1.0, NOW, NOW, "2026-03-02", "00")],
        "device_id string, n_events long, avg_temperature_c double, max_vibration_g double, "
        "window_start timestamp, window_end timestamp, date string, hour string")
    kpi.write.parquet(source)
    (spark.readStream.schema(kpi.schema).parquet(source).writeStream.partitionBy("date", "hour")
     .option("checkpointLocation", f"{scratch}/chk").trigger(availableNow=True).start(path)
     .awaitTermination())
    for job in (lambda: compact(spark, path), lambda: replace_partitions(kpi, path)):
        with pytest.raises(ValueError, match="streaming query"):
            job()
    assert spark.read.parquet(path).count() == 1
