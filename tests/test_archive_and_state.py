"""The topic archive, runs over it, device state and recovered readings. All records are made up."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from plantpulse.operators import codec, kpis, quality, recovery
from plantpulse.plans import alert_reports, streams, telemetry
from plantpulse.schemas import CURATED_SCHEMA, MESSAGE_SCHEMA, READING_SCHEMA
from plantpulse.sources.curated import read_curated
from plantpulse.sources.tables import read_messages
from plantpulse.streaming.archive import ArchiveWriter, archive_table
from plantpulse.streaming.device_state import device_state, latest_readings, merge_state, state_table
from plantpulse.streaming.hourly import HourlyRuns
from tests.conftest import folder

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def rows(df):
    return sorted(map(repr, df.collect()))


def messages(spark, bodies):
    """Records that arrive a minute apart, each with a body or the bytes of one."""
    return spark.createDataFrame(
        [(None, b if b is None or isinstance(b, bytes) else json.dumps(b).encode(), "t", i % 2, i,
          START + dt.timedelta(minutes=i), 0) for i, b in enumerate(bodies)], MESSAGE_SCHEMA)


def reading(minute, device="MTR-00001", **changes):
    ts = (START + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return {"device_id": device, "ts": ts, "temperature_c": 70.0, "vibration_g": 0.1} | changes


def test_archive_stores_each_record_once(spark, scratch):
    records = messages(spark, [reading(0), None, b"\xff", b"nope", *[reading(i) for i in range(4, 130)]])
    table = archive_table(spark, f"{scratch}/sensor_messages.parquet")
    write = ArchiveWriter(table)
    write(records.where("offset < 70").union(records.where("offset < 3")), ("query", 0))
    write(records.where("offset < 70"), ("query", 0))       # the same micro-batch again
    write(records.where("offset >= 60 or offset = 2"), ("query", 1))  # some copies arrive much later
    assert rows(table.read().drop("date", "hour")) == rows(records)
    assert {r.hour for r in table.read().select("hour").distinct().collect()} == {"00", "01", "02"}
    assert rows(read_messages(spark, scratch)) == rows(records)
    assert rows(streams.curated_backfill(spark, scratch)) == rows(telemetry.device_kpis(spark, scratch))


def test_hourly_runs_equal_one_batch_and_resume(spark, scratch):
    stored = archive_table(spark, f"{scratch}/archive")
    late = reading(1, temperature_c=70.013)
    records = messages(spark, [reading(i // 2, temperature_c=70 + i / 7, vibration_g=None if i % 3 else 0.2)
                               for i in range(150)] + [late, reading(2, temperature_c=400), b"nope"])
    ArchiveWriter(stored)(records)
    singly, together = (HourlyRuns(spark, stored, f"{scratch}/{name}") for name in ("one", "all"))
    assert singly.run()
    assert len(singly.open_hours()) == 2
    singly = HourlyRuns(spark, stored, f"{scratch}/one")   # a new process goes on where the last one stopped
    while singly.run():
        pass
    assert together.run(10) and not together.run(10)
    assert rows(singly.kpis()) == rows(together.kpis())
    want = {(r.device_id, r.window_start): r for r in kpis.device_kpis(quality.clean(codec.readings(records))).collect()}
    got = singly.kpis().collect()
    assert len(got) == len(want)
    for r in got:
        other = want[r.device_id, r.window_start]
        assert r[:2] + r[3:8] == other[:2] + other[3:] and r[2] == pytest.approx(other[2])
    assert max(r.n_runs for r in got) == 2
    assert singly.summary.read().agg(F.sum("rows"), F.sum("out_of_range_temp"), F.sum("missing_key")).first() == (153, 1, 1)
    assert rows(singly.rejected.read().groupBy("rule").count()) == rows(
        spark.createDataFrame([("invalid_temp", 1), ("missing_key", 1)], "rule string, count long"))


def test_device_state_ignores_the_order_of_arrival(spark, scratch):
    bodies = [reading(i, device=f"MTR-0000{i % 3}", temperature_c=60.0 + i) for i in range(12)]
    bodies += [reading(5, device=""), reading(3, device=None), reading(900, device="MTR-00001"),
               reading(11, device="MTR-00002", temperature_c=None, vibration_g=0.9)]
    latest = latest_readings(messages(spark, bodies))
    found = []
    for seed in range(2):
        table = state_table(spark, f"{scratch}/{seed}")
        offsets = list(range(len(bodies)))
        random.Random(seed).shuffle(offsets)
        for part in (offsets[:6], offsets[6:], offsets[:6]):
            merge_state(table, latest.where(F.col("offset").isin(part)))
        found.append(device_state(table))
    assert rows(found[0]) == rows(found[1])
    state = {r.device_id: r for r in found[0].collect()}
    assert set(state) == {"", "MTR-00000", "MTR-00001", "MTR-00002"}
    assert state["MTR-00001"].temperature_c == 70.0
    assert (state["MTR-00002"].temperature_c, state["MTR-00002"].label) == (None, "VIB")


def test_literal_numbers_and_schema_violations(spark):
    sent = [(b'{"device_id": 12.50, "ts": 1e3, "site":"a","fw":"1"}', "12.50", "1e3"), (b'{"device_id": 01}', None, None),
            (b'{"line": {"a": 1, "b": [2]}, "status": [1], "temperature_c": "7.5", "vibration_g": NaN}', None, None),
            (b'{"site": true, "temperature_c": "NaN", "vibration_g": false, "line": null, "fw": 3}', None, None),
            (b'{"device_id": "a"} x', None, None), (None, None, None)]
    records = messages(spark, [b for b, *_ in sent])
    assert [(r.device_id, r.ts) for r in codec.parse_events(records).collect()] == [tuple(t) for _, *t in sent]
    found = {(r.offset, r.field, r.found, r.fw) for r in quality.schema_violations(records).collect()}
    assert found == {(0, "device_id", "number", "1"), (0, "ts", "number", "1"), (2, "line", "object", None),
                     (2, "status", "array", None), (2, "temperature_c", "string", None), (3, "site", "boolean", None),
                     (3, "temperature_c", "string", None), (3, "vibration_g", "boolean", None)}


@pytest.mark.parametrize("text, micros", [
    ("2026-03-02T01:00:00+01:00", 0), ("2026-03-02T00:00:00.123456Z", 123000), ("2026-03-02T00:00:00.1-00", 100000),
    ("2026-03-01T06:00:00-18:00", 0), ("1772409600123", 123000), ("2026-03-02T00:00:00", None), ("2026-02-30T00:00:00Z", None),
    ("2026-03-02T00:00:00+19:00", None), ("2026-03-02T00:00:00.1234567890Z", None), ("177240960012", None), ("", None)])
def test_loose_instants(spark, text, micros):
    got = spark.range(1).select(F.unix_micros(recovery.loose_instant(F.lit(text)))).first()[0]
    assert got == (None if micros is None else int(START.timestamp()) * 1_000_000 + micros)


def test_misspelt_ids(spark):
    ids = {"mtr-00001": "MTR-00001", "MTR‑00001": "MTR-00001", " Mtr-00001 ": "MTR-00001", "MTR-00001": None,
           "MTR-0001": None, "": None, None: None, "MTR 00001": None}
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    assert {r.id: r.found for r in df.select("id", recovery.proper_device_id(F.col("id")).alias("found")).collect()} == ids


@pytest.mark.parametrize("job", [streams.quarantine_reprocess, streams.device_id_repair])
def test_recovered_readings_rebuild_their_windows_only(spark, scratch, job):
    data, path = folder("odd"), f"{scratch}/curated"
    before = {(r.device_id, r.window_start): r for r in streams.curated_backfill(spark, data, path).collect()}
    windows = {(r.device_id, r.window_start): r for r in job(spark, data, path).collect()}
    assert windows and all(r[-1] > 0 and r.n_events - r[-1] == (before[k].n_events if k in before else 0)
                           for k, r in windows.items())
    after = rows(read_curated(spark, path))
    table = {(r.device_id, r.window_start): r for r in read_curated(spark, path).collect()}
    assert all(repr(table[k][:]) == repr(r[:-1]) for k, r in windows.items())
    assert all(repr(table[k]) == repr(r) for k, r in before.items() if k in table and k not in windows)
    job(spark, data, path)
    assert rows(read_curated(spark, path)) == after


def test_alerts_against_stored_kpis(spark):
    nan, start = float("nan"), START.replace(tzinfo=None)
    alerts = spark.createDataFrame([("a", start, 90.0, 0.6, "", "", ""), ("a", start, 90.0, None, "", "", ""), (None, start, 90.0, 0.6, "", "", ""),
                                    ("b", start, 90.0, nan, "", "", ""), ("c", start, 90.0, 0.6, "", "", ""), ("d", None, 90.0, 0.6, "", "", "")],
                                   READING_SCHEMA)
    stored = spark.createDataFrame([("a", 1, 1.0, 0.5, start, start, "", ""), ("a", 1, 1.0, None, start, start, "", ""),
                                    (None, 1, 1.0, nan, start, start, "", ""), ("b", 1, 1.0, nan, start, start, "", "")], CURATED_SCHEMA)
    from plantpulse.operators.alert_topic import reconcile_with_kpis
    found = {(r.device_id, repr(r.vibration_g)): (r.n_stored, r.outcome) for r in reconcile_with_kpis(alerts, stored).collect()}
    assert found == {("a", "0.6"): (2, "peak_too_low"), ("a", "None"): (2, "ok"), (None, "0.6"): (1, "ok"),
                     ("b", "nan"): (1, "ok"), ("c", "0.6"): (0, "missing")}
    assert alert_reports.alert_kpi_reconciliation(spark, folder("odd")).count() == alert_reports.alert_dedup(
        spark, folder("odd")).where("event_ts is not null").count()


def test_drift_against_hand_made_history(spark):
    from plantpulse.operators.curated import temperature_drift
    start = START.replace(tzinfo=None)
    later = start + dt.timedelta(seconds=30)

    def kpi(device, n, mean, at=start):
        return device, n, mean, 0.1, at, at, "2026-03-02", "00"

    stored = spark.createDataFrame([kpi("a", 1, 70.1), kpi("a", 3, 70.2), kpi("a", 2, 71.7, later), kpi("b", 1, None), kpi(None, 1, 1.0)], CURATED_SCHEMA)
    daily = spark.createDataFrame([kpi("a", 5, 72.0), kpi("b", 1, 70.0), kpi(None, 1, 1.0), kpi("c", 1, 1.0)], CURATED_SCHEMA)
    [found] = temperature_drift(daily, stored).collect()
    assert (found.device_id, found.n_events) == ("a", 5)
    assert found.drift_c == pytest.approx(72 - (3 * 70.2 + 2 * 71.7) / 5, abs=1e-9)
