"""Sessionization against a brute-force pass, and the synthetic generator's guarantees."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from plantpulse.operators import alerts, kpis, synthetic
from plantpulse.schemas import READING_SCHEMA


def _brute_episodes(rows, gap):
    by_dev = {}
    for r in rows:
        by_dev.setdefault(r[0], []).append(r)
    out = set()
    for dev, rs in by_dev.items():
        rs.sort(key=lambda r: r[1])
        cur = [rs[0]]
        for r in rs[1:]:
            if (r[1] - cur[-1][1]).total_seconds() > gap:
                out.add((dev, cur[0][1], cur[-1][1], len(cur)))
                cur = [r]
            else:
                cur.append(r)
        out.add((dev, cur[0][1], cur[-1][1], len(cur)))
    return out


def _made_up_rows(seed=7, n=600):
    # Invented readings for the test: a hot device, a NULL device, repeats and exact 60 s gaps.
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows, t = [], {}
    for i in range(n):
        dev = rnd.choice(["HOT", "HOT", "HOT", "a", "b", None])
        step = rnd.choice([0, 1, 30, 60, 60, 61, 200, 900])
        t[dev] = t.get(dev, 0) + step
        ts = base + dt.timedelta(seconds=t[dev], microseconds=rnd.choice([0, 0, 1]))
        rows.append((dev, ts, 90.0, 0.1, "HOT", "hall1", "L11"))
    return rows


def test_episodes_equal_brute_force(spark):
    rows = _made_up_rows()
    df = spark.createDataFrame(rows, READING_SCHEMA)
    for bucket in (45.0, 600.0, 86400.0):
        got = {(r.device_id, r.start_ts.replace(tzinfo=dt.timezone.utc), r.end_ts.replace(tzinfo=dt.timezone.utc), r.n_alerts)
               for r in alerts.alert_episodes(df, 60.0, bucket).collect()}
        want = {(d, s.astimezone(dt.timezone.utc), e.astimezone(dt.timezone.utc), n)
                for d, s, e, n in _brute_episodes(rows, 60.0)}
        assert {(d, s.timestamp(), e.timestamp(), n) for d, s, e, n in got} == \
            {(d, s.timestamp(), e.timestamp(), n) for d, s, e, n in want}


def test_gaps_equal_brute_force(spark):
    rows = _made_up_rows(11)
    df = spark.createDataFrame(rows, READING_SCHEMA)
    got = {(r.device_id, r.gap_start.timestamp(), r.gap_end.timestamp()) for r in kpis.device_gaps(df, 600.0, 300.0).collect()}
    want = set()
    for dev in {r[0] for r in rows if r[0] is not None}:
        times = sorted({r[1] for r in rows if r[0] == dev})
        want |= {(dev, a.timestamp(), b.timestamp()) for a, b in zip(times, times[1:]) if (b - a).total_seconds() > 600}
    assert got == want


def _runs(spark):
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "t", 50.0, 100, 25, ["hall1", "hall2"], ["L11"], "device_id", 0.05, 0.05, 42, start),
            (2, "t", 1000.0, 20, 3000, ["hall1", "hall1", "hall2"], ["L11", "L12"], "none", 0.2, 0.1, 42, start),
            (3, "t", 0.5, 10, 0, ["hall3"], ["L14"], "none", 0.0, 0.3, None, start)]
    schema = ("run_id long, topic string, rate double, duration_s int, n_devices int, sites array<string>, "
              "lines array<string>, key_by string, p_hot double, p_vib double, replay_key long, start_ts timestamp")
    return spark.createDataFrame(rows, schema)


def test_generator_is_reproducible_and_bounded(spark):
    runs = _runs(spark)
    a = synthetic.generate_readings(runs, chunk_rows=1_000, free_seed=1)
    b = synthetic.generate_readings(runs.repartition(3), chunk_rows=7_000, free_seed=1)
    cols = ["run_id", "seq", "device_id", "event_ts", "temperature_c", "vibration_g", "status", "site", "line"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0 and a.count() == b.count() == 5000 + 20000 + 5
    big = a.where("run_id = 2")
    n = big.count()
    hot = big.where("temperature_c > 85").count() / n
    p = 0.2 + 0.8 * 0.0062
    assert abs(hot - p) <= 4 * math.sqrt(p * (1 - p) / n)
    vib = big.where("vibration_g > 0.5").count() / n
    assert abs(vib - 0.1) <= 4 * math.sqrt(0.1 * 0.9 / n)
    assert big.select("device_id").distinct().count() <= 3000
    assert a.where("run_id = 3").select("device_id").distinct().count() == 1
    labels = a.select((F.col("status") == F.when((F.col("temperature_c") > 85) & (F.col("vibration_g") > 0.5), "HOT_VIB")
                       .when(F.col("temperature_c") > 85, "HOT").when(F.col("vibration_g") > 0.5, "VIB")
                       .otherwise("OK")).alias("ok"))
    assert labels.where(~F.col("ok")).count() == 0


def test_generated_events_parse_back(spark):
    from plantpulse.operators import codec
    gen = synthetic.generate_readings(_runs(spark), free_seed=3)
    encoded = synthetic.encode_run_messages(gen)
    back = codec.readings(encoded.select("run_id", "seq", "key", "value"), keep=("run_id", "seq"))
    cols = ["run_id", "seq", "device_id", "event_ts", "temperature_c", "vibration_g", "status", "site", "line"]
    assert back.select(cols).exceptAll(gen.select(cols)).count() == 0
    assert encoded.where("run_id = 2 AND key IS NOT NULL").count() == 0
