"""Parsing, event time, cleaning, alerting and quarantine rules on hand-made edge records."""

import math

from pyspark.sql import functions as F

from plantpulse.functions.predicates import is_anomaly, is_clean, missing_key, out_of_range_temperature
from plantpulse.operators import codec, kpis, quality
from tests.edge_rows import EDGE_ROWS, edge_messages


def _flags(spark):
    rd = codec.readings(edge_messages(spark), keep=("offset",))
    rows = rd.select("offset", is_clean().alias("clean"), (is_clean() & is_anomaly()).alias("alert"),
                     out_of_range_temperature().alias("invalid"), missing_key().alias("missing")).collect()
    return {r.offset: (r.clean, r.alert, r.invalid, r.missing) for r in rows}


def test_each_edge_row(spark):
    got = _flags(spark)
    for i, (_, clean, alert, invalid, missing) in enumerate(EDGE_ROWS):
        assert got[i] == (clean, alert, invalid, missing), f"edge row {i + 1}"


def test_totals_and_summary(spark):
    rd = codec.readings(edge_messages(spark))
    assert quality.clean(rd).count() == 15
    summary = quality.dq_summary(rd).collect()[0]
    assert (summary.rows, summary.out_of_range_temp, summary.missing_key) == (27, 4, 7)


def test_edge_kpis(spark):
    clean = quality.clean(codec.readings(edge_messages(spark)))
    got = {r.device_id: r for r in kpis.device_kpis(clean, 86400).collect()}
    assert got["MTR-00001"].n_events == 13 and math.isnan(got["MTR-00001"].max_vibration_g)
    assert abs(got["MTR-00001"].avg_temperature_c - 73.001) < 1e-9
    assert (got[None].n_events, got[None].avg_temperature_c, got[None].max_vibration_g) == (1, 90.0, 0.1)
    assert (got[""].n_events, got[""].avg_temperature_c) == (1, 70.0)


def test_empty_summary_is_zero(spark):
    rd = codec.readings(edge_messages(spark)).where(F.lit(False))
    assert tuple(quality.dq_summary(rd).collect()[0]) == (0, 0, 0)


def test_alert_json(spark):
    import json
    rd = quality.clean(codec.readings(edge_messages(spark)))
    rows = codec.encode_alerts(rd.where(is_anomaly())).collect()
    bodies = [json.loads(r.value) for r in rows]
    assert len(bodies) == 5
    assert all(b["event_ts"].endswith("Z") and len(b["event_ts"]) == 24 for b in bodies)
    assert any(b.get("vibration_g") == "NaN" for b in bodies)
    assert any("device_id" not in b for b in bodies)


def test_encode_round_trip(spark):
    clean = quality.clean(codec.readings(edge_messages(spark)))
    encoded = codec.encode_events(clean, "device_id")
    back = codec.readings(encoded.select("key", "value", F.lit(0).alias("partition")))
    expected = clean.select("device_id", "event_ts", F.round("temperature_c", 2).alias("temperature_c"),
                            F.round("vibration_g", 3).alias("vibration_g"), "status", "site", "line")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, expected.collect()))
    unkeyed = codec.encode_events(clean, "none").where(F.col("key").isNotNull()).count()
    assert unkeyed == 0


def test_one_json_parse_per_record(spark):
    from tests.conftest import folder
    from plantpulse.plans import telemetry
    plan = telemetry.device_kpis(spark, folder("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_no_python_in_batch_plans(spark):
    from tests.conftest import folder
    from plantpulse.plans import telemetry
    for job in (telemetry.device_kpis, telemetry.alert_episodes, telemetry.dq_hourly, telemetry.device_gaps):
        plan = job(spark, folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_partition_filter_prunes_curated(spark, scratch):
    from plantpulse.operators import curated
    from plantpulse.sources.curated import read_curated
    from plantpulse.sources.tables import read_curated_table
    from tests.conftest import folder
    read_curated_table(spark, folder("sf0.001")).write.partitionBy("date", "hour").parquet(scratch + "/t")
    df = curated.partition(read_curated(spark, scratch + "/t"), "2026-02-26", "07")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "hour" in plan
    assert df.select("hour").distinct().collect()[0].hour == "07"
