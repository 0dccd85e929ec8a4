"""Reports on the topics against plain Python over the same records, and approximate ones against
their error bounds."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plantpulse.operators import codec, quality
from plantpulse.plans import alert_reports, streams, telemetry
from plantpulse.sources.tables import read_messages
from tests.conftest import folder

DATA = ["sf0.001", "odd"]


def records(data, name="sensor_messages"):
    return pq.read_table(f"{folder(data)}/{name}.parquet").to_pylist()


def text(value):
    return None if value is None else value.decode("utf-8", "replace")


def copies(rows):
    found = defaultdict(list)
    for row in rows:
        found[row["key"], row["value"]].append(row)
    return found


@pytest.mark.parametrize("data", DATA)
def test_decoded_records(spark, data):
    want = [(text(r["key"]), text(r["value"]), r["partition"], r["offset"]) for r in records(data)]
    assert Counter(map(tuple, telemetry.decode_envelope(spark, folder(data)).collect())) == Counter(r[:2] for r in want)
    assert Counter(map(tuple, streams.stream_ingest(spark, folder(data)).collect())) == Counter(want)


@pytest.mark.parametrize("data", DATA)
def test_records_sent_again(spark, data):
    want = Counter((text(key), text(value), len(rows), len({(r["partition"], r["offset"]) for r in rows}))
                   for (key, value), rows in copies(records(data)).items() if value is not None and len(rows) > 1)
    assert Counter(tuple(r)[:4] for r in telemetry.duplicate_messages(spark, folder(data)).collect()) == want


@pytest.mark.parametrize("data", DATA)
def test_alerts_published_again(spark, data):
    found = alert_reports.alert_dedup(spark, folder(data)).select(
        "key", "n_copies", F.unix_micros("first_ts").alias("first")).collect()
    want = Counter((text(key), len(rows), min(round(r["timestamp"].timestamp() * 1e6) for r in rows))
                   for (key, _), rows in copies(records(data, "alert_messages")).items())
    assert Counter(map(tuple, found)) == want


def failure(value):
    """Why a payload can't be parsed, or nothing."""
    if value is None:
        return "null"
    try:
        return None if isinstance(json.loads(value.decode()), dict) else "bad_json"
    except UnicodeDecodeError:
        return "not_utf8"
    except ValueError:
        return "bad_json"


@pytest.mark.parametrize("data", DATA)
def test_unreadable_records(spark, data):
    found = streams.dead_letter_messages(spark, folder(data)).select("partition", "offset", "value", "reason")
    want = Counter((r["partition"], r["offset"], text(r["value"]), failure(r["value"]))
                   for r in records(data) if failure(r["value"]))
    assert Counter(map(tuple, found.collect())) == want


@pytest.mark.parametrize("data", DATA)
def test_streamed_quarantine_equals_the_batch_rules(spark, data):
    found = streams.stream_quarantine(spark, folder(data)).drop("epoch_id").collect()
    batch = {"invalid_temp": telemetry.quarantine_invalid_temp, "missing_key": telemetry.quarantine_missing_key}
    want = Counter(repr((rule, *row)) for rule, query in batch.items() for row in query(spark, folder(data)).collect())
    assert Counter(repr(tuple(row)) for row in found) == want


def check_quantiles(found, values, shares, error):
    """Does each quantile come from its group, at a rank no further off than ``error``?"""
    groups = defaultdict(list)
    for group, value in values.collect():
        groups[group].append(value)
    assert {r[0]: r.n for r in found} == {group: len(members) for group, members in groups.items()}
    for row in found:
        members = sorted(groups[row[0]])
        for name, share in shares.items():
            low, high = bisect_left(members, row[name]) + 1, bisect_right(members, row[name])
            rank, slack = share * len(members), error * len(members) + 1
            assert low <= high and low - slack <= rank <= high + slack, (row, name)


@pytest.mark.parametrize("data", DATA)
def test_approximate_reports_keep_their_bounds(spark, data):
    path = folder(data)
    clean = quality.clean(codec.readings(read_messages(spark, path), keep=("timestamp",))).cache()

    def lag(rows):
        return (F.unix_micros(rows["timestamp"]) - F.unix_micros(rows["event_ts"])) / 1e6

    check_quantiles(telemetry.ingest_lag_quantiles(spark, path).collect(),
                    clean.select(F.date_trunc("hour", "timestamp"), lag(clean)),
                    {"p50": 0.5, "p95": 0.95, "p99": 0.99}, 0.01)
    check_quantiles(telemetry.temperature_quantiles_by_site(spark, path).collect(),
                    clean.where("temperature_c is not null").select("site", "temperature_c"),
                    {"p01": 0.01, "p50": 0.5, "p99": 0.99}, 0.005)
    exact = {(r[0], r[1]): r for r in clean.where("device_id is not null").groupBy(
        "site", F.date_trunc("hour", "event_ts")).agg(F.countDistinct("device_id").alias("n"), F.count("*").alias("e")).collect()}
    found = telemetry.approx_device_count_hourly(spark, path).collect()
    assert {(r.site, r.hour_start): r.n_events for r in found} == {key: r.e for key, r in exact.items()}
    assert all(abs(r.n_devices - exact[r.site, r.hour_start].n) <= 0.1 * exact[r.site, r.hour_start].n for r in found)


@pytest.mark.parametrize("data", DATA)
def test_alert_latencies_keep_their_bound(spark, data):
    path = folder(data)
    alerts = read_messages(spark, path, "alert_messages").select(
        "timestamp", F.to_timestamp(F.get_json_object(F.col("value").cast("string"), "$.event_ts")).alias("event_ts"))
    latency = (F.unix_micros("timestamp") - F.unix_micros("event_ts")) / 1e6
    check_quantiles(alert_reports.alert_latency_quantiles(spark, path).collect(),
                    alerts.where("event_ts is not null").select(F.to_date("event_ts"), latency),
                    {"p50": 0.5, "p99": 0.99}, 0.01)
