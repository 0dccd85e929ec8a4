"""Work that must not be done twice for each record, and writes that must not wait for each other."""

import datetime as dt
import threading

import pytest

from plantpulse.functions.time import parse_instant
from plantpulse.operators import codec, kpis
from plantpulse.schemas import MESSAGE_SCHEMA

ARRIVAL = dt.datetime(2026, 3, 2, 7, tzinfo=dt.timezone.utc)


def _messages(spark, offsets=(0, 1, 1)):
    # Readings made up for these tests; the device sends its status as a number.
    body = b'{"device_id":"MTR-00001","ts":"2026-03-02T06:59:59.5Z","temperature_c":70.5,"status":12.50}'
    return spark.createDataFrame([(None, body, "t", 0, o, ARRIVAL, 0) for o in offsets], MESSAGE_SCHEMA)


def test_payload_text_is_searched_for_numbers_once(spark):
    readings = codec.readings(_messages(spark))
    assert readings._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1
    assert {r.status for r in readings.collect()} == {"12.50"}


def test_utc_times_are_cast(spark):
    texts = {"2026-03-02T06:59:59.5Z": 1772434799500000, "2024-02-29T00:00:00Z": 1709164800000000,
             "2026-02-29T00:00:00Z": None, "2026-03-02T24:00:00Z": None, "2026-03-02T07:00:60Z": None,
             "2026-03-02T06:59:59+01": 1772431199000000, "2026-03-02T06:59:59+0130": 1772429399000000}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    read = rows.select("t", parse_instant(rows.t).alias("at"))
    assert {r.t: r.micros for r in read.selectExpr("t", "unix_micros(at) micros").collect()} == texts
    assert "as timestamp)" in read._jdf.queryExecution().optimizedPlan().toString()
