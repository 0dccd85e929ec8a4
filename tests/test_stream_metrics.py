"""Metrics per micro-batch and watermark delays, against a plain model of the KPI query."""

import datetime as dt
import json
import random
from collections import defaultdict

from pyspark.sql import functions as F

from plantpulse.config import PipelineConfig
from plantpulse.plans import streams
from plantpulse.schemas import MESSAGE_SCHEMA
from plantpulse.streaming import metrics
from tests.conftest import folder

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
START = 1_000_000  # seconds after the epoch, a multiple of the trigger interval


def seconds(time):
    return None if time is None else round(time.replace(tzinfo=dt.timezone.utc).timestamp())


def simulate(arrivals, delay):
    """``arrivals`` are (arrival, device, event time or None if not clean), all in seconds."""
    intervals = defaultdict(list)
    for arrival, device, event in arrivals:
        intervals[arrival // 10].append((device, event))
    lowest = float("-inf")
    seen, batches, state = [lowest, lowest], [], {}
    totals = {"late": 0, "clean": 0, "waits": [], "whole": 0, "short": 0}
    missed, stored_rows = defaultdict(int), set()
    for interval in [*sorted(intervals), None]:
        readings = intervals[interval] if interval is not None else []
        late = 0
        clean = [(device, event) for device, event in readings if event is not None]
        for device, event in clean:
            end = event // 30 * 30 + 30
            if end <= seen[-2] - delay:
                late += 1
                missed[device, end] += 1
            else:
                state[device, end] = True
        watermark = seen[-1] - delay
        done = [row for row in state if row[1] <= watermark]
        for row in done:
            del state[row]
        stored_rows.update(done)
        batch_end = None if interval is None else interval * 10 + 10
        waits = [batch_end - end for _, end in done] if batch_end else []
        totals["waits"] += waits
        totals["late"] += late
        totals["clean"] += len(clean)
        batches.append((len(batches), batch_end, len(readings), len(clean), late,
                        None if watermark == lowest else watermark, len(done), len(state),
                        sum(waits) / len(waits) if waits else None))
        seen.append(max([seen[-1], *(event for _, event in clean)]))
    short = sum(row in missed for row in stored_rows)
    waits = totals["waits"]
    return batches, (delay, totals["late"], totals["late"] / totals["clean"] if totals["clean"] else None,
                     len(stored_rows) - short, short, len(state), len(set(missed) - stored_rows - set(state)),
                     sum(waits) / len(waits) if waits else None)


def tables(spark, arrivals):
    rows = []
    for offset, (arrival, device, event) in enumerate(arrivals):
        body = {"device_id": device, "temperature_c": 20.0}
        if event is not None:
            body["ts"] = (EPOCH + dt.timedelta(seconds=event)).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append((None, json.dumps(body).encode(), "t", 0, offset, EPOCH + dt.timedelta(seconds=arrival), 0))
    cfg = PipelineConfig(root="unused")
    counts = metrics.count_arrivals(spark.createDataFrame(rows, MESSAGE_SCHEMA), cfg).cache()
    return counts, metrics.number_batches(counts, cfg).cache()


def check(spark, arrivals, delays=(0, 30, 120)):
    counts, batches = tables(spark, arrivals)
    found = [(r.batch, seconds(r.batch_end), r.n_records, r.n_clean, r.n_late, seconds(r.watermark), r.n_stored,
              r.n_open, r.mean_wait_s) for r in metrics.batch_metrics(counts, batches, 30).orderBy("batch").collect()]
    assert found == simulate(arrivals, 30)[0]
    compared = metrics.compare_delays(counts, batches, delays).orderBy("delay_s").collect()
    assert list(map(tuple, compared)) == [simulate(arrivals, delay)[1] for delay in delays]


def test_random_arrivals(spark):
    draw = random.Random(3)
    arrivals = []
    for _ in range(400):
        arrival = START + draw.randrange(900)
        lag = draw.choice([0, 0, 0, 1, 5, 40, 90, 300, -20])
        arrivals.append((arrival, draw.choice(["a", "b", "", None]), None if draw.random() < 0.1 else arrival - lag))
    check(spark, arrivals)
    far = START + 10**8  # a clock that runs ahead closes every other window
    check(spark, [*arrivals, (START + 450, "a", far)])


def test_nothing_clean_and_nothing_at_all(spark):
    check(spark, [(START, "a", None), (START + 25, "b", None)])
    check(spark, [])


def test_metrics_agree_with_the_stream(spark):
    data = folder("sf0.001")
    sums = streams.stream_metrics(spark, data).agg(F.sum("n_late"), F.sum("n_stored"), F.sum("n_clean")).first()
    stored = streams.stream_curated_kpis(spark, data).count()
    assert tuple(sums[:2]) == (streams.stream_late_data(spark, data).count(), stored)
    delays = streams.watermark_tuning(spark, data).orderBy("delay_s").collect()
    assert len({r.n_complete + r.n_short + r.n_open + r.n_lost for r in delays}) == 1
    assert sorted((r.n_late for r in delays), reverse=True) == [r.n_late for r in delays]
    assert delays[1].n_complete + delays[1].n_short == stored
