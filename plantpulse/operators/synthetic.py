"""Synthetic telemetry for load tests, generated on the cluster.

A load run (a row of ``load_runs``) asks for ``floor(rate * duration_s)`` readings. Rows are
made in chunks spread over tasks, so one large run is not generated by a single task. Every
random value is a hash of the run's replay key, the row's ``seq`` and the field, so equal keys
give equal rows under any partitioning; a run without a replay key draws from a fresh seed.

Readings: device uniform over a pool of distinct ``MTR-`` + 5-digit ids; site and line uniform
over the run's lists (a repeated entry counts twice); temperature N(75, 4) and vibration
max(0.01, N(0.12, 0.05)), replaced with chance ``p_hot`` by U(86, 100) and with chance ``p_vib``
by U(0.55, 1.2); values rounded to 2 and 3 decimals, and the status label taken from the rounded
values.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, functions as F

from plantpulse.functions import draws
from plantpulse.functions.labels import status_label

# Device ids are 'MTR-' and five digits, so a pool holds at most 100,000 distinct ids; a run that
# asks for more fails. Pool
# index i maps to (i * 7919 + offset) mod 100000; 7919 is prime and shares no factor with
# 100000, so distinct indexes give distinct ids.
ID_SPACE = 100_000
ID_STRIDE = 7919

READING_OUT = ("run_id", "seq", "device_id", "event_ts", "temperature_c", "vibration_g", "status", "site", "line")


def _seed(free_seed: int) -> Column:
    return F.coalesce(F.col("replay_key"), F.xxhash64(F.lit(free_seed), F.col("run_id")))


def run_sizes(runs: DataFrame) -> DataFrame:
    return runs.withColumn("n", F.floor(F.col("rate") * F.col("duration_s")).cast("long"))


def readings_for(rows: DataFrame) -> DataFrame:
    """Readings for rows carrying the run's settings, ``seq`` and ``_seed``."""
    seed, seq = F.col("_seed"), F.col("seq")
    too_many = F.raise_error(F.format_string(
        "run asks for %d devices, but ids have five digits", F.col("n_devices"))).cast("long")
    pool = F.when(F.col("n_devices") > ID_SPACE, too_many).otherwise(
        F.greatest(F.col("n_devices"), F.lit(1)).cast("long"))
    index = F.floor(draws.uniform(seed, seq, F.lit("device")) * pool)
    offset = F.pmod(F.xxhash64(seed, F.lit("pool")), F.lit(ID_SPACE))
    device = F.concat(F.lit("MTR-"), F.lpad(F.pmod(index * F.lit(ID_STRIDE) + offset, F.lit(ID_SPACE)).cast("string"), 5, "0"))

    def pick(options: str, tag: str) -> Column:
        size = F.size(options)
        return F.element_at(options, (F.floor(draws.uniform(seed, seq, F.lit(tag)) * size) + 1).cast("int"))

    base_t = draws.normal(seed, seq, F.lit("temperature"), mean=75.0, sd=4.0)
    base_v = F.greatest(F.lit(0.01), draws.normal(seed, seq, F.lit("vibration"), mean=0.12, sd=0.05))
    temp = F.when(draws.bernoulli(F.col("p_hot"), seed, seq, F.lit("hot?")),
                  draws.between(86.0, 100.0, seed, seq, F.lit("hot"))).otherwise(base_t)
    vib = F.when(draws.bernoulli(F.col("p_vib"), seed, seq, F.lit("vib?")),
                 draws.between(0.55, 1.2, seed, seq, F.lit("vib"))).otherwise(base_v)
    offset_ms = F.floor((seq * F.lit(1000)).cast("decimal(38,6)") / F.col("rate").cast("decimal(38,6)")).cast("long")
    out = rows.select(
        "*",
        device.alias("device_id"),
        F.timestamp_millis(F.unix_millis("start_ts") + offset_ms).alias("event_ts"),
        F.round(temp, 2).alias("temperature_c"),
        F.round(vib, 3).alias("vibration_g"),
        pick("sites", "site").alias("site"),
        pick("lines", "line").alias("line"),
    )
    return out.withColumn("status", status_label(F.col("temperature_c"), F.col("vibration_g")))


def generate_readings(runs: DataFrame, chunk_rows: int = 200_000, free_seed: int | None = None) -> DataFrame:
    """Every run's readings: ``run_id, seq`` and the seven reading columns, plus the run's
    ``topic`` and ``key_by`` for publishing."""
    free_seed = secrets.randbits(62) if free_seed is None else free_seed
    sized = run_sizes(runs).where(F.col("n") > 0).withColumn("_seed", _seed(free_seed))
    chunks = sized.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / F.lit(chunk_rows)).cast("long"))))
    spread = chunks.repartition("run_id", "_chunk")
    first = F.col("_chunk") * F.lit(chunk_rows)
    last = F.least(first + F.lit(chunk_rows), F.col("n")) - 1
    rows = spread.withColumn("seq", F.explode(F.sequence(first, last)))
    return readings_for(rows).select(*READING_OUT, "topic", "key_by")


def inject_anomalies(rows: DataFrame, p_hot: float = 0.05, p_vib: float = 0.05, key: int = 0) -> DataFrame:
    """Replace temperature with chance ``p_hot`` by U(86, 100) and vibration with chance
    ``p_vib`` by U(0.55, 1.2), independently per row and field, even where the value is NULL.
    Draws depend only on ``key`` and the record's ``partition`` and ``offset``."""
    seed = F.lit(int(key)).cast("long")
    ident = (F.col("partition"), F.col("offset"))
    hot = draws.bernoulli(p_hot, seed, *ident, F.lit("hot?"))
    vib = draws.bernoulli(p_vib, seed, *ident, F.lit("vib?"))
    return (rows
            .withColumn("temperature_c", F.when(hot, F.round(draws.between(86.0, 100.0, seed, *ident, F.lit("hot")), 2))
                        .otherwise(F.col("temperature_c")))
            .withColumn("vibration_g", F.when(vib, F.round(draws.between(0.55, 1.2, seed, *ident, F.lit("vib")), 3))
                        .otherwise(F.col("vibration_g"))))


def encode_run_messages(generated: DataFrame) -> DataFrame:
    """Generated readings as wire events for their run's topic: ``run_id, seq, topic, key,
    value``. The key is the device when the run is keyed by device, else NULL."""
    body = F.to_json(F.struct(
        "device_id", F.col("event_ts").alias("ts"), "temperature_c", "vibration_g", "status", "site", "line"),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"})
    key = F.when(F.col("key_by") == F.lit("device_id"), F.col("device_id").cast("binary"))
    return generated.select("run_id", "seq", "topic", key.alias("key"), body.cast("binary").alias("value"))


def paced_stream(spark, run: dict, seconds_per_batch: float = 10.0, free_seed: int | None = None) -> DataFrame:
    """One run as a stream: each micro-batch carries the next ``seconds_per_batch`` of event
    time, ``rate`` rows per second, until the run's ``n`` rows are out. Uses the
    ``rate-micro-batch`` source, whose row number is the run's ``seq``."""
    free_seed = secrets.randbits(62) if free_seed is None else free_seed
    n = int(run["rate"] * run["duration_s"])
    per_batch = max(1, int(round(run["rate"] * seconds_per_batch)))
    src = (spark.readStream.format("rate-micro-batch")
           .option("rowsPerBatch", str(per_batch))
           .option("startTimestamp", str(int(run["start_ts"].timestamp() * 1000)))
           .option("advanceMillisPerBatch", str(int(seconds_per_batch * 1000)))
           .load())
    settings = [F.lit(run[c]).alias(c) for c in ("run_id", "rate", "duration_s", "n_devices", "p_hot", "p_vib")]
    rows = src.where(F.col("value") < F.lit(n)).select(
        F.col("value").alias("seq"), *settings,
        F.array(*[F.lit(s) for s in run["sites"]]).alias("sites"),
        F.array(*[F.lit(s) for s in run["lines"]]).alias("lines"),
        F.timestamp_micros(F.lit(int(run["start_ts"].timestamp() * 1_000_000))).alias("start_ts"),
        F.lit(run["replay_key"]).cast("long").alias("replay_key"))
    rows = rows.withColumn("_seed", _seed(free_seed))
    return readings_for(rows).select(*READING_OUT)
