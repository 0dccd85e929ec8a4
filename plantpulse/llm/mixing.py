"""Mixing sources to target weights with the cube method.

Every document of a source should be taken equally often, say 1.4 times. It is taken once for sure
and a second time with probability 0.4. The cube method draws these second copies so that the words
and the documents taken match their expected totals. While a group has three undecided documents,
their probabilities can move along a direction that changes neither total, until one of them is 0
or 1. Groups have a bounded size, what each leaves undecided goes into new groups, and in the end at
most two documents of a source are settled by rounding.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.config import work_root

GROUP_ROWS = 4096
EPSILON = 1e-9


def flight(sizes: np.ndarray, chances: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Move chances until all but two are 0 or 1, keeping their sum and the expected size."""
    chance, size = chances.tolist(), sizes.tolist()
    open_units: list[int] = []
    for unit in range(len(chance)):
        open_units.append(unit)
        if len(open_units) < 3:
            continue
        a, b, c = open_units
        way = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(way):
            way = (1, -1, 0)
        ahead = min(((1 - chance[u]) / w if w > 0 else -chance[u] / w)
                    for u, w in zip(open_units, way) if w)
        back = min((chance[u] / w if w > 0 else (chance[u] - 1) / w)
                   for u, w in zip(open_units, way) if w)
        step = ahead if random.random() * (ahead + back) < back else -back
        for u, w in zip(open_units, way):
            chance[u] += step * w
        still = [u for u in open_units if EPSILON < chance[u] < 1 - EPSILON]
        for u in set(open_units).difference(still):
            chance[u] = float(round(chance[u]))
        open_units = still
    return np.array(chance)


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Round the last undecided chances so that the size taken stays closest to the expected."""
    undecided = np.flatnonzero((chances > 0) & (chances < 1))
    expected = float(sizes[undecided] @ chances[undecided])
    chances = chances.copy()
    chances[undecided] = min(product((0.0, 1.0), repeat=len(undecided)),
                             key=lambda x: abs(float(sizes[undecided] @ np.array(x)) - expected))
    return chances


def source_targets(sources: DataFrame, weights: Sequence[float], cap: float) -> DataFrame:
    """The share of all words that each source should give, from rows (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn. No target exceeds ``cap``
    times its source's size, and what such sources can't give goes to the others by weight. The
    windows order one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limit = cap * F.col("source_size")
    by_room = Window.orderBy("room", "rank")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # With sources in order of the level at which they fill up, `level` is what each unit of weight
    # gets when all sources before this one are full. It rises as long as that is so, then falls.
    return (sources
            .withColumn("rank", F.row_number().over(by_name))
            .withColumn("weight", F.array(*map(F.lit, map(float, weights)))[turn])
            .withColumn("room", limit / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("level") * F.col("weight"), limit))
            .drop("weight", "room", "level"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), cap: float = 3.0,
                seed: int = 0) -> DataFrame:
    """How often to take each document of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns one row per input row: ``doc_id``, ``size`` in words, the ``source_size`` and
    ``target`` of its source, ``copies`` (0 up to ``cap``, rounded up) and ``taken``, the words that
    these copies have. A null or empty text has size 0, and a null source is one of its own.
    A source without any word is taken once. The same rows and ``seed`` give the same result.
    """
    work_root(docs.sparkSession)
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    rows = docs.select("doc_id", "source", words.cast("long").alias("size"),
                       F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw")).checkpoint()
    sources = source_targets(
        rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")),
        weights, cap).checkpoint()
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    rows = (rows.join(sources, rows["source"].eqNullSafe(sources["source"]))
            .select("doc_id", "size", "source_size", "target", "rank", "n", "draw",
                    F.floor(times + EPSILON).alias("copies"),
                    F.greatest(times - F.floor(times + EPSILON), F.lit(0.0)).alias("chance")))
    most = sources.agg(F.max("n")).first()[0] or 0
    decided = []
    undecided = F.col("chance").between(EPSILON, 1 - EPSILON)
    while True:
        last = most <= GROUP_ROWS
        group = F.pmod("draw", F.greatest(F.ceil(F.col("n") / GROUP_ROWS), F.lit(1)))
        rows = settle(rows.withColumn("group", F.lit(0).cast("long") if last else group), last, seed)
        if last:
            decided.append(rows)
            break
        rows = rows.checkpoint()
        decided.append(rows.where(~undecided))
        # Each group leaves at most two documents open.
        rows = rows.where(undecided).withColumn("n", 2 * F.ceil(F.col("n") / GROUP_ROWS))
        most = 2 * -(-most // GROUP_ROWS)
    result = decided[0]
    for part in decided[1:]:
        result = result.unionByName(part)
    copies = F.col("copies") + F.round("chance").cast("long")
    return result.select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                         (F.col("size") * copies).alias("taken"))


def settle(rows: DataFrame, last: bool, seed: int) -> DataFrame:
    """Run the flight in every group of ``rank`` and ``group``, and land if it is the last one."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        # Large documents first, so that small ones are left when the totals can't be kept.
        group = group.sort_values(["size", "draw"], ascending=False, ignore_index=True)
        key = [seed, int(group["rank"][0]), int(group["group"][0]), len(group)]
        sizes = group["size"].to_numpy()
        chances = flight(sizes, group["chance"].to_numpy(), np.random.default_rng(key))
        group["chance"] = land(sizes, chances) if last else chances
        return group

    return rows.groupBy("rank", "group").applyInPandas(run, rows.schema)
