"""Skew-safe sessionization: runs of a key's events separated by quiet gaps.

Ordering all of a key's rows in one task fails when one device sends a third of the traffic.
Here rows are first ordered only within (key, time bucket), where each bucket is a bounded slice
of time. Each bucket yields partial runs; partial runs are few (at most one per gap plus one per
bucket), so stitching them per key in a second window is cheap and the hot key is spread over
all its buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def _gap_exceeded(later: Column, earlier: Column, gap_seconds: float) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) > F.lit(int(round(gap_seconds * 1_000_000)))


def partial_runs(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: float,
                 aggs: Sequence[Column], combine: Sequence[Column], bucket_seconds: float) -> DataFrame:
    """Runs within each (key, bucket): columns ``keys``, ``_first``, ``_last`` and the names of
    ``aggs``. Rows of equal time are summed up by ``aggs`` before any are ordered, so that a bucket
    holds at most one row per instant; ``combine`` sums up those results under the same names."""
    df = df.groupBy(*keys, ts).agg(*(aggs or [F.count(F.lit(1)).alias("_rows")]))
    bucket = F.floor(F.unix_micros(ts) / F.lit(int(bucket_seconds * 1_000_000)))
    w = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    prev = F.lag(ts).over(w)
    starts = (df.withColumn("_bucket", bucket)
                .withColumn("_start", F.when(prev.isNull() | _gap_exceeded(F.col(ts), prev, gap_seconds), 1).otherwise(0)))
    numbered = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_bucket", "_run").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), *combine)


def stitch(partial: DataFrame, keys: Sequence[str], gap_seconds: float) -> DataFrame:
    """Partial runs with ``_prev_last`` (end of the key's previous partial run, NULL for the
    first) and ``_session`` (running number of the run that each partial run belongs to)."""
    w = Window.partitionBy(*keys).orderBy("_first", "_last")
    prev_last = F.lag("_last").over(w)
    return (partial.withColumn("_prev_last", prev_last)
                   .withColumn("_new", F.when(F.col("_prev_last").isNull()
                                              | _gap_exceeded(F.col("_first"), F.col("_prev_last"), gap_seconds), 1)
                               .otherwise(0))
                   .withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))


def sessions(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: float,
             partial_aggs: Sequence[Column], combine_aggs: Sequence[Column], merge_aggs: Sequence[Column],
             bucket_seconds: float = 600.0) -> DataFrame:
    """One row per run of each key's events in which consecutive times are at most
    ``gap_seconds`` apart (equal times and exact gaps stay together). Columns: ``keys``,
    ``start_ts``, ``end_ts`` and ``merge_aggs``, which combine ``partial_aggs`` across the
    pieces of a run (for example a sum of counts). ``combine_aggs`` do so under the same names."""
    stitched = stitch(partial_runs(df, keys, ts, gap_seconds, partial_aggs, combine_aggs,
                                   bucket_seconds), keys, gap_seconds)
    return stitched.groupBy(*keys, "_session").agg(
        F.min("_first").alias("start_ts"), F.max("_last").alias("end_ts"), *merge_aggs).drop("_session")


def gaps(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: float,
         bucket_seconds: float = 600.0) -> DataFrame:
    """One row per pair of consecutive event times of a key more than ``gap_seconds`` apart:
    ``keys``, ``gap_start``, ``gap_end``."""
    stitched = stitch(partial_runs(df, keys, ts, gap_seconds, (), (), bucket_seconds), keys, gap_seconds)
    found = stitched.where(F.col("_prev_last").isNotNull() & (F.col("_new") == 1))
    return found.select(*keys, F.col("_prev_last").alias("gap_start"), F.col("_first").alias("gap_end"))
