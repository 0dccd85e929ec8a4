"""What the KPI query does in each micro-batch, and what other watermark delays would change.

The archive is parsed once, into counts per trigger interval, device and window. Everything else comes
from that table and from tables with a row per micro-batch or window, which grow with the time covered
and not with the volume. See :mod:`plantpulse.streaming.replay` for how batches and lateness are defined.
A last batch without records follows, in which the query stores what the latest watermark has closed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from plantpulse.config import PipelineConfig
from plantpulse.functions.predicates import is_clean
from plantpulse.operators import codec
from plantpulse.streaming.replay import trigger_interval, window_end


def count_arrivals(messages: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """``n`` readings and their ``latest`` event time per trigger ``interval``, ``device_id`` and
    ``window_end``. Those that aren't clean are counted without device and window."""
    clean = F.coalesce(is_clean(cfg.thresholds), F.lit(False))
    return (codec.readings(messages, keep=("timestamp",))
            .groupBy(trigger_interval(cfg).alias("interval"), F.when(clean, F.col("device_id")).alias("device_id"),
                     F.when(clean, window_end(cfg)).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("n"), F.max(F.when(clean, F.col("event_ts"))).alias("latest")))


def number_batches(arrivals: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Each micro-batch with its records, its end, and the latest event time that was ``seen`` one
    and two batches before. The last batch has no ``interval``."""
    clean = F.when(F.col("window_end").isNotNull(), F.col("n")).otherwise(0)
    intervals = arrivals.groupBy("interval").agg(
        F.sum("n").alias("n_records"), F.sum(clean).alias("n_clean"), F.max("latest").alias("latest"))
    last = arrivals.sparkSession.range(1).select(
        F.lit(None).cast("long").alias("interval"), F.lit(0).cast("long").alias("n_records"),
        F.lit(0).cast("long").alias("n_clean"), F.lit(None).cast("timestamp").alias("latest"))
    order = Window.orderBy(F.col("interval").asc_nulls_last())
    length = F.lit(round(cfg.trigger_seconds * 1_000_000))
    return (intervals.unionByName(last)
            .withColumn("batch", F.row_number().over(order).cast("long") - 1)
            .withColumn("seen", F.max("latest").over(order))
            .select("interval", "batch", F.timestamp_micros((F.col("interval") + 1) * length).alias("batch_end"),
                    "n_records", "n_clean", F.lag("seen", 1).over(order).alias("seen_1"),
                    F.lag("seen", 2).over(order).alias("seen_2")))


def later(time: Column, seconds: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + F.round(seconds.cast("double") * 1_000_000).cast("long"))


def is_late(delay: Column) -> Column:
    return F.coalesce(later(F.col("window_end"), delay) <= F.col("seen_2"), F.lit(False))


def window_outcomes(arrivals: DataFrame, batches: DataFrame, delays: Sequence[float]) -> DataFrame:
    """What becomes of the KPI rows of each window under each delay.

    Per ``delay_s``, ``window_end`` and ``first``, the batch with a row's first reading in time: how many
    rows are ``whole``, ``short`` of late readings, or have ``none`` in time; their ``late`` readings;
    and the batch that stores them (``stored``, NULL while the window is open) with its ``batch_end``.
    """
    arrived = (arrivals.where("window_end is not null")
               .join(batches.select("interval", "batch", "seen_2"), "interval"))
    # One column for each delay, so that the readings aren't repeated for every delay.
    rows = arrived.groupBy("device_id", "window_end").agg(F.array(*(
        F.struct(F.lit(float(delay)).alias("delay_s"),
                 F.sum(F.when(is_late(F.lit(delay)), F.col("n")).otherwise(0)).alias("late"),
                 F.min(F.when(~is_late(F.lit(delay)), F.col("batch"))).alias("first"))
        for delay in delays)).alias("outcomes"))
    in_time = F.col("first").isNotNull()
    windows = (rows.select("window_end", F.inline("outcomes")).groupBy("delay_s", "window_end", "first")
               .agg(F.count_if(F.col("late") == 0).alias("whole"), F.count_if((F.col("late") > 0) & in_time).alias("short"),
                    F.count_if(~in_time).alias("none"), F.sum("late").alias("late")))

    # The first batch that knows an event time so late that the window is closed.
    every_delay = F.explode(F.array(*(F.lit(float(delay)) for delay in delays))).alias("delay_s")
    known = batches.where("seen_1 is not null").select(every_delay, F.col("seen_1").alias("at"), "batch", "batch_end")
    ends = windows.withColumn("at", later(F.col("window_end"), F.col("delay_s")))
    closing = F.min(F.when(F.col("batch").isNotNull(), F.struct("batch", "batch_end"))).over(
        Window.partitionBy("delay_s").orderBy(F.col("at").desc()))
    return (ends.unionByName(known, allowMissingColumns=True).withColumn("closing", closing)
            .where("window_end is not null")
            .select(*windows.columns, F.col("closing.batch").alias("stored"), F.col("closing.batch_end")))


def mean_wait(rows: Column) -> Column:
    """Mean seconds from the end of a window to the end of the batch that stores it, without the last."""
    known = F.when(F.col("batch_end").isNotNull(), rows)
    wait = F.unix_micros("batch_end") - F.unix_micros("window_end")
    return F.try_divide(F.sum(known * wait), F.sum(known) * 1_000_000)


def batch_metrics(arrivals: DataFrame, batches: DataFrame, delay: float) -> DataFrame:
    """One row per micro-batch: records, clean and late readings, the watermark, KPI rows stored and still
    open after it, and how long the stored ones waited."""
    late = (arrivals.where("window_end is not null").join(batches.select("interval", "batch", "seen_2"), "interval")
            .where(is_late(F.lit(delay))).groupBy("batch").agg(F.sum("n").alias("n_late")))
    outcomes = window_outcomes(arrivals, batches, [delay]).where("first is not null")
    rows = F.col("whole") + F.col("short")
    opened = outcomes.groupBy(F.col("first").alias("batch")).agg(F.sum(rows).alias("n_opened"))
    stored = (outcomes.where("stored is not null").groupBy(F.col("stored").alias("batch"))
              .agg(F.sum(rows).alias("n_stored"), mean_wait(rows).alias("mean_wait_s")))
    counts = (batches.join(late, "batch", "left").join(opened, "batch", "left").join(stored, "batch", "left")
              .fillna(0, ["n_late", "n_opened", "n_stored"]))
    still_open = F.sum(F.col("n_opened") - F.col("n_stored")).over(Window.orderBy("batch"))
    return counts.select("batch", "batch_end", "n_records", "n_clean", "n_late",
                         later(F.col("seen_1"), F.lit(-delay)).alias("watermark"), "n_stored",
                         still_open.alias("n_open"), "mean_wait_s")


def compare_delays(arrivals: DataFrame, batches: DataFrame, delays: Sequence[int]) -> DataFrame:
    """One row per watermark delay in seconds: late readings and their share, KPI rows stored complete,
    stored short of late readings, still open, or lost, and how long stored ones waited."""
    closed, rows = F.col("stored").isNotNull(), F.col("whole") + F.col("short")
    results = window_outcomes(arrivals, batches, delays).groupBy(F.col("delay_s").cast("int").alias("delay_s")).agg(
        F.sum("late").alias("n_late"), F.sum(F.when(closed, F.col("whole"))).alias("n_complete"),
        F.sum(F.when(closed, F.col("short"))).alias("n_short"), F.sum(F.when(~closed, rows)).alias("n_open"),
        F.sum("none").alias("n_lost"), mean_wait(F.when(closed, rows)).alias("mean_wait_s"))
    counts = ["n_late", "n_complete", "n_short", "n_open", "n_lost"]
    every = batches.agg(F.sum("n_clean").alias("n_clean")).select(
        F.explode(F.array(*map(F.lit, delays))).alias("delay_s"), "n_clean")
    return (every.join(results, "delay_s", "left").fillna(0, counts)
            .select("delay_s", "n_late", F.try_divide("n_late", "n_clean").alias("late_share"), *counts[1:], "mean_wait_s"))
