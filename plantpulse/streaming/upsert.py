"""A KPI table kept current by merging: one row per (device, window), newest version wins.

The append-mode curated table only receives closed windows. This table also holds open
windows, updated as their aggregates change: the streaming KPI query runs in update mode and
each micro-batch's changed windows are merged in. Merging the same batch twice gives the same
table, so a replayed batch is harmless.

A merge rewrites the date/hour partitions that the changes touch: existing rows of those partitions
minus the changed keys, plus the changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantpulse.schemas import KPI_COLUMNS
from plantpulse.sources.curated import curated_table
from plantpulse.sources.versions import partition_of

KEY = ("device_id", "window_start")


def table_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def merge_kpis(spark: SparkSession, changes: DataFrame, path: str) -> None:
    """Upsert KPI rows into the table at ``path`` by (device_id, window_start), NULL device a
    key of its own."""
    changes = changes.select(*KPI_COLUMNS)
    table = curated_table(spark, path)
    touched = {f"date={r.date}/hour={r.hour}" for r in changes.select("date", "hour").distinct().collect()}
    stored = tuple(p for p in table.version().parts if partition_of(p) in touched)
    merged = changes
    if stored:
        current = table.read_parts(stored)
        same = [current[k].eqNullSafe(changes[k]) for k in KEY]
        merged = current.join(changes, same, "left_anti").unionByName(changes)
    table.replace_partitions(merged, "merge")


class UpsertBatchWriter:
    """``foreachBatch`` callback merging each batch's updated windows into the table."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        changes = batch.persist()
        try:
            merge_kpis(batch.sparkSession, changes, self.path)
        finally:
            changes.unpersist()
