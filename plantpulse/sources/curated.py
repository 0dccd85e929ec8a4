"""The curated KPI table: Parquet partitioned by ``date`` and ``hour`` (UTC of the window start).

The streaming job, backfills and upkeep all change it through :class:`VersionedTable`, so each change
shows all at once and readers always see one state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantpulse.operators import curated
from plantpulse.schemas import CURATED_SCHEMA
from plantpulse.sources.versions import VersionedTable


def curated_table(spark: SparkSession, path: str) -> VersionedTable:
    refuse_stream_output(spark, path)
    return VersionedTable(spark, path, CURATED_SCHEMA, ("date", "hour"))


def read_curated(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table as it is now or as it was in a version. Filters on ``date`` and ``hour``, which are
    text like ``07``, prune partitions."""
    return curated_table(spark, path).read(version)


def refuse_stream_output(spark: SparkSession, path: str) -> None:
    """Raise an error for a folder that Spark's own file sink writes. Its readers follow that sink's log
    of files, and would miss what other jobs write."""
    log = spark._jvm.org.apache.hadoop.fs.Path(path, "_spark_metadata")
    if log.getFileSystem(spark._jsc.hadoopConfiguration()).exists(log):
        raise ValueError(f"{path} belongs to a streaming query's file sink; write to a table of its own instead")


def replace_partitions(kpi: DataFrame, path: str, operation: str = "replace") -> int:
    """Write KPI rows, replacing exactly the date/hour partitions they fall in and leaving every
    other partition as it was. Rerunning with the same rows gives the same table."""
    return curated_table(kpi.sparkSession, path).replace_partitions(kpi, operation)


def compact(spark: SparkSession, path: str) -> int:
    """Rewrite the small files that frequent writes leave in each partition as few large ones, with
    exactly the same rows. Stored ``date`` and ``hour`` stay, even where they disagree with the data."""
    return curated_table(spark, path).rewrite(lambda rows: rows, "compaction")


def repair(spark: SparkSession, path: str) -> int:
    """Keep one version of each device window, filed under its true date and hour in UTC."""
    return curated_table(spark, path).rewrite(curated.repaired, "repair")


def file_counts(spark: SparkSession, path: str) -> dict[str, int]:
    """Data files per partition in the latest version, to see whether compaction is due."""
    table = curated_table(spark, path)
    counts: dict[str, int] = {}
    for part in table.version().parts:
        name = part[part.index("date="):]
        counts[name] = counts.get(name, 0) + len(table.names(f"{part}/*.parquet"))
    return counts
