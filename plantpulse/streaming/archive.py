"""The source topic kept for good: every record once, filed by its hour of arrival.

Topics expire, and at-least-once transport brings some records twice. A record is known by topic,
partition and offset. Offsets mostly grow, so the archive keeps the largest one stored of each partition:
what lies above it is new. Only records below it are looked up, in the hours that they fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from plantpulse.functions.time import utc_date_text, utc_hour_text
from plantpulse.schemas import MESSAGE_SCHEMA
from plantpulse.sources.versions import VersionedTable, partition_of

KEY = ["topic", "partition", "offset"]
ARCHIVE_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("date", T.StringType()),
                               T.StructField("hour", T.StringType())])


def archive_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, ARCHIVE_SCHEMA, ("date", "hour"))


class ArchiveWriter:
    """Adds micro-batches of records to an archive, each record once however often it arrives."""

    def __init__(self, table: VersionedTable):
        self.table = table

    def __call__(self, batch: DataFrame, name: tuple[str, int] | None = None) -> None:
        if self.table.holds(name):
            return
        version = self.table.version()
        arrival = F.col("timestamp")
        records = batch.select(*MESSAGE_SCHEMA.names, utc_date_text(arrival).alias("date"),
                               utc_hour_text(arrival).alias("hour"))
        source = F.concat_ws("/", "topic", "partition")
        # One row for each topic partition and hour.
        seen = records.groupBy(source.alias("source"), "date", "hour").agg(
            F.min("offset").alias("first"), F.max("offset").alias("last")).collect()
        marks = dict(version.marks)
        for row in seen:
            marks[row.source] = max(marks.get(row.source, -1), row.last)
        again = {f"date={r.date}/hour={r.hour}" for r in seen if r.first <= version.marks.get(r.source, -1)}
        new = records.repartition(*KEY).dropDuplicates(KEY)  # sorts records once, not on both sides of a shuffle
        stored = tuple(p for p in version.parts if partition_of(p) in again)
        if stored:
            new = new.join(self.table.read_parts(stored).select(*KEY), KEY, "left_anti")
        self.table.append(new, "archive", name, marks)

