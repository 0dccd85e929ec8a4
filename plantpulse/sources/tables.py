"""Named Parquet tables in a folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantpulse.schemas import CURATED_SCHEMA, MESSAGE_SCHEMA
from plantpulse.sources.versions import VersionedTable, is_versioned


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_messages(spark: SparkSession, folder: str, name: str = "sensor_messages",
                  partitions: int | None = None) -> DataFrame:
    """An archived topic: records with the Kafka source's columns. ``partitions`` deals the records
    out anew, for archives of a few large row groups; other archives are better left as they are."""
    path = table_path(folder, name)
    if is_versioned(spark, path):
        records = VersionedTable(spark, path, MESSAGE_SCHEMA, ("date", "hour")).read()
    else:
        records = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return records.repartition(partitions) if partitions else records


def read_curated_table(spark: SparkSession, folder: str, name: str = "curated_kpis") -> DataFrame:
    return spark.read.schema(CURATED_SCHEMA).parquet(table_path(folder, name))
