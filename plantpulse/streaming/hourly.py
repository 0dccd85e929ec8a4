"""KPIs and data quality from the archived topic, hour by hour of arrival.

A run takes whole hours that no earlier run has taken, and adds their readings to the KPI windows they
belong to. Nothing is too late. Temperatures are summed up as exact decimals, so that the result doesn't
depend on how hours are dealt out over runs. How far the runs have come is stored with the table itself: a
run that fails leaves both as they were, and one that is repeated finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from plantpulse.config import Thresholds
from plantpulse.functions.predicates import missing_key, out_of_range_temperature
from plantpulse.functions.time import floor_time, utc_date_text, utc_hour_text
from plantpulse.operators import codec, quality
from plantpulse.schemas import KPI_COLUMNS, READING_SCHEMA
from plantpulse.sources.versions import VersionedTable, partition_of

HOUR = 3600
PROGRESS = "archive_hours"
SUMS_SCHEMA = (
    T.StructType().add("device_id", "string").add("window_start", "timestamp").add("window_end", "timestamp")
    .add("n_events", "long").add("n_temperatures", "long").add("temperature_sum", "decimal(38,12)")
    .add("max_vibration_g", "double").add("n_runs", "long").add("last_run", "timestamp")
    .add("date", "string").add("hour", "string"))
KEY = ["device_id", "window_start", "window_end", "date", "hour"]
QUALITY_SCHEMA = (T.StructType().add("rows", "long").add("out_of_range_temp", "long").add("missing_key", "long")
                  .add("date", "string").add("hour", "string"))
REJECTED_SCHEMA = T.StructType([*READING_SCHEMA.fields, *(
    T.StructField(name, T.StringType()) for name in ("rule", "date", "hour"))])


class HourlyRuns:
    """Brings the tables under ``root`` up to date with an archive of topic records."""

    def __init__(self, spark: SparkSession, archive: VersionedTable, root: str, window_seconds: float = 30,
                 th: Thresholds = Thresholds()):
        self.archive, self.window_seconds, self.th = archive, window_seconds, th
        self.sums = VersionedTable(spark, f"{root}/kpi_sums", SUMS_SCHEMA, ("date", "hour"))
        self.summary = VersionedTable(spark, f"{root}/dq/summary", QUALITY_SCHEMA, ("date", "hour"))
        self.rejected = VersionedTable(spark, f"{root}/dq/quarantine", REJECTED_SCHEMA, ("rule", "date", "hour"))

    def open_hours(self) -> list[str]:
        """Archived hours, as their partitions are named, that no run has taken."""
        done = self.sums.version().marks.get(PROGRESS, -1)
        hours = sorted({partition_of(part) for part in self.archive.version().parts})
        return [hour for hour in hours if number(hour) > done]

    def run(self, hours_at_once: int = 1) -> bool:
        """Take the next hours; false if there are none. The latest archived hour should be over, as
        what arrives in an hour after its run is not looked at again."""
        hours = self.open_hours()[:hours_at_once]
        if not hours:
            return False
        parts = tuple(p for p in self.archive.version().parts if partition_of(p) in set(hours))
        readings = codec.readings(self.archive.read_parts(parts), keep=("timestamp",)).persist()
        try:
            self._write_quality(readings)
            changes = self._sum_up(quality.clean(readings, self.th)).persist()
            touched = {f"date={r.date}/hour={r.hour}" for r in changes.select("date", "hour").distinct().collect()}
            stored = self.sums.read_parts(tuple(
                p for p in self.sums.version().parts if partition_of(p) in touched))
            self.sums.replace_partitions(merged(stored.unionByName(changes)), "hourly run",
                                         marks={PROGRESS: number(hours[-1])})
            changes.unpersist()
        finally:
            readings.unpersist()
        return True

    def _sum_up(self, clean: DataFrame) -> DataFrame:
        start = floor_time(F.col("event_ts"), self.window_seconds)
        arrival = floor_time(F.col("timestamp"), HOUR)
        length = F.lit(round(self.window_seconds * 1_000_000))
        temperature = F.col("temperature_c").cast("decimal(20,12)")
        by_hour = (clean.groupBy("device_id", start.alias("window_start"), arrival.alias("last_run"))
                   .agg(F.count(F.lit(1)).alias("n_events"), F.count("temperature_c").alias("n_temperatures"),
                        F.sum(temperature).cast("decimal(38,12)").alias("temperature_sum"),
                        F.max("vibration_g").alias("max_vibration_g")))
        start = F.col("window_start")
        return merged(by_hour.select(
            "*", F.timestamp_micros(F.unix_micros(start) + length).alias("window_end"), F.lit(1).cast("long").alias("n_runs"),
            utc_date_text(start).alias("date"), utc_hour_text(start).alias("hour")))

    def _write_quality(self, readings: DataFrame) -> None:
        """A summary and the quarantined readings of each hour; a repeated run replaces its own."""
        arrival = F.col("timestamp")
        dated = readings.withColumns({"date": utc_date_text(arrival), "hour": utc_hour_text(arrival)})
        self.summary.replace_partitions(dated.groupBy("date", "hour").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(out_of_range_temperature(self.th)).alias("out_of_range_temp"),
            F.count_if(missing_key()).alias("missing_key")), "hourly run")
        rules = F.array_compact(F.array(F.when(out_of_range_temperature(self.th), "invalid_temp"),
                                        F.when(missing_key(), "missing_key")))
        self.rejected.replace_partitions(dated.withColumn("rule", F.explode(rules)), "hourly run")

    def kpis(self) -> DataFrame:
        """The KPI table so far, with the number of hours that added readings to a window and the
        latest of them."""
        mean = F.col("temperature_sum").cast("double") / F.when(F.col("n_temperatures") > 0, F.col("n_temperatures"))
        return self.sums.read().withColumn("avg_temperature_c", mean).select(*KPI_COLUMNS, "n_runs", "last_run")


def number(hour: str) -> int:
    """The number that orders partitions such as ``date=2026-03-02/hour=07``."""
    return int("".join(c for c in hour if c.isdigit()))


def merged(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*KEY).agg(
        *[F.sum(c).alias(c) for c in ("n_events", "n_temperatures", "n_runs")],
        F.sum("temperature_sum").cast("decimal(38,12)").alias("temperature_sum"),
        F.max("max_vibration_g").alias("max_vibration_g"), F.max("last_run").alias("last_run")).select(*SUMS_SCHEMA.names)
