"""Readings that a producer's mistakes keep out of their KPI window, and the windows with them put back.

Both repairs return whole windows: the KPIs over what was right from the start and what was recovered.
Merging them into the curated table replaces these windows and leaves all others alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from plantpulse.config import Thresholds
from plantpulse.functions.predicates import is_clean
from plantpulse.operators import codec, kpis, quality
from plantpulse.schemas import KPI_COLUMNS, READING_COLUMNS

_DEFAULT = Thresholds()

# Date and time to the second, an optional fraction, and a zone with or without minutes and colon.
LOOSE_TIME = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,9}))?"
              r"(?:(Z)|([+-][0-9]{2})(?::?([0-9]{2}))?)$")
EPOCH_MILLIS = r"^[0-9]{13}$"

PROPER_ID = r"^MTR-[0-9]{5}$"
# Every dash of Unicode, and white space at either end.
DASHES = r"\p{Pd}"
OUTER_SPACE = r"(?U)^\s+|(?U)\s+$"


def loose_instant(text: Column) -> Column:
    """The instant in a text that the wire format doesn't allow but that leaves no doubt: any usual form
    of a zone, up to nine fraction digits, of which three count, or milliseconds since the epoch."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, LOOSE_TIME, i)

    zone = F.when(part(3) == "Z", F.lit("Z")).otherwise(
        F.concat(part(4), F.lit(":"), F.when(part(5) == "", F.lit("00")).otherwise(part(5))))
    plain = F.concat(part(1), F.lit("."), F.rpad(F.substring(part(2), 1, 3), 3, "0"), zone)
    return (F.when(text.rlike(EPOCH_MILLIS), F.timestamp_millis(text.try_cast("long")))
            .when(text.rlike(LOOSE_TIME), F.try_to_timestamp(plain, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))))


def with_recovered_times(messages: DataFrame, th: Thresholds = _DEFAULT) -> DataFrame:
    """Clean readings, among them those whose time could only be read with tolerance (``recovered``)."""
    parsed = codec.parse_events(messages)
    strict = codec.event_time(F.col("ts"), F.col("event_ts"))
    timed = (parsed.withColumn("strict", strict)
             .withColumn("loose", F.when(F.col("strict").isNull(),
                                         F.coalesce(loose_instant(F.col("ts")), loose_instant(F.col("event_ts")))))
             .withColumns({"event_ts": F.coalesce("strict", "loose"), "recovered": F.col("loose").isNotNull()}))
    return timed.where(is_clean(th)).select(*READING_COLUMNS, "recovered")


def proper_device_id(device_id: Column) -> Column:
    """The id that a misspelt one stands for, or null if it is right as it is or can't be told."""
    upper = F.translate(F.regexp_replace(device_id, OUTER_SPACE, ""), "mtr", "MTR")
    found = F.regexp_replace(upper, DASHES, "-")
    return F.when(found.rlike(PROPER_ID) & (found != device_id), found)


def with_proper_ids(messages: DataFrame, th: Thresholds = _DEFAULT) -> DataFrame:
    """Clean readings under their proper device id, with the one they were ``sent_as`` where it differs."""
    clean = quality.clean(codec.readings(messages), th)
    proper = proper_device_id(F.col("device_id"))
    return (clean.withColumn("sent_as", F.when(proper.isNotNull(), F.col("device_id")))
            .withColumn("device_id", F.coalesce(proper, F.col("device_id"))))


def rebuilt_windows(readings: DataFrame, restored: Column, name: str, window_seconds: float = 30) -> DataFrame:
    """KPIs of the windows that hold readings for which ``restored`` is true, with their number."""
    found = kpis.device_kpis(readings.withColumn("_restored", restored), window_seconds,
                             more=[F.count_if("_restored").alias(name)])
    return found.where(F.col(name) > 0).select(*KPI_COLUMNS, name)
