"""Event-time parsing and UTC calendar arithmetic.

Every helper here gives the same answer whatever the session time zone is: calendar values are
computed from epoch microseconds, and text with an explicit zone is parsed as that instant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class TimeFormat:
    """An accepted text form of an instant: a Spark datetime pattern and the exact shape of text
    it may be applied to. The shape keeps the parser from accepting near misses, such as a
    lower-case zone letter or a year with a sign."""

    pattern: str
    shape: str


# Wire events: date, 'T', time to the second, an optional fraction of one to three digits, and a
# required zone written Z, +HH or +HHMM (also with '-'). +HH:MM, a missing zone and six fraction
# digits are rejected.
WIRE_TIME = TimeFormat(
    pattern="yyyy-MM-dd'T'HH:mm:ss[.SSS]X",
    shape=r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?(Z|[+-][0-9]{2}([0-9]{2})?)$",
)

# Alert messages: the same, but the zone is Z or +HH:MM / -HH:MM.
ALERT_TIME = TimeFormat(
    pattern="yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX",
    shape=r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?(Z|[+-][0-9]{2}:[0-9]{2})$",
)


def parse_instant(text: Column, fmt: TimeFormat = WIRE_TIME) -> Column:
    """The instant written in ``text``, or NULL when it does not have the accepted form or names
    an impossible date or time. Never raises."""
    # For UTC, a cast reads the same instants as the pattern, several times faster.
    return F.when(text.rlike(fmt.shape), F.when(text.endswith("Z"), text.try_cast("timestamp"))
                  .otherwise(F.try_to_timestamp(text, F.lit(fmt.pattern))))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_date_text(ts: Column) -> Column:
    """The UTC date of an instant as ``yyyy-MM-dd``."""
    return utc_date(ts).cast("string")


def utc_hour_text(ts: Column) -> Column:
    """The UTC hour of an instant as two digits, ``00`` to ``23``."""
    hour = F.floor(F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR))
    return F.lpad(hour.cast("string"), 2, "0")


def floor_time(ts: Column, seconds: float) -> Column:
    """The instant rounded down to a multiple of ``seconds`` since the epoch (a UTC minute, hour
    or day start for 60, 3600 or 86400)."""
    step = F.lit(int(round(seconds * 1_000_000)))
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond fractions, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
