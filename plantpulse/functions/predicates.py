"""The rules that decide whether a reading is clean, alerting or quarantined.

Spark orders NaN above every number, which is the behaviour the rules want: a NaN temperature is
out of range, a NaN vibration is valid and alerts. A comparison with NULL is never true, so a
missing measurement passes the range checks and never alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from plantpulse.config import Thresholds

_DEFAULT = Thresholds()


def has_event_time(event_ts: str = "event_ts") -> Column:
    return F.col(event_ts).isNotNull()


def valid_temperature(th: Thresholds = _DEFAULT, col: str = "temperature_c") -> Column:
    """NULL, or strictly inside the valid range; the bounds themselves fail."""
    t = F.col(col)
    return t.isNull() | ((t > F.lit(th.temp_low)) & (t < F.lit(th.temp_high)))


def valid_vibration(th: Thresholds = _DEFAULT, col: str = "vibration_g") -> Column:
    """NULL, or at least the lower bound."""
    v = F.col(col)
    return v.isNull() | (v >= F.lit(th.vibration_low))


def is_clean(th: Thresholds = _DEFAULT) -> Column:
    return has_event_time() & valid_temperature(th) & valid_vibration(th)


def is_anomaly(th: Thresholds = _DEFAULT) -> Column:
    """Above either alert threshold. Apply to clean readings only. NULL counts as false."""
    above = (F.col("temperature_c") > F.lit(th.hot)) | (F.col("vibration_g") > F.lit(th.vibrating))
    return F.coalesce(above, F.lit(False))


def out_of_range_temperature(th: Thresholds = _DEFAULT) -> Column:
    """Quarantine rule ``invalid_temp``: strictly below or above the valid range; NaN included,
    the bounds themselves excluded."""
    t = F.col("temperature_c")
    return F.coalesce((t < F.lit(th.temp_low)) | (t > F.lit(th.temp_high)), F.lit(False))


def missing_key(event_ts: str = "event_ts") -> Column:
    """Quarantine rule ``missing_key``: no event time or no device. The empty string is a device."""
    return F.col(event_ts).isNull() | F.col("device_id").isNull()
