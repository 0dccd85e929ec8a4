"""Status labels derived from measured values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from plantpulse.config import Thresholds

_DEFAULT = Thresholds()


def status_label(temperature: Column, vibration: Column, th: Thresholds = _DEFAULT) -> Column:
    """``HOT`` above the temperature threshold, ``VIB`` above the vibration threshold, ``HOT_VIB``
    for both and ``OK`` otherwise. NULL never applies; NaN is above every number."""
    flags = F.concat_ws(
        "_",
        F.when(temperature > F.lit(th.hot), F.lit("HOT")),
        F.when(vibration > F.lit(th.vibrating), F.lit("VIB")),
    )
    return F.when(flags == F.lit(""), F.lit("OK")).otherwise(flags)
