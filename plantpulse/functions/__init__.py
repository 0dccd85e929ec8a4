"""Column expressions shared by the operators: time handling, predicates, labels and draws."""

from plantpulse.functions.predicates import (
    has_event_time,
    is_anomaly,
    is_clean,
    missing_key,
    out_of_range_temperature,
    valid_temperature,
    valid_vibration,
)
from plantpulse.functions.labels import status_label
from plantpulse.functions.time import (
    ALERT_TIME,
    WIRE_TIME,
    TimeFormat,
    floor_time,
    parse_instant,
    seconds_between,
    utc_date,
    utc_date_text,
    utc_hour_text,
)
