"""Hand-made source records covering the parsing and cleaning rules (made up for the tests)."""

import datetime as dt
import json

BASE = {"device_id": "MTR-00001", "ts": "2025-01-01T00:00:01.250Z", "temperature_c": 70.0, "vibration_g": 0.1}


def _with(**changes):
    event = dict(BASE)
    for k, v in changes.items():
        if v is _DROP:
            event.pop(k, None)
        else:
            event[k] = v
    return json.dumps(event).encode()


_DROP = object()

# (payload, clean, alert, invalid_temp, missing_key)
EDGE_ROWS = [
    (_with(), True, False, False, False),
    (_with(ts="2025-01-01T00:00:01Z"), True, False, False, False),
    (_with(ts=_DROP, event_ts="2025-01-01T00:00:01.250Z"), True, False, False, False),
    (_with(ts="junk", event_ts="2025-01-01T00:00:01.250Z"), True, False, False, False),
    (_with(ts="2025-01-01T08:00:01+0800"), True, False, False, False),
    (_with(ts="2025-01-01T08:00:01+08:00"), False, False, False, True),
    (_with(ts="2025-01-01T00:00:01.123456Z"), False, False, False, True),
    (_with(ts="2025-01-01T00:00:01"), False, False, False, True),
    (_with(temperature_c=85, vibration_g=0.5), True, False, False, False),
    (_with(temperature_c=85.01), True, True, False, False),
    (_with(vibration_g=0.501), True, True, False, False),
    (_with(temperature_c=150), False, False, False, False),
    (_with(temperature_c=-50), False, False, False, False),
    (_with(temperature_c=150.01), False, False, True, False),
    (_with(temperature_c=-50.01), False, False, True, False),
    (_with(temperature_c=90, vibration_g=-0.001), False, False, False, False),
    (_with(temperature_c=_DROP, vibration_g=_DROP), True, False, False, False),
    (_with(temperature_c=_DROP, vibration_g=0.9), True, True, False, False),
    (_with(device_id=_DROP, temperature_c=90), True, True, False, True),
    (_with(device_id=_DROP, temperature_c=200), False, False, True, True),
    (_with(temperature_c="hot"), True, False, False, False),
    (_with(temperature_c="NaN"), False, False, True, False),
    (_with(vibration_g="NaN"), True, True, False, False),
    (b"nope", False, False, False, True),
    (None, False, False, False, True),
    (_with(device_id=""), True, False, False, False),
    (_with(status="HOT"), True, False, False, False),
]


def edge_messages(spark):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(None, payload, "plant_telemetry", 0, i, start + dt.timedelta(seconds=i), 0)
            for i, (payload, *_) in enumerate(EDGE_ROWS)]
    from plantpulse.schemas import MESSAGE_SCHEMA
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
