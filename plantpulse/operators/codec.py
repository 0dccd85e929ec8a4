"""Between topic records and typed readings: decode, parse, resolve event time, encode.

Topic records have the Kafka source's columns: binary ``key`` and ``value`` plus ``topic``,
``partition``, ``offset``, ``timestamp`` and ``timestampType``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from plantpulse.functions.time import ALERT_TIME, WIRE_TIME, TimeFormat, parse_instant
from plantpulse.schemas import ALERT_WIRE_SCHEMA, READING_COLUMNS, WIRE_FIELDS, WIRE_SCHEMA

# Alert bodies and encoded events write instants in UTC with milliseconds and a literal Z.
_JSON_OUT = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}

_NUMBER_AS_TEXT = (r'("(?:device_id|ts|event_ts|status|site|line)"\s*:\s*)'
                   r'(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[\s,}])')
# What every match of the above contains: one of those names ends in d, s or e. Much faster to search for.
_MAYBE_NUMBER_AS_TEXT = r'[dse]"\s*:\s*[-0-9]'


def utf8_text(raw: Column) -> Column:
    """Bytes as text; each invalid UTF-8 sequence becomes U+FFFD. NULL stays NULL."""
    return F.make_valid_utf8(raw.cast("string"))


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Key and value as text, broker metadata dropped."""
    return messages.select(utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"))


def payload_list(value: Column, schema: DataType = WIRE_SCHEMA) -> Column:
    """The payload parsed with a fixed schema, as a list of the objects in it; never fails.

    A NULL, non-UTF-8 or malformed payload gives no list. A field of the wrong type (a quoted
    number where a double is expected) is NULL on its own; NaN, bare or quoted, is NaN. Numbers in
    text fields keep their text.
    """
    text = value.cast("string")
    quoted = F.regexp_replace(text, _NUMBER_AS_TEXT, '$1"$2"')  # the parser would write 12.50 as 12.5
    return object_list(value, schema, F.when(text.rlike(_MAYBE_NUMBER_AS_TEXT), quoted).otherwise(text))


def object_list(value: Column, schema: DataType, text: Column | None = None) -> Column:
    """The JSON objects that a payload consists of. ``text`` is what to parse in its place."""
    plain = value.cast("string")
    # A parser that reads a list sees what follows the first object, which it would else ignore.
    listed = F.concat(F.lit("["), plain if text is None else text, F.lit("]"))
    return F.from_json(F.when(F.is_valid_utf8(plain), listed), ArrayType(schema), {"allowSingleQuotes": "false"})


def only(objects: Column) -> Column:
    """The single element of a list; NULL for anything more or less."""
    return F.when(F.size(objects) == 1, F.get(objects, 0))


def one_object(value: Column, schema: DataType) -> Column:
    """The single JSON object that a payload consists of; NULL for anything more or less."""
    return F.transform(F.array(object_list(value, schema)), only)[0]


def payload_fields(value: Column) -> Column:
    """The payload's top-level fields as a map of name to raw value text (NULL for JSON null),
    or NULL when the payload is not valid UTF-8 holding exactly one JSON object."""
    return one_object(value, MapType(StringType(), StringType()))


def parse_once(messages: DataFrame, keep: Sequence[str] = (), schema: DataType = WIRE_SCHEMA) -> DataFrame:
    """The record columns in ``keep`` and the parsed payload as the struct ``_wire``."""
    # The parse sits in a generator so that the optimizer keeps one from_json per record instead
    # of copying it into every later predicate and projection that reads a field.
    return (messages.select(*keep, F.explode(F.array(payload_list(F.col("value"), schema))).alias("_objects"))
            .select(*keep, only(F.col("_objects")).alias("_wire")))


def parse_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per record: the eight wire fields, plus the record columns named in ``keep``."""
    return parse_once(messages, keep).select(*keep, *[F.col("_wire")[f].alias(f) for f in WIRE_FIELDS])


def event_time(ts: Column, alt_ts: Column, fmt: TimeFormat = WIRE_TIME) -> Column:
    """The first instant that parses: ``ts``, then the alternate field ``event_ts``."""
    return F.coalesce(parse_instant(ts, fmt), parse_instant(alt_ts, fmt))


def resolve_event_time(parsed: DataFrame, fmt: TimeFormat = WIRE_TIME) -> DataFrame:
    """Raw time fields of parsed events and the instant resolved from them."""
    return parsed.select("ts", "event_ts", event_time(F.col("ts"), F.col("event_ts"), fmt).alias("event_time"))


def to_readings(parsed: DataFrame, keep: Sequence[str] = (), fmt: TimeFormat = WIRE_TIME) -> DataFrame:
    """Typed readings from parsed events: no row is dropped and the message key is not used."""
    return parsed.select(
        *keep,
        "device_id",
        event_time(F.col("ts"), F.col("event_ts"), fmt).alias("event_ts"),
        "temperature_c", "vibration_g", "status", "site", "line",
    )


def readings(messages: DataFrame, keep: Sequence[str] = (), fmt: TimeFormat = WIRE_TIME) -> DataFrame:
    """Topic records to typed readings, one per record, keeping the record columns in ``keep``."""
    return to_readings(parse_events(messages, keep), keep, fmt)


def encode_alerts(anomalies: DataFrame) -> DataFrame:
    """Alert messages: key is the device, value is the reading as JSON. NULL fields are left
    out, the time is UTC with milliseconds, NaN is written as ``"NaN"``."""
    body = F.to_json(F.struct(*[F.col(c) for c in READING_COLUMNS]), _JSON_OUT)
    return anomalies.select(F.col("device_id").alias("key"), body.alias("value"))


def encode_events(readings_df: DataFrame, key_by: str = "device_id") -> DataFrame:
    """Wire events ready to publish: binary key (the device, or NULL when ``key_by`` is
    ``none``) and binary JSON value with ``ts`` in UTC milliseconds, temperature rounded to 2
    decimals and vibration to 3, half away from zero. Extra columns are kept in front."""
    if key_by not in ("device_id", "none"):
        raise ValueError("key_by must be 'device_id' or 'none'")
    extra = [c for c in readings_df.columns if c not in READING_COLUMNS]
    body = F.to_json(F.struct(
        F.col("device_id"),
        F.col("event_ts").alias("ts"),
        F.round("temperature_c", 2).alias("temperature_c"),
        F.round("vibration_g", 3).alias("vibration_g"),
        F.col("status"), F.col("site"), F.col("line"),
    ), _JSON_OUT)
    key = F.col("device_id").cast("binary") if key_by == "device_id" else F.lit(None).cast("binary")
    return readings_df.select(*extra, key.alias("key"), body.cast("binary").alias("value"))


def parse_alerts(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Alert-topic records to typed readings. The body is parsed like a wire event; its
    ``event_ts`` takes Z or a +HH:MM offset."""
    parsed = (parse_once(messages, keep, ALERT_WIRE_SCHEMA)
              .select(*keep, *[F.col("_wire")[f].alias(f) for f in READING_COLUMNS]))
    return parsed.withColumn("event_ts", parse_instant(F.col("event_ts"), ALERT_TIME))
