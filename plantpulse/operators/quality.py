"""Cleaning rules, quarantines and data-quality counters.

The clean set and the quarantines are not complements. A temperature of exactly a bound is
neither clean nor quarantined; negative vibration is dropped silently; a reading without a device
but with a time is clean and quarantined at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from plantpulse.config import Thresholds
from plantpulse.functions.predicates import (
    has_event_time, is_anomaly, is_clean, missing_key, out_of_range_temperature,
    valid_temperature, valid_vibration,
)
from plantpulse.functions.time import floor_time
from plantpulse.operators.codec import one_object, parse_once, payload_fields, to_readings, utf8_text
from plantpulse.schemas import MEASUREMENTS, WIRE_FIELDS

_DEFAULT = Thresholds()


def filter_event_time(readings: DataFrame) -> DataFrame:
    return readings.where(has_event_time())


def filter_temperature(readings: DataFrame, th: Thresholds = _DEFAULT) -> DataFrame:
    return readings.where(valid_temperature(th))


def filter_vibration(readings: DataFrame, th: Thresholds = _DEFAULT) -> DataFrame:
    return readings.where(valid_vibration(th))


def clean(readings: DataFrame, th: Thresholds = _DEFAULT) -> DataFrame:
    """Readings with an event time, a valid or missing temperature and a valid or missing
    vibration. A NULL or empty device does not exclude a row."""
    return readings.where(is_clean(th))


def quarantine_invalid_temp(readings: DataFrame, th: Thresholds = _DEFAULT) -> DataFrame:
    return readings.where(out_of_range_temperature(th))


def quarantine_missing_key(readings: DataFrame) -> DataFrame:
    return readings.where(missing_key())


def dq_summary(readings: DataFrame, th: Thresholds = _DEFAULT) -> DataFrame:
    """One row: readings, and the size of each quarantine. All three are 0 for no readings."""
    return readings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(out_of_range_temperature(th)).alias("out_of_range_temp"),
        F.count_if(missing_key()).alias("missing_key"),
    )


def rejected_readings(readings: DataFrame, th: Thresholds = _DEFAULT) -> DataFrame:
    """Every reading that is not clean or is quarantined, with the reasons as flags."""
    t, v = F.col("temperature_c"), F.col("vibration_g")
    flagged = readings.select(
        "*",
        F.col("event_ts").isNull().alias("no_time"),
        F.col("device_id").isNull().alias("no_device"),
        out_of_range_temperature(th).alias("temp_out_of_range"),
        F.coalesce((t == F.lit(th.temp_low)) | (t == F.lit(th.temp_high)), F.lit(False)).alias("temp_at_limit"),
        F.coalesce(v < F.lit(th.vibration_low), F.lit(False)).alias("negative_vibration"),
        is_clean(th).alias("clean"),
        (out_of_range_temperature(th) | missing_key()).alias("quarantined"),
    )
    return flagged.where(~F.col("clean") | F.col("quarantined"))


def dq_by_device(readings: DataFrame, th: Thresholds = _DEFAULT) -> DataFrame:
    """Per device (exact text, NULL its own group): arrivals and how many were clean, alerting,
    out of range, timeless or negative in vibration."""
    clean_ = is_clean(th)
    return readings.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(clean_).alias("clean"),
        F.count_if(clean_ & is_anomaly(th)).alias("alerts"),
        F.count_if(out_of_range_temperature(th)).alias("out_of_range_temp"),
        F.count_if(F.col("event_ts").isNull()).alias("no_time"),
        F.count_if(F.coalesce(F.col("vibration_g") < F.lit(th.vibration_low), F.lit(False))).alias("negative_vibration"),
    )


def dq_hourly(messages: DataFrame, th: Thresholds = _DEFAULT) -> DataFrame:
    """Per UTC hour of arrival: records, unparsable payloads, quarantined and clean readings."""
    parsed = (parse_once(messages, keep=("timestamp",))
              .select("timestamp", F.col("_wire").isNull().alias("unparsed"), "_wire.*"))
    hourly = to_readings(parsed, keep=("timestamp", "unparsed"))
    return hourly.groupBy(floor_time(F.col("timestamp"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("unparsed").alias("unparsed"),
        F.count_if(missing_key()).alias("missing_key"),
        F.count_if(out_of_range_temperature(th)).alias("out_of_range_temp"),
        F.count_if(is_clean(th)).alias("clean"),
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Records whose payload failed to parse, with their raw text and the reason: ``null``,
    ``not_utf8`` or ``bad_json`` (not exactly one JSON object; bare NaN and Infinity allowed)."""
    value = F.col("value")
    text = value.cast("string")
    reason = (F.when(value.isNull(), F.lit("null"))
              .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
              .when(payload_fields(value).isNull(), F.lit("bad_json")))
    return (messages.select("partition", "offset", "timestamp",
                            utf8_text(F.col("key")).alias("key"), utf8_text(value).alias("value"),
                            reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def schema_violations(messages: DataFrame) -> DataFrame:
    """Declared fields sent with the wrong JSON type, one row for each record and field, with the type
    ``found`` and the firmware ``fw`` that sent it. Measurements must be numbers, a bare NaN or Infinity
    among them, all other fields strings. Missing and null fields are right, as are unknown ones. An object that names a key twice
    can't be told from a null."""
    fields = T.StructType([T.StructField(name, T.VariantType()) for name in (*WIRE_FIELDS, "fw")])

    def json_type(sent: Column) -> Column:
        name = F.schema_of_variant(sent)
        return (F.when(name == "VOID", None).when(name == "STRING", "string").when(name == "BOOLEAN", "boolean")
                .when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array")
                .when(name.isNotNull(), "number"))

    wire = F.col("_wire")
    types = [F.struct(F.lit(name).alias("field"), json_type(wire[name]).alias("found"),
                      F.lit("number" if name in MEASUREMENTS else "string").alias("declared")) for name in WIRE_FIELDS]
    fw = F.when(F.schema_of_variant(wire["fw"]) == "STRING", F.try_variant_get(wire["fw"], "$", "string"))
    return (messages.select("topic", "partition", "offset",
                            F.explode(F.array(one_object(F.col("value"), fields))).alias("_wire"))
            .select("topic", "partition", "offset", fw.alias("fw"), F.explode(F.array(*types)).alias("sent"))
            .where("sent.found != sent.declared")
            .select("topic", "partition", "offset", "sent.field", "sent.found", "fw"))
