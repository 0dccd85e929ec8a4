"""Schemas of the datasets the pipeline reads and writes."""

from pyspark.sql import types as T

# Fields of one wire event, the JSON object a device publishes. All are optional.
WIRE_FIELDS = ("device_id", "ts", "event_ts", "temperature_c", "vibration_g", "status", "site", "line")
MEASUREMENTS = ("temperature_c", "vibration_g")

WIRE_SCHEMA = T.StructType(
    [T.StructField(name, T.DoubleType() if name in MEASUREMENTS else T.StringType(), True)
     for name in WIRE_FIELDS]
)

# A reading is a wire event with its event time resolved to an instant.
READING_COLUMNS = ("device_id", "event_ts", "temperature_c", "vibration_g", "status", "site", "line")

READING_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType(), True),
    T.StructField("event_ts", T.TimestampType(), True),
    T.StructField("temperature_c", T.DoubleType(), True),
    T.StructField("vibration_g", T.DoubleType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("site", T.StringType(), True),
    T.StructField("line", T.StringType(), True),
])

# Body of an alert message: the reading's seven columns, with the time written as text.
ALERT_WIRE_SCHEMA = T.StructType(
    [T.StructField(name, T.DoubleType() if name in MEASUREMENTS else T.StringType(), True)
     for name in READING_COLUMNS]
)

# Records of a topic as a Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

KPI_COLUMNS = ("device_id", "n_events", "avg_temperature_c", "max_vibration_g",
               "window_start", "window_end", "date", "hour")

# The curated KPI table. ``date`` and ``hour`` are text partition values (``hour=07``), so the
# table is always read with this schema rather than with partition type inference.
CURATED_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType(), True),
    T.StructField("n_events", T.LongType(), True),
    T.StructField("avg_temperature_c", T.DoubleType(), True),
    T.StructField("max_vibration_g", T.DoubleType(), True),
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("window_end", T.TimestampType(), True),
    T.StructField("date", T.StringType(), True),
    T.StructField("hour", T.StringType(), True),
])

DQ_SUMMARY_COLUMNS = ("rows", "out_of_range_temp", "missing_key")
