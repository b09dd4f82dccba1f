"""Fixed schemas of the messages and results.

Every stream and drop is read with one of these explicit schemas; nothing is
inferred, so a malformed message can only null out fields, never change types.
"""

from pyspark.sql import types as T

# Broker record as archived or delivered by a Kafka source.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Demo counter message, 32-bit fields and a fractional epoch time.
COUNTER = T.StructType(
    [
        T.StructField("event_id", T.IntegerType()),
        T.StructField("event_value", T.IntegerType()),
        T.StructField("timestamp", T.DoubleType()),
    ]
)

# The same counter message read with three 64-bit integer fields.
COUNTER_LONG = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_value", T.LongType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# One vehicle position report.
TELEMETRY = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("heading", T.DoubleType()),
        T.StructField("road_segment_id", T.StringType()),
        T.StructField("weather_code", T.StringType()),
    ]
)

# One roadside counter reading: device, second, lane and vehicle class.
SENSOR = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("serial_number", T.StringType()),
        T.StructField("message_number", T.IntegerType()),
        T.StructField("timestamp_seconds", T.LongType()),
        T.StructField("lane", T.IntegerType()),
        T.StructField("vehicle_class", T.IntegerType()),
        T.StructField("vehicle_volume", T.IntegerType()),
        T.StructField("vehicle_avg_speed", T.DoubleType()),
    ]
)

SEGMENT_METRIC = T.StructType(
    [
        T.StructField("road_segment_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("avg_speed", T.DoubleType()),
        T.StructField("vehicle_count", T.IntegerType()),
        T.StructField("percent_slow", T.DoubleType()),
    ]
)

SENSOR_ROLLUP = T.StructType(
    [
        T.StructField("serial_number", T.StringType()),
        T.StructField("timestamp_seconds", T.LongType()),
        T.StructField("vehicle_class", T.IntegerType()),
        T.StructField("total_volume", T.LongType()),
        T.StructField("avg_speed", T.DoubleType()),
    ]
)

TELEMETRY_REQUIRED = ("vehicle_id", "timestamp", "road_segment_id")
SENSOR_REQUIRED = ("serial_number", "timestamp_seconds")
SEGMENT_METRIC_COLUMNS = [f.name for f in SEGMENT_METRIC.fields]
SENSOR_COLUMNS = [f.name for f in SENSOR.fields]
