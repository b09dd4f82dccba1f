"""Jobs over the sensor topic (``sensor_log``) and device drops (``sensor_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions import epoch_to_timestamp, format_reading, time_key
from roadpulse.operators import sensors as S
from roadpulse.operators.quality import arrived_readings
from roadpulse.operators.sensors import ROLLUP_INPUT
from roadpulse.operators.parse import SOURCE_COLUMNS, parse_sensor, parse_sensor_csv
from roadpulse.session import exists, run_dir, use_utc
from roadpulse.sinks.topics import FileTopicSink
from roadpulse.sources.tables import read_table, table_path
from roadpulse.streaming.sensor_totals import carry_over_totals, read_sensor_totals, start_reading_intake, start_sensor_totals


def sensor_rows(
    spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (), fields: tuple[str, ...] | None = None
) -> DataFrame:
    """Sensor JSON messages as typed rows; other text gives a row of nulls."""
    use_utc(spark)
    return parse_sensor(read_table(spark, data_dir, "sensor_log"), keep, fields)



def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "sensor_readings")


def sensor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings rolled up per device, second and class, lanes merged."""
    return S.sensor_rollup(sensor_rows(spark, data_dir, fields=ROLLUP_INPUT))


def sensor_rollup_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor roll-up with the number of readings merged into each row."""
    return S.sensor_rollup(sensor_rows(spark, data_dir, fields=ROLLUP_INPUT), counted=True)


def device_readings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor roll-up over the batch-dropped device readings."""
    return S.sensor_rollup(readings(spark, data_dir))


def device_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded per device file tag."""
    return S.device_row_counts(readings(spark, data_dir))


def _timed_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = (*ROLLUP_INPUT, "lane")
    return sensor_rows(spark, data_dir, fields=fields).where(F.col("timestamp_seconds").isNotNull())


def sensor_windowed_rollup_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, mean speed and count per device and class in 5-second windows."""
    return S.sensor_windowed_rollup(_timed_sensor(spark, data_dir), "5 seconds")


def sensor_windowed_rollup_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, mean speed and count per device and class in 1-second windows."""
    return S.sensor_windowed_rollup(_timed_sensor(spark, data_dir), "1 second")


def lane_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per device, lane and minute, with the hourly rate."""
    return S.lane_flow(_timed_sensor(spark, data_dir), "1 minute")


def speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and minute: plain and weighted mean speed, change and trailing mean."""
    return S.speed_trend(readings(spark, data_dir), "1 minute", 3)


def parse_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor JSON messages landed as typed rows."""
    return sensor_rows(spark, data_dir, SOURCE_COLUMNS)


def parse_sensor_csv_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated sensor messages parsed into the sensor schema."""
    use_utc(spark)
    return parse_sensor_csv(read_table(spark, data_dir, "sensor_log"), SOURCE_COLUMNS)


def sensor_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the sensor topic: unusable messages to the dead-letter topic with a
    reason; JSON and comma-separated readings pass on.  One row per message."""
    from roadpulse.plans.routing import route_topic

    return route_topic(spark, data_dir, "sensor_log", "sensor")


def epoch_to_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event timestamps of the device readings from their epoch seconds."""
    return readings(spark, data_dir).select(
        "id", "source_file", "timestamp_seconds", epoch_to_timestamp(F.col("timestamp_seconds")).alias("event_time")
    )


def time_key_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC time of day of each device reading."""
    return readings(spark, data_dir).select(
        "id", "source_file", "timestamp_seconds", time_key(F.col("timestamp_seconds")).alias("time_key")
    )


def format_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device reading rendered as one display line."""
    return readings(spark, data_dir).select(
        "id",
        "device",
        format_reading(
            F.col("timestamp_seconds"), F.col("device"), F.col("vehicle_avg_speed"), F.col("vehicle_volume")
        ).alias("line"),
    )


def time_of_day_slice(spark: SparkSession, data_dir: str, hhmmss: str = "07:30:00") -> DataFrame:
    """Device readings taken at one UTC second of the day, on any date."""
    return S.time_of_day_slice(readings(spark, data_dir), hhmmss)


def live_sensor_totals(
    spark: SparkSession, messages: str, drops: str, base: str, generation: int = 1, state_partitions: int | None = None
) -> DataFrame:
    """Bring the sensor totals up to date with all messages and device drops that are new in two folders.

    ``base`` keeps what the job saves between runs.  To change ``state_partitions``, raise
    ``generation`` by one: the job then goes on from the saved state of the one before.
    """
    use_utc(spark)
    drain = {"availableNow": True}
    folder, checkpoints, table = f"{base}/readings/{generation}", f"{base}/checkpoints", f"{base}/totals"
    if generation > 1 and not exists(spark, folder):
        carry_over_totals(spark, f"{checkpoints}/totals-{generation - 1}", folder)
    start_reading_intake(spark, messages, drops, folder, f"{checkpoints}/intake", drain).awaitTermination()
    start_sensor_totals(spark, folder, table, f"{checkpoints}/totals-{generation}", state_partitions, drain).awaitTermination()
    return read_sensor_totals(spark, table)


def sensor_serving_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per device, second and class over live messages and device drops, each reading once.

    The job's folder also gets the unprocessed input (``raw``), what cannot be used and
    why (``rejected``), the cleaned readings (``readings``), the totals (``serving``) and
    their records for a topic (``sensor_totals``).
    """
    use_utc(spark)
    base = run_dir(spark, "sensor_serving")
    log, drops = read_table(spark, data_dir, "sensor_log"), readings(spark, data_dir)
    log.write.parquet(f"{base}/raw/messages")
    drops.write.parquet(f"{base}/raw/drops")

    arrived = arrived_readings(log, drops)
    arrived.where(F.col("reason").isNotNull()).select("payload", "reason").write.parquet(f"{base}/rejected")
    S.distinct_readings(arrived.where(F.col("reason").isNull())).write.parquet(f"{base}/readings")

    cleaned = spark.read.parquet(f"{base}/readings")
    S.sensor_rollup(cleaned, counted=True).write.parquet(f"{base}/serving")
    totals = spark.read.parquet(f"{base}/serving")
    records = totals.select(F.col("serial_number").alias("key"), F.to_json(F.struct("*")).alias("value"))
    FileTopicSink(f"{base}/sensor_totals", topic="sensor_totals").write_batch(records, 0)
    return totals


def batch_sensor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the device drops into the processing zone with the stream schema.

    The drop is read with the explicit sensor schema (columns outside it are
    not read), written as Parquet to a fresh processing-zone folder and read
    back from there.
    """
    from roadpulse.sources.drops import batch_ingest

    use_utc(spark)
    df = batch_ingest(spark, table_path(data_dir, "sensor_readings"), "parquet", schemas.SENSOR)
    target = f"{run_dir(spark, 'processing')}/sensor_readings"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.schema(schemas.SENSOR).parquet(target)


# Reference SQL (DuckDB, tables registered as views by name).  Sensor JSON:
# integer fields take only JSON integers in range, the speed any JSON number;
# text that is not one JSON object gives a row of nulls.
SENSOR_MESSAGES_SQL = r"""
WITH msg AS (
  SELECT "topic", "partition", "offset", "timestamp" AS arrival,
         CASE WHEN "value" IS NOT NULL THEN decode("value") END AS txt
  FROM sensor_log
), obj AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j FROM msg
), sensor AS (
  SELECT "topic", "partition", "offset", arrival,
    CASE WHEN json_type(j, '$.id') NOT IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN j ->> '$.id' END AS id,
    CASE WHEN json_type(j, '$.serial_number') NOT IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN j ->> '$.serial_number' END AS serial_number,
    CASE WHEN json_type(j, '$.message_number') IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> '$.message_number' AS INTEGER) END AS message_number,
    CASE WHEN json_type(j, '$.timestamp_seconds') IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> '$.timestamp_seconds' AS BIGINT) END AS timestamp_seconds,
    CASE WHEN json_type(j, '$.lane') IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> '$.lane' AS INTEGER) END AS lane,
    CASE WHEN json_type(j, '$.vehicle_class') IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> '$.vehicle_class' AS INTEGER) END AS vehicle_class,
    CASE WHEN json_type(j, '$.vehicle_volume') IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> '$.vehicle_volume' AS INTEGER) END AS vehicle_volume,
    CASE WHEN json_type(j, '$.vehicle_avg_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.vehicle_avg_speed')::DOUBLE END AS vehicle_avg_speed
  FROM obj
)
"""

SENSOR_ROLLUP_SQL = SENSOR_MESSAGES_SQL + """
SELECT serial_number, timestamp_seconds, vehicle_class,
       sum(vehicle_volume)::BIGINT AS total_volume, avg(vehicle_avg_speed) AS avg_speed
FROM sensor GROUP BY ALL
"""

SENSOR_ROLLUP_COUNTED_SQL = SENSOR_MESSAGES_SQL + """
SELECT serial_number, timestamp_seconds, vehicle_class,
       sum(vehicle_volume)::BIGINT AS total_volume, avg(vehicle_avg_speed) AS avg_speed, count(*) AS record_count
FROM sensor GROUP BY ALL
"""


def _windowed_rollup_sql(seconds: int) -> str:
    return SENSOR_MESSAGES_SQL + f"""
SELECT serial_number, vehicle_class,
       make_timestamp((timestamp_seconds // {seconds}) * {seconds} * 1000000) AS window_start,
       make_timestamp(((timestamp_seconds // {seconds}) * {seconds} + {seconds}) * 1000000) AS window_end,
       sum(vehicle_volume)::BIGINT AS total_volume, avg(vehicle_avg_speed) AS avg_speed, count(*) AS record_count
FROM sensor WHERE timestamp_seconds IS NOT NULL GROUP BY ALL
"""


SENSOR_WINDOWED_ROLLUP_5S_SQL = _windowed_rollup_sql(5)
SENSOR_WINDOWED_ROLLUP_1S_SQL = _windowed_rollup_sql(1)

LANE_FLOW_SQL = SENSOR_MESSAGES_SQL + """
SELECT serial_number, lane, make_timestamp((timestamp_seconds // 60) * 60 * 1000000) AS window_start,
       sum(vehicle_volume)::BIGINT AS vehicles, (sum(vehicle_volume) * 60)::BIGINT AS hourly_rate
FROM sensor WHERE timestamp_seconds IS NOT NULL GROUP BY ALL
"""

DEVICE_READINGS_ROLLUP_SQL = """
SELECT serial_number, timestamp_seconds, vehicle_class,
       sum(vehicle_volume)::BIGINT AS total_volume, avg(vehicle_avg_speed) AS avg_speed
FROM sensor_readings GROUP BY ALL
"""

DEVICE_ROW_COUNTS_SQL = "SELECT device, count(*) AS row_count FROM sensor_readings GROUP BY device"

TIME_KEY_SQL = """
lpad((((timestamp_seconds % 86400) + 86400) % 86400 // 3600)::VARCHAR, 2, '0') || ':' ||
lpad(((((timestamp_seconds % 86400) + 86400) % 86400 % 3600) // 60)::VARCHAR, 2, '0') || ':' ||
lpad((((timestamp_seconds % 86400) + 86400) % 60)::VARCHAR, 2, '0')
"""

TIME_KEY_COLUMN_SQL = f"SELECT id, source_file, timestamp_seconds, {TIME_KEY_SQL} AS time_key FROM sensor_readings"

EPOCH_TO_EVENT_TIME_SQL = """
SELECT id, source_file, timestamp_seconds, make_timestamp(timestamp_seconds * 1000000) AS event_time
FROM sensor_readings
"""

TIME_OF_DAY_SLICE_SQL = """
SELECT * FROM sensor_readings WHERE ((timestamp_seconds % 86400) + 86400) % 86400 = 27000
"""

SPEED_TREND_SQL = """
WITH w AS (
  SELECT serial_number, (timestamp_seconds // 60) * 60 AS ws,
         avg(vehicle_avg_speed) AS mean_speed,
         sum(vehicle_volume * vehicle_avg_speed) FILTER (WHERE vehicle_volume IS NOT NULL AND vehicle_avg_speed IS NOT NULL) AS vs,
         sum(vehicle_volume) FILTER (WHERE vehicle_volume IS NOT NULL AND vehicle_avg_speed IS NOT NULL) AS v
  FROM sensor_readings WHERE serial_number IS NOT NULL AND timestamp_seconds IS NOT NULL
  GROUP BY ALL
)
SELECT serial_number, make_timestamp(ws * 1000000) AS window_start, mean_speed,
       CASE WHEN v <> 0 THEN vs / v END AS weighted_speed,
       mean_speed - lag(mean_speed) OVER (PARTITION BY serial_number ORDER BY ws) AS change,
       avg(mean_speed) OVER (PARTITION BY serial_number ORDER BY ws RANGE BETWEEN 120 PRECEDING AND CURRENT ROW) AS trailing_mean
FROM w
"""

# Comma-separated sensor lines (continuing the CTEs above): eight cells, not
# starting with '{'; blank cells and cells that are not of the column's type are null.
SENSOR_CSV_CTES = r"""
, cells AS (
  SELECT "topic", "partition", "offset", string_split(txt, ',') AS c FROM msg
  WHERE NOT starts_with(txt, '{') AND len(string_split(txt, ',')) = 8
), csv AS (
  SELECT "topic", "partition", "offset",
    CASE WHEN trim(c[1]) <> '' THEN c[1] END AS id,
    CASE WHEN trim(c[2]) <> '' THEN c[2] END AS serial_number,
    CASE WHEN regexp_full_match(trim(c[3]), '[+-]?\d+') THEN try_cast(trim(c[3]) AS INTEGER) END AS message_number,
    CASE WHEN regexp_full_match(trim(c[4]), '[+-]?\d+') THEN try_cast(trim(c[4]) AS BIGINT) END AS timestamp_seconds,
    CASE WHEN regexp_full_match(trim(c[5]), '[+-]?\d+') THEN try_cast(trim(c[5]) AS INTEGER) END AS lane,
    CASE WHEN regexp_full_match(trim(c[6]), '[+-]?\d+') THEN try_cast(trim(c[6]) AS INTEGER) END AS vehicle_class,
    CASE WHEN regexp_full_match(trim(c[7]), '[+-]?\d+') THEN try_cast(trim(c[7]) AS INTEGER) END AS vehicle_volume,
    CASE WHEN trim(c[8]) <> '' THEN try_cast(trim(c[8]) AS DOUBLE) END AS vehicle_avg_speed
  FROM cells
)
"""

PARSE_SENSOR_CSV_MESSAGES_SQL = SENSOR_MESSAGES_SQL + SENSOR_CSV_CTES + """
SELECT "topic", "partition", "offset", id, serial_number, message_number, timestamp_seconds, lane,
       vehicle_class, vehicle_volume, vehicle_avg_speed
FROM csv
"""

SENSOR_REASONS_SQL = SENSOR_MESSAGES_SQL + SENSOR_CSV_CTES + r"""
SELECT o."topic", o."partition", o."offset", o.arrival,
  CASE WHEN o.j IS NOT NULL THEN 'json' WHEN c."offset" IS NOT NULL THEN 'csv' END AS format,
  CASE
    WHEN o.txt IS NULL OR regexp_full_match(o.txt, '\s*') THEN 'empty'
    WHEN o.j IS NULL AND c."offset" IS NULL THEN 'malformed'
    WHEN o.j IS NOT NULL AND (s.serial_number IS NULL OR s.timestamp_seconds IS NULL) THEN 'missing_required'
    WHEN o.j IS NULL AND (c.serial_number IS NULL OR c.timestamp_seconds IS NULL) THEN 'missing_required'
  END AS reason
FROM obj o
JOIN sensor s ON s."topic" = o."topic" AND s."partition" = o."partition" AND s."offset" = o."offset"
LEFT JOIN csv c ON c."topic" = o."topic" AND c."partition" = o."partition" AND c."offset" = o."offset"
"""

SENSOR_DEAD_LETTERS_SQL = (
    """SELECT "topic", "partition", "offset", format, CASE WHEN reason IS NULL THEN 'valid' ELSE 'dead' END AS status, reason
FROM ("""
    + SENSOR_REASONS_SQL
    + ")"
)

PARSE_SENSOR_MESSAGES_SQL = SENSOR_MESSAGES_SQL + """
SELECT "topic", "partition", "offset", id, serial_number, message_number, timestamp_seconds, lane,
       vehicle_class, vehicle_volume, vehicle_avg_speed
FROM sensor
"""

FORMAT_READING_LINES_SQL = f"""
SELECT id, device,
  '[' || {TIME_KEY_SQL.strip()} || '] TIME ' || timestamp_seconds::VARCHAR || ' DEVICE ' || device ||
  ' SENDING: Speed ' || CASE WHEN isnan(vehicle_avg_speed) THEN 'NaN' ELSE vehicle_avg_speed::VARCHAR END ||
  ' km/h, Volume ' || vehicle_volume::VARCHAR AS line
FROM sensor_readings
"""

BATCH_SENSOR_INGEST_SQL = """
SELECT id, serial_number, message_number, timestamp_seconds, lane, vehicle_class, vehicle_volume, vehicle_avg_speed
FROM sensor_readings
"""
