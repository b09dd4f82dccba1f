"""Jobs over the archived telemetry topic (``telemetry_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import alerts as A
from roadpulse.operators import metrics as M
from roadpulse.operators.metrics import METRIC_INPUT
from roadpulse.operators import monitoring as Mon
from roadpulse.operators import quality as Q
from roadpulse.operators.parse import SOURCE_COLUMNS, parse_telemetry, with_event_time
from roadpulse.session import use_utc
from roadpulse.sources.tables import read_table


def telemetry_rows(
    spark: SparkSession,
    data_dir: str,
    keep: tuple[str, ...] = (),
    arrival: bool = False,
    fields: tuple[str, ...] | None = None,
) -> DataFrame:
    """Parsed telemetry messages with their event time; re-sent copies stay.

    With ``arrival`` the envelope timestamp is kept as ``arrival`` (the payload
    has a ``timestamp`` field of its own); ``fields`` limits the parse.
    """
    use_utc(spark)
    log = read_table(spark, data_dir, "telemetry_log")
    if arrival:
        log = log.withColumnRenamed("timestamp", "arrival")
        keep = (*keep, "arrival")
    return with_event_time(parse_telemetry(log, keep, fields))


def segment_metrics(spark: SparkSession, data_dir: str, dates: list | None = None) -> DataFrame:
    """Average speed, message count and slow share per segment and 2-minute window (of chosen UTC dates)."""
    rows = telemetry_rows(spark, data_dir, fields=METRIC_INPUT)
    if dates is not None:
        # No window spans midnight.  A filter on the windows would parse each message's time several times more.
        rows = rows.where(F.to_date("event_time").isin([F.lit(d).cast("date") for d in dates]))
    return M.segment_metrics(rows)


def segment_metrics_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment metrics as published: window bounds as text, integer count."""
    return M.flatten_window(segment_metrics(spark, data_dir))


def percent_slow_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow-message share per segment over the whole log."""
    return M.percent_slow_by_segment(telemetry_rows(spark, data_dir, fields=METRIC_INPUT))


def latest_segment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest window metrics per segment: the table a lookup service serves."""
    return M.latest_per_key(segment_metrics(spark, data_dir), "road_segment_id")


def distinct_vehicle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vehicles per segment and 2-minute window."""
    return M.distinct_vehicle_estimate(telemetry_rows(spark, data_dir, fields=(*METRIC_INPUT, "vehicle_id")))


def parse_telemetry_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry messages landed as typed rows, identified by topic, partition, offset."""
    use_utc(spark)
    return parse_telemetry(read_table(spark, data_dir, "telemetry_log"), SOURCE_COLUMNS)


def text_to_timestamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of each telemetry message from its timestamp text."""
    rows = telemetry_rows(spark, data_dir, SOURCE_COLUMNS, fields=("timestamp",))
    return rows.select(*SOURCE_COLUMNS, F.col("timestamp").alias("timestamp_text"), "event_time")


def validate_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which required telemetry fields each message lacks."""
    use_utc(spark)
    parsed = parse_telemetry(read_table(spark, data_dir, "telemetry_log"), SOURCE_COLUMNS)
    return Q.validate_required(parsed).select(*SOURCE_COLUMNS, "missing_fields", "is_valid")


def clean_normalize_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed, typed telemetry rows that carry a vehicle, an event time and a segment."""
    use_utc(spark)
    parsed = parse_telemetry(read_table(spark, data_dir, "telemetry_log"), SOURCE_COLUMNS)
    return Q.clean_telemetry(parsed, SOURCE_COLUMNS)


def telemetry_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the telemetry topic: dead letters with payload and reason to
    ``dlq_traffic_stream``, valid messages on to the metrics input.

    Runs the streaming router over the archived topic and reads both outputs
    back as one status row per message.
    """
    from roadpulse.plans.routing import route_topic

    return route_topic(spark, data_dir, "telemetry_log", "telemetry")


def sustained_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for segments slow in three adjacent 2-minute windows."""
    return A.sustained_congestion(segment_metrics(spark, data_dir))


def processing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window-to-output latency per segment, taking each window's last arrival
    as the moment its result is emitted."""
    rows = telemetry_rows(spark, data_dir, arrival=True, fields=METRIC_INPUT)
    windows = M.segment_metrics(rows, extra=[F.max("arrival").alias("emitted_at")])
    return Mon.processing_latency(windows)


# Reference SQL (DuckDB, tables registered as views by name) stating what the
# telemetry queries return.  Parsed messages: a value that is one JSON object
# gives its fields; text fields take text and numbers, numeric fields
# only JSON numbers; event time only for date-time text with an optional
# fraction and Z or +HH:MM offset.
TELEMETRY_MESSAGES_SQL = r"""
WITH msg AS (
  SELECT "topic", "partition", "offset", "timestamp" AS arrival,
         CASE WHEN "value" IS NOT NULL THEN decode("value") END AS txt
  FROM telemetry_log
), obj AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j FROM msg
), tel AS (
  SELECT "topic", "partition", "offset", arrival, txt, j IS NOT NULL AS is_obj,
    CASE WHEN json_type(j, '$.vehicle_id') NOT IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN j ->> '$.vehicle_id' END AS vehicle_id,
    CASE WHEN json_type(j, '$.timestamp') NOT IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN j ->> '$.timestamp' END AS "timestamp",
    CASE WHEN json_type(j, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.lat')::DOUBLE END AS lat,
    CASE WHEN json_type(j, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.lon')::DOUBLE END AS lon,
    CASE WHEN json_type(j, '$.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.speed')::DOUBLE END AS speed,
    CASE WHEN json_type(j, '$.heading') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.heading')::DOUBLE END AS heading,
    CASE WHEN json_type(j, '$.road_segment_id') NOT IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN j ->> '$.road_segment_id' END AS road_segment_id,
    CASE WHEN json_type(j, '$.weather_code') NOT IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN j ->> '$.weather_code' END AS weather_code
  FROM obj
), events AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$')
                   THEN try_cast("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                   ELSE try_cast("timestamp" AS TIMESTAMP) END
    END AS event_time
  FROM tel
), windows AS (
  SELECT road_segment_id,
         make_timestamp((epoch_us(event_time) // 120000000) * 120000000) AS window_start,
         make_timestamp((epoch_us(event_time) // 120000000) * 120000000 + 120000000) AS window_end,
         avg(speed) AS avg_speed,
         count(*)::INTEGER AS vehicle_count,
         (count(*) FILTER (WHERE speed < 20))::DOUBLE / count(*) AS percent_slow
  FROM events WHERE event_time IS NOT NULL
  GROUP BY ALL
)
"""

SEGMENT_METRICS_SQL = TELEMETRY_MESSAGES_SQL + "SELECT * FROM windows"

SEGMENT_METRICS_WIRE_SQL = TELEMETRY_MESSAGES_SQL + """
SELECT road_segment_id, strftime(window_start, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(window_end, '%Y-%m-%d %H:%M:%S') AS window_end, avg_speed, vehicle_count, percent_slow
FROM windows
"""

PERCENT_SLOW_BY_SEGMENT_SQL = TELEMETRY_MESSAGES_SQL + """
SELECT road_segment_id, count(*) AS messages, count(*) FILTER (WHERE speed < 20) AS slow,
       (count(*) FILTER (WHERE speed < 20))::DOUBLE / count(*) AS percent_slow
FROM events WHERE event_time IS NOT NULL GROUP BY road_segment_id
"""

LATEST_SEGMENT_STATE_SQL = TELEMETRY_MESSAGES_SQL + """
SELECT * FROM windows
QUALIFY row_number() OVER (PARTITION BY road_segment_id ORDER BY window_start DESC) = 1
"""

TEXT_TO_TIMESTAMP_PARSE_SQL = TELEMETRY_MESSAGES_SQL + """
SELECT "topic", "partition", "offset", "timestamp" AS timestamp_text, event_time FROM events
"""

VALIDATE_REQUIRED_FIELDS_SQL = TELEMETRY_MESSAGES_SQL + """
SELECT "topic", "partition", "offset",
       concat_ws(',', CASE WHEN vehicle_id IS NULL THEN 'vehicle_id' END,
                      CASE WHEN "timestamp" IS NULL THEN 'timestamp' END,
                      CASE WHEN road_segment_id IS NULL THEN 'road_segment_id' END) AS missing_fields,
       vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL AND road_segment_id IS NOT NULL AS is_valid
FROM events
"""

TELEMETRY_REASONS_SQL = TELEMETRY_MESSAGES_SQL + r"""
SELECT "topic", "partition", "offset", arrival, CASE
    WHEN txt IS NULL OR regexp_full_match(txt, '\s*') THEN 'empty'
    WHEN NOT is_obj THEN 'malformed'
    WHEN vehicle_id IS NULL OR "timestamp" IS NULL OR road_segment_id IS NULL THEN 'missing_required'
    WHEN event_time IS NULL THEN 'bad_timestamp'
  END AS reason
FROM events
"""

TELEMETRY_DEAD_LETTERS_SQL = (
    """SELECT "topic", "partition", "offset", CASE WHEN reason IS NULL THEN 'valid' ELSE 'dead' END AS status, reason
FROM ("""
    + TELEMETRY_REASONS_SQL
    + ")"
)

PARSE_TELEMETRY_MESSAGES_SQL = TELEMETRY_MESSAGES_SQL + """
SELECT "topic", "partition", "offset", vehicle_id, "timestamp", lat, lon, speed, heading, road_segment_id, weather_code
FROM events
"""

CLEAN_NORMALIZE_TELEMETRY_SQL = TELEMETRY_MESSAGES_SQL + r"""
, stripped AS (
  SELECT "topic", "partition", "offset", lat, lon, speed, heading,
    nullif(regexp_replace(vehicle_id, '^\s+|\s+$', '', 'g'), '') AS vehicle_id,
    nullif(regexp_replace("timestamp", '^\s+|\s+$', '', 'g'), '') AS ts,
    nullif(regexp_replace(road_segment_id, '^\s+|\s+$', '', 'g'), '') AS road_segment_id,
    nullif(regexp_replace(weather_code, '^\s+|\s+$', '', 'g'), '') AS weather
  FROM tel
), cleaned AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN CASE WHEN regexp_matches(ts, '(Z|[+-]\d{2}:\d{2})$')
                   THEN try_cast(ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                   ELSE try_cast(ts AS TIMESTAMP) END
    END AS event_time,
    CASE WHEN regexp_full_match(weather, '[+-]?\d+') THEN try_cast(weather AS INTEGER) END AS weather_code
  FROM stripped
)
SELECT "topic", "partition", "offset", vehicle_id, event_time, lat, lon, speed, heading, road_segment_id, weather_code
FROM cleaned
WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL AND road_segment_id IS NOT NULL
"""

SUSTAINED_CONGESTION_SQL = TELEMETRY_MESSAGES_SQL + """
SELECT w.road_segment_id, w2.window_start AS run_start, w.window_end AS run_end
FROM windows w
JOIN windows w1 ON w1.road_segment_id IS NOT DISTINCT FROM w.road_segment_id
               AND w1.window_start = w.window_start - INTERVAL 2 MINUTE
JOIN windows w2 ON w2.road_segment_id IS NOT DISTINCT FROM w.road_segment_id
               AND w2.window_start = w.window_start - INTERVAL 4 MINUTE
WHERE w.percent_slow > 0.6 AND w1.percent_slow > 0.6 AND w2.percent_slow > 0.6
"""

PROCESSING_LATENCY_SQL = TELEMETRY_MESSAGES_SQL + """
SELECT road_segment_id, count(*) AS windows, avg(latency_ms) AS mean_ms, max(latency_ms) AS max_ms,
       (count(*) FILTER (WHERE latency_ms <= 5000))::DOUBLE / count(*) AS within_sla
FROM (
  SELECT road_segment_id,
         epoch_us(max(arrival)) // 1000 - ((epoch_us(event_time) // 120000000) * 120000000 + 120000000) // 1000 AS latency_ms
  FROM events WHERE event_time IS NOT NULL
  GROUP BY road_segment_id, (epoch_us(event_time) // 120000000)
)
GROUP BY road_segment_id
"""
