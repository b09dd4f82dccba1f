"""Streaming jobs run over the archived topics.

Each job streams a topic log (read as a growing folder of broker records),
drains what is available (``availableNow``), waits for the query and reads
the sink back.  Sinks keep one folder per micro-batch id, and update-mode
changelogs are reduced to the newest row per key by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse import schemas
from roadpulse.plans.model import CONGESTION_FEATURES_SQL
from roadpulse.plans.sensors import SENSOR_ROLLUP_SQL, SENSOR_WINDOWED_ROLLUP_5S_SQL
from roadpulse.plans.telemetry import LATEST_SEGMENT_STATE_SQL, SUSTAINED_CONGESTION_SQL, TELEMETRY_MESSAGES_SQL
from roadpulse.operators import metrics as M
from roadpulse.operators import model as ML
from roadpulse.sinks.storage import start_metrics_store
from roadpulse.sinks.topics import ConsoleSink, FileTopicSink, KafkaTopicSink, SnapshotSink, StoredTopic, last_per_key
from roadpulse.session import run_dir, use_utc
from roadpulse.sources.tables import table_path
from roadpulse.sources.topics import ArchivedTopic, KafkaTopic
from roadpulse.streaming import jobs as J
from roadpulse.streaming.alerts import standing_alerts, start_congestion_alerts
from roadpulse.streaming.reliability import start_dead_letter_router
from roadpulse.streaming.serving import read_congestion_serving, start_congestion_serving

DRAIN = {"availableNow": True}
#: Files of a log in one printed micro-batch, whose rows all pass through the driver.
PRINTED_FILES = 8

WIRE_METRIC = T.StructType(
    [
        T.StructField("road_segment_id", T.StringType()),
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("avg_speed", T.DoubleType()),
        T.StructField("vehicle_count", T.IntegerType()),
        T.StructField("percent_slow", T.DoubleType()),
    ]
)


def _topic(data_dir: str, log: str) -> ArchivedTopic:
    return ArchivedTopic(table_path(data_dir, log))


def decode_metric_records(published: DataFrame) -> DataFrame:
    """Decode keyed JSON metric records into key plus the six wire fields."""
    msg = F.from_json(F.col("value").cast("string"), WIRE_METRIC)
    return published.select(F.col("key").cast("string").alias("key"), msg.alias("_m"), "batch_id").select(
        "key", "_m.*", "batch_id"
    )


def segment_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry topic to keyed JSON metrics (update mode); the newest record per window."""
    use_utc(spark)
    base = run_dir(spark, "segment_metrics_stream")
    sink = FileTopicSink(f"{base}/segment_metrics", topic="segment_metrics")
    J.start_segment_metrics(spark, _topic(data_dir, "telemetry_log"), sink, f"{base}/checkpoint", DRAIN).awaitTermination()
    decoded = decode_metric_records(sink.read(spark))
    return last_per_key(decoded, ["road_segment_id", "window_start"]).select(
        "key", "road_segment_id", "window_start", "window_end", "avg_speed", "vehicle_count", "percent_slow"
    )


def segment_metrics_kafka_round_trip(
    spark: SparkSession, data_dir: str, servers: str | None = None, topic: str = "segment_metrics"
) -> DataFrame:
    """Segment metrics published to a topic of the broker ``servers`` and read back from its earliest offset.

    Of the states of a window, the one with the most messages is the newest, whatever
    partitions its records lie in.  Records that earlier runs left on the topic don't
    count.  Without ``servers`` a stored log with the same record fields stands in.
    """
    use_utc(spark)
    base = run_dir(spark, "metrics_round_trip")
    run = base.rsplit("/", 1)[-1]
    if servers:
        sink, source = KafkaTopicSink(servers, topic), KafkaTopic(servers, topic, "earliest", {"includeHeaders": "true"})
    else:
        sink = source = StoredTopic(f"{base}/{topic}", topic)
    log = _topic(data_dir, "telemetry_log")
    J.start_segment_metrics(spark, log, sink, f"{base}/checkpoint", DRAIN, run=run).awaitTermination()
    records = J.of_run(source.read_batch(spark), run).select("key", "value", F.lit(0).alias("batch_id"))
    states = decode_metric_records(records).drop("batch_id").withColumn("seen", F.col("vehicle_count"))
    return last_per_key(states, ["key", "road_segment_id", "window_start"], "seen")


def stream_final_windows(spark: SparkSession, data_dir: str, delay: str = "2 minutes") -> DataFrame:
    """Segment windows emitted once each after a watermark delay (append mode)."""
    use_utc(spark)
    base = run_dir(spark, "final_windows")
    sink = FileTopicSink(f"{base}/final_windows")
    J.start_final_windows(spark, _topic(data_dir, "telemetry_log"), sink, f"{base}/checkpoint", delay, DRAIN).awaitTermination()
    return sink.read(spark).drop("batch_id")


def sustained_congestion_stream(spark: SparkSession, data_dir: str, delay: str = "2 minutes") -> DataFrame:
    """Live three-window congestion alerts from final windows."""
    use_utc(spark)
    base = run_dir(spark, "sustained_congestion_stream")
    sink = FileTopicSink(f"{base}/alerts")
    J.start_sustained_congestion(spark, _topic(data_dir, "telemetry_log"), sink, f"{base}/checkpoint", delay, DRAIN).awaitTermination()
    return sink.read(spark).drop("batch_id")


def congestion_alert_topic(spark: SparkSession, data_dir: str, topic: str = "congestion_alerts") -> DataFrame:
    """The alerts that stand on the alert topic once the telemetry log is drained.

    One job publishes segment metrics, and again when late messages change a window; a
    second one reads them and publishes notices of alerts raised and withdrawn.
    """
    use_utc(spark)
    base = run_dir(spark, "congestion_alerts")
    metrics, alerts = FileTopicSink(f"{base}/segment_metrics", topic="segment_metrics"), FileTopicSink(f"{base}/{topic}", topic=topic)
    J.start_segment_metrics(spark, _topic(data_dir, "telemetry_log"), metrics, f"{base}/checkpoints/metrics", DRAIN).awaitTermination()
    published = ArchivedTopic(f"{metrics.path}/batch_id=*")
    start_congestion_alerts(spark, published, alerts, f"{base}/checkpoints/alerts", DRAIN).awaitTermination()
    return standing_alerts(alerts.read(spark, "key string, value string, batch_id int"))


def stream_congestion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features from the telemetry stream in update mode; newest row per window."""
    use_utc(spark)
    base = run_dir(spark, "stream_congestion_features")
    sink = FileTopicSink(f"{base}/features")
    envelopes = _topic(data_dir, "telemetry_log").read_stream(spark)
    features = ML.congestion_features(J.telemetry_events(envelopes, fields=(*J.METRIC_INPUT, "weather_code")))
    sink.start(features, f"{base}/checkpoint", "update", DRAIN, "congestion_features").awaitTermination()
    return last_per_key(sink.read(spark), ["road_segment_id", "window_start"])


def stream_latest_segment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving snapshot of the newest window per segment, kept by the stream."""
    use_utc(spark)
    base = run_dir(spark, "latest_segment_state")
    sink = SnapshotSink(f"{base}/snapshot")
    J.start_latest_state_snapshot(spark, _topic(data_dir, "telemetry_log"), sink, f"{base}/checkpoint", DRAIN).awaitTermination()
    return sink.read(spark)


def stream_sensor_windowed_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-second sensor roll-up from the sensor stream (update mode); newest row per window."""
    use_utc(spark)
    base = run_dir(spark, "sensor_windowed_rollup")
    sink = FileTopicSink(f"{base}/rollup")
    J.start_sensor_windowed_rollup(
        spark, _topic(data_dir, "sensor_log"), sink, f"{base}/checkpoint", "5 seconds", None, DRAIN
    ).awaitTermination()
    return last_per_key(sink.read(spark), ["serial_number", "vehicle_class", "window_start"])


def sensor_rollup_available_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the sensor backlog and emit the complete roll-up table, then stop."""
    use_utc(spark)
    base = run_dir(spark, "sensor_rollup")
    sink = SnapshotSink(f"{base}/rollup")
    J.start_sensor_rollup(spark, _topic(data_dir, "sensor_log"), sink, f"{base}/checkpoint").awaitTermination()
    return sink.read(spark)


def counter_doubling_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter messages doubled and re-encoded, one output per input, re-parsed.

    Each published record keeps the position of its source message.
    """
    use_utc(spark)
    base = run_dir(spark, "counter_doubling")
    sink = FileTopicSink(f"{base}/output-topic")
    records = J.doubled_counter_records(_topic(data_dir, "counter_log").read_stream(spark))
    sink.start(records, f"{base}/checkpoint", "append", DRAIN, "counter_doubling").awaitTermination()
    parsed = F.from_json(F.col("value"), schemas.COUNTER)
    return sink.read(spark).select("topic", "partition", "offset", "value", parsed.alias("_p")).select(
        "topic", "partition", "offset", "value", "_p.*"
    )


def counter_console_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters with 64-bit fields and a doubled column, printed per micro-batch."""
    use_utc(spark)
    base = run_dir(spark, "counter_console")
    sink = ConsoleSink(record=f"{base}/printed")
    topic = ArchivedTopic(table_path(data_dir, "counter_log"), max_files_per_trigger=PRINTED_FILES)
    J.start_counter_console(spark, topic, sink, f"{base}/checkpoint", DRAIN).awaitTermination()
    return sink.read(spark).drop("batch_id")


def topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counter message copied, key and value unchanged, to out-topic."""
    use_utc(spark)
    base = run_dir(spark, "topic_relay")
    sink = FileTopicSink(f"{base}/out-topic", topic="out-topic")
    J.start_topic_relay(spark, _topic(data_dir, "counter_log"), sink, f"{base}/checkpoint", DRAIN).awaitTermination()
    return sink.read(spark).select(F.col("source_topic").alias("topic"), "partition", "offset", "key", "value")


def raw_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the three topics appended unparsed to the raw zone by arrival date."""
    use_utc(spark)
    base = run_dir(spark, "raw_archive")
    path = f"{base}/raw"
    topics = [_topic(data_dir, log) for log in ("telemetry_log", "sensor_log", "counter_log")]
    J.start_raw_archive(spark, topics, path, f"{base}/checkpoint", "parquet", DRAIN).awaitTermination()
    schema = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, arrival_date date"
    return spark.read.schema(schema).parquet(path)


def _scored_topic(spark: SparkSession, data_dir: str, telemetry: ArchivedTopic, base: str) -> tuple[FileTopicSink, FileTopicSink]:
    """Publish segment metrics and score them off their topic; the topics of metrics and scores."""
    from roadpulse.plans.model import saved_model

    model = saved_model(spark, data_dir)
    metrics = FileTopicSink(f"{base}/segment_metrics", topic="segment_metrics")
    scores = FileTopicSink(f"{base}/congestion_scores", topic="congestion_scores")
    J.start_segment_metrics(spark, telemetry, metrics, f"{base}/checkpoints/metrics", DRAIN).awaitTermination()
    published = ArchivedTopic(f"{metrics.path}/batch_id=*")
    J.start_congestion_scoring(spark, published, scores, model, f"{base}/checkpoints/scores", DRAIN).awaitTermination()
    return metrics, scores


def congestion_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the metrics topic with the saved model and publish to congestion_scores."""
    use_utc(spark)
    _, scores = _scored_topic(spark, data_dir, _topic(data_dir, "telemetry_log"), run_dir(spark, "congestion_scoring"))
    fields = ["road_segment_id", "window_start", "vehicle_count", "probability", "prediction"]
    return last_per_key(scores.read(spark).select(fields), fields[:2], "vehicle_count")


def live_congestion_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole live job: valid telemetry to metrics, metrics to scores, both in a serving table.

    Unusable messages go to the dead-letter topic.  Streams with checkpoints of their own
    publish the metrics, score them, store their history by segment and date, and take
    new metrics and scores over into the serving table with each micro-batch.
    """
    use_utc(spark)
    base = run_dir(spark, "live_congestion")
    routed = FileTopicSink(f"{base}/routed", by_topic=True)
    start_dead_letter_router(
        spark, _topic(data_dir, "telemetry_log"), routed, f"{base}/checkpoints/router", trigger=DRAIN
    ).awaitTermination()
    valid = ArchivedTopic(f"{routed.path}/batch_id=*/topic=valid_traffic_stream")
    published, scores = (ArchivedTopic(f"{sink.path}/batch_id=*") for sink in _scored_topic(spark, data_dir, valid, base))
    history = J.decode_metrics(published.read_stream(spark))
    start_metrics_store(history, f"{base}/history", f"{base}/checkpoints/history", DRAIN).awaitTermination()
    table = f"{base}/serving"
    start_congestion_serving(spark, published, scores, table, f"{base}/checkpoints/serving", DRAIN).awaitTermination()
    return read_congestion_serving(spark, table)


def sensor_windowed_rollup_final(spark: SparkSession, data_dir: str, delay: str = "10 seconds") -> DataFrame:
    """5-second sensor roll-up emitted once per window after a watermark delay.

    The long-running form of the windowed roll-up: append mode, closed windows
    leave the state store, readings later than ``delay`` behind the newest
    reading are dropped.  Windows still open when the backlog ends are not
    emitted.
    """
    use_utc(spark)
    base = run_dir(spark, "sensor_windowed_rollup_final")
    sink = FileTopicSink(f"{base}/rollup")
    J.start_sensor_windowed_rollup(
        spark, _topic(data_dir, "sensor_log"), sink, f"{base}/checkpoint", "5 seconds", delay, DRAIN
    ).awaitTermination()
    return sink.read(spark).drop("batch_id")



# Reference SQL (DuckDB, tables registered as views by name) for the stream
# jobs whose drained result equals a batch statement over the same log.
SEGMENT_METRICS_STREAM_SQL = TELEMETRY_MESSAGES_SQL + """
SELECT road_segment_id AS key, road_segment_id,
       strftime(window_start, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(window_end, '%Y-%m-%d %H:%M:%S') AS window_end, avg_speed, vehicle_count, percent_slow
FROM windows
"""

SEGMENT_METRICS_KAFKA_ROUND_TRIP_SQL = SEGMENT_METRICS_STREAM_SQL
STREAM_LATEST_SEGMENT_STATE_SQL = LATEST_SEGMENT_STATE_SQL
STREAM_CONGESTION_FEATURES_SQL = CONGESTION_FEATURES_SQL
STREAM_SENSOR_WINDOWED_ROLLUP_SQL = SENSOR_WINDOWED_ROLLUP_5S_SQL
SENSOR_ROLLUP_AVAILABLE_NOW_SQL = SENSOR_ROLLUP_SQL

CONGESTION_ALERT_TOPIC_SQL = "SELECT road_segment_id AS key, * FROM (" + SUSTAINED_CONGESTION_SQL + ")"

TOPIC_RELAY_SQL = 'SELECT "topic", "partition", "offset", "key", "value" FROM counter_log'

RAW_MESSAGE_ARCHIVE_SQL = """
SELECT "topic", "partition", "offset", "key", "value", "timestamp",
       CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS arrival_date
FROM (SELECT * FROM telemetry_log UNION ALL SELECT * FROM sensor_log UNION ALL SELECT * FROM counter_log)
"""

COUNTER_CONSOLE_STREAM_SQL = """
WITH obj AS (
  SELECT CASE WHEN "value" IS NOT NULL AND json_valid(decode("value")) AND json_type(decode("value")::JSON) = 'OBJECT'
              THEN decode("value")::JSON END AS j
  FROM counter_log
), fields AS (
  SELECT
    CASE WHEN json_type(j, '$.event_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> '$.event_id' AS BIGINT) END AS event_id,
    CASE WHEN json_type(j, '$.event_value') IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> '$.event_value' AS BIGINT) END AS event_value,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> '$.timestamp' AS BIGINT) END AS "timestamp"
  FROM obj
)
SELECT event_id, event_value, "timestamp", event_value * 2 AS event_value_doubled FROM fields
"""
