"""Streaming jobs over telemetry, sensor and counter topics."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions import encode_json, epoch_to_timestamp
from roadpulse.operators import metrics as M
from roadpulse.operators import model as ML
from roadpulse.operators import sensors as S
from roadpulse.operators.parse import parse_counter, parse_counter_long, parse_sensor, parse_telemetry, with_event_time
from roadpulse.schemas import SEGMENT_METRIC
from roadpulse.sinks.storage import start_metrics_store
from roadpulse.sources.topics import KafkaTopic

METRIC_FIELDS = ["road_segment_id", "window_start", "window_end", "avg_speed", "vehicle_count", "percent_slow"]


def from_earliest(source):
    """The source read from its earliest offset on a query's first run.

    Later runs continue from the checkpointed offsets whatever this says.
    """
    if isinstance(source, KafkaTopic) and source.starting_offsets == "latest":
        return replace(source, starting_offsets="earliest")
    return source


METRIC_INPUT = M.METRIC_INPUT


def telemetry_events(
    envelopes: DataFrame, watermark: str | None = None, fields: tuple[str, ...] | None = METRIC_INPUT
) -> DataFrame:
    """Parsed telemetry with event times, optionally watermarked by ``watermark``.

    By default only the fields the window metrics read are parsed.
    """
    events = with_event_time(parse_telemetry(envelopes, fields=fields))
    return events.withWatermark("event_time", watermark) if watermark else events


def keyed_metric_records(metrics: DataFrame, run: str | None = None) -> DataFrame:
    """Wire records: the segment as key and the six metric fields as JSON value.

    ``run`` marks the records in a header, so that readers of a topic that outlives
    its jobs can leave out what earlier runs published.
    """
    wire = M.flatten_window(metrics)
    records = wire.select(F.col("road_segment_id").alias("key"), encode_json(*METRIC_FIELDS).alias("value"))
    if run is None:
        return records
    return records.withColumn("headers", F.array(F.struct(F.lit("run").alias("key"), F.lit(run).cast("binary").alias("value"))))


def of_run(records: DataFrame, run: str) -> DataFrame:
    """The records of a topic, read with their headers, that ``run`` published."""
    return records.where(F.exists("headers", lambda h: (h["key"] == "run") & (h["value"] == F.lit(run).cast("binary"))))


def start_segment_metrics(
    spark: SparkSession,
    source,
    sink,
    checkpoint: str,
    trigger: dict | None = None,
    duration: str = M.DEFAULT_DURATION,
    slow_below: float = M.DEFAULT_SLOW_BELOW,
    run: str | None = None,
) -> StreamingQuery:
    """Telemetry topic to keyed JSON segment metrics, in update mode.

    Without a watermark every micro-batch re-emits each window it changed,
    however late the data; the aggregate state is kept in the checkpoint.
    """
    metrics = M.segment_metrics(telemetry_events(source.read_stream(spark)), duration, slow_below)
    return sink.start(keyed_metric_records(metrics, run), checkpoint, "update", trigger, "segment_metrics")


def final_segment_metrics(
    envelopes: DataFrame, delay: str = "2 minutes", duration: str = M.DEFAULT_DURATION, slow_below: float = M.DEFAULT_SLOW_BELOW
) -> DataFrame:
    """Segment metrics emitted once per window, after the watermark passes its end.

    Rows later than ``delay`` behind the newest event time are dropped and the
    window state is evicted once emitted.  Append mode.
    """
    return M.segment_metrics(telemetry_events(envelopes, delay), duration, slow_below)


def start_live_metrics_store(
    spark: SparkSession, source, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the metrics history current: late messages still correct the windows stored before."""
    metrics = M.segment_metrics(telemetry_events(source.read_stream(spark)))
    return start_metrics_store(metrics, path, checkpoint, trigger, "update")


def decode_metrics(records: DataFrame) -> DataFrame:
    """The six metric fields of keyed JSON records."""
    options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss"}
    return records.select(F.from_json(F.col("value").cast("string"), SEGMENT_METRIC, options).alias("m")).select("m.*")


def start_congestion_scoring(
    spark: SparkSession, source, sink, model, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Score the records of the metrics topic and publish the probabilities.

    Each state of a window is scored as published.  Scores carry its vehicle count,
    which only grows, so the newest score of a window is the one with the largest.
    """
    metrics = decode_metrics(source.read_stream(spark))
    fields = ("road_segment_id", "window_start", "vehicle_count")
    scores = ML.score(model, metrics, keep=fields).withColumn("vehicle_count", F.col("vehicle_count").cast("int"))
    records = scores.select(F.col("road_segment_id").alias("key"), F.to_json(F.struct("*")).alias("value"), "*")
    return sink.start(records, checkpoint, "append", trigger, "congestion_scoring")


def start_final_windows(
    spark: SparkSession, source, sink, checkpoint: str, delay: str = "2 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Stream final segment windows to a sink that accepts only finished rows."""
    final = final_segment_metrics(source.read_stream(spark), delay)
    return sink.start(final, checkpoint, "append", trigger, "final_windows")


def congestion_alerts_stream(
    envelopes: DataFrame,
    delay: str = "2 minutes",
    above: float = 0.6,
    windows: int = 3,
    duration: str = M.DEFAULT_DURATION,
    slow_below: float = M.DEFAULT_SLOW_BELOW,
) -> DataFrame:
    """Sustained-congestion alerts on a live stream (append mode).

    Final 2-minute windows are regrouped into sliding windows of three window
    lengths that advance by one; a sliding window holding three slow windows
    is a run of three adjacent slow windows and alerts at its end.
    """
    from roadpulse.functions.windows import duration_seconds, spark_duration

    width = duration_seconds(duration)
    events = telemetry_events(envelopes, delay)
    per_window = events.groupBy(F.window("event_time", spark_duration(duration)).alias("w"), "road_segment_id").agg(
        *M.metric_measures(slow_below)
    )
    slow = per_window.where(F.col("percent_slow") > F.lit(above))
    runs = slow.groupBy(
        F.window(F.window_time("w"), spark_duration(windows * width), spark_duration(width)).alias("run"),
        "road_segment_id",
    ).agg(F.count(F.lit(1)).alias("_slow"))
    return runs.where(F.col("_slow") == F.lit(windows)).select(
        "road_segment_id", F.col("run.start").alias("run_start"), F.col("run.end").alias("run_end")
    )


def start_sustained_congestion(
    spark: SparkSession, source, sink, checkpoint: str, delay: str = "2 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Publish alert rows for notification as runs of slow windows complete."""
    alerts = congestion_alerts_stream(source.read_stream(spark), delay)
    return sink.start(alerts, checkpoint, "append", trigger, "sustained_congestion")


def start_latest_state_snapshot(
    spark: SparkSession, source, sink, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep a small serving table of the newest window per segment.

    The window aggregate runs in update mode; each micro-batch merges its
    changed windows into the previous snapshot and overwrites the snapshot
    with one row per segment.  The snapshot is one row per segment, so it
    stays small however long the stream runs.
    """
    metrics = M.segment_metrics(telemetry_events(source.read_stream(spark)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changed = M.latest_per_key(batch, "road_segment_id")
        # A replayed batch merges into the snapshot before it, not into its own output.
        if any(b < batch_id for b in sink.batches(session)):
            previous = sink.read(session, before=batch_id).select(*changed.columns)
            # On the same window the row from this batch wins: it has seen more messages.
            both = previous.withColumn("_newer", F.lit(0)).unionByName(changed.withColumn("_newer", F.lit(1)))
            order = F.struct(F.col("window_start"), F.col("_newer"))
            values = [c for c in changed.columns if c != "road_segment_id"]
            latest = both.groupBy("road_segment_id").agg(F.max_by(F.struct(*values), order).alias("_row"))
            changed = latest.select("road_segment_id", *[F.col(f"_row.{c}").alias(c) for c in values])
        sink.write_batch(changed, batch_id)

    writer = metrics.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).outputMode("update")
    writer = writer.queryName("latest_segment_state")
    return (writer.trigger(**trigger) if trigger else writer).start()


def sensor_rollup_stream(envelopes: DataFrame, counted: bool = False) -> DataFrame:
    return S.sensor_rollup(parse_sensor(envelopes, fields=S.ROLLUP_INPUT), counted)


def start_sensor_rollup(
    spark: SparkSession, source, sink, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Drain the sensor topic and emit the whole cumulative roll-up (complete mode).

    With the default ``availableNow`` trigger the query processes the backlog
    present at start, emits the full table and stops; a rerun on the same
    checkpoint reads only newer messages and continues the saved totals.
    """
    rollup = sensor_rollup_stream(from_earliest(source).read_stream(spark))
    return sink.start(rollup, checkpoint, "complete", trigger or {"availableNow": True}, "sensor_rollup")


def start_sensor_windowed_rollup(
    spark: SparkSession, source, sink, checkpoint: str, duration: str = "5 seconds",
    watermark: str | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Windowed sensor roll-up emitting changed windows each micro-batch.

    With a ``watermark`` the state of closed windows is evicted and output is
    append-only; without one late readings still update their window.
    """
    fields = (*S.ROLLUP_INPUT, "lane")
    sensor = parse_sensor(source.read_stream(spark), fields=fields).where(F.col("timestamp_seconds").isNotNull())
    events = sensor.withColumn("event_time", epoch_to_timestamp("timestamp_seconds"))
    if watermark:
        events = events.withWatermark("event_time", watermark)
    rolled = S.sensor_windowed_rollup(events, duration)
    return sink.start(rolled, checkpoint, "append" if watermark else "update", trigger, "sensor_windowed_rollup")


def doubled_counter_records(envelopes: DataFrame) -> DataFrame:
    """Counter messages with ``event_value`` doubled, re-encoded as JSON.

    Keeps the source position; doubling overflows loudly rather than wrapping.
    """
    counters = parse_counter(envelopes, ("topic", "partition", "offset"))
    value = F.col("event_value")
    # Fail on overflow whatever the session's ANSI setting: a wrapped value
    # would be published as if it were right.
    fits = value.isNull() | value.between(-(2**30), 2**30 - 1)
    doubled_value = F.when(fits, value * F.lit(2)).otherwise(
        F.raise_error(F.concat(F.lit("ARITHMETIC_OVERFLOW: doubling event_value "), value.cast("string")))
    )
    doubled = counters.withColumn("event_value", doubled_value.cast("int"))
    return doubled.select(
        "topic", "partition", "offset", encode_json("event_id", "event_value", "timestamp").alias("value")
    )


def start_counter_doubling(spark: SparkSession, source, sink, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stateless: parse, double, re-encode and publish one record per message."""
    records = doubled_counter_records(source.read_stream(spark))
    return sink.start(records.select("value"), checkpoint, "append", trigger, "counter_doubling")


def counter_long_doubled(envelopes: DataFrame) -> DataFrame:
    counters = parse_counter_long(envelopes)
    return counters.withColumn("event_value_doubled", F.col("event_value") * F.lit(2))


def start_counter_console(spark: SparkSession, source, sink, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse counters with 64-bit fields, add a doubled column, print each batch."""
    return sink.start(counter_long_doubled(source.read_stream(spark)), checkpoint, "append", trigger, "counter_console")


def start_topic_relay(spark: SparkSession, source, sink, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Copy key, value and partition of every message to another topic unchanged."""
    records = from_earliest(source).read_stream(spark).select(
        "key", "value", "partition", F.col("topic").alias("source_topic"), "offset"
    )
    return sink.start(records, checkpoint, "append", trigger, "topic_relay")


def start_raw_archive(
    spark: SparkSession, sources, path: str, checkpoint: str, fmt: str = "parquet", trigger: dict | None = None
) -> StreamingQuery:
    """Append every message unparsed to the raw zone, partitioned by arrival date.

    ``sources`` is one topic source or several; several are read as one
    stream, because a file sink folder belongs to exactly one query (its
    commit log would skip a second query's batches).
    """
    sources = sources if isinstance(sources, (list, tuple)) else [sources]
    streams = [src.read_stream(spark) for src in sources]
    envelopes = streams[0]
    for other in streams[1:]:
        envelopes = envelopes.unionByName(other)
    raw = envelopes.select(
        "topic", "partition", "offset", "key", "value", "timestamp", F.to_date("timestamp").alias("arrival_date")
    )
    writer = (
        raw.writeStream.format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("arrival_date")
        .outputMode("append")
        .queryName("raw_archive")
    )
    return (writer.trigger(**trigger) if trigger else writer).start()
