"""Alerts that a notifier reads from a topic, and that late messages can withdraw."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.windows import duration_seconds
from roadpulse.operators.alerts import DEFAULT_ABOVE, DEFAULT_WINDOWS
from roadpulse.operators.metrics import DEFAULT_DURATION
from roadpulse.sinks.topics import SnapshotSink, last_per_key
from roadpulse.streaming.jobs import decode_metrics

NOTICE = "road_segment_id string, run_start timestamp, run_end timestamp, status string, revision int"
SENT = "road_segment_id string, run_end timestamp, revision int"


def run_states(
    metrics: DataFrame, above: float = DEFAULT_ABOVE, windows: int = DEFAULT_WINDOWS, duration: str = DEFAULT_DURATION
) -> DataFrame:
    """Whether each possible run of slow windows ``stands``, by a stream of window metrics.

    ``metrics`` may bring a window several times, in any order: the state with the most
    messages counts.  Each window goes to the ``windows`` runs that it can be part of, so a
    busy segment spreads over all tasks.  A window without any slow message never had one
    before, as messages are only added, and needs no state.
    """
    width = duration_seconds(duration)
    slow = F.coalesce(F.col("percent_slow") > above, F.lit(False))
    # The message count and, as the last bit, whether the window is slow: the largest is the newest.
    newest = F.col("vehicle_count").cast("long") * 2 + slow.cast("int")
    place = F.explode(F.sequence(F.lit(0), F.lit(windows - 1))).alias("place")
    parts = metrics.where(slow | (F.col("percent_slow") > 0)).select(
        "road_segment_id", F.unix_seconds("window_start").alias("start"), newest.alias("newest"), place
    )
    run_end = (F.col("start") + (windows - F.col("place")) * width).alias("run_end")
    states = parts.groupBy("road_segment_id", run_end).agg(
        *[F.max(F.when(F.col("place") == i, F.col("newest"))).alias(f"newest{i}") for i in range(windows)]
    )
    stands = reduce(and_, [F.coalesce(F.col(f"newest{i}") % 2 == 1, F.lit(False)) for i in range(windows)])
    return states.select(
        "road_segment_id",
        F.timestamp_seconds(F.col("run_end") - windows * width).alias("run_start"),
        F.timestamp_seconds("run_end").alias("run_end"),
        stands.alias("stands"),
    )


def new_notices(states: DataFrame, sent: DataFrame) -> DataFrame:
    """The notices due for changed runs.  Those of a run take turns: after an odd number the alert stands."""
    sent = sent.select(F.col("road_segment_id").alias("s"), F.col("run_end").alias("e"), F.col("revision").alias("before"))
    same = F.col("road_segment_id").eqNullSafe(F.col("s")) & (F.col("run_end") == F.col("e"))
    before = F.coalesce("before", F.lit(0))
    due = states.join(sent, same, "left").where(F.col("stands") != (before % 2 == 1))
    status = F.when(F.col("stands"), "raised").otherwise("withdrawn").alias("status")
    return due.select("road_segment_id", "run_start", "run_end", status, (before + 1).alias("revision"))


def start_congestion_alerts(
    spark: SparkSession, source, sink, checkpoint: str, trigger: dict | None = None, **rule
) -> StreamingQuery:
    """Publish a notice whenever an alert on sustained congestion begins or ceases to hold.

    ``source`` is the topic of segment metrics, whose job publishes a window again after
    late messages.  A notice is a JSON message with the segment id as its key.  An alert
    that stays as it is causes no further notice, also after a restart: the newest notice
    of each alert is kept in the checkpoint folder.
    """
    kept = SnapshotSink(f"{checkpoint}/sent")

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        first = not any(b < batch_id for b in kept.batches(session))
        sent = session.createDataFrame([], SENT) if first else kept.read(session, before=batch_id)
        notices = new_notices(batch, sent).persist()
        value = F.to_json(F.struct("*"), {"timestampFormat": "yyyy-MM-dd HH:mm:ss"})
        sink.write_batch(notices.select(F.col("road_segment_id").alias("key"), value.alias("value")), batch_id)
        if not notices.isEmpty():
            both = sent.unionByName(notices.select(sent.columns))
            kept.write_batch(both.groupBy("road_segment_id", "run_end").agg(F.max("revision").alias("revision")), batch_id)
        notices.unpersist()

    states = run_states(decode_metrics(source.read_stream(spark)), **rule)
    writer = states.writeStream.foreachBatch(publish).outputMode("update")
    writer = writer.option("checkpointLocation", checkpoint).queryName("congestion_alerts")
    return (writer.trigger(**trigger) if trigger else writer).start()


def standing_alerts(records: DataFrame) -> DataFrame:
    """The alerts that hold after all notices of the alert topic: key, segment, start and end."""
    notice = F.from_json(F.col("value").cast("string"), NOTICE, {"timestampFormat": "yyyy-MM-dd HH:mm:ss"})
    notices = records.select(F.col("key").cast("string").alias("key"), notice.alias("notice")).select("key", "notice.*")
    newest = last_per_key(notices, ["key", "road_segment_id", "run_start", "run_end"], "revision")
    return newest.where(F.col("status") == "raised").drop("status")
