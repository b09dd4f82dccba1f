"""Dead-letter routing of an archived topic, read back as one row per message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.session import run_dir, use_utc
from roadpulse.sinks.topics import FileTopicSink
from roadpulse.sources.tables import table_path
from roadpulse.sources.topics import ArchivedTopic
from roadpulse.streaming.reliability import start_dead_letter_replay, start_dead_letter_router

DEAD_LETTER_TOPIC = "dlq_traffic_stream"


def route_topic(spark: SparkSession, data_dir: str, log: str, kind: str) -> DataFrame:
    """Drain ``log`` through the dead-letter router and report where each message went.

    Dead letters keep their payload and reason on the dead-letter topic; valid
    messages keep theirs on the pass-through topic.  The two outputs together
    hold every input message exactly once.
    """
    use_utc(spark)
    base = run_dir(spark, f"dead_letters_{kind}")
    sink = FileTopicSink(f"{base}/topics", by_topic=True)
    valid_topic = f"valid_{log}"
    source = ArchivedTopic(table_path(data_dir, log))
    start_dead_letter_router(
        spark, source, sink, f"{base}/checkpoint", kind, DEAD_LETTER_TOPIC, valid_topic, {"availableNow": True}
    ).awaitTermination()
    extra = ["format"] if kind == "sensor" else []
    status = F.when(F.col("topic") == F.lit(DEAD_LETTER_TOPIC), F.lit("dead")).otherwise(F.lit("valid"))
    return sink.read(spark).select(
        F.col("source_topic").alias("topic"),
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
        *extra,
        status.alias("status"),
        "reason",
    )


DEAD_LETTER = (
    "key binary, value binary, source_topic string, source_partition int, source_offset bigint, reason string"
)
REPLAYED = f"{DEAD_LETTER}, batch_id int, topic string"


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters of both topics, and the topic to which a message sent to the wrong one was replayed."""
    use_utc(spark)
    base = run_dir(spark, "dead_letter_replay")
    drain = {"availableNow": True}
    replayed = []
    for log, kind, other, target in (
        ("telemetry_log", "telemetry", "sensor", "sensor_stream"),
        ("sensor_log", "sensor", "telemetry", "traffic_stream"),
    ):
        routed = FileTopicSink(f"{base}/routed_{kind}", by_topic=True)
        source = ArchivedTopic(table_path(data_dir, log))
        start_dead_letter_router(
            spark, source, routed, f"{base}/checkpoints/{kind}", kind, DEAD_LETTER_TOPIC, f"valid_{log}", drain
        ).awaitTermination()
        dead = spark.readStream.schema(DEAD_LETTER).parquet(f"{routed.path}/batch_id=*/topic={DEAD_LETTER_TOPIC}")
        sink = FileTopicSink(f"{base}/replayed_{kind}", by_topic=True)
        start_dead_letter_replay(
            spark, dead, sink, f"{base}/checkpoints/replay_{kind}", other, target, trigger=drain
        ).awaitTermination()
        replayed.append(
            sink.read(spark, REPLAYED).select(
                F.col("source_topic").alias("topic"), F.col("source_partition").alias("partition"),
                F.col("source_offset").alias("offset"), "reason",
                F.when(F.col("topic") == target, F.lit(target)).alias("replayed_to"),
            )
        )
    return replayed[0].unionByName(replayed[1])
