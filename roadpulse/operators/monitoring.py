"""Operational metrics derived from the message logs themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.windows import duration_seconds, windowed_agg

TARGET_MSGS_PER_SEC = 500.0
LATENCY_TARGET_MS = 5000
WATERMARK_DELAYS = (2, 60, 600, 3600)


def throughput(envelope: DataFrame, duration: str = "1 minute", target: float = TARGET_MSGS_PER_SEC) -> DataFrame:
    """Messages per second per topic and arrival window, against a target rate."""
    width = duration_seconds(duration)
    counts = windowed_agg(envelope, "timestamp", duration, ["topic"], [F.count(F.lit(1)).alias("messages")])
    rate = F.col("messages") / F.lit(float(width))
    return counts.select(
        "topic", "window_start", "messages", rate.alias("msgs_per_sec"), (rate >= F.lit(target)).alias("meets_target")
    )


def processing_latency(windows: DataFrame, target_ms: int = LATENCY_TARGET_MS) -> DataFrame:
    """Window-to-output latency per segment from ``emitted_at`` and ``window_end``.

    ``latency_ms`` is emitted_at in whole milliseconds minus window_end; it may
    be negative when output precedes the window's end.
    """
    latency = F.unix_millis(F.col("emitted_at")) - F.unix_millis(F.col("window_end"))
    per_window = windows.select("road_segment_id", latency.alias("latency_ms"))
    return per_window.groupBy("road_segment_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg("latency_ms").alias("mean_ms"),
        F.max("latency_ms").alias("max_ms"),
        (F.count_if(F.col("latency_ms") <= F.lit(target_ms)) / F.count(F.lit(1))).alias("within_sla"),
    )


def consumer_lag(envelope: DataFrame, commits: DataFrame) -> DataFrame:
    """Messages each consumer group still has to read, per topic and partition.

    ``log_end`` is the highest stored offset plus one; ``committed`` is the
    group's newest commit (latest time, larger offset on ties) or null; without
    a commit the lag counts from the lowest stored offset.  The log side is
    first reduced to one row per partition, so both joins are between small
    aggregates; the planner broadcasts them when their measured size allows.
    """
    ends = envelope.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("log_end"), F.min("offset").alias("log_start")
    )
    newest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("commit_time", "committed_offset")).alias("committed")
    )
    groups = newest.select("group_id", "topic").distinct()
    pairs = groups.join(ends, "topic")
    lag = F.col("log_end") - F.coalesce(F.col("committed"), F.col("log_start"))
    return pairs.join(newest, ["group_id", "topic", "partition"], "left").select(
        "group_id", "topic", "partition", "log_end", "committed", lag.alias("lag")
    )


def late_event_share(events: DataFrame, delays: tuple[int, ...] = WATERMARK_DELAYS) -> DataFrame:
    """Share of messages per topic arriving more than each delay after their event time.

    Expects ``topic``, ``timestamp`` (arrival) and ``event_time``; rows without
    an event time are left out.  One pass counts every delay at once; the
    counts are then unpivoted to one row per delay.
    """
    lateness = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("event_time"))).alias("_late_us")
    timed = events.where(F.col("event_time").isNotNull()).select("topic", lateness)
    counts = timed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col("_late_us") > F.lit(d * 1_000_000)).alias(f"late_{d}") for d in delays],
    )
    stack = "stack({n}, {pairs}) as (delay_seconds, late)".format(
        n=len(delays), pairs=", ".join(f"{d}, late_{d}" for d in delays)
    )
    return counts.select("topic", "messages", F.expr(stack)).select(
        "topic",
        F.col("delay_seconds").cast("int").alias("delay_seconds"),
        "messages",
        F.col("late").cast("bigint").alias("late"),
        (F.col("late") / F.col("messages")).alias("late_share"),
    )


def dead_letter_reason_counts(classified: DataFrame) -> DataFrame:
    """Dead letters per topic, reason and arrival hour, beside all messages of that hour.

    Expects ``topic``, ``timestamp`` and ``reason`` (null for valid messages).
    """
    hour = F.date_trunc("hour", F.col("timestamp")).alias("hour")
    per_reason = classified.groupBy("topic", hour, "reason").agg(F.count(F.lit(1)).alias("n"))
    per_hour = Window.partitionBy("topic", "hour")
    return per_reason.select(
        "topic", "reason", "hour", F.col("n").alias("dead"), F.sum("n").over(per_hour).alias("messages")
    ).where(F.col("reason").isNotNull())
