"""Windowed speed metrics per road segment.

All measures of a window are computed in one aggregate, so Spark plans one
partial aggregate per input partition, one shuffle on (window, segment) and one
final merge.  The partial step collapses a busy segment to one row per window
and task before the shuffle, which keeps a hot segment from landing on one
reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions import percent_slow, text_to_timestamp
from roadpulse.functions.windows import windowed_agg

DEFAULT_DURATION = "2 minutes"
# Payload fields the window metrics read.
METRIC_INPUT = ("timestamp", "speed", "road_segment_id")
DEFAULT_SLOW_BELOW = 20.0


def metric_measures(slow_below: float = DEFAULT_SLOW_BELOW) -> list[Column]:
    """avg_speed (non-null speeds), vehicle_count (messages), percent_slow."""
    return [
        F.avg("speed").alias("avg_speed"),
        F.count(F.lit(1)).cast("int").alias("vehicle_count"),
        percent_slow("speed", slow_below).alias("percent_slow"),
    ]


def telemetry_events(telemetry: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Telemetry rows with a parsed event time column (null when unusable)."""
    if time_col in telemetry.columns:
        return telemetry
    return telemetry.withColumn(time_col, text_to_timestamp(F.col("timestamp")))


def segment_metrics(
    telemetry: DataFrame,
    duration: str = DEFAULT_DURATION,
    slow_below: float = DEFAULT_SLOW_BELOW,
    time_col: str = "event_time",
    extra: list[Column] | None = None,
) -> DataFrame:
    """avg_speed, vehicle_count and percent_slow per segment and tumbling window.

    Windows are epoch-aligned and half-open; rows without an event time are
    dropped; a null segment is a group of its own.  ``extra`` adds further
    aggregate columns to the same pass.
    """
    events = telemetry_events(telemetry, time_col)
    return windowed_agg(
        events, time_col, duration, ["road_segment_id"], metric_measures(slow_below) + list(extra or [])
    )


def flatten_window(metrics: DataFrame) -> DataFrame:
    """Wire form: window bounds as UTC text ``yyyy-MM-dd HH:mm:ss``, INT count."""
    return metrics.select(
        "road_segment_id",
        F.date_format("window_start", "yyyy-MM-dd HH:mm:ss").alias("window_start"),
        F.date_format("window_end", "yyyy-MM-dd HH:mm:ss").alias("window_end"),
        F.col("avg_speed").cast("double").alias("avg_speed"),
        F.col("vehicle_count").cast("int").alias("vehicle_count"),
        F.col("percent_slow").cast("double").alias("percent_slow"),
    )


def percent_slow_by_segment(telemetry: DataFrame, below: float = DEFAULT_SLOW_BELOW, time_col: str = "event_time") -> DataFrame:
    """Slow share per segment over all messages that carry an event time."""
    events = telemetry_events(telemetry, time_col).where(F.col(time_col).isNotNull())
    return events.groupBy("road_segment_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("speed") < F.lit(below)).alias("slow"),
    ).withColumn("percent_slow", F.col("slow") / F.col("messages"))


_FIXED_WIDTH = (
    T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
    T.DateType, T.TimestampType, T.TimestampNTZType,
)


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str = "window_start") -> DataFrame:
    """The row with the greatest ``order_col`` for each key (null keys included).

    ``order_col`` must be unique within a key (a window start per segment is).
    ``max_by`` is an ordinary aggregate, so it is combined map-side and never
    gathers a key's rows in one place.  When every value column is fixed-width
    each is taken with its own ``max_by``, which runs as a hash aggregate;
    otherwise the values travel together in one struct (a sort-based aggregate).
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    order = F.col(order_col)
    if all(isinstance(df.schema[c].dataType, _FIXED_WIDTH) for c in others):
        latest = df.groupBy(*keys).agg(
            *[(F.max(order) if c == order_col else F.max_by(c, order)).alias(c) for c in others]
        )
        return latest.select(*keys, *others)
    packed = F.struct(*[F.col(c) for c in others])
    latest = df.groupBy(*keys).agg(F.max_by(packed, order).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others])


def distinct_vehicle_estimate(
    telemetry: DataFrame, duration: str = DEFAULT_DURATION, rsd: float = 0.02, time_col: str = "event_time"
) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicle ids per segment and window.

    A fixed-size sketch per group replaces the exact distinct set, so memory per
    group stays bounded however many vehicles pass.
    """
    events = telemetry_events(telemetry, time_col)
    agg = windowed_agg(
        events, time_col, duration, ["road_segment_id"],
        [F.approx_count_distinct("vehicle_id", rsd).alias("distinct_vehicles")],
    )
    return agg.select("road_segment_id", "window_start", "distinct_vehicles")
