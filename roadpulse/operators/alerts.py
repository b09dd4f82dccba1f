"""Sustained-congestion alerts over segment metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.windows import duration_seconds

DEFAULT_ABOVE = 0.6
DEFAULT_WINDOWS = 3


def sustained_congestion(
    metrics: DataFrame,
    above: float = DEFAULT_ABOVE,
    windows: int = DEFAULT_WINDOWS,
    duration: str = "2 minutes",
) -> DataFrame:
    """One alert per window that ends a run of ``windows`` adjacent slow windows.

    A window is slow when ``percent_slow > above``.  Runs need windows that are
    adjacent in time: a missing window breaks the run, and every further slow
    window alerts again.  Each slow window is counted toward itself and the
    ``windows - 1`` windows after it; a window credited ``windows`` times ends
    a run.  That is an aggregate keyed by (segment, window), so it combines
    map-side and never sorts a segment's history in one task.
    """
    width = duration_seconds(duration)
    slow = metrics.where(F.col("percent_slow") > F.lit(above)).select("road_segment_id", "window_start")
    steps = F.explode(F.sequence(F.lit(0), F.lit(windows - 1))).alias("_step")
    credited = slow.select("road_segment_id", "window_start", steps).select(
        "road_segment_id",
        F.timestamp_seconds(F.unix_seconds("window_start") + F.col("_step") * F.lit(width)).alias("_end_window"),
    )
    runs = credited.groupBy("road_segment_id", "_end_window").agg(F.count(F.lit(1)).alias("_slow"))
    span = (windows - 1) * width
    return runs.where(F.col("_slow") == F.lit(windows)).select(
        "road_segment_id",
        F.timestamp_seconds(F.unix_seconds("_end_window") - F.lit(span)).alias("run_start"),
        F.timestamp_seconds(F.unix_seconds("_end_window") + F.lit(width)).alias("run_end"),
    )
