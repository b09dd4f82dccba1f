"""Tumbling-window helpers.

Batch jobs bucket event times arithmetically and group on the bucket start;
streaming jobs use ``F.window`` so that watermarks can evict window state.
Both give epoch-aligned, half-open windows ``[start, start + duration)``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WATERMARK_KEY = "spark.watermarkDelayMs"

_UNIT_SECONDS = {
    "second": 1,
    "minute": 60,
    "hour": 3600,
    "day": 86400,
}


def duration_seconds(duration: str | int) -> int:
    """Seconds in a duration such as ``"2 minutes"``, ``"5 seconds"`` or ``90``."""
    if isinstance(duration, int):
        return duration
    m = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day)s?\s*", duration.lower())
    if not m:
        raise ValueError(f"unsupported window duration: {duration!r}")
    return int(m.group(1)) * _UNIT_SECONDS[m.group(2)]


def spark_duration(duration: str | int) -> str:
    """The duration as Spark interval text for ``F.window``."""
    return f"{duration_seconds(duration)} seconds"


def bucket_start(time_col: Column, duration: str | int) -> Column:
    """Start of the epoch-aligned window holding a timestamp (null stays null)."""
    micros = F.unix_micros(time_col)
    width = F.lit(duration_seconds(duration) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def window_end(start: Column, duration: str | int) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(duration_seconds(duration) * 1_000_000))


def windowed_agg(
    df: DataFrame,
    time_col: str,
    duration: str | int,
    keys: list[str],
    measures: list[Column],
) -> DataFrame:
    """Aggregate ``measures`` per ``keys`` and tumbling window of ``time_col``.

    Returns ``keys``, ``window_start``, ``window_end`` and the measures; rows
    whose time is null belong to no window.  Rows are grouped on an arithmetic
    window start; null-time rows fall into one bucket that a HAVING-style
    filter drops after the aggregate.  (A null-time filter before the
    aggregate would be pushed below the payload parse and parse it again.)
    Only a time column carrying a watermark is grouped with ``F.window``,
    which streaming needs to evict closed windows.
    """
    if df.isStreaming and WATERMARK_KEY in df.schema[time_col].metadata:
        out = df.groupBy(F.window(time_col, spark_duration(duration)).alias("_w"), *keys).agg(*measures)
        names = [c for c in out.columns if c not in ("_w", *keys)]
        return out.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *names)
    out = df.groupBy(*keys, bucket_start(F.col(time_col), duration).alias("window_start")).agg(
        *measures, F.count(time_col).alias("_timed")
    )
    names = [c for c in out.columns if c not in ("window_start", "_timed", *keys)]
    return out.where(F.col("_timed") > 0).select(
        *keys, "window_start", window_end(F.col("window_start"), duration).alias("window_end"), *names
    )
