"""Shared text expressions and table helpers of the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.session import run_dir

#: A word is a run of ASCII letters and digits and of any non-ASCII characters.
_GAPS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words(text: Column) -> Column:
    """The words of a text in order, with A-Z lower-cased; null text has none.

    Only A-Z change case, so accented capitals stay as written.  One translation
    turns everything between words into spaces; splitting at a single character is
    many times faster than at a pattern.
    """
    spaced = F.translate(
        F.coalesce(text, F.lit("")),
        string.ascii_uppercase + _GAPS,
        string.ascii_lowercase + " " * len(_GAPS),
    )
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def gram_hashes(items: Column, k: int) -> Column:
    """A 64-bit hash for each run of ``k`` array items, by start; empty if there are fewer items.

    ``items`` must be a plain column: it is read several times for each element.
    """
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(items) - k), lambda i: F.xxhash64(*[F.get(items, i + j) for j in range(k)])
    )
    return F.when(F.size(items) >= k, hashes).otherwise(F.array().cast("array<bigint>"))


def use_small_batches(spark: SparkSession, max_rows: int = 1000) -> None:
    """Pass at most ``max_rows`` rows at once to Python, in this session from now on.

    Spark's default of 10,000 suits numbers; that many whole texts fill buffers on both
    sides, which executors then keep.  A smaller setting of the session stays.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= max_rows:
        spark.conf.set(key, str(max_rows))


def row_key(*columns: Column) -> Column:
    """A key of a row by content: never null, and equal rows share it."""
    return F.xxhash64(*columns)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` stored in the shared folder and read back.

    The stored table cuts the lineage: later steps read it, and a lost executor
    costs only the tasks that it ran.
    """
    path = f"{run_dir(df.sparkSession, job)}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows; else leave the join to shuffle.

    Use it for narrow rows of stored tables, whose count costs next to nothing.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
