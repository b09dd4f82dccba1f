"""Batch readers over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder; later projections are pruned at the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_envelopes(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Archived broker records of one or more topic logs, as one DataFrame.

    The logs share the broker record schema, so this is a union of scans; each
    scan reads only the columns the caller goes on to use.
    """
    frames = [read_table(spark, data_dir, n) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
