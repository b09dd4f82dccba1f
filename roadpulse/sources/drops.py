"""Batch drops: per-device CSV files and CSV or Parquet drops of readings."""

from __future__ import annotations

import logging
import re
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse import schemas

log = logging.getLogger(__name__)


def batch_ingest(spark: SparkSession, path: str | list[str], fmt: str, schema: T.StructType = schemas.SENSOR) -> DataFrame:
    """Read a CSV or Parquet drop into the same explicit schema the streams use."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "PERMISSIVE")
    elif fmt not in ("parquet", "orc", "json"):
        raise ValueError(f"unsupported drop format: {fmt}")
    df = reader.format(fmt).load(path)
    return df.select(*schema.fieldNames())


def _qualify(spark: SparkSession, path: str) -> tuple[str, bool, list[str]]:
    """Fully qualified form of a path, whether it exists, and its data files
    that cannot be opened (file metadata and one byte each, no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    qualified = fs.makeQualified(hpath)
    if not fs.exists(qualified):
        return qualified.toString(), False, []
    unreadable = []
    files = fs.listFiles(qualified, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        try:
            stream = fs.open(status.getPath())
            stream.read()
            stream.close()
        except Exception:
            unreadable.append(status.getPath().toString())
    return qualified.toString(), True, unreadable


def _plain_path(url: str) -> str:
    """The path of a file, however Spark writes its address."""
    return unquote(urlsplit(url).path)


def device_csv_scan(
    spark: SparkSession, device_paths: dict[str, str], schema: T.StructType = schemas.SENSOR
) -> tuple[DataFrame, list[str]]:
    """Load one CSV (file or folder) per device and tag rows with the device.

    Paths are checked first: a path that does not exist, or a file in it that
    cannot be opened, is reported, because ``ignoreMissingFiles`` only covers
    files that vanish after planning.  Then all files are read once, and one that
    fails is left out whole and reported too.  All good files go into one scan; each
    row's device comes from the file it was read from.  Returns the rows and
    the list of paths and files that could not be loaded.
    """
    present: dict[str, str] = {}
    missing: list[str] = []
    for device, path in device_paths.items():
        qualified, exists, unreadable = _qualify(spark, path)
        if exists:
            present[qualified.rstrip("/")] = device
            for f in unreadable:
                missing.append(f)
                log.warning("device file unreadable, skipped: %s (%s)", f, device)
        else:
            missing.append(path)
            log.warning("device file not found, skipped: %s (%s)", path, device)
    if not present:
        tagged = T.StructType([*schema.fields, T.StructField("device", T.StringType())])
        return spark.createDataFrame([], tagged), missing
    lookup = F.create_map(*[x for p, d in present.items() for x in (F.lit(p), F.lit(d))])
    files = spark.read.schema(schema).option("header", True).csv(list(present)).inputFiles()
    while files:
        df = spark.read.schema(schema).option("header", True).csv(files)
        try:
            df.write.format("noop").mode("overwrite").save()
            break
        except Exception as error:
            named = re.search(r"reading file\s+(\S+?)\.?\s", str(error))
            damaged = next((f for f in files if named and _plain_path(f) == _plain_path(named[1])), None)
            if damaged is None:
                raise
            files.remove(damaged)
            missing.append(damaged)
            log.warning("device file damaged, skipped: %s", damaged)
    if not files:
        tagged = T.StructType([*schema.fields, T.StructField("device", T.StringType())])
        return spark.createDataFrame([], tagged), missing
    file_path = F.col("_metadata.file_path")
    folder = F.regexp_replace(file_path, "/[^/]*$", "")
    device = F.coalesce(lookup[file_path], lookup[folder])
    return df.select(*schema.fieldNames(), device.alias("device")), missing
