"""Metric storage: partitioned Parquet history and a JDBC serving table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadpulse import schemas
from roadpulse.operators.metrics import latest_per_key

STORE_PARTITIONS = ["road_segment_id", "date"]
STORE_SCHEMA = T.StructType([*schemas.SEGMENT_METRIC.fields, T.StructField("date", T.DateType())])
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SCAN_TASKS_MERGED = 8


def stored_segment(segment: Column) -> Column:
    """A segment id as a folder value: empty text, which would come back as null, becomes ``%``."""
    return F.when(segment == "", "%").when(segment.startswith("%"), F.concat(F.lit("%"), segment)).otherwise(segment)


def _segment_read(stored: Column) -> Column:
    return F.when(stored.startswith("%"), F.substring(stored, 2, 2**31 - 1)).otherwise(stored)


def with_date(metrics: DataFrame) -> DataFrame:
    """Add ``date``, the UTC date of ``window_start`` (the session zone is UTC)."""
    return metrics.withColumn("date", F.to_date("window_start"))


def _store_tasks(spark: SparkSession) -> int:
    """Tasks for the folders of the store: their number takes the time, not the few bytes in each."""
    return 4 * spark.sparkContext.defaultParallelism


def _store_rows(spark: SparkSession, path: str) -> DataFrame:
    """All stored rows.  Spark lists the folders here, by default with a task for nearly each of them."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, _store_tasks(spark))
    try:
        return spark.read.schema(STORE_SCHEMA).parquet(path).select(*STORE_SCHEMA.fieldNames())
    finally:
        spark.conf.set(LISTING_TASKS, before)


def _share_tasks(rows: DataFrame) -> DataFrame:
    """Stored rows, read by fewer tasks.

    Spark plans each file as if it held 4 MB more than it does.  Files of the store hold a segment's
    windows of one date, so starting tasks for so few of them costs more than reading them.
    The number of tasks still grows with the number of files.
    """
    planned = rows.rdd.getNumPartitions()
    return rows.coalesce(max(planned // SCAN_TASKS_MERGED, rows.sparkSession.sparkContext.defaultParallelism))


def write_metrics_store(metrics: DataFrame, path: str, mode: str = "append", dates_only: bool = False) -> None:
    """Write metrics partitioned by segment, then date, with few files per partition.

    Rows are first hash-partitioned on the segment, so each (segment, date)
    folder is written by one task, as one file, and the folder of a segment is
    made once for all its dates.  With
    ``dates_only`` the write replaces only the partitions present in
    ``metrics`` (dynamic partition overwrite), leaving every other partition
    untouched.
    """
    out = with_date(metrics) if "date" not in metrics.columns else metrics
    out = out.select(*STORE_SCHEMA.fieldNames()).withColumn("road_segment_id", stored_segment(F.col("road_segment_id")))
    # With a number given, Spark doesn't merge small partitions that hold thousands of folders.
    out = out.repartition(_store_tasks(out.sparkSession), "road_segment_id")
    writer = out.write.partitionBy(*STORE_PARTITIONS)
    if dates_only:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.parquet(path)


def start_metrics_store(
    metrics: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, mode: str = "append"
) -> StreamingQuery:
    """Stream windows into the partitioned store that backfills repair.

    Use mode ``append`` for final (watermarked) windows and ``update`` for windows that
    late messages may still change.  Each micro-batch only adds rows, and the reader takes
    the newest state of each window.  So a repeated micro-batch changes nothing, and a
    reader finds every window at any time.  The store belongs to no query: a backfill may
    replace its partitions between two runs of the stream, which also merges their files.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        write_metrics_store(batch, path)

    writer = metrics.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.outputMode(mode).queryName("metrics_store")
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_metrics_store(
    spark: SparkSession, path: str, segments: list[str] | None = None, dates: list | None = None
) -> DataFrame:
    """Stored metrics for the chosen segments and dates (``None`` means all).

    The store is read with its fixed schema, so partition values keep their
    types, and the filters on partition columns prune folders at planning time.
    An empty list selects nothing.  A live stream adds a window again when late
    messages change it: the state with the most messages is the newest and counts.
    """
    df = _store_rows(spark, path)
    if segments is not None:
        df = df.where(F.col("road_segment_id").isin([stored_segment(F.lit(s)) for s in segments]) if segments else F.lit(False))
    if dates is not None:
        df = df.where(F.col("date").isin([F.lit(d).cast("date") for d in dates]) if dates else F.lit(False))
    # A row without a window marks a folder that a backfill emptied.
    df = _share_tasks(df.where(F.col("window_start").isNotNull()))
    df = latest_per_key(df, [*STORE_PARTITIONS, "window_start"], "vehicle_count")
    return df.withColumn("road_segment_id", _segment_read(F.col("road_segment_id"))).select(*STORE_SCHEMA.fieldNames())


def _serving_ddl(segment_length: int) -> str:
    """Columns of the serving table.

    ``segment_key`` is the segment id with a closing bar, or empty for null: never
    null, and unlike plain text it keeps ids apart that differ by trailing blanks.
    """
    return (
        f"segment_key VARCHAR({segment_length + 1}) NOT NULL, road_segment_id VARCHAR({segment_length}), "
        "window_start TIMESTAMP NOT NULL, window_end TIMESTAMP, avg_speed DOUBLE, vehicle_count INTEGER, "
        "percent_slow DOUBLE, PRIMARY KEY (segment_key, window_start)"
    )


def _jdbc_execute(spark: SparkSession, url: str, statements: list[str], properties: dict | None = None) -> None:
    """Run statements inside the database, as one transaction; no rows pass through Spark's driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        stmt.close()
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def _table_exists(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> bool:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        rs = conn.getMetaData().getTables(None, None, table.upper(), None)
        found = bool(rs.next())
        rs.close()
        return found
    finally:
        conn.close()


def jdbc_upsert_metrics(
    batch: DataFrame,
    url: str,
    table: str,
    batch_id: int | None = None,
    properties: dict | None = None,
    connections: int = 8,
    writer: str = "",
    segment_length: int = 512,
) -> None:
    """Stage a batch of metrics in the database, then merge it on (segment, window).

    Spark's JDBC writer fills the staging table in parallel, over ``connections``
    connections.  One statement merges it by the primary key, so a rerun or a
    replayed batch replaces rows instead of adding copies.  A staging table left by
    an interrupted run is replaced; ``writer`` keeps those of several queries apart.
    Segment ids may have up to ``segment_length`` characters.
    """
    spark = batch.sparkSession
    staging = "_".join([table, "stage", *([writer] if writer else []), *([] if batch_id is None else [str(batch_id)])])
    if not _table_exists(spark, url, table, properties):
        _jdbc_execute(spark, url, [f"CREATE TABLE {table} ({_serving_ddl(segment_length)})"], properties)
    values = [c for c in schemas.SEGMENT_METRIC_COLUMNS if c != "road_segment_id"]
    key = F.coalesce(F.concat("road_segment_id", F.lit("|")), F.lit("")).alias("segment_key")
    (
        batch.select(key, *values)
        .repartition(connections)
        .write.mode("overwrite")
        .option("createTableColumnTypes", f"segment_key VARCHAR({segment_length + 1})")
        .jdbc(url, staging, properties=properties or {})
    )
    # Spark's writer quotes column names, so those of the staging table are quoted.
    segment = "CASE WHEN s.\"segment_key\" = '' THEN NULL ELSE SUBSTR(s.\"segment_key\", 1, LENGTH(s.\"segment_key\") - 1) END"
    changed = ", ".join(f'{c} = s."{c}"' for c in values if c != "window_start")
    merge = (
        f'MERGE INTO {table} t USING {staging} s ON t.segment_key = s."segment_key" AND t.window_start = s."window_start" '
        f"WHEN MATCHED THEN UPDATE SET {changed} "
        f"WHEN NOT MATCHED THEN INSERT (segment_key, road_segment_id, {', '.join(values)}) "
        f"""VALUES (s."segment_key", {segment}, {', '.join(f's."{c}"' for c in values)})"""
    )
    _jdbc_execute(spark, url, [merge, f"DROP TABLE {staging}"], properties)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    df = spark.read.jdbc(url, table, properties=properties or {})
    return df.select(*[F.col(c.upper()).alias(c) for c in schemas.SEGMENT_METRIC_COLUMNS]) if "ROAD_SEGMENT_ID" in df.columns else df
