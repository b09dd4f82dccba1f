"""Topic sinks for streaming queries.

``KafkaTopicSink`` publishes through Spark's Kafka sink.  ``FileTopicSink``
keeps the published records as Parquet, one folder per micro-batch id, so a
replayed micro-batch overwrites its own folder instead of adding copies; the
batch id also orders updates to the same key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadpulse.schemas import ENVELOPE
from roadpulse.session import exists

HEADERS = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))

def _apply_trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


KAFKA_COLUMNS = ("key", "value", "topic", "partition", "headers")


@dataclass(frozen=True)
class KafkaTopicSink:
    """Spark's Kafka sink.  With ``topic`` empty, each row's ``topic`` column
    names its destination, so one query can route rows to several topics."""

    servers: str
    topic: str = ""
    options: dict = field(default_factory=dict)

    def sink_options(self) -> dict:
        opts = {"kafka.bootstrap.servers": self.servers, **self.options}
        if self.topic:
            opts["topic"] = self.topic
        return opts

    @staticmethod
    def records(df: DataFrame) -> DataFrame:
        """Only the columns the Kafka sink writes; rows without a ``value`` become JSON."""
        if "value" not in df.columns:
            df = df.withColumn("value", F.to_json(F.struct("*")))
        return df.select(*[c for c in KAFKA_COLUMNS if c in df.columns])

    def start(self, df: DataFrame, checkpoint: str, mode: str = "append", trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
        writer = (
            self.records(df).writeStream.format("kafka")
            .options(**self.sink_options())
            .option("checkpointLocation", checkpoint)
            .outputMode(mode)
        )
        if name:
            writer = writer.queryName(name)
        return _apply_trigger(writer, trigger).start()

    def write_batch(self, df: DataFrame, batch_id: int | None = None) -> None:
        self.records(df).write.format("kafka").options(**self.sink_options()).save()


@dataclass(frozen=True)
class FileTopicSink:
    """Published records as Parquet under ``path/batch_id=<n>/``.

    With ``by_topic`` each row's ``topic`` column names its destination and
    records land under ``batch_id=<n>/topic=<name>/``.
    """

    path: str
    topic: str = ""
    by_topic: bool = False

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        out = df.withColumn("topic", F.lit(self.topic)) if self.topic and "topic" not in df.columns else df
        writer = out.write.mode("overwrite")
        if self.by_topic:
            writer = writer.partitionBy("topic")
        writer.parquet(f"{self.path}/batch_id={batch_id}")

    def start(self, df: DataFrame, checkpoint: str, mode: str = "append", trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
        writer = (
            df.writeStream.foreachBatch(self.write_batch)
            .option("checkpointLocation", checkpoint)
            .outputMode(mode)
        )
        if name:
            writer = writer.queryName(name)
        return _apply_trigger(writer, trigger).start()

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """All published records with their ``batch_id``.

        With a ``schema``, which names the batch id too, a topic that nothing was
        published to reads as empty; without one it is an error.
        """
        if schema is None:
            return spark.read.parquet(self.path)
        if not exists(spark, self.path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path)

    def read_topic(self, spark: SparkSession, topic: str) -> DataFrame:
        """Records routed to one topic (a partition filter on the folders)."""
        return self.read(spark).where(F.col("topic") == F.lit(topic))


def last_per_key(published: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """Reduce an update-mode changelog to the newest row per key."""
    others = [c for c in published.columns if c not in keys and c != order]
    latest = published.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_last"))
    return latest.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in others])


@dataclass(frozen=True)
class StoredTopic:
    """A topic kept as broker records in files, for where no broker can be reached.

    Both a sink and a source.  As on a broker, a key always goes to the same one of the
    ``partitions``, records without a key spread over all, and offsets count up from 0 in
    each.  A repeated micro-batch replaces its own records.
    """

    path: str
    topic: str
    partitions: int = 4

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        order = F.monotonically_increasing_id()
        if "key" not in df.columns:
            df = df.withColumn("key", F.lit(None))
        if "headers" not in df.columns:
            df = df.withColumn("headers", F.lit(None).cast(HEADERS))
        key = F.col("key").cast("binary")
        placed = df.select(
            key.alias("key"), F.col("value").cast("binary").alias("value"), "headers",
            F.pmod(F.when(key.isNull(), order).otherwise(F.xxhash64(key)), F.lit(self.partitions)).cast("int").alias("partition"),
            order.alias("order"),
        )
        before = self.read_batch(spark).where(F.col("batch_id") < batch_id).groupBy("partition").agg(F.max("offset").alias("last"))
        place = F.row_number().over(Window.partitionBy("partition").orderBy("order"))
        records = placed.join(F.broadcast(before), "partition", "left").withColumn("offset", F.coalesce("last", F.lit(-1)) + place)
        records.select(
            "key", "value", F.lit(self.topic).alias("topic"), "partition", "offset",
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"), "headers",
        ).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def start(self, df: DataFrame, checkpoint: str, mode: str = "append", trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
        writer = df.writeStream.foreachBatch(self.write_batch).option("checkpointLocation", checkpoint).outputMode(mode)
        if name:
            writer = writer.queryName(name)
        return _apply_trigger(writer, trigger).start()

    def read_batch(self, spark: SparkSession) -> DataFrame:
        """All records from the earliest on, with their ``headers`` and ``batch_id``."""
        schema = T.StructType([*ENVELOPE.fields, T.StructField("headers", HEADERS), T.StructField("batch_id", T.LongType())])
        if not exists(spark, self.path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.schema(ENVELOPE).parquet(f"{self.path}/batch_id=*")


@dataclass(frozen=True)
class SnapshotSink:
    """Each micro-batch replaces the snapshot; readers see the newest complete one.

    Every batch is written to its own folder and the newest folder is the
    current table, so a reader never sees a half-written snapshot and a
    replayed batch rewrites only its own folder.  Of the snapshots that this sink
    wrote itself, the newest two stay.
    """

    path: str
    written: list[str] = field(default_factory=list, compare=False, repr=False)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        folder = f"{self.path}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(folder)
        if folder not in self.written:
            self.written.append(folder)
        context = df.sparkSession.sparkContext
        while len(self.written) > 2:
            old = context._jvm.org.apache.hadoop.fs.Path(self.written.pop(0))
            old.getFileSystem(context._jsc.hadoopConfiguration()).delete(old, True)

    def start(self, df: DataFrame, checkpoint: str, mode: str = "complete", trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
        writer = df.writeStream.foreachBatch(self.write_batch).option("checkpointLocation", checkpoint).outputMode(mode)
        if name:
            writer = writer.queryName(name)
        return _apply_trigger(writer, trigger).start()

    def batches(self, spark: SparkSession) -> list[int]:
        """Batch ids of the snapshots written so far (empty before the first)."""
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        return sorted(
            int(s.getPath().getName().split("=", 1)[1])
            for s in fs.listStatus(hpath)
            if s.isDirectory() and s.getPath().getName().startswith("batch_id=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
        )

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest complete snapshot (older than batch ``before`` when given)."""
        ids = [b for b in self.batches(spark) if before is None or b < before]
        if not ids:
            raise FileNotFoundError(f"no snapshot under {self.path}")
        return spark.read.parquet(f"{self.path}/batch_id={ids[-1]}")


@dataclass(frozen=True)
class ConsoleSink:
    """Prints every row of each micro-batch; optionally records it.

    Rows come to the driver one partition at a time; bound the batches at the source.

    ``record`` keeps every micro-batch as Parquet, stored before it is printed, so
    the printed rows can be checked afterwards.
    """

    record: str | None = None

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        batch = df.persist() if self.record else df
        try:
            if self.record:
                batch.write.mode("overwrite").parquet(f"{self.record}/batch_id={batch_id}")
            print(f"-------------------------------------------\nBatch: {batch_id}\n-------------------------------------------")
            print(" | ".join(batch.columns))
            for row in batch.toLocalIterator():
                print(" | ".join(map(str, row)))
        finally:
            if self.record:
                batch.unpersist()

    def start(self, df: DataFrame, checkpoint: str, mode: str = "append", trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
        writer = df.writeStream.foreachBatch(self.write_batch).option("checkpointLocation", checkpoint).outputMode(mode)
        if name:
            writer = writer.queryName(name)
        return _apply_trigger(writer, trigger).start()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.record)
