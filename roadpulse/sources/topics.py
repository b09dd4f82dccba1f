"""Topic sources: a live Kafka topic or an archive of its broker records.

Both give the broker record schema (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``), so every job runs
unchanged on either.  The archive form reads Parquet files of broker records;
new files in its folder are new messages to a stream.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from roadpulse import schemas


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic read through Spark's Kafka source."""

    servers: str
    topic: str
    starting_offsets: str = "latest"
    options: dict = field(default_factory=dict)

    def source_options(self) -> dict:
        opts = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
        }
        opts.update(self.options)
        return opts

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.format("kafka").options(**self.source_options()).load()

    def read_batch(self, spark: SparkSession) -> DataFrame:
        opts = self.source_options()
        opts["startingOffsets"] = "earliest" if self.starting_offsets == "latest" else self.starting_offsets
        opts.setdefault("endingOffsets", "latest")
        return spark.read.format("kafka").options(**opts).load()


def _stream_path(path: str) -> str:
    """A path the file stream source accepts for a single file or a folder.

    The stream source needs a folder or a glob; the last character of a file
    name wrapped in a character class is a glob matching exactly that name.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


@dataclass(frozen=True)
class ArchivedTopic:
    """Broker records stored as Parquet (a file, or a folder that grows)."""

    path: str
    max_files_per_trigger: int | None = None

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(schemas.ENVELOPE)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(_stream_path(self.path))

    def read_batch(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.ENVELOPE).parquet(self.path)
