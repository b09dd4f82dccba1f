"""Sensor totals kept current as messages and device drops arrive, each reading counted once.

Two streams do the work.  The intake reads new messages and files, sets unusable ones
aside and keeps the rest as readings.  The totals job remembers each reading, so a
repeated one changes nothing.  Spark fixes the number of its state partitions at the
first run; to change it, the remembered readings are handed on to a new query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions import epoch_to_timestamp
from roadpulse.operators.metrics import latest_per_key
from roadpulse.operators.quality import arrived_readings
from roadpulse.operators.sensors import READING, ROLLUP_KEYS, sensor_rollup
from roadpulse.session import ROCKSDB_PROVIDER, use_utc
from roadpulse.sinks.topics import FileTopicSink
from roadpulse.sources.topics import ArchivedTopic

DROPPED = "id string, serial_number string, message_number int, timestamp_seconds long, lane int, vehicle_class int, vehicle_volume int, vehicle_avg_speed double, device string, source_file string"
KEYS = "serial_number string, timestamp_seconds long, vehicle_class int"
TOTAL = f"{KEYS}, total_volume long, avg_speed double, record_count long"
#: The state of every reading outgrows the memory of executors, so it is kept on their disks.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def start_reading_intake(
    spark: SparkSession, messages: str, drops: str, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Sort new sensor messages and device drops into ``readings`` and, with a reason, ``rejected``."""
    log = ArchivedTopic(messages).read_stream(spark)
    arrived = arrived_readings(log, spark.readStream.schema(DROPPED).parquet(drops))
    kept = F.when(F.col("reason").isNull(), "readings").otherwise("rejected")
    payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    sorted_out = arrived.withColumns({"topic": kept, "payload": payload})
    return FileTopicSink(path, by_topic=True).start(sorted_out, checkpoint, "append", trigger, "reading_intake")


def start_sensor_totals(
    spark: SparkSession, readings: str, table: str, checkpoint: str, state_partitions: int | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Add the totals that new readings change to ``table`` with each micro-batch.

    ``state_partitions`` counts at the first run of a checkpoint only.
    """
    session = spark.newSession()
    use_utc(session)
    session.conf.set("spark.sql.shuffle.partitions", state_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    for name, value in STATE_ON_DISK.items():
        session.conf.set(name, value)
    fields = f"{KEYS}, id string, lane int, vehicle_volume int, vehicle_avg_speed double"
    rows = session.readStream.schema(fields).parquet(f"{readings}/batch_id=*/topic=readings")
    # Adding 0.0 turns -0.0, which is the same speed in other bits, into 0.0.
    speed = F.col("vehicle_avg_speed") + F.lit(0.0)
    once = rows.select(*READING[:-1], F.when(~F.isnan(speed), speed).alias(READING[-1])).dropDuplicates()

    def add(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("date", F.to_date(epoch_to_timestamp("timestamp_seconds")))
        dated.write.mode("append").partitionBy("date").parquet(table)

    writer = sensor_rollup(once, counted=True).writeStream.foreachBatch(add).outputMode("update")
    writer = writer.option("checkpointLocation", checkpoint).queryName("sensor_totals")
    return (writer.trigger(**trigger) if trigger else writer).start()


def carry_over_totals(spark: SparkSession, checkpoint: str, readings: str) -> None:
    """Hand the readings that a stopped totals job remembers to the next one, as the first of its ``readings``."""
    # The totals are operator 0, what they count is remembered by operator 1.
    state = spark.read.format("statestore").option("operatorId", 1).load(checkpoint)
    state.select("key.*").write.parquet(f"{readings}/batch_id=-1/topic=readings")


def read_sensor_totals(spark: SparkSession, table: str) -> DataFrame:
    """The totals as they stand: of the states of a total, the one with the most readings is the newest."""
    states = spark.read.schema(TOTAL).parquet(table)
    return latest_per_key(states, ROLLUP_KEYS, "record_count")
