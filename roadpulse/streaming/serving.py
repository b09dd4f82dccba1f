"""A serving table of segment metrics and congestion scores that live jobs keep current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.streaming.jobs import METRIC_FIELDS, decode_metrics

SCORE = "road_segment_id string, window_start timestamp, vehicle_count int, probability double, prediction int"
WINDOW = ["road_segment_id", "date", "window_start"]
CHANGE = (
    "road_segment_id string, window_start timestamp, window_end timestamp, avg_speed double, vehicle_count int, "
    "percent_slow double, scored boolean, probability double, prediction int, date date"
)


def start_congestion_serving(
    spark: SparkSession, metrics, scores, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Take over new metrics and new scores of segment windows from their two topics.

    Each micro-batch adds the changed windows to the table by date.  Metrics and scores
    arrive in any order and fill their own columns; the message count says which state
    of a window they belong to.  A repeated micro-batch changes nothing.
    """
    states = decode_metrics(metrics.read_stream(spark)).withColumn("scored", F.lit(False))
    score = F.from_json(F.col("value").cast("string"), SCORE)
    scored = scores.read_stream(spark).select(score.alias("s")).select("s.*").withColumn("scored", F.lit(True))
    changes = states.unionByName(scored, allowMissingColumns=True).withColumn("date", F.to_date("window_start"))

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").partitionBy("date").parquet(path)

    writer = changes.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).queryName("congestion_serving")
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_congestion_serving(spark: SparkSession, path: str, dates: list[str] | None = None) -> DataFrame:
    """The table as it stands: one row per segment and window, of the chosen UTC ``dates`` or all.

    A window has its newest metrics.  Its probability and prediction are null until the
    score of exactly these metrics has arrived, and if no speed is known.
    """
    changes = spark.read.schema(CHANGE).parquet(path)
    if dates is not None:
        changes = changes.where(F.col("date").isin([F.lit(d).cast("date") for d in dates]) if dates else F.lit(False))
    scored = F.col("scored")
    values = ["window_end", "avg_speed", "percent_slow"]
    count = F.when(~scored, F.col("vehicle_count"))
    of_score = F.when(scored, F.col("vehicle_count"))
    rows = changes.groupBy(*WINDOW).agg(
        *[F.max_by(c, count).alias(c) for c in values], F.max(count).alias("vehicle_count"),
        *[F.max_by(c, of_score).alias(f"_{c}") for c in ("probability", "prediction")], F.max(of_score).alias("_count"),
    )
    current = F.col("_count") == F.col("vehicle_count")
    return rows.where(F.col("vehicle_count").isNotNull()).select(
        *METRIC_FIELDS, *[F.when(current, F.col(f"_{c}")).alias(c) for c in ("probability", "prediction")]
    )
