"""Congestion model jobs: labels, features, training, scoring and evaluation."""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.windows import duration_seconds
from roadpulse.operators import metrics as M
from roadpulse.operators import model as ML
from roadpulse.plans.telemetry import METRIC_INPUT, TELEMETRY_MESSAGES_SQL, segment_metrics, telemetry_rows
from roadpulse.register import ModelRegister
from roadpulse.session import run_dir, shared_dir

TRAIN_CUTOFF = "2026-03-10 00:00:00"
SEED = 42
#: Training rows that a task goes through in each boosting round, and the least number of tasks.
ROWS_PER_TASK = 250_000
TRAIN_PARTITIONS = 8
#: Times at which the congestion forecast is trained anew.
RETRAINED = ("2026-03-09 11:00:00", "2026-03-09 17:00:00", "2026-03-09 23:00:00")

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("train_positives", T.LongType()),
        T.StructField("test_positives", T.LongType()),
        T.StructField("test_auc", T.DoubleType()),
    ]
)

REGISTERED = (
    "version int, trained_until timestamp, train_rows long, train_positives long, scored_rows long, scored_positives long, auc double"
)


def model_register(spark: SparkSession, job: str, data_dir: str) -> ModelRegister:
    """The versions that ``job`` trained on a data folder, for every process with the same shared folder."""
    folder = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return ModelRegister(spark, f"{shared_dir(spark)}/models/{job}/{folder}")


def congestion_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment windows with the rule label."""
    return ML.congestion_label(segment_metrics(spark, data_dir))


def congestion_label_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment windows labelled with the congestion of the next window."""
    return ML.congestion_label(segment_metrics(spark, data_dir), horizon=1)


def congestion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five model features per segment window."""
    return ML.congestion_features(telemetry_rows(spark, data_dir, fields=(*METRIC_INPUT, "weather_code")))


def congestion_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features with the rule label, stored as Parquet for training and read back."""
    rows = ML.training_set(congestion_features(spark, data_dir))
    path = f"{run_dir(spark, 'training_set')}/congestion_training_set"
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _summary(spark: SparkSession, train: DataFrame, test: DataFrame, test_auc: float | None) -> DataFrame:
    tr = train.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("congested") == 1).alias("p")).first()
    te = test.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("congested") == 1).alias("p")).first()
    return spark.createDataFrame([(tr["n"], te["n"], tr["p"], te["p"], test_auc)], SUMMARY_SCHEMA)


def _for_training(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` kept in memory, and the same in as many partitions as their number asks for.

    Each boosting round passes over every partition: few rows in few partitions keep rounds short.
    """
    kept = rows.persist()
    return kept, kept.coalesce(max(TRAIN_PARTITIONS, kept.count() // ROWS_PER_TASK))


def _train_and_save(spark: SparkSession, rows: DataFrame, job: str, data_dir: str) -> DataFrame:
    kept, rows = _for_training(rows)
    train, test = ML.split_by_time(rows, TRAIN_CUTOFF)
    register = model_register(spark, job, data_dir)
    version = register.register(ML.fit_congestion_model(train, SEED))
    scored = ML.score(register.load(version), test)
    summary = _summary(spark, train, test, ML.auc(scored))
    summary = spark.createDataFrame(summary.collect(), SUMMARY_SCHEMA)
    kept.unpersist()
    return summary


def daily_segment_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily congestion history of each segment, for dashboards."""
    speeds = [F.sum("speed").alias("speed_sum"), F.count("speed").alias("speeds")]
    return ML.daily_congestion(M.segment_metrics(telemetry_rows(spark, data_dir, fields=M.METRIC_INPUT), extra=speeds))


def congestion_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the congestion classifier; one summary row of the split and test AUC."""
    rows = ML.training_set(congestion_features(spark, data_dir))
    return _train_and_save(spark, rows, "congestion_model", data_dir)


def congestion_forecast_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier to predict the next window's label."""
    rows = ML.congestion_label(congestion_features(spark, data_dir), horizon=1).where(F.col("avg_speed").isNotNull())
    return _train_and_save(spark, rows, "congestion_forecast_model", data_dir)


def congestion_model_register(spark: SparkSession, data_dir: str, retrained: tuple[str, ...] = RETRAINED) -> DataFrame:
    """Train the congestion forecast anew as data grows; one row per registered version.

    Version n learns from all rows whose next window has ended by the n-th time.  It then
    scores the rows from that time on, until the next version takes over.
    """
    kept, rows = _for_training(ML.congestion_label(congestion_features(spark, data_dir), horizon=1).where(F.col("avg_speed").isNotNull()))
    register = ModelRegister(spark, f"{run_dir(spark, 'congestion_model_register')}/forecast")
    start, width = F.col("window_start"), duration_seconds(M.DEFAULT_DURATION)
    summaries = []
    for until, following in zip(retrained, [*retrained[1:], None]):
        now = F.lit(until).cast("timestamp")
        train = rows.where(F.unix_seconds(start) + 2 * width <= F.unix_seconds(now))
        later = rows.where((start >= now) & (start < F.lit(following).cast("timestamp") if following else start >= now))
        learned = train.agg(F.count("*"), F.count_if(F.col("congested") == 1)).first()
        trained_until = spark.range(1).select(now).first()[0]
        version = register.register(ML.fit_congestion_model(train, SEED) if learned[0] else None, trained_until)
        model = register.load(version)
        scored = later.agg(F.count("*"), F.count_if(F.col("congested") == 1)).first()
        auc = ML.auc(ML.score(model, later)) if model else None
        summaries.append((version, trained_until, *learned, *scored, auc))
    kept.unpersist()
    return spark.createDataFrame(summaries, REGISTERED)


def saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The current congestion model of this folder, whichever process trained it; trained now if there is none."""
    register = model_register(spark, "congestion_model", data_dir)
    if register.current() is None:
        congestion_model_training(spark, data_dir)
    return register.load()


def score_congestion_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored segment windows scored with the saved congestion model."""
    model = saved_model(spark, data_dir)
    return ML.score(model, congestion_features(spark, data_dir)).select(
        "road_segment_id", "window_start", "probability", "prediction"
    )


def latest_congestion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest congestion probability per segment."""
    return M.latest_per_key(score_congestion_batch(spark, data_dir), "road_segment_id")


def congestion_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and AUC of the saved model on the held-out later windows."""
    model = saved_model(spark, data_dir)
    rows = ML.training_set(congestion_features(spark, data_dir))
    _, test = ML.split_by_time(rows, TRAIN_CUTOFF)
    scored = ML.score(model, test, keep=("road_segment_id", "window_start", "congested")).persist()
    stats = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("congested") == 1).alias("positives"),
        F.count_if(F.col("prediction") == 1).alias("predicted_positives"),
        (F.count_if(F.col("prediction") == F.col("congested")) / F.count(F.lit(1))).alias("accuracy"),
    ).first()
    result = (stats["test_rows"], stats["positives"], stats["predicted_positives"], stats["accuracy"], ML.auc(scored))
    scored.unpersist()
    schema = "test_rows bigint, positives bigint, predicted_positives bigint, accuracy double, auc double"
    return spark.createDataFrame([result], schema)


# Reference SQL (DuckDB) for the rule label over the segment windows.
CONGESTION_LABEL_SQL = (
    TELEMETRY_MESSAGES_SQL
    + """
SELECT *, CASE WHEN avg_speed < 15 AND percent_slow > 0.4 THEN 1 ELSE 0 END AS congested FROM windows
"""
)

CONGESTION_LABEL_HORIZON_SQL = TELEMETRY_MESSAGES_SQL + """
SELECT w.*, CASE WHEN n.avg_speed < 15 AND n.percent_slow > 0.4 THEN 1 ELSE 0 END AS congested
FROM windows w JOIN windows n
  ON n.road_segment_id IS NOT DISTINCT FROM w.road_segment_id AND n.window_start = w.window_start + INTERVAL 2 MINUTE
"""

CONGESTION_FEATURES_SQL = TELEMETRY_MESSAGES_SQL + r"""
, codes AS (
  SELECT road_segment_id, make_timestamp((epoch_us(event_time) // 120000000) * 120000000) AS window_start,
         try_cast(trim(weather_code) AS INTEGER) AS code, count(*) AS n
  FROM events
  WHERE event_time IS NOT NULL AND regexp_full_match(trim(weather_code), '[+-]?\d+')
  GROUP BY ALL
), top AS (
  SELECT road_segment_id, window_start, code FROM codes
  QUALIFY row_number() OVER (PARTITION BY road_segment_id, window_start ORDER BY n DESC, code) = 1
)
SELECT w.*, coalesce(t.code, -1) AS weather_code, hour(w.window_start)::INTEGER AS time_of_day
FROM windows w LEFT JOIN top t
  ON t.road_segment_id IS NOT DISTINCT FROM w.road_segment_id AND t.window_start = w.window_start
"""

CONGESTION_TRAINING_SET_SQL = (
    "SELECT *, CASE WHEN avg_speed < 15 AND percent_slow > 0.4 THEN 1 ELSE 0 END AS congested FROM ("
    + CONGESTION_FEATURES_SQL
    + ") WHERE avg_speed IS NOT NULL"
)

DAILY_SEGMENT_CONGESTION_SQL = TELEMETRY_MESSAGES_SQL + """
, days AS (
  SELECT road_segment_id, CAST(event_time AS DATE) AS date, count(*) AS messages, avg(speed) AS avg_speed
  FROM events WHERE event_time IS NOT NULL GROUP BY ALL
), labelled AS (
  SELECT road_segment_id, window_start, CAST(window_start AS DATE) AS date,
         coalesce(avg_speed < 15 AND percent_slow > 0.4, false) AS congested
  FROM windows
), runs AS (
  SELECT road_segment_id, date, count(*) AS n FROM (
    SELECT *, window_start - INTERVAL 2 MINUTE * row_number() OVER (PARTITION BY road_segment_id, date ORDER BY window_start) AS run
    FROM labelled WHERE congested
  ) GROUP BY road_segment_id, date, run
), counted AS (
  SELECT road_segment_id, date, count(*) AS windows, count(*) FILTER (WHERE congested) AS congested_windows
  FROM labelled GROUP BY ALL
)
SELECT d.*, c.windows, c.congested_windows,
       coalesce((SELECT max(n) FROM runs r WHERE r.date = d.date AND r.road_segment_id IS NOT DISTINCT FROM d.road_segment_id), 0) * 2
         AS longest_minutes
FROM days d JOIN counted c ON c.date = d.date AND c.road_segment_id IS NOT DISTINCT FROM d.road_segment_id
"""
