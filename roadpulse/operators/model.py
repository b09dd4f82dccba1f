"""Congestion labels, features and a gradient-boosted congestion classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.windows import duration_seconds
from roadpulse.operators import metrics as M

SLOW_SPEED = 15.0
SLOW_SHARE = 0.4
FEATURES = ["avg_speed", "vehicle_count", "percent_slow", "weather_code", "time_of_day"]
UNKNOWN_WEATHER = -1


def congestion_rule(avg_speed: Column | None = None, percent_slow: Column | None = None) -> Column:
    """1 when avg_speed < 15 and percent_slow > 0.4, otherwise 0 (nulls give 0)."""
    a = F.col("avg_speed") if avg_speed is None else avg_speed
    p = F.col("percent_slow") if percent_slow is None else percent_slow
    return F.when((a < F.lit(SLOW_SPEED)) & (p > F.lit(SLOW_SHARE)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def congestion_label(metrics: DataFrame, horizon: int = 0, duration: str = M.DEFAULT_DURATION) -> DataFrame:
    """Add ``congested``; with a positive ``horizon`` take the label of the
    segment's window ``horizon`` window lengths later, dropping windows without one.

    Each labelled window is emitted twice, as itself and as the label of the
    window ``horizon`` lengths earlier, and the two meet in one hash aggregate
    keyed by (segment, window start).  The metrics are computed once, every
    key holds at most two rows, and a null segment matches itself.
    """
    labelled = metrics.withColumn("congested", congestion_rule())
    if horizon <= 0:
        return labelled
    ahead = horizon * duration_seconds(duration)
    carried = [c for c in metrics.columns if c not in ("road_segment_id", "window_start")]
    itself = F.struct(
        F.col("window_start").alias("_key"),
        F.lit(True).alias("_is_window"),
        *[F.col(c).alias(c) for c in carried],
        F.lit(None).cast("int").alias("_label"),
    )
    as_label = F.struct(
        F.timestamp_seconds(F.unix_seconds("window_start") - F.lit(ahead)).alias("_key"),
        F.lit(False).alias("_is_window"),
        *[F.lit(None).cast(metrics.schema[c].dataType).alias(c) for c in carried],
        F.col("congested").cast("int").alias("_label"),
    )
    both = labelled.select("road_segment_id", F.inline(F.array(itself, as_label)))
    paired = both.groupBy("road_segment_id", "_key").agg(
        F.max("_is_window").alias("_is_window"),
        *[F.max(c).alias(c) for c in carried],
        F.max("_label").alias("_label"),
    )
    kept = paired.where(F.col("_is_window") & F.col("_label").isNotNull())
    return kept.select(
        *[F.col("_key").alias(c) if c == "window_start" else F.col(c) for c in metrics.columns],
        F.col("_label").alias("congested"),
    )


def daily_congestion(windows: DataFrame, duration: str = M.DEFAULT_DURATION) -> DataFrame:
    """How long and how badly each segment was congested on each UTC date.

    ``windows`` are segment metrics with ``speed_sum`` and ``speeds`` (sum and number of
    the speeds).  A run of congested windows ends at a missing or free window and at
    midnight.  All steps are keyed by segment and date, which bounds a group to the
    windows of one day, and share one shuffle.
    """
    width = duration_seconds(duration)
    dated = windows.withColumns({"date": F.to_date("window_start"), "congested": congestion_rule()})
    # Free windows sort first, so congested ones that follow each other keep the same distance to their number.
    by_day = Window.partitionBy("road_segment_id", "date").orderBy("congested", "window_start")
    run = F.unix_seconds("window_start") - F.row_number().over(by_day) * width
    runs = dated.withColumn("run", run).groupBy("road_segment_id", "date", "congested", "run").agg(
        F.count("*").alias("n"), F.sum("vehicle_count").alias("messages"),
        F.sum("speed_sum").alias("speed_sum"), F.sum("speeds").alias("speeds"),
    )
    jammed = F.when(F.col("congested") == 1, F.col("n")).otherwise(0)
    return runs.groupBy("road_segment_id", "date").agg(
        F.sum("messages").alias("messages"),
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed"),
        F.sum("n").alias("windows"),
        F.sum(jammed).alias("congested_windows"),
        (F.max(jammed) * width / 60).cast("long").alias("longest_minutes"),
    )


def weather_mode() -> Column:
    """Most frequent integer weather code of a window; lowest on ties; -1 if none known."""
    code = F.col("weather_code").try_cast("int")
    return F.coalesce(F.mode(code, True), F.lit(UNKNOWN_WEATHER)).cast("int").alias("weather_code")


def congestion_features(telemetry: DataFrame, duration: str = M.DEFAULT_DURATION) -> DataFrame:
    """Segment metrics plus the window's weather code and UTC hour, in one aggregate."""
    metrics = M.segment_metrics(telemetry, duration, extra=[weather_mode()])
    return metrics.withColumn("time_of_day", F.hour("window_start").cast("int"))


def training_set(features: DataFrame) -> DataFrame:
    """Feature rows with the rule label; windows without any speed are left out."""
    return features.where(F.col("avg_speed").isNotNull()).withColumn("congested", congestion_rule())


def _binary_label(col: str = "congested") -> Column:
    """The label as a double, declared binary so a one-class split still trains."""
    return F.col(col).cast("double").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "name": "label", "num_vals": 2}}
    )


def congestion_pipeline(
    indexer: StringIndexerModel, seed: int = 42, max_iter: int = 30, max_depth: int = 4
) -> Pipeline:
    """Weather as a category (unseen codes kept), five features, gradient-boosted trees."""
    assembler = VectorAssembler(
        inputCols=["avg_speed", "vehicle_count", "percent_slow", "weather_index", "time_of_day"],
        outputCol="features",
        handleInvalid="keep",
    )
    gbt = GBTClassifier(labelCol="label", featuresCol="features", seed=seed, maxIter=max_iter, maxDepth=max_depth)
    gbt.setMaxBins(max(32, len(indexer.labels) + 1))  # a tree needs a bin for each category
    return Pipeline(stages=[indexer, assembler, gbt])


def model_input(features: DataFrame) -> DataFrame:
    """Columns the pipeline reads; six-field metrics score with weather unknown."""
    cols = features.columns
    weather = F.coalesce(F.col("weather_code") if "weather_code" in cols else F.lit(None), F.lit(UNKNOWN_WEATHER))
    hour = F.col("time_of_day") if "time_of_day" in cols else F.hour("window_start")
    return features.withColumn("weather_category", weather.cast("string")).withColumn(
        "time_of_day", hour.cast("int")
    ).withColumn("vehicle_count", F.col("vehicle_count").cast("double"))


def fit_congestion_model(train: DataFrame, seed: int = 42) -> PipelineModel:
    data = model_input(train).select("*", _binary_label())
    indexer = StringIndexer(inputCol="weather_category", outputCol="weather_index", handleInvalid="keep").fit(data)
    return congestion_pipeline(indexer, seed).fit(data)


def score(model: PipelineModel, features: DataFrame, keep: tuple[str, ...] = ("road_segment_id", "window_start")) -> DataFrame:
    """Probability of congestion and the 0/1 prediction at 0.5; works on streams."""
    scored = model.transform(model_input(features.where(F.col("avg_speed").isNotNull())))
    p = vector_to_array(F.col("probability")).getItem(1)
    extra = [c for c in features.columns if c not in keep]
    return scored.select(
        *keep, *[F.col(c) for c in extra if c == "congested"],
        p.alias("probability"), (p > F.lit(0.5)).cast("int").alias("prediction"),
    )


def auc(scored: DataFrame, label: str = "congested") -> float | None:
    """Area under the ROC curve, or None when one class is absent."""
    # The curve takes several passes, which would each score all rows again.
    rows = scored.select("probability", F.col(label).cast("double").alias("label")).persist()
    try:
        counts = rows.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")).first()
        if not counts["p"] or not counts["n"]:
            return None
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC")
        return float(evaluator.evaluate(rows))
    finally:
        rows.unpersist()


def split_by_time(rows: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Windows starting before ``cutoff`` train; the rest test."""
    cut = F.lit(cutoff).cast("timestamp")
    return rows.where(F.col("window_start") < cut), rows.where(F.col("window_start") >= cut)
