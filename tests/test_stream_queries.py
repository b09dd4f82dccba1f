"""Stream jobs over the archived topics, checked against batch forms of the same work."""

import json

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.parse import parse_counter, parse_counter_long
from roadpulse.plans import model as PM
from roadpulse.plans import streams as PS
from roadpulse.plans import telemetry as PT


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.01"


def test_counter_doubling_one_output_per_input(spark, sf01):
    out = PS.counter_doubling_stream(spark, sf01)
    log = spark.read.parquet(f"{sf01}/counter_log.parquet")
    assert out.count() == log.count()
    expected = parse_counter(log, ("topic", "partition", "offset")).select(
        "topic", "partition", "offset", "event_id", (F.col("event_value") * 2).alias("event_value"), "timestamp"
    )
    got = out.select("topic", "partition", "offset", "event_id", "event_value", "timestamp")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    for row in out.limit(50).collect():
        fields = list(json.loads(row["value"]))
        assert fields == [f for f in ("event_id", "event_value", "timestamp") if row[f] is not None]


def test_counter_console_prints_every_message(spark, sf01):
    out = PS.counter_console_stream(spark, sf01)
    log = spark.read.parquet(f"{sf01}/counter_log.parquet")
    expected = parse_counter_long(log).withColumn("event_value_doubled", F.col("event_value") * 2)
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_topic_relay_copies_bytes(spark, sf01):
    out = PS.topic_relay(spark, sf01)
    log = spark.read.parquet(f"{sf01}/counter_log.parquet").select("topic", "partition", "offset", "key", "value")
    assert out.exceptAll(log).count() == 0 and log.exceptAll(out).count() == 0


def test_stream_features_equal_batch(spark, sf01):
    live = PS.stream_congestion_features(spark, sf01).drop("batch_id")
    batch = PM.congestion_features(spark, sf01)
    assert live.exceptAll(batch).count() == 0 and batch.exceptAll(live).count() == 0


def test_stream_serving_snapshot_equals_batch(spark, sf01):
    live = PS.stream_latest_segment_state(spark, sf01)
    batch = PT.latest_segment_state(spark, sf01)
    assert live.exceptAll(batch).count() == 0 and batch.exceptAll(live).count() == 0


def test_stream_sensor_rollups_equal_batch(spark, sf01):
    from roadpulse.plans import sensors as PSe

    assert PS.sensor_rollup_available_now(spark, sf01).exceptAll(PSe.sensor_rollup(spark, sf01)).count() == 0
    windowed = PS.stream_sensor_windowed_rollup(spark, sf01)
    batch = PSe.sensor_windowed_rollup_5s(spark, sf01)
    assert windowed.exceptAll(batch).count() == 0 and batch.exceptAll(windowed).count() == 0


def test_final_windows_are_a_subset_of_batch(spark, sf01):
    final = PS.stream_final_windows(spark, sf01)
    batch = PT.segment_metrics(spark, sf01)
    assert final.count() > 0.9 * batch.count()
    assert final.exceptAll(batch).count() == 0


def test_scores_track_the_rule(spark, sf01):
    scored = PM.score_congestion_batch(spark, sf01)
    labelled = PM.congestion_label(spark, sf01).where(F.col("avg_speed").isNotNull())
    joined = scored.join(labelled, [scored.road_segment_id.eqNullSafe(labelled.road_segment_id), scored.window_start == labelled.window_start])
    stats = joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("congested")).alias("hit"),
        F.min("probability").alias("lo"),
        F.max("probability").alias("hi"),
    ).first()
    assert stats["n"] == scored.count() == labelled.count()
    assert stats["hit"] >= 0.95 * stats["n"]
    assert 0.0 <= stats["lo"] and stats["hi"] <= 1.0


def test_stream_scores_equal_batch_scores_without_weather(spark, sf01):
    from roadpulse.operators import model as ML

    live = PS.congestion_scoring_stream(spark, sf01)
    model = PM.saved_model(spark, sf01)
    batch = ML.score(model, PT.segment_metrics(spark, sf01)).select("road_segment_id", "window_start", "probability", "prediction")
    assert live.exceptAll(batch).count() == 0 and batch.exceptAll(live).count() == 0


def test_training_summary(spark, sf01):
    (row,) = PM.congestion_model_training(spark, sf01).collect()
    assert row["train_rows"] > 0 and row["test_rows"] > 0
    assert row["test_auc"] is None or row["test_auc"] >= 0.95
