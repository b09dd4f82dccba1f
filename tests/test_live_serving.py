"""Tables that live jobs keep current, and models that other processes load."""

import datetime as dt
import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import metrics as M
from roadpulse.operators import model as ML
from roadpulse.plans import model, sensors
from roadpulse.register import ModelRegister
from roadpulse.session import shared_dir
from roadpulse.sinks.topics import FileTopicSink
from roadpulse.sources.topics import ArchivedTopic
from roadpulse.streaming import jobs as J
from roadpulse.streaming.sensor_totals import DROPPED, start_sensor_totals
from roadpulse.streaming.serving import read_congestion_serving, start_congestion_serving
from tests.helpers import BASE, envelopes, telemetry

DRAIN = {"availableNow": True}


@pytest.fixture(scope="module")
def small_model(spark):
    rows = [("s", BASE + dt.timedelta(minutes=2 * i), BASE, v, 3, s, -1, 8) for i in range(20) for v, s in ((5.0, 0.9), (80.0, 0.0))]
    columns = "road_segment_id string, window_start timestamp, window_end timestamp, avg_speed double, vehicle_count int, percent_slow double, weather_code int, time_of_day int"
    return ML.fit_congestion_model(ML.training_set(spark.createDataFrame(rows, columns)))


def test_a_score_is_served_only_with_the_metrics_it_belongs_to(spark, tmp_path, small_model):
    metrics, scores, table = FileTopicSink(f"{tmp_path}/metrics"), FileTopicSink(f"{tmp_path}/scores"), f"{tmp_path}/table"
    published, scored = (ArchivedTopic(f"{sink.path}/batch_id=*") for sink in (metrics, scores))

    def arrive(*messages):
        envelopes(spark, [telemetry(*m) for m in messages]).write.mode("append").parquet(f"{tmp_path}/in")
        J.start_segment_metrics(spark, ArchivedTopic(f"{tmp_path}/in"), metrics, f"{tmp_path}/cp/metrics", DRAIN).awaitTermination()

    def score():
        J.start_congestion_scoring(spark, published, scores, small_model, f"{tmp_path}/cp/scores", DRAIN).awaitTermination()

    def serve():
        start_congestion_serving(spark, published, scored, table, f"{tmp_path}/cp/serving", DRAIN).awaitTermination()
        return {(r.road_segment_id, r.vehicle_count): r.prediction for r in read_congestion_serving(spark, table).collect()}

    arrive((0, 5.0), (1, None, "none"), (2, 90.0, None))
    score()
    assert serve() == {("seg-a", 1): 1, ("none", 1): None, (None, 1): 0}
    arrive((3, 90.0), (4, 90.0))
    assert serve() == {("seg-a", 3): None, ("none", 1): None, (None, 1): 0}, "the old score must not stand beside newer metrics"
    score()
    assert serve() == {("seg-a", 3): 0, ("none", 1): None, (None, 1): 0}
    assert read_congestion_serving(spark, table, ["2026-03-08"]).count() == 0


def test_windows_of_one_date_are_served_by_many_tasks(spark, tmp_path):
    events = J.telemetry_events(envelopes(spark, [telemetry(120 * i) for i in range(64)]))
    records = J.keyed_metric_records(M.segment_metrics(events))
    records.repartition(16).write.parquet(f"{tmp_path}/metrics/batch_id=0")
    records.limit(0).write.parquet(f"{tmp_path}/scores/batch_id=0")
    metrics, scores = (ArchivedTopic(f"{tmp_path}/{t}/batch_id=*") for t in ("metrics", "scores"))
    start_congestion_serving(spark, metrics, scores, f"{tmp_path}/table", f"{tmp_path}/cp", DRAIN).awaitTermination()
    assert len([f for f in os.listdir(f"{tmp_path}/table/date=2026-03-09") if f.endswith(".parquet")]) > 1
    assert read_congestion_serving(spark, f"{tmp_path}/table").count() == 64


def test_registered_versions_stay_and_can_become_current_again(spark, tmp_path, small_model):
    register = ModelRegister(spark, f"{tmp_path}/models")
    assert register.current() is None and register.load() is None
    assert register.register(small_model, BASE) == 1
    assert register.register(None) == 2
    assert register.current() == 2 and register.load() is None
    register.make_current(1)
    assert register.current() == 1 and register.load() is not None
    assert register.register(small_model) == 3 and register.current() == 3
    with pytest.raises(ValueError):
        register.make_current(9)


SCORE = """
import sys
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).config("spark.sql.session.timeZone", "UTC").config("spark.sql.shuffle.partitions", "2").getOrCreate()
from roadpulse.plans import model
def no_training(*_):
    raise AssertionError("this process must not train")
model.congestion_model_training = no_training
print("TOTAL", round(model.score_congestion_batch(spark, sys.argv[2]).groupBy().sum("probability").first()[0], 9))
"""


def test_another_process_scores_without_training(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    here = model.score_congestion_batch(spark, data_dir).groupBy().sum("probability").first()[0]
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    path = os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])
    done = subprocess.run(
        [sys.executable, "-c", SCORE, shared_dir(spark), data_dir], env={**os.environ, "PYTHONPATH": path}, capture_output=True, text=True, timeout=300
    )
    assert f"TOTAL {round(here, 9)}" in done.stdout, done.stderr[-2000:]


def test_forecast_versions_survive_missing_and_one_class_rows(spark, tmp_path):
    rows = [telemetry(120 * i, 50.0) for i in range(6)]
    envelopes(spark, rows).write.parquet(f"{tmp_path}/telemetry_log.parquet")
    times = ("2026-03-09 07:00:00", "2026-03-09 08:07:00", "2026-03-09 12:00:00")
    got = [tuple(r) for r in model.congestion_model_register(spark, str(tmp_path), times).collect()]
    assert [(g[0], str(g[1]), *g[2:]) for g in got] == [
        (1, times[0], 0, 0, 4, 0, None), (2, times[1], 2, 0, 1, 0, None), (3, times[2], 5, 0, 0, 0, None)
    ]


READING = {"id": "r1", "serial_number": "s1", "timestamp_seconds": 10, "vehicle_class": 1, "vehicle_volume": 2, "vehicle_avg_speed": 30.0}


def test_totals_go_on_from_saved_state_with_more_partitions(spark, tmp_path):
    messages, drops, base = f"{tmp_path}/messages", f"{tmp_path}/drops", f"{tmp_path}/job"

    def arrive(sent, dropped=()):
        envelopes(spark, list(sent), "sensor_stream").write.mode("append").parquet(messages)
        rows = [(r["id"], r["serial_number"], 4, r["timestamp_seconds"], None, r["vehicle_class"], r["vehicle_volume"], r["vehicle_avg_speed"], "d", "f") for r in dropped]
        spark.createDataFrame(rows, DROPPED).write.mode("append").parquet(drops)

    def totals(generation, partitions):
        rows = sensors.live_sensor_totals(spark, messages, drops, base, generation, partitions).collect()
        return {(r.serial_number, r.vehicle_class): (r.total_volume, r.avg_speed, r.record_count) for r in rows}

    second = {**READING, "id": "r2", "vehicle_volume": None, "vehicle_avg_speed": float("nan")}
    other = {**READING, "vehicle_class": None, "vehicle_volume": None, "vehicle_avg_speed": None}
    arrive([READING, READING, other, "", json.dumps(READING)[:-3]], [READING])
    assert totals(1, 2) == {("s1", 1): (2, 30.0, 1), ("s1", None): (None, None, 1)}
    arrive([READING], [second])
    assert totals(1, 2) == {("s1", 1): (2, 30.0, 2), ("s1", None): (None, None, 1)}
    # The readings of the first part come again, next to a new one, after the move to more partitions.
    arrive([READING, other, {**READING, "id": "r3", "vehicle_volume": 5, "vehicle_avg_speed": 60.0}], [second])
    assert totals(2, 4) == {("s1", 1): (7, 45.0, 3), ("s1", None): (None, None, 1)}
    assert len([f for f in os.listdir(f"{base}/checkpoints/totals-2/state/0") if f.isdigit()]) == 4
    rejected = spark.read.parquet(f"{base}/readings/1").where(F.col("topic") == "rejected")
    assert sorted(r.reason for r in rejected.collect()) == ["empty", "malformed"]


def test_totals_need_no_python_per_key_and_no_single_task_per_date(spark, tmp_path):
    ids = F.col("id").cast("string")
    rows = spark.range(400).select(
        F.lit("s1").alias("serial_number"), (F.col("id") % 200).alias("timestamp_seconds"), F.lit(1).alias("vehicle_class"),
        ids.alias("id"), F.lit(1).alias("lane"), F.lit(2).alias("vehicle_volume"), F.lit(30.0).alias("vehicle_avg_speed"),
    )
    rows.write.parquet(f"{tmp_path}/readings/batch_id=0/topic=readings")
    query = start_sensor_totals(spark, f"{tmp_path}/readings", f"{tmp_path}/table", f"{tmp_path}/cp", 4, DRAIN)
    query.awaitTermination()
    assert {s["operatorName"] for s in query.lastProgress["stateOperators"]} == {"stateStoreSave", "dedupe"}
    assert len([f for f in os.listdir(f"{tmp_path}/table/date=1970-01-01") if f.endswith(".parquet")]) == 4


@pytest.mark.parametrize("stream", ["segment-metrics", "congestion-alerts", "counter-doubling", "counter-console", "topic-relay", "sensor-rollup"])
def test_command_line_starts_each_stream(monkeypatch, stream):
    from roadpulse import __main__ as cli
    from roadpulse import session

    started = []

    class Query:
        def awaitTermination(self):
            started.append("awaited")

    _, source, target = cli.STREAMS[stream]
    monkeypatch.setattr(session, "build_session", lambda name: name)
    monkeypatch.setitem(cli.STREAMS, stream, (lambda *args: started.append(args) or Query(), source, target))
    assert cli.main(["stream", stream, "--servers", "host:9092", "--checkpoint", "/cp"]) == 0
    (_, read, sink, checkpoint), waited = started
    assert read.topic == source and getattr(sink, "topic", None) == target and checkpoint == "/cp" and waited == "awaited"
