"""Streaming behaviour, replay safety and storage round trips."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.operators import alerts as A
from roadpulse.operators import model as ML
from roadpulse.plans import streams as PS
from roadpulse.plans import telemetry as PT
from roadpulse.sinks import storage as St
from roadpulse.sinks.topics import FileTopicSink
from roadpulse.sources.drops import device_csv_scan
from roadpulse.sources.topics import ArchivedTopic
from roadpulse.streaming import jobs as J
from tests.helpers import BASE, envelopes, telemetry

DRAIN = {"availableNow": True}


def fresh(name):
    return tempfile.mkdtemp(prefix=f"roadpulse-{name}-")


def deliver_in_batches(spark, batches, run):
    """Land each batch of telemetry seconds as a new file, then drain it."""
    landing = os.path.join(fresh("landing"), "in")
    offset = 0
    for seconds in batches:
        env = envelopes(spark, [telemetry(s) for s in seconds]).withColumn("offset", F.col("offset") + offset)
        offset += len(seconds)
        env.write.mode("append").parquet(landing)
        run(ArchivedTopic(landing))


def test_update_mode_reemits_late_window(spark):
    base = fresh("update")
    sink = FileTopicSink(f"{base}/out")
    run = lambda src: J.start_segment_metrics(spark, src, sink, f"{base}/cp", DRAIN).awaitTermination()
    deliver_in_batches(spark, [[0, 10], [130, 600], [610], [20, 620]], run)
    decoded = PS.decode_metric_records(sink.read(spark))
    first = decoded.where(F.col("window_start") == "2026-03-09 08:00:00").orderBy("batch_id").collect()
    assert [r["vehicle_count"] for r in first] == [2, 3]


def test_watermark_drops_late_rows_and_emits_once(spark):
    base = fresh("append")
    sink = FileTopicSink(f"{base}/out")
    run = lambda src: J.start_final_windows(spark, src, sink, f"{base}/cp", "2 seconds", DRAIN).awaitTermination()
    deliver_in_batches(spark, [[0, 10], [130, 600], [610], [20, 620]], run)
    rows = {r["window_start"]: r["vehicle_count"] for r in sink.read(spark).collect()}
    assert rows == {BASE: 2, BASE + dt.timedelta(minutes=2): 1}


def test_stream_equals_batch(spark, data_root):
    d = f"{data_root}/sf0.001"
    stream = PS.segment_metrics_stream(spark, d).drop("key")
    batch = PT.segment_metrics_wire(spark, d)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_stream_alerts_equal_batch_alerts(spark, data_root):
    d = f"{data_root}/sf0.01"
    live = PS.sustained_congestion_stream(spark, d)
    batch = PT.sustained_congestion(spark, d)
    assert live.exceptAll(batch).count() == 0 and batch.exceptAll(live).count() == 0


def test_counter_doubling_overflow_fails(spark):
    env = envelopes(spark, ['{"event_id": 1, "event_value": 2000000000, "timestamp": 1.5}'], "my-topic")
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        J.doubled_counter_records(env).collect()


def test_counter_doubling_omits_nulls(spark):
    env = envelopes(spark, ['{"event_id": 1, "event_value": 21, "timestamp": 1.5}', '{"event_id": 2, "event_value": "30"}', "x"], "my-topic")
    values = [r["value"] for r in J.doubled_counter_records(env).orderBy("offset").collect()]
    assert values == ['{"event_id":1,"event_value":42,"timestamp":1.5}', '{"event_id":2}', "{}"]


def test_jdbc_upsert_replaces_by_key(spark):
    url = f"jdbc:derby:{fresh('derby')}/db;create=true"
    rows = [(None, BASE, BASE, 10.0, 1, 0.5), ("s", BASE, BASE, 20.0, 2, 0.0)]
    df = spark.createDataFrame(rows, schemas.SEGMENT_METRIC)
    St.jdbc_upsert_metrics(df, url, "m", 0)
    changed = spark.createDataFrame([("s", BASE, BASE, 30.0, 3, 0.1)], schemas.SEGMENT_METRIC)
    St.jdbc_upsert_metrics(changed, url, "m", 1)
    St.jdbc_upsert_metrics(df.where("road_segment_id is null"), url, "m", 2)
    got = {r["road_segment_id"]: r["vehicle_count"] for r in St.read_jdbc_table(spark, url, "m").collect()}
    assert got == {None: 1, "s": 3}


def test_missing_device_file_is_reported(spark):
    base = fresh("drops")
    df = spark.createDataFrame([("r1", "0x01", 1, 100, 0, 3, 5, 2.5)], schemas.SENSOR)
    df.write.option("header", True).csv(f"{base}/a")
    df.write.option("header", True).csv(f"{base}/b")
    loaded, missing = device_csv_scan(spark, {"A": f"{base}/a", "B": f"{base}/b", "C": f"{base}/c"})
    assert missing == [f"{base}/c"]
    assert sorted(r["device"] for r in loaded.collect()) == ["A", "B"]


def test_store_prunes_partitions_and_backfill_keeps_other_dates(spark):
    path = f"{fresh('store')}/m"
    day1, day2 = dt.datetime(2026, 3, 9, 8), dt.datetime(2026, 3, 10, 8)
    rows = [("s", day1, day1, 10.0, 1, 0.0), ("s", day2, day2, 10.0, 1, 0.0), (None, day1, day1, 5.0, 1, 1.0)]
    St.write_metrics_store(spark.createDataFrame(rows, schemas.SEGMENT_METRIC), path)
    scan = St.read_metrics_store(spark, path, ["s"], ["2026-03-09"])
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower()
    assert scan.count() == 1
    assert St.read_metrics_store(spark, path, [], None).count() == 0
    redo = spark.createDataFrame([("s", day1, day1, 99.0, 7, 0.0)], schemas.SEGMENT_METRIC)
    St.write_metrics_store(redo, path, dates_only=True)
    stored = {(r["road_segment_id"], r["date"].isoformat()): r["vehicle_count"] for r in St.read_metrics_store(spark, path).collect()}
    assert stored == {("s", "2026-03-09"): 7, ("s", "2026-03-10"): 1, (None, "2026-03-09"): 1}


def windows(spark, shares, start=BASE):
    rows = []
    for i, share in enumerate(shares):
        if share is None:
            continue
        ws = start + dt.timedelta(minutes=2 * i)
        rows.append(("s", ws, ws + dt.timedelta(minutes=2), 10.0, 5, share))
    return spark.createDataFrame(rows, schemas.SEGMENT_METRIC)


def test_alert_run_alerts_on_third_and_fourth(spark):
    out = A.sustained_congestion(windows(spark, [0.7, 0.7, 0.7, 0.7])).orderBy("run_end").collect()
    assert [(r["run_start"], r["run_end"]) for r in out] == [
        (BASE, BASE + dt.timedelta(minutes=6)), (BASE + dt.timedelta(minutes=2), BASE + dt.timedelta(minutes=8))
    ]


@pytest.mark.parametrize("shares", [[0.7, 0.7, None, 0.7], [0.7, 0.6, 0.7]])
def test_alert_breaks(spark, shares):
    assert A.sustained_congestion(windows(spark, shares)).count() == 0


def test_label_edges_and_horizon(spark):
    rows = [("s", BASE + dt.timedelta(minutes=2 * i), BASE, a, 5, p) for i, (a, p) in enumerate([(15.0, 0.5), (14.0, 0.4), (14.0, 0.5), (None, 0.9)])]
    df = spark.createDataFrame(rows, schemas.SEGMENT_METRIC)
    assert [r["congested"] for r in ML.congestion_label(df).orderBy("window_start").collect()] == [0, 0, 1, 0]
    ahead = ML.congestion_label(df, horizon=1).orderBy("window_start").collect()
    assert [r["congested"] for r in ahead] == [0, 1, 0]


def test_model_trains_on_one_class_and_reloads(spark):
    from pyspark.ml import PipelineModel

    rows = [("s", BASE + dt.timedelta(minutes=2 * i), BASE, 50.0 + i, 5, 0.1, 3, 8) for i in range(20)]
    feats = spark.createDataFrame(rows, "road_segment_id string, window_start timestamp, window_end timestamp, avg_speed double, vehicle_count int, percent_slow double, weather_code int, time_of_day int")
    model = ML.fit_congestion_model(ML.training_set(feats))
    path = f"{fresh('model')}/m"
    model.write().save(path)
    a = ML.score(model, feats).orderBy("window_start").collect()
    b = ML.score(PipelineModel.load(path), feats.drop("weather_code")).orderBy("window_start").collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in a)
    assert len(a) == len(b)


def test_kafka_options_are_built(spark):
    from roadpulse.sinks.topics import KafkaTopicSink
    from roadpulse.sources.topics import KafkaTopic

    src = KafkaTopic("b:9092", "traffic_stream", "earliest", {"maxOffsetsPerTrigger": "10000"})
    assert src.source_options() == {
        "kafka.bootstrap.servers": "b:9092", "subscribe": "traffic_stream", "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10000",
    }
    assert KafkaTopicSink("b:9092", "segment_metrics").sink_options() == {"kafka.bootstrap.servers": "b:9092", "topic": "segment_metrics"}


def test_final_sensor_windows_match_batch_for_closed_windows(spark, data_root):
    from roadpulse.plans import sensors as PSe

    d = f"{data_root}/sf0.01"
    final = PS.sensor_windowed_rollup_final(spark, d)
    batch = PSe.sensor_windowed_rollup_5s(spark, d)
    assert final.count() > 0
    assert final.exceptAll(batch).count() == 0


def test_raw_archive_keeps_every_message(spark, data_root):
    d = f"{data_root}/sf0.01"
    archived = PS.raw_message_archive(spark, d)
    logs = [spark.read.parquet(f"{d}/{t}.parquet") for t in ("telemetry_log", "sensor_log", "counter_log")]
    assert archived.count() == sum(l.count() for l in logs)
    cols = ["topic", "partition", "offset", "key", "value", "timestamp"]
    union = logs[0].select(*cols).unionByName(logs[1].select(*cols)).unionByName(logs[2].select(*cols))
    assert archived.select(*cols).exceptAll(union).count() == 0
    assert archived.where(F.col("arrival_date") != F.to_date("timestamp")).count() == 0


def test_snapshot_follows_updates_across_batches(spark):
    from roadpulse.sinks.topics import SnapshotSink

    base = fresh("snapshot")
    sink = SnapshotSink(f"{base}/snap")
    run = lambda src: J.start_latest_state_snapshot(spark, src, sink, f"{base}/cp", DRAIN).awaitTermination()
    # Second batch updates the newest window; third brings a late row for an older one.
    deliver_in_batches(spark, [[0, 130], [131], [5]], run)
    (row,) = sink.read(spark).collect()
    assert row["window_start"] == BASE + dt.timedelta(minutes=2)
    assert row["vehicle_count"] == 2


def test_drain_jobs_start_from_earliest():
    from roadpulse.sources.topics import KafkaTopic

    assert J.from_earliest(KafkaTopic("b:9092", "sensor_stream")).starting_offsets == "earliest"
    assert J.from_earliest(KafkaTopic("b:9092", "sensor_stream", "{\"sensor_stream\":{\"0\":5}}")).starting_offsets.startswith("{")


def test_distinct_estimate_within_ten_percent(spark, data_root):
    from roadpulse.plans.telemetry import distinct_vehicle_estimate, telemetry_rows
    from roadpulse.operators.metrics import segment_metrics

    d = f"{data_root}/sf0.01"
    rows = telemetry_rows(spark, d)
    exact = segment_metrics(rows, extra=[F.countDistinct("vehicle_id").alias("exact")]).select("road_segment_id", "window_start", "exact")
    est = distinct_vehicle_estimate(spark, d)
    joined = est.join(exact, [est.road_segment_id.eqNullSafe(exact.road_segment_id), est.window_start == exact.window_start])
    assert joined.count() == est.count()
    close = joined.where(F.abs(F.col("distinct_vehicles") - F.col("exact")) <= F.col("exact") * 0.1).count()
    assert close >= 0.95 * joined.count()


def test_command_line_runs_a_job(spark, data_root):
    from roadpulse.__main__ import main

    out = f"{fresh('cli')}/segment_metrics"
    assert main(["run", "segment_metrics", f"{data_root}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() == PT.segment_metrics(spark, f"{data_root}/sf0.001").count()


def test_raw_archive_as_orc(spark):
    base = fresh("orc")
    env = envelopes(spark, [telemetry(1), "{oops", None])
    env.write.parquet(f"{base}/in")
    J.start_raw_archive(spark, ArchivedTopic(f"{base}/in"), f"{base}/raw", f"{base}/cp", "orc", DRAIN).awaitTermination()
    back = spark.read.orc(f"{base}/raw")
    cols = ["topic", "partition", "offset", "key", "value"]
    assert back.select(*cols).exceptAll(env.select(*cols)).count() == 0 and back.count() == 3


def test_batch_ingest_csv_drop(spark):
    from roadpulse.sources.drops import batch_ingest

    base = fresh("ingest")
    rows = [("r1", "0x01", 1, 100, 0, 3, 5, 2.5), ("r2", None, None, 101, 1, 3, 0, float("nan"))]
    spark.createDataFrame(rows, schemas.SENSOR).write.option("header", True).csv(f"{base}/drop")
    back = batch_ingest(spark, f"{base}/drop", "csv").orderBy("id").collect()
    assert back[0]["vehicle_avg_speed"] == 2.5 and back[1]["serial_number"] is None
    assert back[1]["vehicle_avg_speed"] != back[1]["vehicle_avg_speed"]
    with pytest.raises(ValueError):
        batch_ingest(spark, f"{base}/drop", "xml")


def test_counter_doubling_overflow_fails_without_ansi(spark):
    env = envelopes(spark, ['{"event_id": 1, "event_value": 1073741824, "timestamp": 1.5}'], "my-topic")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
            J.doubled_counter_records(env).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    ok = envelopes(spark, ['{"event_id": 1, "event_value": 1073741823, "timestamp": 1.5}'], "my-topic")
    assert J.doubled_counter_records(ok).first()["value"] == '{"event_id":1,"event_value":2147483646,"timestamp":1.5}'


def test_streamed_store_holds_final_windows_once(spark):
    base = fresh("store-stream")
    landing = f"{base}/in"
    envelopes(spark, [telemetry(s) for s in (0, 10, 130, 600)]).write.parquet(landing)
    final = J.final_segment_metrics(ArchivedTopic(landing).read_stream(spark), "2 seconds")
    St.start_metrics_store(final, f"{base}/store", f"{base}/cp", DRAIN).awaitTermination()
    stored = St.read_metrics_store(spark, f"{base}/store", ["seg-a"], ["2026-03-09"]).collect()
    assert sorted((r["window_start"], r["vehicle_count"]) for r in stored) == [(BASE, 2), (BASE + dt.timedelta(minutes=2), 1)]


def test_live_alerts_across_micro_batches(spark):
    base = fresh("live-alerts")
    sink = FileTopicSink(f"{base}/out")
    landing = os.path.join(base, "in")
    batches = [
        [telemetry(s, speed=5.0) for s in (10, 130)],
        [telemetry(s, speed=5.0) for s in (250, 370)] + [telemetry(500, speed=90.0)],
        [telemetry(3600, speed=90.0)],  # a much later reading closes the earlier windows
    ]
    for i, payloads in enumerate(batches):
        envelopes(spark, payloads).withColumn("offset", F.col("offset") + 100 * i).write.mode("append").parquet(landing)
        J.start_sustained_congestion(spark, ArchivedTopic(landing), sink, f"{base}/cp", "2 seconds", DRAIN).awaitTermination()
    alerts = sorted((r["run_start"], r["run_end"]) for r in sink.read(spark).collect())
    assert alerts == [
        (BASE, BASE + dt.timedelta(minutes=6)),
        (BASE + dt.timedelta(minutes=2), BASE + dt.timedelta(minutes=8)),
    ]


def test_plain_console_sink_runs(spark):
    from roadpulse.sinks.topics import ConsoleSink

    base = fresh("console")
    envelopes(spark, ['{"event_id": 1, "event_value": 10, "timestamp": 1}'], "my-topic").write.parquet(f"{base}/in")
    q = J.start_counter_console(spark, ArchivedTopic(f"{base}/in"), ConsoleSink(), f"{base}/cp", DRAIN)
    q.awaitTermination()
    assert q.lastProgress["numInputRows"] == 1


def test_console_batches_are_bounded_and_recorded_first(spark, monkeypatch):
    from roadpulse.plans import streams
    from roadpulse.sinks import topics

    base = fresh("console-batches")
    messages = [f'{{"event_id": {i}, "event_value": 10, "timestamp": 1}}' for i in range(20)]
    envelopes(spark, messages, "my-topic").repartition(20).write.parquet(f"{base}/counter_log.parquet")
    batches = []
    monkeypatch.setattr(topics, "print", lambda line: batches.append(line) if "Batch:" in line else None, raising=False)
    assert streams.counter_console_stream(spark, base).count() == 20
    assert len(batches) > 1

    def fail(line):
        raise OSError("closed")

    monkeypatch.setattr(topics, "print", fail)
    with pytest.raises(OSError):
        topics.ConsoleSink(record=f"{base}/record").write_batch(spark.range(3), 0)
    assert spark.read.parquet(f"{base}/record").count() == 3


def test_consumer_lag_edges(spark):
    from roadpulse.operators.monitoring import consumer_lag

    logs = spark.createDataFrame(
        [("t", 0, 100), ("t", 0, 104), ("t", 1, 50), ("t", 1, 52), ("u", 0, 7)], "topic string, partition int, offset bigint"
    )
    t0 = dt.datetime(2026, 3, 9, 8)
    commits = spark.createDataFrame(
        [("g", "t", 0, 102, t0), ("g", "t", 0, 101, t0), ("g", "t", 0, 99, t0 - dt.timedelta(hours=1))],
        "group_id string, topic string, partition int, committed_offset bigint, commit_time timestamp",
    )
    rows = {(r["topic"], r["partition"]): (r["log_end"], r["committed"], r["lag"]) for r in consumer_lag(logs, commits).collect()}
    # Newest commit wins, the larger offset on a tie; a partition without a commit counts from its lowest offset;
    # topics the group never committed on are not reported.
    assert rows == {("t", 0): (105, 102, 3), ("t", 1): (53, None, 3)}


def test_throughput_and_late_share_edges(spark):
    from roadpulse.operators.monitoring import late_event_share, throughput

    arrivals = [(BASE + dt.timedelta(seconds=s),) for s in (0, 59, 60)]
    env = spark.createDataFrame([("t", a) for (a,) in arrivals], "topic string, timestamp timestamp")
    rates = {r["window_start"]: (r["messages"], r["msgs_per_sec"], r["meets_target"]) for r in throughput(env, "1 minute").collect()}
    assert rates == {BASE: (2, 2 / 60, False), BASE + dt.timedelta(minutes=1): (1, 1 / 60, False)}
    events = spark.createDataFrame(
        [("t", BASE + dt.timedelta(seconds=2), BASE), ("t", BASE + dt.timedelta(seconds=3), BASE), ("t", BASE, None)],
        "topic string, timestamp timestamp, event_time timestamp",
    )
    share = {r["delay_seconds"]: (r["messages"], r["late"]) for r in late_event_share(events).collect()}
    # Lateness must exceed the delay: 2 s late is not late for a 2-second watermark.
    assert share == {2: (2, 1), 60: (2, 0), 600: (2, 0), 3600: (2, 0)}


def test_rocksdb_state_aggregate(spark):
    from roadpulse.session import ROCKSDB_PROVIDER

    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key)
    spark.conf.set(key, ROCKSDB_PROVIDER)
    try:
        base = fresh("rocksdb")
        sink = FileTopicSink(f"{base}/out")
        run = lambda src: J.start_segment_metrics(spark, src, sink, f"{base}/cp", DRAIN).awaitTermination()
        deliver_in_batches(spark, [[0, 10], [20]], run)
        last = PS.decode_metric_records(sink.read(spark)).orderBy(F.col("batch_id").desc()).first()
        assert last["vehicle_count"] == 3
    finally:
        spark.conf.set(key, previous)
