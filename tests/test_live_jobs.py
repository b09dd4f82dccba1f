"""Live jobs: alerts that late messages withdraw, and a store that streams and backfills share."""

import datetime as dt
import gzip
import os
import re

import pytest
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions.scalars import EVENT_TIME_PATTERN
from roadpulse.plans import routing, telemetry
from roadpulse.sinks.storage import read_metrics_store, with_date, write_metrics_store
from roadpulse.sinks.topics import FileTopicSink
from roadpulse.sources.drops import device_csv_scan
from roadpulse.sources.tables import table_path
from roadpulse.sources.topics import ArchivedTopic
from roadpulse.streaming import jobs as J
from roadpulse.streaming.alerts import standing_alerts, start_congestion_alerts
from tests.helpers import BASE, envelopes, telemetry as message

DRAIN = {"availableNow": True}
SLOW, FAST = 5.0, 80.0


@pytest.fixture
def base(tmp_path):
    return str(tmp_path)


def land(spark, folder, messages):
    """Add (second, speed, segment) reports to a topic folder."""
    rows = [message(s, speed, segment) for s, speed, segment in messages]
    envelopes(spark, rows).write.mode("append").parquet(folder)


def run_alerts(spark, base):
    metrics, alerts = FileTopicSink(f"{base}/metrics"), FileTopicSink(f"{base}/alerts")
    J.start_segment_metrics(spark, ArchivedTopic(f"{base}/in"), metrics, f"{base}/cp/metrics", DRAIN).awaitTermination()
    start_congestion_alerts(spark, ArchivedTopic(f"{base}/metrics/batch_id=*"), alerts, f"{base}/cp/alerts", DRAIN).awaitTermination()
    return alerts.read(spark, "key string, value string, batch_id int")


def test_late_messages_withdraw_and_restore_an_alert(spark, base):
    land(spark, f"{base}/in", [(0, SLOW, "a"), (130, SLOW, "a"), (250, SLOW, "a"), (250, SLOW, None)])
    records = run_alerts(spark, base)
    assert [tuple(r) for r in standing_alerts(records).collect()] == [("a", "a", BASE, BASE + dt.timedelta(minutes=6))]

    land(spark, f"{base}/in", [(131, FAST, "a"), (132, FAST, "a")])
    assert standing_alerts(run_alerts(spark, base)).count() == 0

    land(spark, f"{base}/in", [(133 + i, SLOW, "a") for i in range(9)])
    assert standing_alerts(run_alerts(spark, base)).count() == 1

    land(spark, f"{base}/in", [(140, SLOW, "a")])
    records = run_alerts(spark, base)
    assert records.count() == 3, "an alert that still holds is not announced again"


def test_alert_state_needs_no_python_and_no_free_windows(spark, base):
    land(spark, f"{base}/in", [(120 * i, SLOW if i < 3 else FAST, "a") for i in range(50)])
    metrics = FileTopicSink(f"{base}/metrics")
    J.start_segment_metrics(spark, ArchivedTopic(f"{base}/in"), metrics, f"{base}/cp/metrics", DRAIN).awaitTermination()
    source, alerts = ArchivedTopic(f"{base}/metrics/batch_id=*"), FileTopicSink(f"{base}/alerts")
    query = start_congestion_alerts(spark, source, alerts, f"{base}/cp/alerts", DRAIN)
    query.awaitTermination()
    # Three slow windows can be part of five runs.
    assert [(s["operatorName"], s["numRowsTotal"]) for s in query.lastProgress["stateOperators"]] == [("stateStoreSave", 5)]


def test_alerts_of_null_and_empty_segments_stay_apart(spark, base):
    land(spark, f"{base}/in", [(s, SLOW, segment) for s in (0, 130, 250) for segment in (None, "")])
    assert {r.road_segment_id for r in standing_alerts(run_alerts(spark, base)).collect()} == {None, ""}


def test_many_small_folders_of_the_store_are_shared_among_tasks(spark, base):
    at = F.lit(BASE)
    rows = spark.range(100).select(
        F.concat(F.lit("s"), "id").alias("road_segment_id"), at.alias("window_start"), at.alias("window_end"),
        F.lit(5.0).alias("avg_speed"), F.lit(1).alias("vehicle_count"), F.lit(1.0).alias("percent_slow"),
    )
    write_metrics_store(rows, f"{base}/store")
    files = [f for _, _, names in os.walk(f"{base}/store") for f in names if f.startswith("part-")]
    assert len(files) == 100 and len({f.split("-")[1] for f in files}) > 8
    assert read_metrics_store(spark, f"{base}/store").count() == 100


def test_small_files_of_the_store_are_read_by_few_tasks(spark, base):
    def rows(speed, count):
        ids = spark.range(100).select(F.when(F.col("id") > 1, F.concat(F.lit("s"), "id")).when(F.col("id") == 1, "").alias("road_segment_id"))
        at = F.lit(BASE)
        return ids.select(
            "road_segment_id", at.alias("window_start"), at.alias("window_end"),
            F.lit(speed).alias("avg_speed"), F.lit(count).alias("vehicle_count"), F.lit(1.0).alias("percent_slow"),
        )

    for state in ((5.0, 1), (7.0, 3), (7.0, 3)):
        write_metrics_store(rows(*state), f"{base}/store")
    name, cores = "spark.sql.files.maxPartitionBytes", spark.sparkContext.defaultParallelism
    before = spark.conf.get(name)
    spark.conf.set(name, "4m")
    try:
        stored = read_metrics_store(spark, f"{base}/store")
        tasks = re.search(r"Coalesce (\d+)", stored._jdf.queryExecution().executedPlan().toString())
        assert int(tasks[1]) == max(300 // 8, cores)
        found = stored.collect()
    finally:
        spark.conf.set(name, before)
    assert len(found) == len({r.road_segment_id for r in found}) == 100
    assert {None, "", "s2"} < {r.road_segment_id for r in found}
    assert {(r.avg_speed, r.vehicle_count) for r in found} == {(7.0, 3)}


def test_the_dates_of_a_segment_are_written_by_one_task(spark, base):
    rows = spark.range(200).select(
        F.concat(F.lit("s"), F.col("id") % 20).alias("road_segment_id"),
        (F.lit(BASE) + F.make_dt_interval((F.col("id") / 20).cast("int"))).alias("window_start"),
        F.lit(BASE).alias("window_end"), F.lit(5.0).alias("avg_speed"), F.lit(1).alias("vehicle_count"), F.lit(1.0).alias("percent_slow"),
    )
    write_metrics_store(rows, f"{base}/store")
    for segment in range(20):
        folder = f"{base}/store/road_segment_id=s{segment}"
        files = [f for _, _, names in os.walk(folder) for f in names if f.startswith("part-")]
        assert len(files) == 10 and len({f.split("-")[1] for f in files}) == 1


def test_metrics_of_chosen_dates_parse_times_once_more_at_most(spark, base):
    midnight = 16 * 3600
    land(spark, table_path(base, "telemetry_log"), [(s, SLOW, g) for s in (0, midnight - 1, midnight, 2 * midnight) for g in ("a", "", None)])
    times = ("2026-03-10T01:00:00+02:00", "2026-03-09T23:59:59-00:01", "12:00:00", "", None)
    odd = [{"timestamp": t, "speed": None, "road_segment_id": "a"} for t in times]
    envelopes(spark, [*odd, "{", None]).write.mode("append").parquet(table_path(base, "telemetry_log"))
    windows = with_date(telemetry.segment_metrics(spark, base))
    for dates in (["2026-03-09"], ["2026-03-09", "2026-03-10"], ["2025-01-01"], []):
        chosen = telemetry.segment_metrics(spark, base, dates)
        want = [r for r in windows.collect() if r.date.isoformat() in dates]
        assert sorted(map(repr, with_date(chosen).collect())) == sorted(map(repr, want))
        assert bool(want) == ("2026-03-09" in dates)
        assert chosen._jdf.queryExecution().optimizedPlan().toString().count(EVENT_TIME_PATTERN) <= 2


def test_only_the_damaged_of_two_files_with_one_name_is_dropped(spark, base):
    text = ",".join(schemas.SENSOR.fieldNames()) + "\n" + "".join(f"r{i},0x1,1,{i},0,0,1,5.5\n" for i in range(5000))
    paths = {}
    for device in "ab":
        os.makedirs(f"{base}/{device}")
        paths[device] = f"{base}/{device}/readings.csv.gz"
        packed = gzip.compress(text.encode())
        with open(paths[device], "wb") as f:
            f.write(packed if device == "a" else packed[: len(packed) // 2])
    rows, failed = device_csv_scan(spark, paths)
    assert {r.device: r["count"] for r in rows.groupBy("device").count().collect()} == {"a": 5000}
    assert len(failed) == 1 and failed[0].endswith("/b/readings.csv.gz")


def test_replay_of_a_log_without_dead_letters_is_empty(spark, base):
    land(spark, table_path(base, "telemetry_log"), [(0, SLOW, "a")])
    reading = {"serial_number": "0x1", "timestamp_seconds": 1773043200}
    envelopes(spark, [reading], "sensor_stream").write.parquet(table_path(base, "sensor_log"))
    assert routing.dead_letter_replay(spark, base).where(F.lit(True)).collect() == []
