"""Jobs that chain several steps: replayed dead letters, scored topics, daily history, serving totals."""

from __future__ import annotations

import json

import pytest

from roadpulse.operators.metrics import segment_metrics
from roadpulse.operators.parse import parse_telemetry, with_event_time
from roadpulse.plans import model, routing, sensors, streams
from tests.helpers import envelopes, telemetry


def _tables(spark, tmp_path, **tables) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


READING = {"id": "r1", "serial_number": "s1", "timestamp_seconds": 10, "vehicle_class": 1, "vehicle_volume": 2, "vehicle_avg_speed": 30.0}


def test_text_fields_take_text_and_numbers_only(spark):
    sent = [True, False, {"k": 1}, [1], 7, "true", '{"k":1}', None]
    got = parse_telemetry(envelopes(spark, [{"vehicle_id": v, "speed": 1.0} for v in sent])).collect()
    assert [r.vehicle_id for r in got] == [None, None, None, None, "7", "true", '{"k":1}', None]
    assert all(r.speed == 1.0 for r in got)


def test_dead_letters_go_to_the_topic_where_they_are_valid(spark, tmp_path):
    good = telemetry(0)
    data = _tables(
        spark, tmp_path,
        telemetry_log=envelopes(spark, [good, READING, "r,s,1,10,1,1,2,30", "", None, '{"serial_number": "s', {"id": "x"}]),
        sensor_log=envelopes(spark, [READING, good, "nonsense"], topic="sensor_stream"),
    )
    got = {(r.topic, r.offset): (r.reason, r.replayed_to) for r in routing.dead_letter_replay(spark, data).collect()}
    assert got == {
        ("traffic_stream", 1001): ("missing_required", "sensor_stream"),
        ("traffic_stream", 1002): ("malformed", "sensor_stream"),
        ("traffic_stream", 1003): ("empty", None),
        ("traffic_stream", 1004): ("empty", None),
        ("traffic_stream", 1005): ("malformed", None),
        ("traffic_stream", 1006): ("missing_required", None),
        ("sensor_stream", 1001): ("missing_required", "traffic_stream"),
        ("sensor_stream", 1002): ("malformed", None),
    }


def test_daily_history_breaks_runs_at_gaps_and_midnight(spark, tmp_path):
    slow = [0, 120, 240, 600, 57480, 57600]  # from 08:00: three in a row, one alone, and one on each side of midnight
    data = _tables(spark, tmp_path, telemetry_log=envelopes(spark, [telemetry(t, 5.0) for t in slow] + [telemetry(360, 50.0), telemetry(480, None, None)]))
    got = {(r.road_segment_id, str(r.date)): tuple(r)[2:] for r in model.daily_segment_congestion(spark, data).collect()}
    assert got == {
        ("seg-a", "2026-03-09"): (6, pytest.approx(75 / 6), 6, 5, 6),
        ("seg-a", "2026-03-10"): (1, 5.0, 1, 1, 2),
        (None, "2026-03-09"): (1, None, 1, 0, 0),
    }


def test_each_reading_counts_once_in_the_serving_totals(spark, tmp_path):
    other = {**READING, "id": "r2", "vehicle_volume": None, "vehicle_avg_speed": None}
    drops = spark.createDataFrame(
        [("r1", "s1", 5, 10, None, 1, 2, 30.0, "d", "f"), ("r3", "s1", 5, 10, None, 1, 4, float("nan"), "d", "f"), ("r4", None, 5, 10, None, 1, 4, 1.0, "d", "f")],
        "id string, serial_number string, message_number int, timestamp_seconds long, lane int, vehicle_class int,"
        " vehicle_volume int, vehicle_avg_speed double, device string, source_file string",
    )
    log = envelopes(spark, [READING, READING, other, "", json.dumps(READING)[:-3]])
    got = sensors.sensor_serving_build(spark, _tables(spark, tmp_path, sensor_log=log, sensor_readings=drops)).collect()
    assert [r.asDict() for r in got] == [
        {"serial_number": "s1", "timestamp_seconds": 10, "vehicle_class": 1, "total_volume": 6, "avg_speed": 30.0, "record_count": 3}
    ]


def test_live_job_serves_final_metrics_with_their_scores(spark, data_root):
    data = f"{data_root}/sf0.001"
    got = {(r.road_segment_id, r.window_start): r for r in streams.live_congestion_serving(spark, data).collect()}
    log = spark.read.parquet(f"{data}/telemetry_log.parquet")
    rows = with_event_time(parse_telemetry(log)).where("vehicle_id is not null and road_segment_id is not null")
    expected = {(r.road_segment_id, r.window_start): r for r in segment_metrics(rows).collect()}
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key].vehicle_count == row.vehicle_count and got[key].percent_slow == pytest.approx(row.percent_slow)
        assert got[key].avg_speed == pytest.approx(row.avg_speed)
        assert (got[key].probability is None) == (row.avg_speed is None)
