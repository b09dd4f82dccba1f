"""Edge cases of parsing, windowing and validation of telemetry."""

import datetime as dt

import pytest

from roadpulse.operators import metrics as M
from roadpulse.operators.parse import parse_telemetry, with_event_time
from tests.helpers import BASE, envelopes, telemetry


def metrics_of(spark, payloads):
    rows = with_event_time(parse_telemetry(envelopes(spark, payloads)))
    return {(r["road_segment_id"], r["window_start"]): r for r in M.segment_metrics(rows).collect()}


def test_window_edge_splits_windows(spark):
    out = metrics_of(spark, [telemetry(119.999999), telemetry(120)])
    assert sorted(k[1] for k in out) == [BASE, BASE + dt.timedelta(minutes=2)]


def test_slow_threshold_is_strict(spark):
    (row,) = metrics_of(spark, [telemetry(5, speed=20.0)]).values()
    assert row["percent_slow"] == 0.0


def test_null_speed_counts_but_is_not_averaged(spark):
    (row,) = metrics_of(spark, [telemetry(1, 10.0), telemetry(2, 30.0), telemetry(3, None)]).values()
    assert (row["avg_speed"], row["vehicle_count"], row["percent_slow"]) == (20.0, 3, pytest.approx(1 / 3))


def test_only_null_speeds(spark):
    (row,) = metrics_of(spark, [telemetry(1, None)]).values()
    assert (row["avg_speed"], row["vehicle_count"], row["percent_slow"]) == (None, 1, 0.0)


def test_repeated_vehicle_counts_twice(spark):
    (row,) = metrics_of(spark, [telemetry(1, vehicle="v9"), telemetry(2, vehicle="v9")]).values()
    assert row["vehicle_count"] == 2


def test_null_time_dropped_null_segment_grouped(spark):
    no_time = {"vehicle_id": "v1", "timestamp": None, "speed": 10.0, "road_segment_id": "seg-a"}
    out = metrics_of(spark, [no_time, telemetry(3, segment=None)])
    assert list(out) == [(None, BASE)]


def test_untrimmed_segment_is_its_own_group(spark):
    out = metrics_of(spark, [telemetry(1, segment="seg-a"), telemetry(2, segment=" seg-a\t")])
    assert {k[0] for k in out} == {"seg-a", " seg-a\t"}


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-03-09T07:15:02.120Z", dt.datetime(2026, 3, 9, 7, 15, 2, 120000)),
        ("2026-03-09 07:15:02", dt.datetime(2026, 3, 9, 7, 15, 2)),
        ("2026-03-09T12:53:22+01:00", dt.datetime(2026, 3, 9, 11, 53, 22)),
        ("2026-03-09T06:02:19.379264", dt.datetime(2026, 3, 9, 6, 2, 19, 379264)),
        ("1970-01-01T00:00:05Z", dt.datetime(1970, 1, 1, 0, 0, 5)),
        ("12:00:00", None),
        ("nope", None),
        ("", None),
        ("2026/03/09 07:15:00", None),
        ("1773040500", None),
        ("2026-03-09T07:15:02.120+0100", None),
        ("2026-02-30 07:15:02", None),
    ],
)
def test_event_time_text(spark, text, expected):
    df = with_event_time(parse_telemetry(envelopes(spark, [{"vehicle_id": "v", "timestamp": text}])))
    assert df.first()["event_time"] == expected


def test_mistyped_and_extra_fields(spark):
    raw = '{"vehicle_id": 7, "timestamp": "2026-03-09 07:15:02", "speed": "fast", "heading": 3, "weather_code": 61, "fw": "4.1"}'
    row = parse_telemetry(envelopes(spark, [raw])).first()
    assert (row["vehicle_id"], row["speed"], row["heading"], row["weather_code"]) == ("7", None, 3.0, "61")


def test_distinct_vehicle_estimate_close_to_exact(spark):
    payloads = [telemetry(i % 100, vehicle=f"v{i % 500}") for i in range(2000)]
    rows = with_event_time(parse_telemetry(envelopes(spark, payloads)))
    est = M.distinct_vehicle_estimate(rows).first()["distinct_vehicles"]
    assert abs(est - 500) <= 50


def test_latest_per_key_keeps_null_key(spark):
    rows = with_event_time(parse_telemetry(envelopes(spark, [telemetry(1, segment=None), telemetry(300, segment=None)])))
    latest = M.latest_per_key(M.segment_metrics(rows), "road_segment_id").collect()
    assert len(latest) == 1 and latest[0]["window_start"] == BASE + dt.timedelta(minutes=4)


def test_plan_parses_once_and_shuffles_once(spark, data_root):
    from roadpulse.plans.telemetry import segment_metrics

    plan = segment_metrics(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_the_payload(spark, data_root):
    from roadpulse.plans.telemetry import segment_metrics

    df = segment_metrics(spark, f"{data_root}/sf0.001")
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "value" in scan and "offset" not in scan and "key" not in scan.replace("keys", "")


PARSING_PLANS = [
    "segment_metrics", "percent_slow_by_segment", "latest_segment_state", "distinct_vehicle_estimate",
    "clean_normalize_telemetry", "validate_required_fields", "sustained_congestion", "processing_latency",
]


@pytest.mark.parametrize("name", PARSING_PLANS)
def test_each_payload_parsed_once(spark, data_root, name):
    from roadpulse.plans import telemetry as PT

    plan = getattr(PT, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert plan.count("FileScan") == 1


def test_sensor_plans_parse_once(spark, data_root):
    from roadpulse.plans import sensors as PS

    for job in (PS.sensor_rollup, PS.sensor_windowed_rollup_5s, PS.lane_flow, PS.parse_sensor_messages):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("from_json(") == 1, job.__name__
