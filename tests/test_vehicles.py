"""Trips of vehicles and reports without a road segment, on hand-made messages."""

import pytest

from roadpulse import schemas
from roadpulse.operators.metrics import segment_metrics
from roadpulse.operators.parse import parse_telemetry, with_event_time
from roadpulse.operators.vehicles import nearest_segments, vehicle_trips
from roadpulse.plans.vehicles import repair_missing_segments
from tests.helpers import envelopes, telemetry


def at(seconds, lat, lon, **more):
    return telemetry(seconds, **more) | {"lat": lat, "lon": lon}


def test_trips_split_at_pauses_and_ignore_copies(spark):
    # 600 s is still one trip, 601 s is not; a position off the globe is passed over.
    sent = [at(590, 0, 0), at(1190, 0, 1, segment="seg-b"), at(1190, 95, 1, segment="seg-a"), at(1200, 0, 2), at(1801, None, None, segment="seg-c")]
    reports = with_event_time(parse_telemetry(envelopes(spark, sent[::-1] + sent)))
    first, second = sorted(vehicle_trips(reports).collect(), key=lambda r: r.trip_start)
    assert (first.trip_end - first.trip_start).seconds == 610
    assert (first.from_segment, first.to_segment, first.segments) == ("seg-a", "seg-a", 2)
    assert first.distance_km == pytest.approx(2 * 111.1949, rel=1e-5)
    assert (second.from_segment, second.to_segment, second.segments, second.distance_km) == ("seg-c", "seg-c", 1, None)
    assert vehicle_trips(reports.limit(0)).count() == 0


def test_nearest_segment_across_the_date_line_and_the_earth(spark, tmp_path):
    centres = spark.createDataFrame([("b", 0.0, 179.99), ("a", 0.0, 179.99), ("pole", 89.9, 0.0)], "road_segment_id string, lat double, lon double")
    positions = spark.createDataFrame([(0.0, -179.99), (0.0, 179.99), (89.9, 180.0), (-40.0, -5.0)], "lat double, lon double")
    names = iter("abcdefgh")

    def stored(df):
        path = str(tmp_path / next(names))
        df.write.parquet(path)
        return spark.read.parquet(path)

    rows = {(r.lat, r.lon): r for r in nearest_segments(positions, centres, stored).collect()}
    assert {k: r.road_segment_id for k, r in rows.items()} == {(0.0, -179.99): "a", (0.0, 179.99): "a", (89.9, 180.0): "pole", (-40.0, -5.0): "pole"}
    assert rows[0.0, -179.99].distance_km == pytest.approx(2.2239, rel=1e-4) and rows[0.0, 179.99].distance_km == 0


def test_repaired_reports_count_in_the_metrics(spark, tmp_path):
    sent = [at(1, 10, 10, segment="seg-x"), at(2, 10, 11, segment=None), at(3, None, None, segment=" "), at(4, None, None, segment=None)]
    log = envelopes(spark, sent, keys=[None, " ", "seg-k\n", None])
    repair_missing_segments(spark, log, str(tmp_path / "out"))
    recovered = spark.read.schema(schemas.ENVELOPE).parquet(str(tmp_path / "out/recovered"))
    rows = segment_metrics(with_event_time(parse_telemetry(recovered))).collect()
    assert {(r.road_segment_id, r.vehicle_count, r.avg_speed) for r in rows} == {("seg-x", 1, 50.0), ("seg-k", 1, 50.0)}
    (dead,) = spark.read.parquet(str(tmp_path / "out/dead_letters")).collect()
    assert dead.source_offset == 1003 and dead.value == log.where("offset = 1003").head().value
