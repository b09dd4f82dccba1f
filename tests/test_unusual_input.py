"""Messages, times, segments and files that are rare but must not be lost or misread."""

import datetime as dt
import gzip
import os
import tempfile

from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions import scalars
from roadpulse.operators import model as ML
from roadpulse.operators import parse as P
from roadpulse.sinks import storage as St
from roadpulse.sinks.topics import ConsoleSink, KafkaTopicSink, SnapshotSink
from roadpulse.sources.drops import device_csv_scan
from tests.helpers import BASE, envelopes

GOOD = '{"vehicle_id": "v", "timestamp": "2026-03-09 08:00:00", "speed": 5, "road_segment_id": "s"}'


def fresh(name):
    return tempfile.mkdtemp(prefix=f"{name}-")


def test_only_one_complete_json_object_is_parsed(spark):
    texts = [GOOD, GOOD + '{"x":1}', GOOD + "," + GOOD, GOOD.replace('"', "'"), f"[{GOOD}]", GOOD[:-1], "5", "", None, "null", "{}"]
    rows = P.parse_telemetry(envelopes(spark, texts), keep=("offset",)).orderBy("offset").collect()
    assert [r.vehicle_id for r in rows] == ["v"] + [None] * 10


def test_mistyped_fields_are_null_and_the_rest_survives(spark):
    texts = [GOOD.replace("5", v, 1) for v in ('"NaN"', '"Infinity"', "NaN", '"fast"')]
    rows = P.parse_telemetry(envelopes(spark, texts), keep=("offset",)).orderBy("offset").collect()
    assert [r.speed for r in rows] == [None] * 4
    assert [rows[i].vehicle_id for i in (0, 1, 3)] == ["v"] * 3


def test_times_and_numbers(spark):
    one = spark.range(1)
    row = one.select(
        scalars.epoch_to_timestamp(F.lit(9_300_000_000_000)), scalars.text_to_timestamp(F.lit("2026-03-09 08:00:00\n")),
        scalars.plain_number(F.lit(0.0001)), scalars.plain_number(F.lit(12345678.5)), scalars.plain_number(F.lit(7.0)),
    ).head()
    assert tuple(row) == (None, None, "0.0001", "12345678.5", "7.0")


def test_csv_cells_of_the_wrong_type(spark):
    rows = P.parse_sensor_csv(envelopes(spark, ["id,0x1,1,100,0,3,5,7.5d", "id,\t,1,100,0,3,5,7.5"])).collect()
    assert [r.vehicle_avg_speed for r in rows] == [None, 7.5] and rows[1].serial_number is None


def metrics(spark, *segments, speed=10.0, at=BASE):
    return spark.createDataFrame([(s, at, at, speed, 1, 0.5) for s in segments], schemas.SEGMENT_METRIC)


def test_serving_table_keeps_close_segment_ids_apart(spark):
    url = f"jdbc:derby:{fresh('serving')}/db;create=true"
    segments = ("s", "s ", "", None, "|")
    for speed in (10.0, 20.0):  # the second run replaces all rows
        St.jdbc_upsert_metrics(metrics(spark, *segments, speed=speed), url, "m", 0)
    # An interrupted run leaves its staging table behind.
    metrics(spark, "x").write.jdbc(url, "m_stage_0")
    St.jdbc_upsert_metrics(metrics(spark, "x"), url, "m", 0)
    rows = St.read_jdbc_table(spark, url, "m").collect()
    assert sorted((repr(r.road_segment_id), r.avg_speed) for r in rows) == sorted(
        [(repr(s), 20.0) for s in segments] + [("'x'", 10.0)]
    )


def test_damaged_device_files_are_reported(spark):
    folder = fresh("drops")
    row = "id,serial_number,message_number,timestamp_seconds,lane,vehicle_class,vehicle_volume,vehicle_avg_speed\nr,0x1,1,100,0,3,5,2.5\n"
    with open(f"{folder}/a.csv", "w") as out:
        out.write(row)
    with open(f"{folder}/b.csv.gz", "wb") as out:
        out.write(gzip.compress(os.urandom(50_000).hex().encode())[:20_000])  # cut off
    loaded, missing = device_csv_scan(spark, {"A": f"{folder}/a.csv", "B": f"{folder}/b.csv.gz"})
    assert [m.split("/")[-1] for m in missing] == ["b.csv.gz"] and [r.device for r in loaded.collect()] == ["A"]


def test_many_weather_codes_train_and_unknown_ones_match(spark):
    rows = [(f"s{i}", BASE, 5.0 + i % 30, 3, (i % 2) / 1.0, i % 100, 8, i % 2) for i in range(400)]
    schema = "road_segment_id string, window_start timestamp, avg_speed double, vehicle_count int, percent_slow double, weather_code int, time_of_day int, congested int"
    model = ML.fit_congestion_model(spark.createDataFrame(rows, schema))
    assert ML.score(model, metrics(spark, "a")).count() == 1
    assert ML.model_input(metrics(spark, "a")).head().weather_category == "-1"


def test_sinks_publish_print_and_bound(spark, capsys):
    df = metrics(spark, *[f"seg{i:03}" for i in range(50)])
    assert '"road_segment_id":"seg000"' in KafkaTopicSink.records(df).orderBy("value").head().value
    ConsoleSink().write_batch(df, 0)
    assert capsys.readouterr().out.count("seg0") == 50
    sink = SnapshotSink(f"{fresh('snapshots')}/s")
    for batch in range(5):
        sink.write_batch(df.limit(batch + 1), batch)
    assert sink.batches(spark) == [3, 4] and sink.read(spark).count() == 5
