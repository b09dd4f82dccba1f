"""Figures of live topics, and a stored topic that stands in for a broker."""

import os

import pytest
from pyspark.sql import functions as F
from roadpulse.sinks.topics import StoredTopic
from roadpulse.streaming import jobs as J
from tests.helpers import envelopes, telemetry

DRAIN = {"availableNow": True}


def land(spark, folder, first, n, partition):
    rows = envelopes(spark, [telemetry(i) for i in range(n)])
    rows = rows.withColumns({"offset": F.col("offset") - 1000 + first, "partition": F.lit(partition)})
    rows.coalesce(1).write.mode("append").parquet(folder)


def test_stored_topic_numbers_records_like_a_broker(spark, tmp_path):
    topic = StoredTopic(f"{tmp_path}/t", "metrics", partitions=3)
    keyed = spark.createDataFrame([(k, f"{k}-{i}") for i in range(20) for k in ("a", "", None)], "key string, value string")
    for batch_id in (0, 1, 1):
        topic.write_batch(keyed, batch_id)
    records = topic.read_batch(spark).collect()
    assert len(records) == 120
    for partition in {r.partition for r in records}:
        offsets = sorted(r.offset for r in records if r.partition == partition)
        assert offsets == list(range(len(offsets)))
    homes = {key: {r.partition for r in records if r.key == key} for key in (b"a", b"", None)}
    assert len(homes[b"a"]) == len(homes[b""]) == 1 and len(homes[None]) == 3


def test_records_of_earlier_runs_do_not_count(spark, tmp_path):
    topic = StoredTopic(f"{tmp_path}/t", "metrics")
    windows = J.M.segment_metrics(J.telemetry_events(envelopes(spark, [telemetry(0, segment='q"é '), telemetry(1, segment=None)])))
    for batch_id, run in enumerate(("old", "new")):
        topic.write_batch(J.keyed_metric_records(windows, run), batch_id)
    assert topic.read_batch(spark).count() == 4
    assert J.of_run(topic.read_batch(spark), "new").count() == 2
