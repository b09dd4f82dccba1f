"""Run one job over a folder of tables and write its result.

    python -m roadpulse list
    python -m roadpulse run <job> <data_dir> <output> [--format parquet|orc|json|csv] [--mode errorifexists|overwrite]
    python -m roadpulse stream <stream> --servers HOST:PORT --checkpoint DIR [--source TOPIC] [--target TOPIC]

``run`` computes the job on the cluster and writes it with Spark's writer;
nothing is collected.  ``stream`` starts a streaming job from one Kafka topic to
another, or to the console, and waits for it; ``stream-metrics`` is short for
``stream segment-metrics``.
"""

from __future__ import annotations

import argparse
import sys

from roadpulse.plans import model, operations, routing, sensors, storage, streams, telemetry, vehicles
from roadpulse.sinks.topics import ConsoleSink, KafkaTopicSink
from roadpulse.sources.topics import KafkaTopic
from roadpulse.streaming import jobs as J
from roadpulse.streaming.alerts import start_congestion_alerts

JOBS = {
    "segment_metrics": telemetry.segment_metrics,
    "segment_metrics_wire": telemetry.segment_metrics_wire,
    "percent_slow_by_segment": telemetry.percent_slow_by_segment,
    "latest_segment_state": telemetry.latest_segment_state,
    "distinct_vehicle_estimate": telemetry.distinct_vehicle_estimate,
    "parse_telemetry_messages": telemetry.parse_telemetry_messages,
    "validate_required_fields": telemetry.validate_required_fields,
    "clean_normalize_telemetry": telemetry.clean_normalize_telemetry,
    "telemetry_dead_letters": telemetry.telemetry_dead_letters,
    "sustained_congestion": telemetry.sustained_congestion,
    "processing_latency": telemetry.processing_latency,
    "sensor_rollup": sensors.sensor_rollup,
    "sensor_rollup_counted": sensors.sensor_rollup_counted,
    "device_readings_rollup": sensors.device_readings_rollup,
    "sensor_windowed_rollup_5s": sensors.sensor_windowed_rollup_5s,
    "sensor_windowed_rollup_1s": sensors.sensor_windowed_rollup_1s,
    "lane_flow": sensors.lane_flow,
    "speed_trend": sensors.speed_trend,
    "sensor_dead_letters": sensors.sensor_dead_letters,
    "message_throughput": operations.message_throughput,
    "consumer_lag": operations.consumer_lag,
    "late_event_share": operations.late_event_share,
    "dead_letter_reason_counts": operations.dead_letter_reason_counts,
    "congestion_features": model.congestion_features,
    "congestion_training_set": model.congestion_training_set,
    "congestion_model_training": model.congestion_model_training,
    "score_congestion_batch": model.score_congestion_batch,
    "latest_congestion_scores": model.latest_congestion_scores,
    "vehicle_trips": vehicles.vehicle_trips,
    "missing_segment_repair": vehicles.missing_segment_repair,
    "metrics_backfill": storage.metrics_backfill,
    "raw_message_archive": streams.raw_message_archive,
    "text_to_timestamp_parse": telemetry.text_to_timestamp_parse,
    "device_row_counts": sensors.device_row_counts,
    "parse_sensor_messages": sensors.parse_sensor_messages,
    "parse_sensor_csv_messages": sensors.parse_sensor_csv_messages,
    "epoch_to_event_time": sensors.epoch_to_event_time,
    "time_key_column": sensors.time_key_column,
    "format_reading_lines": sensors.format_reading_lines,
    "time_of_day_slice": sensors.time_of_day_slice,
    "batch_sensor_ingest": sensors.batch_sensor_ingest,
    "congestion_label": model.congestion_label,
    "congestion_label_horizon": model.congestion_label_horizon,
    "congestion_forecast_training": model.congestion_forecast_training,
    "congestion_model_evaluation": model.congestion_model_evaluation,
    "segment_metrics_parquet_store": storage.segment_metrics_parquet_store,
    "metrics_history_scan": storage.metrics_history_scan,
    "metrics_serving_jdbc": storage.metrics_serving_jdbc,
    "idempotent_metrics_write": storage.idempotent_metrics_write,
    "segment_metrics_stream": streams.segment_metrics_stream,
    "stream_final_windows": streams.stream_final_windows,
    "sustained_congestion_stream": streams.sustained_congestion_stream,
    "stream_congestion_features": streams.stream_congestion_features,
    "stream_latest_segment_state": streams.stream_latest_segment_state,
    "stream_sensor_windowed_rollup": streams.stream_sensor_windowed_rollup,
    "sensor_windowed_rollup_final": streams.sensor_windowed_rollup_final,
    "sensor_rollup_available_now": streams.sensor_rollup_available_now,
    "counter_doubling_stream": streams.counter_doubling_stream,
    "counter_console_stream": streams.counter_console_stream,
    "topic_relay": streams.topic_relay,
    "congestion_scoring_stream": streams.congestion_scoring_stream,
    "live_congestion_serving": streams.live_congestion_serving,
    "daily_segment_congestion": model.daily_segment_congestion,
    "sensor_serving_build": sensors.sensor_serving_build,
    "dead_letter_replay": routing.dead_letter_replay,
    "congestion_alert_topic": streams.congestion_alert_topic,
    "segment_metrics_kafka_round_trip": streams.segment_metrics_kafka_round_trip,
    "congestion_model_register": model.congestion_model_register,
    "live_operations_metrics": operations.live_operations_metrics,
}

#: Streams to start from the command line: function, topic read and topic written (None: the console).
STREAMS = {
    "segment-metrics": (J.start_segment_metrics, "traffic_stream", "segment_metrics"),
    "congestion-alerts": (start_congestion_alerts, "segment_metrics", "congestion_alerts"),
    "counter-doubling": (J.start_counter_doubling, "my-topic", "output-topic"),
    "counter-console": (J.start_counter_console, "my-topic", None),
    "topic-relay": (J.start_topic_relay, "my-topic", "out-topic"),
    "sensor-rollup": (J.start_sensor_rollup, "sensor_stream", None),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadpulse", description="Road-traffic analytics jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "orc", "json", "csv"])
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    live = sub.add_parser("stream", help="start a streaming job on Kafka topics and wait for it")
    live.add_argument("stream", choices=sorted(STREAMS))
    short = sub.add_parser("stream-metrics", help="Kafka topic to keyed segment metrics, update mode")
    short.set_defaults(stream="segment-metrics")
    for command in (live, short):
        command.add_argument("--servers", required=True)
        command.add_argument("--checkpoint", required=True)
        command.add_argument("--source", help="topic to read, if not the usual one")
        command.add_argument("--target", help="topic to write, if not the usual one")
        command.add_argument("--starting-offsets", default="latest")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0

    from roadpulse.session import build_session

    spark = build_session("roadpulse")
    if args.command == "run":
        JOBS[args.job](spark, args.data_dir).write.mode(args.mode).format(args.format).save(args.output)
        return 0

    start, source, target = STREAMS[args.stream]
    target = args.target or target
    sink = KafkaTopicSink(args.servers, target) if target else ConsoleSink()
    start(spark, KafkaTopic(args.servers, args.source or source, args.starting_offsets), sink, args.checkpoint).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
