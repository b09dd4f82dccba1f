"""Builders for small hand-written inputs."""

from __future__ import annotations

import datetime as dt
import json

from roadpulse import schemas

BASE = dt.datetime(2026, 3, 9, 8, 0, 0)


def envelopes(spark, payloads, topic="traffic_stream", arrival=None, keys=None):
    """Broker records holding the given payloads (dicts become JSON, str stays text)."""
    rows = []
    for i, p in enumerate(payloads):
        if isinstance(p, dict):
            p = json.dumps(p)
        value = None if p is None else p.encode("utf-8")
        key = None if keys is None or keys[i] is None else keys[i].encode("utf-8")
        ts = arrival[i] if arrival else BASE + dt.timedelta(seconds=i)
        rows.append((key, value, topic, 0, 1000 + i, ts, 0))
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def telemetry(at_seconds, speed=50.0, segment="seg-a", vehicle="v1", weather=None):
    """A telemetry payload ``at_seconds`` after 08:00:00 UTC."""
    t = BASE + dt.timedelta(seconds=at_seconds)
    msg = {"vehicle_id": vehicle, "timestamp": t.isoformat(timespec="microseconds") + "Z",
           "speed": speed, "road_segment_id": segment}
    if weather is not None:
        msg["weather_code"] = weather
    return msg
