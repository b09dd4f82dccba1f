"""Window metrics and roll-ups against a plain-Python computation over random messages.

The messages are generated for the test, with odd rows mixed in: bad and
zoned timestamps, mistyped and null speeds, padded and null segments,
truncated text and re-sent copies.
"""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from roadpulse.operators import metrics as M
from roadpulse.operators import sensors as S
from roadpulse.operators.parse import parse_sensor, parse_telemetry, with_event_time
from tests.helpers import envelopes

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 9, 5, 0, tzinfo=UTC)


def random_telemetry(rng, n):
    messages, expected_rows = [], []
    for _ in range(n):
        kind = rng.random()
        t = START + dt.timedelta(seconds=rng.randint(0, 3 * 3600), microseconds=rng.choice([0, 120000, 999999]))
        if kind < 0.05:
            messages.append(rng.choice(["{oops", "", None, "[1]", '{"vehicle_id": "v"} tail']))
            continue
        form = rng.random()
        if form < 0.4:
            text, instant = t.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z", t
        elif form < 0.7:
            text, instant = t.strftime("%Y-%m-%d %H:%M:%S"), t.replace(microsecond=0)
        elif form < 0.85:
            local = t.astimezone(dt.timezone(dt.timedelta(hours=1)))
            text, instant = local.strftime("%Y-%m-%dT%H:%M:%S+01:00"), t.replace(microsecond=0)
        else:
            text, instant = rng.choice(["12:00:00", "nope", "2026/03/09 07:15:00", "1773040500"]), None
        speed = rng.choice([None, "fast", -1.0, 5.5, 19.75, 20.0, 42.25, 300.0])
        segment = rng.choice(["seg-a", "seg-b", " seg-a", None, "seg-ring"])
        msg = {"vehicle_id": f"v{rng.randint(1, 30)}", "timestamp": text, "speed": speed, "road_segment_id": segment}
        payload = json.dumps(msg)
        copies = 2 if rng.random() < 0.05 else 1
        for _ in range(copies):
            messages.append(payload)
            if instant is not None:
                expected_rows.append((segment, instant, speed if isinstance(speed, float) else None))
    return messages, expected_rows


def brute_metrics(rows):
    groups = defaultdict(list)
    for segment, instant, speed in rows:
        epoch = int(instant.timestamp())
        start = epoch - epoch % 120
        groups[(segment, start)].append(speed)
    out = {}
    for (segment, start), speeds in groups.items():
        known = [s for s in speeds if s is not None]
        avg = sum(known) / len(known) if known else None
        slow = sum(1 for s in known if s < 20) / len(speeds)
        out[(segment, start)] = (avg, len(speeds), slow)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_segment_metrics_match_brute_force(spark, seed):
    rng = random.Random(seed)
    messages, rows = random_telemetry(rng, 600)
    got = M.segment_metrics(with_event_time(parse_telemetry(envelopes(spark, messages)))).collect()
    actual = {
        (r["road_segment_id"], int(r["window_start"].replace(tzinfo=UTC).timestamp())): (r["avg_speed"], r["vehicle_count"], r["percent_slow"])
        for r in got
    }
    expected = brute_metrics(rows)
    assert set(actual) == set(expected)
    for key, (avg, count, slow) in expected.items():
        g_avg, g_count, g_slow = actual[key]
        assert g_count == count
        assert g_slow == pytest.approx(slow)
        assert (g_avg is None and avg is None) or g_avg == pytest.approx(avg)


def test_sensor_rollup_matches_brute_force(spark):
    rng = random.Random(7)
    messages, expected = [], defaultdict(lambda: [0, [], 0, False])
    for _ in range(800):
        serial = rng.choice(["0x01", "0x02", None])
        ts = rng.choice([1773035310, 1773035311, 1773035312.5, None])
        cls = rng.choice([2, 3, None])
        volume = rng.choice([0, 3, 17, None])
        speed = rng.choice([0.0, 4.5, 9.25, None])
        msg = {"serial_number": serial, "timestamp_seconds": ts, "vehicle_class": cls, "vehicle_volume": volume,
               "vehicle_avg_speed": speed, "message_number": [rng.randint(1, 41)], "lane": rng.randint(0, 7)}
        if rng.random() < 0.05:
            messages.append("r1,0x01,1,1773035310,0,3,5,1.0")
            key, volume, speed = (None, None, None), None, None
        else:
            messages.append(json.dumps(msg))
            key = (serial, ts if isinstance(ts, int) else None, cls)
        acc = expected[key]
        acc[2] += 1
        if volume is not None:
            acc[0] += volume
            acc[3] = True
        if speed is not None:
            acc[1].append(speed)
    got = S.sensor_rollup(parse_sensor(envelopes(spark, messages, "sensor_stream")), counted=True).collect()
    actual = {(r["serial_number"], r["timestamp_seconds"], r["vehicle_class"]): r for r in got}
    assert set(actual) == set(expected)
    for key, (volume, speeds, count, any_volume) in expected.items():
        r = actual[key]
        assert r["record_count"] == count
        assert r["total_volume"] == (volume if any_volume else None)
        assert (r["avg_speed"] is None and not speeds) or r["avg_speed"] == pytest.approx(sum(speeds) / len(speeds))
