"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "telemetry_log", "sensor_log", "counter_log", "sensor_readings", "consumer_commits",
)


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    # A non-UTC session zone: the reference SQL must not depend on it.
    con.execute("SET TimeZone = 'America/New_York'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    return ("v", v)


def _sort_key(row):
    return tuple(("" if x[1] is None else "~", repr(x[1]) if x[0] != "f" else "") for x in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    a = sorted([tuple(_norm(v) for v in r) for r in left], key=_sort_key)
    b = sorted([tuple(_norm(v) for v in r) for r in right], key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for (ka, va), (kb, vb) in zip(ra, rb):
            if ka == "f" or kb == "f":
                if va is None or vb is None:
                    if va is not vb:
                        return False, f"{ra} vs {rb}"
                    continue
                if math.isnan(va) and math.isnan(vb):
                    continue
                if not math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=1e-12):
                    return False, f"{ra} vs {rb}"
            elif va != vb:
                return False, f"{ra} vs {rb}"
    return True, ""
