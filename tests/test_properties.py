"""Property checks of event-time parsing, time keys and comma-separated cells against plain Python."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadpulse.functions import text_to_timestamp, time_key

UTC = dt.timezone.utc

instants = st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2099, 12, 30))
offsets = st.one_of(st.none(), st.just("Z"), st.integers(min_value=-14 * 60, max_value=14 * 60).map(lambda m: m - m % 15))
separators = st.sampled_from(["T", " "])
fractions = st.sampled_from([None, 1, 3, 6])


def render(instant, sep, frac, offset):
    text = instant.strftime(f"%Y-%m-%d{sep}%H:%M:%S")
    micros = instant.microsecond
    if frac:
        text += "." + f"{micros:06d}"[:frac]
        micros = int(f"{micros:06d}"[:frac].ljust(6, "0"))
    else:
        micros = 0
    local = instant.replace(microsecond=micros)
    if offset is None:
        return text, local.replace(tzinfo=UTC)
    if offset == "Z":
        return text + "Z", local.replace(tzinfo=UTC)
    sign = "+" if offset >= 0 else "-"
    text += f"{sign}{abs(offset) // 60:02d}:{abs(offset) % 60:02d}"
    return text, local.replace(tzinfo=dt.timezone(dt.timedelta(minutes=offset)))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(instants, separators, fractions, offsets), min_size=40, max_size=40))
def test_event_time_matches_python(spark, cases):
    rendered = [render(*c) for c in cases]
    df = spark.createDataFrame([(t,) for t, _ in rendered], "t string")
    got = [r[0] for r in df.select(text_to_timestamp(F.col("t"))).collect()]
    for (text, expected), value in zip(rendered, got):
        assert value == expected.astimezone(UTC).replace(tzinfo=None), text


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="0123456789-:T /.Z+", max_size=25), min_size=40, max_size=40))
def test_text_without_full_date_time_is_null(spark, texts):
    import re

    pattern = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?")
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(text_to_timestamp(F.col("t"))).collect()]
    for text, value in zip(texts, got):
        if not pattern.fullmatch(text):
            assert value is None, text


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=4_102_444_800), min_size=40, max_size=40))
def test_time_key_matches_python(spark, seconds):
    df = spark.createDataFrame([(s,) for s in seconds], "s bigint")
    got = [r[0] for r in df.select(time_key(F.col("s"))).collect()]
    for s, key in zip(seconds, got):
        assert key == dt.datetime.fromtimestamp(s, UTC).strftime("%H:%M:%S")


cells = st.one_of(
    st.just(""), st.just(" "), st.integers(min_value=-5, max_value=3_000_000_000).map(str),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr), st.text(alphabet="abc0x.", max_size=6),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(cells, min_size=8, max_size=8), min_size=30, max_size=30))
def test_csv_cells_match_python(spark, lines):
    from roadpulse import schemas
    from roadpulse.operators.parse import sensor_from_csv_text

    texts = [",".join(line) for line in lines]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(*sensor_from_csv_text(F.col("t"))).collect()

    def expect(cell, kind):
        if cell.strip() == "":
            return None
        if kind == "string":
            return cell
        try:
            value = int(cell.strip()) if kind in ("int", "bigint") else float(cell.strip())
        except ValueError:
            return None
        limit = 2**31 if kind == "int" else 2**63
        if kind in ("int", "bigint") and not -limit <= value < limit:
            return None
        return value

    kinds = [f.dataType.simpleString() for f in schemas.SENSOR.fields]
    for line, row in zip(lines, got):
        assert list(row) == [expect(c, k) for c, k in zip(line, kinds)], line
