"""Built-in-expression helpers; all of them stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or space, time, optional fraction,
# optional 'Z' or +HH:MM / -HH:MM offset.  Anything else (a bare time, slash
# dates, epoch digits, empty text) is not an event time.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text."""
    return _col(value).cast("string")


def is_blank(text: Column | str) -> Column:
    """True when text is null or holds only white space."""
    t = _col(text)
    return t.isNull() | (F.regexp_replace(t, r"\s", "") == F.lit(""))


def text_to_timestamp(text: Column | str) -> Column:
    """Parse ISO-style event-time text, honouring any offset; UTC when none.

    Text that does not match :data:`EVENT_TIME_PATTERN`, or names an impossible
    date, gives null instead of failing the query.
    """
    t = _col(text)
    return F.when(t.rlike(EVENT_TIME_PATTERN), t.try_cast("timestamp"))


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to a timestamp, with no local-time detour; null outside the years 1 to 9999."""
    s = _col(seconds)
    return F.when(s.between(-62135596800, 253402300799), F.timestamp_seconds(s))


def time_key(seconds: Column | str) -> Column:
    """UTC time of day of epoch seconds as zero-padded HH:mm:ss.

    Computed arithmetically so it does not depend on the session time zone.
    """
    s = _col(seconds)
    day_second = F.pmod(s, F.lit(86400))
    return F.when(
        s.isNotNull(),
        F.format_string(
            "%02d:%02d:%02d",
            (day_second / 3600).cast("int"),
            ((day_second % 3600) / 60).cast("int"),
            (day_second % 60).cast("int"),
        ),
    )


def percent_slow(speed: Column | str = "speed", below: float = 20.0) -> Column:
    """Aggregate: share of rows whose speed is strictly below ``below``.

    Rows with a null speed stay in the denominator, so a group of null speeds
    gives 0, not null.
    """
    return F.count_if(_col(speed) < F.lit(below)) / F.count(F.lit(1))


def encode_json(*cols: Column | str) -> Column:
    """Serialise columns, in order, as one JSON object; null fields are left out."""
    return F.to_json(F.struct(*[_col(c) for c in cols]))


def plain_number(number: Column | str) -> Column:
    """A number as decimal text, never with an exponent."""
    text = _col(number).cast("string")
    decimal = F.regexp_replace(_col(number).try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(text.contains("E"), decimal).otherwise(text)


def format_reading(seconds: Column | str, device: Column | str, speed: Column | str, volume: Column | str) -> Column:
    """One display line for a reading; null when any part is null.

    ``[HH:mm:ss] TIME <epoch> DEVICE <device> SENDING: Speed <speed> km/h, Volume <volume>``
    """
    s, d, v, n = _col(seconds), _col(device), _col(speed), _col(volume)
    return F.concat(
        F.lit("["), time_key(s), F.lit("] TIME "), s.cast("string"),
        F.lit(" DEVICE "), d,
        F.lit(" SENDING: Speed "), plain_number(v),
        F.lit(" km/h, Volume "), n.cast("string"),
    )
