"""Decode message payloads into typed rows with the fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse import schemas
from roadpulse.functions import decode_payload, text_to_timestamp

SOURCE_COLUMNS = ("topic", "partition", "offset")
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _sent_as_text(text: F.Column, name: str, value: F.Column) -> F.Column:
    """``value`` of a text field, or null if it was sent as true, false, an object or a list.

    The reader gives these as text too.  Only values that look like one are looked up
    again to tell them from the same characters sent as text.
    """
    sent = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant"))
    return F.when(value.rlike(r"^(?:true|false)\z|^[\[{]") & (sent != F.lit("STRING")), F.lit(None)).otherwise(value)


def parse_object(text: F.Column, schema: T.StructType) -> F.Column:
    """The fields of ``text`` as columns, and ``_is_obj``: it is one complete JSON object.

    The text is read as the only item of a JSON array.  Trailing text, a second
    object or a truncated one then fail the whole array, which the reader would
    forgive after a single object.  The parse stands once in a one-element
    ``inline``, so filters on its fields stay above it instead of copying it.
    Anything else than one object gives a row of nulls, so no row is lost.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), STRICT_JSON)

    def only(found: F.Column) -> F.Column:
        item = F.get(found, F.lit(0))
        fields = [
            (_sent_as_text(text, f.name, item[f.name]) if isinstance(f.dataType, T.StringType) else item[f.name]).alias(f.name)
            for f in schema.fields
        ]
        return F.when((F.size(found) == 1) & item.isNotNull(), F.struct(*fields, F.lit(True).alias("_is_obj")))

    return F.inline(F.transform(F.array(items), only))


def parse_payload(envelope: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``value`` once into ``schema`` fields plus ``_text`` and ``_is_obj``.

    ``_is_obj`` is true for one complete JSON object, whatever its fields hold.
    """
    keep_cols = [F.col(c) for c in keep]
    staged = envelope.select(*keep_cols, decode_payload("value").alias("_text"))
    parsed = staged.select(*keep_cols, "_text", parse_object(F.col("_text"), schema))
    return parsed.select(
        *keep_cols, "_text", F.coalesce("_is_obj", F.lit(False)).alias("_is_obj"), *schema.fieldNames()
    )


def narrow(schema: T.StructType, fields: tuple[str, ...] | None) -> T.StructType:
    """The schema limited to ``fields`` (all fields when None), in schema order."""
    if fields is None:
        return schema
    unknown = set(fields) - set(schema.fieldNames())
    if unknown:
        raise ValueError(f"not in the schema: {sorted(unknown)}")
    return T.StructType([f for f in schema.fields if f.name in fields])


def parse_json_value(
    envelope: DataFrame, schema: T.StructType, keep: tuple[str, ...] = (), fields: tuple[str, ...] | None = None
) -> DataFrame:
    """Parse the ``value`` bytes as one JSON object with ``schema``.

    A missing, null or mistyped field is null and the other fields survive;
    text fields take JSON numbers as their text.  A value that is not one
    complete JSON object gives a row of nulls, so the row count never changes.
    ``fields`` limits the
    parse to the fields a job uses: values of other fields are then skipped,
    not converted.  Each payload is parsed once.
    """
    schema = narrow(schema, fields)
    text = decode_payload("value")
    keep_cols = [F.col(c) for c in keep]
    staged = envelope.select(*keep_cols, text.alias("_text"))
    return staged.select(*keep_cols, parse_object(F.col("_text"), schema)).drop("_is_obj")


def parse_telemetry(envelope: DataFrame, keep: tuple[str, ...] = (), fields: tuple[str, ...] | None = None) -> DataFrame:
    """Vehicle position reports with the eight telemetry fields (or ``fields``)."""
    return parse_json_value(envelope, schemas.TELEMETRY, keep, fields)


def parse_sensor(envelope: DataFrame, keep: tuple[str, ...] = (), fields: tuple[str, ...] | None = None) -> DataFrame:
    """Sensor readings; a list or a fraction sent for an integer field is null."""
    return parse_json_value(envelope, schemas.SENSOR, keep, fields)


def parse_counter(envelope: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Counter messages with 32-bit ids and values and a fractional time."""
    return parse_json_value(envelope, schemas.COUNTER, keep)


def parse_counter_long(envelope: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Counter messages read with three 64-bit fields; a fractional time is null."""
    return parse_json_value(envelope, schemas.COUNTER_LONG, keep)


def with_event_time(telemetry: DataFrame, source: str = "timestamp", target: str = "event_time") -> DataFrame:
    """Add the event time parsed from the telemetry timestamp text."""
    return telemetry.withColumn(target, text_to_timestamp(F.col(source)))


def is_csv_reading(text) -> F.Column:
    """Text not starting with '{' and holding exactly eight comma-separated cells."""
    t = text if isinstance(text, F.Column) else F.col(text)
    return F.coalesce(~t.startswith("{") & (F.size(F.split(t, ",", -1)) == 8), F.lit(False))


def sensor_from_csv_text(text) -> list[F.Column]:
    """The eight sensor columns from one comma-separated line.

    Cells map in schema order; a blank cell, or one that is not of its column's
    type, is null.
    """
    t = text if isinstance(text, F.Column) else F.col(text)
    cells = F.split(t, ",", -1)
    out = []
    for i, field in enumerate(schemas.SENSOR.fields):
        cell = cells.getItem(i)
        blank = cell.rlike(r"^\s*\z")
        if isinstance(field.dataType, T.StringType):
            value = F.when(~blank, cell)
        else:
            # A number's text only: the cast also takes suffixes such as 7.5d.
            value = F.when(cell.rlike(r"^\s*[+-]?[0-9.]+(?:[eE][+-]?[0-9]+)?\s*\z"), cell.try_cast(field.dataType))
        out.append(value.alias(field.name))
    return out


def parse_sensor_csv(envelope: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Comma-separated sensor messages as sensor rows; other messages give no row."""
    text = decode_payload("value")
    return (
        envelope.select(*[F.col(c) for c in keep], text.alias("_text"))
        .where(is_csv_reading(F.col("_text")))
        .select(*[F.col(c) for c in keep], *sensor_from_csv_text(F.col("_text")))
    )


def parse_sensor_any(envelope: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sensor readings sent either as JSON objects or as comma-separated lines.

    Adds ``format``: ``json``, ``csv`` or null when the text is neither, and
    keeps ``_text`` for callers that classify the message further.
    """
    parsed = parse_payload(envelope, schemas.SENSOR, keep)
    is_csv = ~F.col("_is_obj") & is_csv_reading(F.col("_text"))
    csv_cols = sensor_from_csv_text(F.col("_text"))
    cols = [
        F.when(F.col("_is_obj"), F.col(f.name)).when(is_csv, c).alias(f.name)
        for f, c in zip(schemas.SENSOR.fields, csv_cols)
    ]
    fmt = F.when(F.col("_is_obj"), F.lit("json")).when(is_csv, F.lit("csv")).alias("format")
    return parsed.select(*[F.col(c) for c in keep], "_text", *cols, fmt)
