"""Column expressions that decode and encode reading messages.

A message value is UTF-8 JSON text holding one object with the eight reading
fields.  Producers are not trusted: values may be invalid UTF-8, truncated,
not an object, spread over several lines, carry extra fields, or give a field
the wrong JSON kind (a quoted count, a fractional count).

Decoding parses the text once into a ``VARIANT`` and reads every field from it
with its JSON kind, all with built-in expressions that stay inside generated
code.  A field whose kind does not fit the declared type becomes null and marks
the message as corrupt, so one bad value never hides the rest of the reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.event_time import wall_clock
from roadpulse.functions.util import as_column
from roadpulse.schema import (
    BAD_EVENT_TIME,
    MISSING_ZONE,
    NOT_JSON_OBJECT,
    READING_FIELDS,
)

STRING_FIELDS = ("sensor_id", "road_id", "road_type", "zone", "event_time")
INTEGER_FIELDS = ("vehicle_count", "occupancy_rate")


def message_text(value: Column | str) -> Column:
    """The message bytes as text; null when they are not valid UTF-8."""
    return F.try_validate_utf8(as_column(value).cast("string"))


# Names the only key of the object that stands behind the message in the array that is
# parsed.  It is drawn anew in every process, so no sender can close the array early and
# supply the mark itself.
_END_MARK = f"end_{uuid.uuid4().hex}"
_DOCUMENT = f"array<struct<{', '.join(f'{key}: variant' for key in (*READING_FIELDS, _END_MARK))}>>"


def parse_document(text: Column | str) -> Column:
    """The message's reading fields as ``VARIANT`` values, null when it is invalid JSON.

    The parser stops after the first complete value.  Parsing the text inside an
    array, with an end mark behind it, shows whether it held just one value.
    The object is walked once for all fields; store the result in a column and read
    that with the functions below.
    """
    array = F.try_parse_json(F.concat(F.lit("["), as_column(text), F.lit(f',{{"{_END_MARK}":0}}]')))
    return F.try_variant_get(array, "$", _DOCUMENT)


def json_kind(value: Column) -> Column:
    """Kind of a ``VARIANT``: ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``,
    ``BOOLEAN``, ``VOID`` (JSON null), ``OBJECT<...>`` or ``ARRAY<...>``."""
    return F.schema_of_variant(value)


def is_object(doc: Column) -> Column:
    """True when the message is one JSON object and nothing else: neither
    ``{"a": 1} x`` nor two objects in a row are."""
    ended = F.get(doc, F.lit(1)).getField(_END_MARK).isNotNull()
    return F.coalesce((F.size(doc) == 2) & ended & F.get(doc, F.lit(0)).isNotNull(), F.lit(False))


def member(doc: Column, key: str) -> Column:
    """The value of the reading field ``key``: SQL null when the key is missing, a
    ``VOID`` variant when it holds JSON null."""
    return F.get(doc, F.lit(0)).getField(key)


def _is_number_kind(kind: Column) -> Column:
    return (kind == "BIGINT") | (kind == "DOUBLE") | (kind == "FLOAT") | kind.startswith("DECIMAL")


def typed_member(doc: Column, key: str) -> tuple[Column, Column]:
    """``(value, fits)`` for one reading field.

    ``value`` is the field in its declared type, null when missing, JSON null or
    of another kind.  ``fits`` is false only when the key is present with a
    non-null value that does not fit the declared type.
    """
    m = member(doc, key)
    kind = json_kind(m)
    if key in STRING_FIELDS:
        ok = kind == "STRING"
        value = F.when(ok, F.variant_get(m, "$", "string"))
    elif key in INTEGER_FIELDS:
        value = F.when(kind == "BIGINT", F.try_variant_get(m, "$", "int"))
        ok = value.isNotNull()
    else:  # average_speed: any JSON number
        ok = _is_number_kind(kind)
        value = F.when(ok, F.try_variant_get(m, "$", "double"))
    fits = m.isNull() | (kind == "VOID") | ok
    return value, fits


def decoded_fields(doc: Column) -> tuple[Column, Column]:
    """``(reading, corrupt)`` from a parsed message.

    ``reading`` is a struct of the eight declared fields, all null for values
    that are not a JSON object.  ``corrupt`` is true when the value is not
    UTF-8, not a JSON object, or some present field has the wrong kind.
    """
    obj = is_object(doc)
    values, fits = [], []
    for field in READING_FIELDS:
        v, ok = typed_member(doc, field)
        values.append(F.when(obj, v).alias(field))
        fits.append(ok)
    all_fit = fits[0]
    for ok in fits[1:]:
        all_fit = all_fit & ok
    corrupt = ~obj | ~F.coalesce(all_fit, F.lit(False))
    return F.struct(*values), corrupt


def decoded_reading(value: Column | str) -> tuple[Column, Column]:
    """``(reading, corrupt)`` decoded from message bytes; see :func:`decoded_fields`."""
    return decoded_fields(parse_document(message_text(value)))


_LINE_SCHEMA = ", ".join(
    f"{f} {'string' if f in STRING_FIELDS else 'int' if f in INTEGER_FIELDS else 'double'}"
    for f in READING_FIELDS
)
# Text that a string column may also take from a number, boolean, array or object.
_OTHER_KIND = r'^(?:["\[{]|[-+0-9.eE]+\z|(?:true|false|NaN|[-+]?Infinity)\z)'


def parse_line(text: Column | str) -> Column:
    """The reading fields of a message for :func:`line_member`, null when it is not one JSON object.

    For scans that need the values of :func:`decoded_fields` but not whether others were
    of the wrong kind; plain columns are much faster to read than variants.  Store the
    result in a column.
    """
    line = as_column(text)
    array = F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',{{"{_END_MARK}":0}}]')))
    one_value = F.try_variant_get(array, f"$[1].{_END_MARK}", "variant").isNotNull()
    is_one_object = one_value & F.ltrim(line, F.lit(" \t\r\n")).startswith("{")
    return F.when(is_one_object, F.from_json(line, _LINE_SCHEMA, {"allowNonNumericNumbers": "false"}))


def line_member(parsed: Column, text: Column | str, key: str) -> Column:
    """The reading field ``key`` of the parsed line ``text`` in its declared type; null when
    missing or of another kind."""
    value = parsed.getField(key)
    if key not in STRING_FIELDS:
        return value
    # Of all JSON kinds, only a string converts to bytes.
    checked = F.try_variant_get(F.try_parse_json(as_column(text)), f"$.{key}", "binary").cast("string")
    return F.when(value.rlike(_OTHER_KIND), checked).otherwise(value)


def routing_reason(doc: Column) -> Column:
    """Why a parsed message cannot be landed, or null when it can.

    The first reason that applies wins: not a JSON object; ``event_time``
    missing, not a string or not a valid ISO-8601 date-time; no ``zone`` key.
    A zone that is JSON null is routable.
    """
    et = member(doc, "event_time")
    et_text = F.when(json_kind(et) == "STRING", F.variant_get(et, "$", "string"))
    return (
        F.when(~is_object(doc), F.lit(NOT_JSON_OBJECT))
        .when(wall_clock(et_text).isNull(), F.lit(BAD_EVENT_TIME))
        .when(member(doc, "zone").isNull(), F.lit(MISSING_ZONE))
    )


def event_time_text(doc: Column) -> Column:
    """``event_time`` when it is a JSON string."""
    et = member(doc, "event_time")
    return F.when(json_kind(et) == "STRING", F.variant_get(et, "$", "string"))


def zone_text(doc: Column) -> Column:
    """The zone as sent: the string itself, other scalars as their JSON text,
    null when the key is missing or holds JSON null."""
    z = member(doc, "zone")
    kind = json_kind(z)
    return (
        F.when(kind == "STRING", F.variant_get(z, "$", "string"))
        .when(kind != "VOID", F.to_json(z))
    )


def one_line(text: Column | str) -> Column:
    """JSON text on one line.

    Raw line breaks cannot occur inside JSON strings, only between tokens, so
    turning them into spaces keeps the JSON value unchanged.
    """
    return F.trim(F.regexp_replace(as_column(text), r"[\r\n]+", " "))


def encoded_reading(*fields: Column | str) -> Column:
    """One-line JSON text of the eight reading fields, nulls written as null."""
    cols = fields or READING_FIELDS
    return F.to_json(
        F.struct(*[as_column(c) for c in cols]), {"ignoreNullFields": "false"}
    )
