"""Operators on reading messages: decode, route, and watch ingest quality.

A message is *routable* when its bytes are UTF-8 text of one JSON object with a
valid ISO-8601 ``event_time`` string and a ``zone`` key (a JSON null zone is
routable).  Routable messages land under the date and zone written in the
message itself, never under their arrival time, so a late reading corrects its
own day.  Unroutable ones are kept with a reason rather than dropped.

Each message is parsed once into a ``VARIANT`` column; every later expression
reads that column, so the JSON text is not parsed again per field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import functions as RF
from roadpulse.operators import means as M
from roadpulse.schema import READING_FIELDS

_DOC = "_doc"
_TEXT = "_text"
COORDINATES = ("kafka_partition", "kafka_offset")


def _parsed(messages: DataFrame) -> DataFrame:
    return messages.withColumn(_TEXT, RF.message_text("value")).withColumn(
        _DOC, RF.parse_document(_TEXT)
    )


def decode_readings(messages: DataFrame) -> DataFrame:
    """Message coordinates, the eight declared reading fields and ``corrupt``.

    Fields of the wrong JSON kind are null and set ``corrupt``; unknown keys are
    ignored.  Values that are not UTF-8 or not a JSON object give all-null
    fields and ``corrupt = true``.
    """
    reading, corrupt = RF.decoded_fields(F.col(_DOC))
    return (
        _parsed(messages)
        .select(*COORDINATES, reading.alias("_r"), corrupt.alias("corrupt"))
        .select(*COORDINATES, *[F.col(f"_r.{f}").alias(f) for f in READING_FIELDS], "corrupt")
    )


def with_routing_keys(messages: DataFrame) -> DataFrame:
    """Coordinates plus the landing ``date`` and ``zone`` taken from the message.

    ``date`` is the day written in ``event_time`` (offset ignored), null when the
    message has no valid one; ``zone`` is the zone as sent, null when missing
    or null.  Arrival time never enters.
    """
    parsed = _parsed(messages)
    doc = F.col(_DOC)
    obj = RF.is_object(doc)
    return parsed.select(
        *COORDINATES,
        F.when(obj, RF.event_date(RF.event_time_text(doc))).alias("date"),
        F.when(obj, RF.zone_text(doc)).alias("zone"),
    )


def route(messages: DataFrame) -> DataFrame:
    """All messages with their routing outcome.

    Adds ``reason`` (null when routable), ``date`` and ``zone`` (the landing
    keys) and ``line`` (the JSON text on one line), keeping every input column.
    """
    parsed = _parsed(messages)
    doc = F.col(_DOC)
    reason = RF.routing_reason(doc)
    return parsed.select(
        *messages.columns,
        reason.alias("reason"),
        F.when(reason.isNull(), RF.event_date(RF.event_time_text(doc))).alias("date"),
        F.when(reason.isNull(), RF.zone_text(doc)).alias("zone"),
        F.when(reason.isNull(), RF.one_line(F.col(_TEXT))).alias("line"),
    )


def split_routable(messages: DataFrame) -> DataFrame:
    """Coordinates, ``accepted`` and the first ``reason`` that applies."""
    parsed = _parsed(messages)
    reason = RF.routing_reason(F.col(_DOC))
    return parsed.select(
        *COORDINATES,
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def _rows_where(parsed: DataFrame, condition: Column, columns: Sequence[Column]) -> DataFrame:
    """``columns`` of the messages that meet ``condition``.

    One row when the condition holds, none otherwise: a generator (Spark's
    flatMap), which keeps the optimizer from copying the parse into a filter
    below the projection.  The columns are computed before it, in a projection,
    where Spark shares repeated sub-expressions; inside a generator it does not.
    """
    computed = parsed.select(*columns, condition.alias("_keep"))
    return computed.withColumn("_keep", F.explode(F.when(F.col("_keep"), F.array("_keep")))).drop("_keep")


def accepted_and_rejected(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into lines ready to land and quarantined messages.

    ``accepted`` holds the broker coordinates, the landing ``date`` and
    ``zone`` and the one-line ``line``; ``rejected`` holds the coordinates,
    ``arrival_time``, ``reason`` and the raw ``value``.  Every message is in
    exactly one of them, and each side parses a message once.
    """
    parsed = _parsed(messages)
    doc, text = F.col(_DOC), F.col(_TEXT)
    reason = RF.routing_reason(doc)
    coordinates = [F.col(c) for c in COORDINATES]
    keys = [RF.event_date(RF.event_time_text(doc)).alias("date"), RF.zone_text(doc).alias("zone")]
    accepted = _rows_where(
        parsed, reason.isNull(), [*coordinates, *keys, RF.one_line(text).alias("line")]
    )
    kept_as_sent = [F.col("arrival_time"), reason.alias("reason"), F.col("value")]
    rejected = _rows_where(parsed, reason.isNotNull(), [*coordinates, *kept_as_sent])
    return accepted, rejected


def accepted_readings(messages: DataFrame) -> DataFrame:
    """Routable messages decoded with the declared reading schema.

    Keeps the broker columns of the input next to the eight fields, so streams
    and batches share one definition of what counts.
    """
    parsed = _parsed(messages)
    doc = F.col(_DOC)
    reading, _ = RF.decoded_fields(doc)
    routable = RF.routing_reason(doc).isNull()
    fields = [reading.getField(f).alias(f) for f in READING_FIELDS]
    return _rows_where(parsed, routable, [*map(F.col, messages.columns), *fields])


def hourly_kpis_from_messages(messages: DataFrame) -> DataFrame:
    """Zone-hour means of the routable messages, with the message count."""
    readings = accepted_readings(messages).withColumn(
        "event_hour", RF.event_hour("event_time")
    )
    sums = M.measure_sums(readings, ["zone", "event_hour"])
    return M.finish_means(sums, ["zone", "event_hour"], with_readings=True).withColumnRenamed(
        M.READINGS, "messages"
    )


def reject_counts_by_reason(messages: DataFrame) -> DataFrame:
    """Per UTC arrival day and reject reason: count and share of the day's messages."""
    parsed = _parsed(messages)
    outcomes = parsed.select(
        RF.utc_date("arrival_time").alias("arrival_date"),
        RF.routing_reason(F.col(_DOC)).alias("reason"),
    )
    # Counting per (day, reason) first leaves a handful of rows per day, so the
    # window that totals a day runs over an aggregate, not over the messages.
    counts = outcomes.groupBy("arrival_date", "reason").agg(F.count(F.lit(1)).alias("n"))
    per_day = Window.partitionBy("arrival_date")
    return (
        counts.withColumn("day_total", F.sum("n").over(per_day))
        .where(F.col("reason").isNotNull())
        .select(
            "arrival_date",
            "reason",
            F.col("n").alias("rejected"),
            (F.col("n") / F.col("day_total")).alias("share"),
        )
    )


def event_lateness_by_day(messages: DataFrame) -> DataFrame:
    """Per event day: routable messages, how many arrived on a later UTC day, and
    the largest lateness in seconds (negative if all arrived early)."""
    readings = accepted_readings(messages)
    ts = RF.wall_clock("event_time")
    timed = readings.select(
        F.to_date(ts).alias("event_date"),
        RF.utc_date("arrival_time").alias("arrival_date"),
        ((F.unix_micros("arrival_time") - RF.utc_micros(ts)) / F.lit(1_000_000.0)).alias(
            "lateness_seconds"
        ),
    )
    return timed.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("arrival_date") > F.col("event_date"), True)).alias(
            "late_day_messages"
        ),
        F.max("lateness_seconds").alias("max_lateness_seconds"),
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Per reject reason and topic partition of the quarantined messages: how
    many, their first and last offset, and their first and last arrival.

    A reason concentrated on one partition points at one producer; the offsets
    locate the bad records for a replay once the cause is fixed.
    """
    return quarantine.groupBy("reason", "kafka_partition").agg(
        F.count(F.lit(1)).alias("rejected"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
    )
