"""Row-wise operators on readings: each adds or rewrites columns, keeping rows.

These are narrow transformations (no shuffle) built from the column functions,
shared by batch jobs and streaming queries.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse import functions as RF


def with_event_date(df: DataFrame, source: str = "event_time") -> DataFrame:
    """Add ``event_date``: the day written in ``event_time``, null if invalid."""
    return df.withColumn("event_date", RF.event_date(source))


def parse_event_time(df: DataFrame, column: str = "event_time") -> DataFrame:
    """Replace the ISO text in ``column`` by its wall-clock ``timestamp_ntz``."""
    return df.withColumn(column, RF.wall_clock(column))


def with_event_hour(df: DataFrame, source: str = "event_time") -> DataFrame:
    """Add ``event_hour``: the written date and hour of ``event_time``."""
    return df.withColumn("event_hour", RF.event_hour(source))


def format_event_time(df: DataFrame, column: str = "event_time") -> DataFrame:
    """Replace the ``timestamp_ntz`` in ``column`` by ISO text as readings write it."""
    return df.withColumn(column, RF.format_iso(column))


def with_rush_hour(df: DataFrame, source: str = "event_time") -> DataFrame:
    """Add ``is_rush_hour`` from the hour written in ``event_time``."""
    return df.withColumn("is_rush_hour", RF.is_rush_hour(source))


def estimate_occupancy(
    df: DataFrame,
    factor: float = RF.OCCUPANCY_FACTOR,
    cap: int = RF.OCCUPANCY_CAP,
    column: str = "estimated_occupancy",
) -> DataFrame:
    """Add the occupancy percent the sensors' rule gives for ``vehicle_count``."""
    return df.withColumn(column, RF.estimated_occupancy("vehicle_count", factor, cap))


def round_speed(df: DataFrame, scale: int = 2) -> DataFrame:
    """Round ``average_speed`` to ``scale`` decimals (ties to even)."""
    return df.withColumn("average_speed", RF.rounded_speed("average_speed", scale))


def run_time(at: _dt.datetime | None = None) -> _dt.datetime:
    """The run time to stamp results with: ``at``, or now, taken once.

    Taking the time once in Python and passing it as a literal gives every row
    and every output of a run the same stamp; ``current_timestamp()`` would be
    evaluated anew for each action.
    """
    if at is None:
        return _dt.datetime.now(_dt.timezone.utc)
    if at.tzinfo is None:
        return at.replace(tzinfo=_dt.timezone.utc)
    return at


def with_processing_time(df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Set ``processing_time`` to one run time on every row."""
    return df.withColumn("processing_time", F.lit(run_time(at)).cast("timestamp"))
