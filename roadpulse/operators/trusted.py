"""One trusted table of readings out of the raw layer.

The raw layer keeps what sensors sent: repeated readings, times that are no
times, road ids in any case, and a road type and zone that need not agree with
the road list.  Here each reading is either cleaned or set aside with a reason,
so the copies counted in the clean table plus the readings set aside always add
up to the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse import functions as RF
from roadpulse.operators.joins import join_dimension
from roadpulse.schema import BAD_EVENT_TIME

UNKNOWN_ROAD = "unknown_road"
CONFLICTING_ROAD = "conflicting_road"

CLEAN_COLUMNS = (
    "sensor_id", "road_id", "road_type", "zone",
    "vehicle_count", "average_speed", "occupancy_rate", "event_time",
)


def _road_key(road_id: str):
    """Road ids match in any case and with spaces around them."""
    return F.upper(F.trim(F.col(road_id)))


def _listed_roads(roads: DataFrame) -> DataFrame:
    """One row per road key with its type and zone; ``conflicting`` when the list gives
    two different ones, null being a value."""
    values = F.struct("road_type", "zone")
    per_road = roads.groupBy(_road_key("road_id").alias("_key")).agg(
        F.min(values).alias("_least"), F.max(values).alias("_most")
    )
    return per_road.where(F.col("_key").isNotNull()).select(
        "_key", F.col("_least.road_type").alias("_road_type"), F.col("_least.zone").alias("_zone"),
        (~F.col("_least").eqNullSafe(F.col("_most"))).alias("_conflicting"),
    )


def judge_readings(readings: DataFrame, roads: DataFrame) -> DataFrame:
    """Every reading with all its columns, a ``reason`` to set it aside or null, and in
    ``clean`` its cleaned fields.

    The first reason that applies wins: the event time is no valid ISO-8601
    date-time; the road id is null or not listed; the list contradicts itself
    about that road.  A reading's own road type and zone have no influence.
    """
    keyed = readings.select(
        *readings.columns, _road_key("road_id").alias("_key"), RF.wall_clock("event_time").alias("_time")
    )
    joined = join_dimension(keyed, _listed_roads(roads), on="_key", how="left")
    reason = (
        F.when(F.col("_time").isNull(), F.lit(BAD_EVENT_TIME))
        .when(F.col("_conflicting").isNull(), F.lit(UNKNOWN_ROAD))
        .when(F.col("_conflicting"), F.lit(CONFLICTING_ROAD))
    )
    cleaned = {"road_id": "_key", "road_type": "_road_type", "zone": "_zone", "event_time": "_time"}
    clean = F.struct(*[F.col(cleaned.get(c, c)).alias(c) for c in CLEAN_COLUMNS])
    return joined.select(*readings.columns, reason.alias("reason"), clean.alias("clean"))


def clean_readings(judged: DataFrame) -> DataFrame:
    """The distinct clean readings with their number of ``copies``, nulls being equal.

    Copies are counted before they move, so a reading repeated many times sends
    one row per task.
    """
    kept = judged.where(F.col("reason").isNull()).select("clean.*")
    return kept.groupBy(*CLEAN_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def set_aside_readings(judged: DataFrame) -> DataFrame:
    """The readings that could not be cleaned, as they were landed, each with its reason."""
    return judged.where(F.col("reason").isNotNull()).drop("clean")
