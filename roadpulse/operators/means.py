"""Means of the three measures over readings, by day, hour, zone and road.

Every mean is the plain, unweighted mean of the readings' non-null values:
speed is not weighted by vehicle count, volume is a mean rather than a sum, and
congestion is mean occupancy with no threshold.  Group keys compare exactly
(case, white space and Unicode form distinguish; null is its own group),
repeated readings count each time, and groups without readings yield no row.

Means are carried as a sum and a non-null count per measure.  That makes every
aggregate a two-phase hash aggregation (partial sums on the map side, so a hot
key never gathers its rows in one task) and lets a fine-grained partial
aggregate roll up into coarser ones without averaging averages.  Counts and
occupancies are integers, so their sums are exact; speeds are summed as
decimals for the same reason (see ``exact_speed``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse import functions as RF
from roadpulse.operators.readings import run_time
from roadpulse.schema import ALL_ZONES

VOLUME = "vehicle_count"
SPEED = "average_speed"
OCCUPANCY = "occupancy_rate"
MEASURES = (VOLUME, SPEED, OCCUPANCY)

# Output name of each measure's mean.
MEAN_NAMES = {
    VOLUME: "avg_vehicle_count",
    SPEED: "avg_speed_kmh",
    OCCUPANCY: "avg_occupancy_rate",
}

# Partial-sum columns: (sum, count of known values) per measure.
_SUMS = {
    VOLUME: ("vehicle_count_sum", "vehicle_counts"),
    SPEED: ("speed_sum", "speeds"),
    OCCUPANCY: ("occupancy_sum", "occupancies"),
}

READINGS = "readings"

# Partial-sum columns of the count: (sum, count of known counts).
VOLUME_SUMS = _SUMS[VOLUME]
# Partial-sum columns of the speed: (exact sum, count of known speeds).
SPEED_SUMS = _SUMS[SPEED]
# Partial-sum columns of the occupancy: (sum, count of known occupancies).
OCCUPANCY_SUMS = _SUMS[OCCUPANCY]


def _summand(measure: str) -> Column:
    if measure == SPEED:
        return RF.exact_speed(SPEED)
    return F.col(measure).cast("long")


def measure_sums(
    df: DataFrame,
    keys: Sequence[str | Column],
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Per group: the reading count and, per measure, its sum and known count."""
    aggs = [F.count(F.lit(1)).alias(READINGS)]
    for m in measures:
        total, known = _SUMS[m]
        v = _summand(m)
        aggs += [F.sum(v).alias(total), F.count(v).alias(known)]
    return df.groupBy(*keys).agg(*aggs)


def roll_up(
    sums: DataFrame,
    keys: Sequence[str | Column],
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Combine partial sums of :func:`measure_sums` over coarser keys."""
    aggs = [F.sum(READINGS).alias(READINGS)]
    for m in measures:
        total, known = _SUMS[m]
        aggs += [F.sum(total).alias(total), F.sum(known).alias(known)]
    return sums.groupBy(*keys).agg(*aggs)


def mean_column(measure: str) -> Column:
    """The mean of ``measure`` from its partial-sum columns."""
    total, known = _SUMS[measure]
    if measure == SPEED:
        return RF.speed_mean(F.col(total), F.col(known))
    return F.try_divide(F.col(total).cast("double"), F.col(known))


def finish_means(
    sums: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = MEASURES,
    with_readings: bool = False,
) -> DataFrame:
    """Turn partial sums into the output means, named as in ``MEAN_NAMES``."""
    cols = [F.col(k) for k in keys]
    if with_readings:
        cols.append(F.col(READINGS))
    cols += [mean_column(m).alias(MEAN_NAMES[m]) for m in measures]
    return sums.select(*cols)


def means_by(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = MEASURES,
    with_readings: bool = False,
) -> DataFrame:
    """Means of ``measures`` per group of ``keys`` (columns of ``df``)."""
    return finish_means(measure_sums(df, keys, measures), keys, measures, with_readings)


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", RF.event_date("event_time"))


def _hourly(df: DataFrame) -> DataFrame:
    return df.withColumn("event_hour", RF.event_hour("event_time"))


def daily_zone_volume(readings: DataFrame) -> DataFrame:
    """``(event_date, zone, avg_vehicle_count)``: mean count per day and zone."""
    return means_by(_dated(readings), ["event_date", "zone"], [VOLUME])


def daily_road_speed(readings: DataFrame) -> DataFrame:
    """``(event_date, road_id, avg_speed_kmh)``: mean speed per day and road."""
    return means_by(_dated(readings), ["event_date", "road_id"], [SPEED])


def daily_zone_congestion(readings: DataFrame) -> DataFrame:
    """``(event_date, zone, avg_occupancy_rate)``: mean occupancy per day and zone."""
    return means_by(_dated(readings), ["event_date", "zone"], [OCCUPANCY])


def zone_volume(readings: DataFrame) -> DataFrame:
    """``(zone, avg_vehicle_count)`` over all history."""
    return means_by(readings, ["zone"], [VOLUME])


def road_speed(readings: DataFrame) -> DataFrame:
    """``(road_id, avg_speed_kmh)`` over all history."""
    return means_by(readings, ["road_id"], [SPEED])


def overall_congestion(readings: DataFrame) -> DataFrame:
    """One row: mean occupancy over all readings, and ``description``, a numeric
    copy of the same mean kept for dashboards that expect that column."""
    mean = readings.agg(F.avg(OCCUPANCY).alias("avg_occupancy_rate_percent"))
    return mean.withColumn("description", F.col("avg_occupancy_rate_percent"))


def overall_occupancy(readings: DataFrame, at=None) -> DataFrame:
    """One row: all-history mean occupancy, the run time and zone ``ALL``."""
    return readings.agg(F.avg(OCCUPANCY).alias("avg_occupancy_rate")).select(
        "avg_occupancy_rate",
        F.lit(run_time(at)).cast("timestamp").alias("processing_time"),
        F.lit(ALL_ZONES).alias("zone"),
    )


def hourly_zone_kpis(readings: DataFrame, at=None) -> DataFrame:
    """All three means per zone and clock hour, stamped with one run time."""
    kpis = means_by(_hourly(readings), ["zone", "event_hour"])
    return kpis.withColumn("processing_time", F.lit(run_time(at)).cast("timestamp"))


def daily_zone_kpis(readings: DataFrame) -> DataFrame:
    """All three means and the reading count per day and zone."""
    return means_by(_dated(readings), ["event_date", "zone"], with_readings=True)


def daily_road_kpis(readings: DataFrame) -> DataFrame:
    """All three means and the reading count per day and road."""
    return means_by(_dated(readings), ["event_date", "road_id"], with_readings=True)


def rush_hour_zone_means(readings: DataFrame) -> DataFrame:
    """All-time means per zone, split by the rush-hour flag (null when the time
    does not parse)."""
    flagged = readings.withColumn("is_rush_hour", RF.is_rush_hour("event_time"))
    return means_by(flagged, ["zone", "is_rush_hour"], with_readings=True)


def zone_hour_of_day_profile(readings: DataFrame) -> DataFrame:
    """The typical day of each zone: means per hour of the day over all dates."""
    profiled = readings.withColumn("hour_of_day", RF.hour_of_day("event_time"))
    return means_by(profiled, ["zone", "hour_of_day"], with_readings=True)
