"""Reports that compare readings across time: trends, slow hours, silences.

Each report first aggregates readings to one row per road, zone or sensor and
day or hour (a two-phase hash aggregation, so a hot road or sensor never
gathers its readings in one task), and only then compares those rows across
time with a window or a join.  Windows and joins therefore run over at most
one row per key and period, a size set by the length of the history and the
size of the network, not by the number of readings.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import functions as RF
from roadpulse.operators import means as M

# An hour counts as slow when its mean speed is below this share of the zone's
# typical speed at that hour of the day.
SLOW_HOUR_RATIO = 0.8


def road_speed_day_over_day(readings: DataFrame) -> DataFrame:
    """Per road and event day: readings, mean speed, and the change from the
    road's previous day with readings.

    Readings whose event time does not parse have no day and are left out.  The
    first day of a road has no previous day; a day or previous day without a
    known speed gives a null change.
    """
    dated = readings.withColumn("event_date", RF.event_date("event_time"))
    sums = M.measure_sums(dated, ["road_id", "event_date"], [M.SPEED])
    daily = sums.select(
        "road_id",
        "event_date",
        M.READINGS,
        M.mean_column(M.SPEED).alias("avg_speed_kmh"),
    )
    # The group of readings without a day sorts last, so it is never another
    # day's predecessor, and is dropped after the window.  Dropping it earlier
    # would push the filter into the scan and parse every event time twice.
    by_road = Window.partitionBy("road_id").orderBy(F.col("event_date").asc_nulls_last())
    return (
        daily.select(
            "event_date",
            "road_id",
            M.READINGS,
            "avg_speed_kmh",
            F.lag("event_date").over(by_road).alias("previous_event_date"),
            F.lag("avg_speed_kmh").over(by_road).alias("previous_avg_speed_kmh"),
        )
        .where(F.col("event_date").isNotNull())
        .withColumn("speed_change_kmh", F.col("avg_speed_kmh") - F.col("previous_avg_speed_kmh"))
    )


def slow_zone_hours(readings: DataFrame, ratio: float = SLOW_HOUR_RATIO) -> DataFrame:
    """Zone-hours whose mean speed is below ``ratio`` times the zone's typical
    speed at that hour of the day (the mean over all dates of that hour).

    Readings are scanned and shuffled once, into zone-hour partial sums; the
    typical speed is their total over a window per zone and hour of day, which
    holds one row per day of history.  A null zone is a zone like any other.
    Hours without a known speed, and readings without a parseable time, are
    never slow.
    """
    hourly = M.measure_sums(
        readings.withColumn("event_hour", RF.event_hour("event_time")),
        ["zone", "event_hour"],
        [M.SPEED],
    )
    total, known = M.SPEED_SUMS
    same_hour_of_day = Window.partitionBy("zone", F.hour("event_hour"))
    typical = RF.speed_mean(
        F.sum(total).over(same_hour_of_day), F.sum(known).over(same_hour_of_day)
    )
    compared = hourly.select(
        "zone",
        "event_hour",
        M.READINGS,
        M.mean_column(M.SPEED).alias("avg_speed_kmh"),
        typical.alias("typical_speed_kmh"),
    ).withColumn("speed_ratio", F.try_divide(F.col("avg_speed_kmh"), F.col("typical_speed_kmh")))
    slow = F.col("avg_speed_kmh") < F.lit(float(ratio)) * F.col("typical_speed_kmh")
    return compared.where(F.col("event_hour").isNotNull() & slow)


def sensor_silent_days(
    readings: DataFrame,
    from_date: _dt.date | None = None,
    to_date: _dt.date | None = None,
) -> DataFrame:
    """Per sensor, each run of event days without readings between two days
    with readings: the last day before, the first day after, and its length.

    Only days in ``[from_date, to_date]`` are considered when given, so a long
    silence before a sensor's first day in the window is not reported.
    Readings with a null sensor or an unparseable time have no place here.
    """
    days = readings.where(F.col("sensor_id").isNotNull()).select(
        "sensor_id", RF.event_date("event_time").alias("event_date")
    )
    if from_date is not None:
        days = days.where(F.col("event_date") >= F.lit(from_date))
    if to_date is not None:
        days = days.where(F.col("event_date") <= F.lit(to_date))
    reporting = days.groupBy("sensor_id", "event_date").agg(F.count(F.lit(1)).alias("n"))
    # Readings without a day sort last; their gap is null and never reported.
    by_sensor = Window.partitionBy("sensor_id").orderBy(F.col("event_date").asc_nulls_last())
    paired = reporting.select(
        "sensor_id",
        F.lag("event_date").over(by_sensor).alias("last_day_before"),
        F.col("event_date").alias("first_day_after"),
    )
    gap = F.datediff("first_day_after", "last_day_before") - 1
    return paired.where(gap > 0).select(
        "sensor_id",
        "last_day_before",
        "first_day_after",
        gap.alias("silent_days"),
    )


def peak_congestion_hour(readings: DataFrame) -> DataFrame:
    """Per zone and event day, the clock hour with the highest mean occupancy,
    that mean, and the day's mean occupancy for comparison.

    The earliest hour wins a tie.  Hours without a known occupancy are never a
    peak; a zone-day without any has no row.  Readings whose time does not
    parse have no day or hour and are left out.
    """
    hourly = M.measure_sums(
        readings.withColumn("event_hour", RF.event_hour("event_time")),
        ["zone", "event_hour"],
        [M.OCCUPANCY],
    ).withColumn("event_date", F.to_date("event_hour"))
    total, known = M.OCCUPANCY_SUMS
    same_day = Window.partitionBy("zone", "event_date")
    ranked = Window.partitionBy("zone", "event_date").orderBy(
        F.col("avg_occupancy_rate").desc_nulls_last(), F.col("event_hour").asc()
    )
    day_mean = F.try_divide(
        F.sum(total).over(same_day).cast("double"), F.sum(known).over(same_day)
    )
    scored = hourly.select(
        "zone",
        "event_date",
        "event_hour",
        M.mean_column(M.OCCUPANCY).alias("avg_occupancy_rate"),
        day_mean.alias("day_avg_occupancy_rate"),
    ).withColumn("_rank", F.row_number().over(ranked))
    # The group without an hour is dropped through the rank it gets: a plain
    # filter on the day would be pushed into the scan and parse every event
    # time a second time.
    first_of_a_day = F.when(F.col("event_date").isNotNull(), F.col("_rank")) == 1
    return scored.where(first_of_a_day & F.col("avg_occupancy_rate").isNotNull()).select(
        "event_date",
        "zone",
        F.hour("event_hour").alias("peak_hour"),
        F.col("avg_occupancy_rate").alias("peak_avg_occupancy_rate"),
        "day_avg_occupancy_rate",
    )


# Roads listed per day by the slowest-roads report.
SLOWEST_ROADS = 5


def slowest_roads_per_day(readings: DataFrame, top: int = SLOWEST_ROADS) -> DataFrame:
    """Per event day, the ``top`` roads with the lowest mean speed, ranked 1
    (slowest) upward; a tie in speed goes to the smaller road id.

    Roads are ranked on their daily means, so the window sees one row per road
    and day; Spark applies the rank limit to each partition before the
    shuffle, so only the leading rows of each day move.  Roads without a
    known speed that day and a null road are not ranked.  As in the daily
    means, readings whose time does not parse form a day of their own, with a
    null event date.
    """
    daily = M.measure_sums(
        readings.withColumn("event_date", RF.event_date("event_time")),
        ["event_date", "road_id"],
        [M.SPEED],
    ).select("event_date", "road_id", M.READINGS, M.mean_column(M.SPEED).alias("avg_speed_kmh"))
    rankable = daily.where(F.col("avg_speed_kmh").isNotNull() & F.col("road_id").isNotNull())
    by_day = Window.partitionBy("event_date").orderBy(
        F.col("avg_speed_kmh").asc(), F.col("road_id").asc()
    )
    return (
        rankable.withColumn("speed_rank", F.row_number().over(by_day))
        .where(F.col("speed_rank") <= int(top))
        .select("event_date", "speed_rank", "road_id", M.READINGS, "avg_speed_kmh")
    )
