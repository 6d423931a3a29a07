"""How speeds are spread, how they shift for good, and sensors that disagree.

Each report first reduces the readings to one row per road (or sensor) and day
or hour; everything after works on those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import functions as RF
from roadpulse.operators import means as M

# Size of the speed summaries: ranks are off by about 0.3% of the readings, and a
# summary stays under 30 KB however many readings it covers.
SUMMARY_K = 1000
QUANTILES = {"p10_speed": 0.1, "p50_speed": 0.5, "p90_speed": 0.9}


def daily_speed_summaries(readings: DataFrame, k: int = SUMMARY_K) -> DataFrame:
    """One mergeable summary of the speeds per road and day, to be stored.

    ``speeds`` counts the known speeds; ``summary`` is a quantile sketch, null
    when there are none.  Readings without a valid event time have no day.
    """
    speed = F.col("average_speed")
    known = F.when(~F.isnan(speed), speed)
    dated = readings.select("road_id", RF.event_date("event_time").alias("event_date"), known.alias("speed"))
    sums = dated.groupBy("road_id", "event_date").agg(
        F.count("speed").alias("speeds"), F.kll_sketch_agg_double("speed", F.lit(k)).alias("summary")
    )
    return sums.where(F.col("event_date").isNotNull()).withColumn(
        "summary", F.when(F.col("speeds") > 0, F.col("summary"))
    )


def speed_quantiles(summaries: DataFrame, period, name: str, k: int = SUMMARY_K) -> DataFrame:
    """Known speeds and their 10th, 50th and 90th percentile per road and period, from the
    daily summaries alone.  ``period`` is a column over ``event_date``, e.g. its month."""
    merged = summaries.groupBy(period.alias(name), "road_id").agg(
        F.sum("speeds").alias("speeds"), F.kll_merge_agg_double("summary", F.lit(k)).alias("summary")
    )
    ranks = [
        F.when(F.col("speeds") > 0, F.kll_sketch_get_quantile_double("summary", F.lit(q))).alias(column)
        for column, q in QUANTILES.items()
    ]
    return merged.select(name, "road_id", "speeds", *ranks)


# A change must leave this many days with readings on either side, be at least this many
# km/h, and explain this many times the variance that days have around their side's mean.
LEAST_DAYS = 7
LEAST_CHANGE_KMH = 1.0
LEAST_GAIN = 50.0


def lasting_speed_changes(readings: DataFrame) -> DataFrame:
    """Per road, the day that divides its speeds best into before and after, both means,
    and whether the change is large and steady enough to call it ``lasting``.

    A split's gain is the part of the squared deviations that it explains.  Roads
    with too few days for any split, and readings without a road, speed or valid
    event time, are left out.
    """
    total, known = M.SPEED_SUMS
    dated = readings.withColumn("event_date", RF.event_date("event_time"))
    days = M.measure_sums(dated, ["road_id", "event_date"], [M.SPEED])
    days = days.where(F.col("road_id").isNotNull() & F.col("event_date").isNotNull() & (F.col(known) > 0))
    days = days.select("road_id", "event_date", F.col(known).alias("n"), F.col(total).cast("double").alias("s"))
    days = days.withColumn("q", F.col("s") * F.col("s") / F.col("n"))
    road = Window.partitionBy("road_id")
    earlier = road.orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    later = road.orderBy("event_date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    split = days.select(
        "road_id", "event_date",
        *[F.sum(c).over(side).alias(f"{c}_{when}") for c in "nsq" for side, when in ((earlier, "before"), (later, "after"))],
        F.count("*").over(earlier).alias("days_before"), F.count("*").over(later).alias("days_after"),
    ).where((F.col("days_before") >= LEAST_DAYS) & (F.col("days_after") >= LEAST_DAYS))
    before, after = F.col("s_before") / F.col("n_before"), F.col("s_after") / F.col("n_after")
    weight = F.col("n_before") * F.col("n_after") / (F.col("n_before") + F.col("n_after"))
    rest = F.col("q_before") - before * F.col("s_before") + F.col("q_after") - after * F.col("s_after")
    split = split.select(
        "road_id", "event_date", before.alias("speed_before"), after.alias("speed_after"),
        ((after - before) * (after - before) * weight).alias("gain"),
        (rest / (F.col("days_before") + F.col("days_after") - 2)).alias("variance"),
    )
    best = F.min_by(F.struct("event_date", "speed_before", "speed_after", "gain", "variance"), F.struct(-F.col("gain"), "event_date"))
    found = split.groupBy("road_id").agg(best.alias("best")).select("road_id", "best.*")
    large = F.abs(F.col("speed_after") - F.col("speed_before")) >= LEAST_CHANGE_KMH
    return found.select(
        "road_id", F.col("event_date").alias("change_date"), "speed_before", "speed_after",
        (large & (F.col("gain") >= LEAST_GAIN * F.col("variance"))).alias("lasting"),
    )


def sensors_and_peers(readings: DataFrame) -> DataFrame:
    """Per sensor and road, its mean speed and count beside those of its peers: the other
    sensors on the road in the same clock hour.

    Only readings with a sensor, road, count, speed and valid event time take
    part, and only those with peers are compared.  Each reading weighs alike.
    """
    complete = readings.where("sensor_id IS NOT NULL AND road_id IS NOT NULL AND vehicle_count IS NOT NULL AND average_speed IS NOT NULL")
    hourly = complete.withColumn("event_hour", RF.event_hour("event_time"))
    own = M.measure_sums(hourly, ["road_id", "event_hour", "sensor_id"], [M.SPEED, M.VOLUME])
    columns = {"speed": M.SPEED_SUMS[0], "count": M.VOLUME_SUMS[0]}
    own = own.select("road_id", "event_hour", "sensor_id", F.col(M.READINGS).alias("n"),
                     *[F.col(c).alias(name) for name, c in columns.items()])
    # As many rows as the road has sensors.
    together = Window.partitionBy("road_id", "event_hour")
    others = F.sum("n").over(together) - F.col("n")
    compared = own.select("*", others.alias("peers"), *[
        (F.sum(c).over(together) - F.col(c)).cast("double").alias(f"peer_{c}") for c in columns
    ]).where(F.col("event_hour").isNotNull() & (F.col("peers") > 0))
    per_reading = {c: F.sum(c).cast("double") / F.sum("n") for c in columns}
    of_peers = {c: F.sum(F.col("n") * F.col(f"peer_{c}") / F.col("peers")) / F.sum("n") for c in columns}
    return compared.groupBy("sensor_id", "road_id").agg(
        F.sum("n").alias("compared"),
        per_reading["speed"].alias("avg_speed_kmh"), of_peers["speed"].alias("peer_speed_kmh"),
        per_reading["count"].alias("avg_vehicle_count"), of_peers["count"].alias("peer_vehicle_count"),
    )
