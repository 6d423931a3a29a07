"""Reports on network coverage, sensor health and raw-layer quality.

All are aggregations over landed readings.  Where a report needs distinct
values or duplicate groups, it groups by the fine key first (which Spark
aggregates partially on the map side) and only then rolls up, so a hot zone,
road or sensor never has to gather its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse import functions as RF
from roadpulse.schema import READING_FIELDS

# Arrival time in milliseconds, as written in a landed file's name.
LANDED_FILE_NAME = r"^event_(\d+)\.json$"


def arrival_ms(file_name: str = "file_name"):
    """Arrival epoch milliseconds from ``event_<ms>.json``; null for other names."""
    return F.regexp_extract(F.col(file_name), LANDED_FILE_NAME, 1).try_cast("long")


def distinct_sensors_per_zone_day(readings: DataFrame) -> DataFrame:
    """Per event day and zone: distinct non-null sensors, and all readings."""
    dated = readings.withColumn("event_date", RF.event_date("event_time"))
    return dated.groupBy("event_date", "zone").agg(
        F.count_distinct("sensor_id").alias("sensors"),
        F.count(F.lit(1)).alias("readings"),
    )


# Size of the HLL sketches: 2^12 buckets, about 1.6% relative standard error.
# Small groups are counted exactly, as the sketch keeps individual hashes
# until it fills.
HLL_LG_CONFIG_K = 12


def approx_distinct_sensors_per_zone_day(
    readings: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K
) -> DataFrame:
    """Per event day and zone: estimated distinct sensors, and all readings.

    Uses mergeable HLL sketches, so partial results combine across partitions
    in fixed memory however many sensors a group holds.
    """
    dated = readings.withColumn("event_date", RF.event_date("event_time"))
    sensor = F.concat(F.lit("s"), "sensor_id")  # the sketch passes over empty text
    return dated.groupBy("event_date", "zone").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(sensor, lg_config_k)).alias(
            "approx_sensors"
        ),
        F.count(F.lit(1)).alias("readings"),
    )


# Rank accuracy of the quantile sketches: a quantile's rank is off by at most
# n / 1000 positions, a tenth of the 1% of n the report allows.  Higher accuracy
# grows every group's sketch, and there is one group per road and day.
QUANTILE_ACCURACY = 1_000


def approx_speed_quantiles_per_road_day(
    readings: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per event day and road: known speeds and approximate p10, p50 and p90."""
    dated = readings.withColumn("event_date", RF.event_date("event_time"))
    q = F.percentile_approx("average_speed", [0.1, 0.5, 0.9], accuracy)
    return (
        dated.groupBy("event_date", "road_id")
        .agg(F.count("average_speed").alias("speeds"), q.alias("_q"))
        .select(
            "event_date",
            "road_id",
            "speeds",
            F.col("_q")[0].alias("p10_speed"),
            F.col("_q")[1].alias("p50_speed"),
            F.col("_q")[2].alias("p90_speed"),
        )
    )


def raw_partition_sizes(landed: DataFrame) -> DataFrame:
    """Per ``date=``/``zone=`` folder: rows, files, and rows whose own zone
    (null written as ``None``) differs from the folder's."""
    misrouted = F.coalesce(F.col("zone"), F.lit("None")) != F.col("landed_zone")
    return landed.groupBy("landed_date", "landed_zone").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("file_name").alias("files"),
        F.count(F.when(misrouted, True)).alias("zone_mismatches"),
    )


def days_touched_since(landed: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Folders that received readings arriving in ``[from_ms, to_ms)``.

    The arrival is the number in the file name.  Late readings make old dates
    appear, which is the point: those are the days a refresh must recompute.
    """
    arrived = landed.select(
        "landed_date", "landed_zone", arrival_ms().alias("arrival_ms")
    ).where((F.col("arrival_ms") >= F.lit(from_ms)) & (F.col("arrival_ms") < F.lit(to_ms)))
    return arrived.groupBy("landed_date", "landed_zone").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("arrival_ms").alias("earliest_arrival_ms"),
        F.max("arrival_ms").alias("latest_arrival_ms"),
    )


def sensor_daily_counts(readings: DataFrame) -> DataFrame:
    """Per sensor and event day: readings, and rows that repeat an identical
    reading (all eight fields equal) already counted in the group."""
    copies = readings.groupBy(*READING_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    dated = copies.withColumn("event_date", RF.event_date("event_time"))
    return dated.groupBy("sensor_id", "event_date").agg(
        F.sum("copies").alias("readings"),
        F.sum(F.col("copies") - 1).alias("repeated_readings"),
    )


def sensor_last_seen(landed: DataFrame) -> DataFrame:
    """Per sensor: latest event time (wall clock), latest arrival, readings."""
    return landed.groupBy("sensor_id").agg(
        F.max(RF.wall_clock("event_time")).alias("last_event_time"),
        F.max(arrival_ms()).alias("last_arrival_ms"),
        F.count(F.lit(1)).alias("readings"),
    )


def occupancy_rule_violations(
    landed: DataFrame,
    factor: float = RF.OCCUPANCY_FACTOR,
    cap: int = RF.OCCUPANCY_CAP,
) -> DataFrame:
    """Readings whose reported occupancy differs from the sensors' rule."""
    expected = RF.estimated_occupancy("vehicle_count", factor, cap)
    return (
        landed.select(
            "landed_date",
            "landed_zone",
            "file_name",
            "sensor_id",
            "vehicle_count",
            "occupancy_rate",
            expected.alias("expected_occupancy"),
        )
        .where(F.col("vehicle_count").isNotNull() & F.col("occupancy_rate").isNotNull())
        .where(~F.col("occupancy_rate").eqNullSafe(F.col("expected_occupancy")))
    )


def exact_duplicate_readings(landed: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in all eight reading fields."""
    return (
        landed.groupBy(*READING_FIELDS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .where(F.col("copies") >= 2)
        .select("sensor_id", "event_time", "road_id", "copies", "first_file", "last_file")
    )
