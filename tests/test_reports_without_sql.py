"""Reports that plain SQL cannot state exactly, checked by brute force or by an
exact round trip on the tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadpulse import functions as RF
from roadpulse.operators import routing as RT
from roadpulse.plans import readings as PR
from roadpulse.schema import READING_FIELDS
from roadpulse.sources import tables as T


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_approximate_sensor_counts_stay_within_their_error(spark, folder):
    exact = PR.distinct_sensors_per_zone_day(spark, folder)
    approx = PR.approx_distinct_sensors_per_zone_day(spark, folder)
    joined = exact.join(approx, exact.event_date.eqNullSafe(approx.event_date) & exact.zone.eqNullSafe(approx.zone))
    rows = joined.select(exact.sensors, approx.approx_sensors, exact.readings.alias("r1"), approx.readings.alias("r2")).collect()
    assert len(rows) == exact.count() == approx.count()
    squared = []
    for r in rows:
        assert r.r1 == r.r2
        if r.sensors < 10:
            assert r.approx_sensors == r.sensors
        else:
            assert abs(r.approx_sensors - r.sensors) <= 0.15 * r.sensors
            squared.append(((r.approx_sensors - r.sensors) / r.sensors) ** 2)
    if squared:
        assert math.sqrt(sum(squared) / len(squared)) <= 0.05


def test_speed_quantiles_are_speeds_at_the_right_ranks(spark, folder):
    landed = T.landed_readings(spark, folder)
    speeds = defaultdict(list)
    for r in landed.select(RF.event_date("event_time").alias("d"), "road_id", "average_speed").collect():
        speeds[(r.d, r.road_id)].append(r.average_speed)
    report = PR.approx_speed_quantiles_per_road_day(spark, folder).collect()
    assert len(report) == len(speeds)
    for r in report:
        known = sorted(s for s in speeds[(r.event_date, r.road_id)] if s is not None)
        n = len(known)
        assert r.speeds == n
        if n == 0:
            assert r.p10_speed is None and r.p50_speed is None and r.p90_speed is None
            continue
        assert r.p10_speed <= r.p50_speed <= r.p90_speed
        for q, value in ((0.1, r.p10_speed), (0.5, r.p50_speed), (0.9, r.p90_speed)):
            ranks = [i + 1 for i, s in enumerate(known) if s == value]
            assert ranks, "quantile must be one of the group's speeds"
            slack = max(1.0, 0.01 * n)
            assert min(abs(p - q * n) for p in ranks) <= slack


def test_encoded_readings_decode_back_to_the_table(spark, folder):
    encoded = PR.encode_readings(spark, folder)
    messages = encoded.select(
        F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"),
        F.lit(None).cast("timestamp").alias("arrival_time"),
        F.col("value").cast("binary").alias("value"),
    )
    decoded = RT.decode_readings(messages)
    assert decoded.where("corrupt").count() == 0
    original = T.landed_readings(spark, folder).select(*READING_FIELDS)
    back = decoded.select(*READING_FIELDS)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    assert encoded.where(F.col("value").contains("\n")).count() == 0


def test_road_lookup_never_adds_rows(spark, tables):
    enriched = PR.with_road_attributes(spark, tables)
    assert enriched.count() == T.landed_readings(spark, tables).count()
