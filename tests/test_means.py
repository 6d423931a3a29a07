"""Means over the golden readings, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from golden import readings
from roadpulse.operators import means as M
from roadpulse.plans import jobs as J

AT = dt.datetime(2024, 3, 6, 12, 0, tzinfo=dt.timezone.utc)
D4, D5 = dt.date(2024, 3, 4), dt.date(2024, 3, 5)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def golden(spark):
    return readings(spark)


def test_daily_zone_volume_and_congestion(golden):
    assert rows(M.daily_zone_volume(golden), "event_date", "zone", "avg_vehicle_count") == sorted(
        [(D4, "Z1", 36.0), (D4, "Z2", 17.5), (D5, "Z2", 12.0), (D5, None, 20.0)], key=repr
    )
    assert rows(M.daily_zone_congestion(golden), "event_date", "zone", "avg_occupancy_rate") == sorted(
        [(D4, "Z1", 54.0), (D4, "Z2", 26.0), (D5, "Z2", 18.0), (D5, None, 30.0)], key=repr
    )


def test_daily_road_speed_keeps_a_road_whose_speeds_are_all_null(golden):
    assert rows(M.daily_road_speed(golden), "event_date", "road_id", "avg_speed_kmh") == sorted(
        [(D4, "R1", 37.0), (D4, "R2", 48.0), (D5, "R2", 60.0), (D5, "R3", None)], key=repr
    )


def test_hourly_zone_kpis(golden):
    got = rows(
        M.hourly_zone_kpis(golden, AT),
        "zone", "event_hour", "avg_vehicle_count", "avg_speed_kmh", "avg_occupancy_rate", "processing_time",
    )
    h = dt.datetime
    stamp = AT.replace(tzinfo=None)
    want = [
        ("Z1", h(2024, 3, 4, 7), 45.0, 25.5, 67.5),
        ("Z1", h(2024, 3, 4, 10), 18.0, 60.0, 27.0),
        ("Z2", h(2024, 3, 4, 19), 30.0, 25.25, 45.0),
        ("Z2", h(2024, 3, 4, 23), 5.0, 70.75, 7.0),
        ("Z2", h(2024, 3, 5, 0), 12.0, 60.0, 18.0),
        (None, h(2024, 3, 5, 6), 20.0, None, 30.0),
    ]
    assert [g[:5] for g in got] == sorted(want, key=repr)
    assert {g[5].replace(tzinfo=None) for g in got} == {stamp}


def test_all_time_means_are_over_readings_not_over_days(golden):
    assert rows(M.zone_volume(golden), "zone", "avg_vehicle_count") == sorted(
        [("Z1", 36.0), ("Z2", 14.2), (None, 20.0)], key=repr
    )
    assert rows(M.road_speed(golden), "road_id", "avg_speed_kmh") == sorted(
        [("R1", 37.0), ("R2", 55.2), ("R3", None)], key=repr
    )


def test_one_row_summaries(golden, spark):
    c = M.overall_congestion(golden).first()
    assert c.avg_occupancy_rate_percent == pytest.approx(298 / 9, rel=1e-15)
    assert c.description == c.avg_occupancy_rate_percent
    o = M.overall_occupancy(golden, AT).first()
    assert (o.avg_occupancy_rate, o.zone) == (c.avg_occupancy_rate_percent, "ALL")
    empty = golden.where("false")
    assert M.overall_congestion(empty).collect()[0].avg_occupancy_rate_percent is None
    assert M.overall_occupancy(empty, AT).count() == 1


def test_daily_tables_from_shared_sums_equal_direct_means(golden):
    tables = J.daily_tables(J.daily_sums(golden))
    assert rows(tables["traffic_by_zone_date"], "event_date", "zone", "avg_vehicle_count") == rows(
        M.daily_zone_volume(golden), "event_date", "zone", "avg_vehicle_count"
    )
    assert rows(tables["traffic_by_route_date"], "event_date", "road_id", "avg_speed_kmh") == rows(
        M.daily_road_speed(golden), "event_date", "road_id", "avg_speed_kmh"
    )


def test_speed_mean_does_not_depend_on_partitioning(spark):
    # Speeds whose double sum changes with the order of addition.
    speeds = [0.1, 0.2, 0.3, 1e3 + 0.07, 33.33, 66.67, 12.01] * 50
    df = spark.createDataFrame(
        [("R1", "2025-06-02T10:00:00", s) for s in speeds],
        "road_id string, event_time string, average_speed double",
    )
    means = {
        M.daily_road_speed(df.repartition(n)).first().avg_speed_kmh for n in (1, 3, 7, 16)
    }
    assert len(means) == 1
