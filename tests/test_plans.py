"""Physical plans and lookups: the shapes that matter at scale."""

from __future__ import annotations

import datetime as dt

import pytest

from golden import readings
from roadpulse.operators import history as H
from roadpulse.plans import messages as PM
from roadpulse.plans import readings as PR
from roadpulse.schema import KPI_SCHEMA, ROAD_SCHEMA


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    df.collect()
    return plan_of(df)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "report",
    [PR.daily_zone_volume, PR.daily_road_speed, PR.hourly_zone_kpis, PR.daily_zone_kpis,
     PR.distinct_sensors_per_zone_day, PM.hourly_kpis_from_messages, PM.decode_readings],
)
def test_reports_run_without_python_in_the_data_path(spark, small_tables, report):
    plan = final_plan(report(spark, small_tables))
    assert not any(node in plan for node in PYTHON_NODES)


def test_a_daily_mean_is_one_shuffle_with_map_side_partial_sums(spark, small_tables):
    plan = plan_of(PR.daily_zone_volume(spark, small_tables))
    assert plan.count("hashpartitioning(event_date") == 1
    assert plan.count("HashAggregate") == 2
    assert "partial_sum" in plan


def test_scans_read_only_the_needed_columns(spark, small_tables):
    df = PR.daily_zone_volume(spark, small_tables)
    scan = [line for line in plan_of(df).splitlines() if "FileScan" in line][0]
    read = scan.split("ReadSchema: struct<")[1].split(">")[0]
    columns = {c.split(":")[0] for c in read.split(",")}
    assert {"zone", "vehicle_count", "event_time"} <= columns
    assert not columns & {"sensor_id", "road_id", "road_type", "average_speed", "occupancy_rate"}


def test_road_lookup_broadcasts_the_checked_road_list(spark, small_tables):
    plan = final_plan(PR.with_road_attributes(spark, small_tables))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_few_rows_of_long_values_are_not_broadcast(spark):
    # One road with a made-up name of 2,000 characters.
    roads = spark.createDataFrame([("R1", "avenue", "Z1", "x" * 2000)], ROAD_SCHEMA)
    from roadpulse.operators.joins import dimension_size, join_dimension

    rows, size = dimension_size(roads)
    assert rows == 1 and 2000 + 6 + 2 + 2 <= size <= 2000 + 10 + 100
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_dimension(readings(spark), roads, "road_id", max_broadcast_bytes=1000)
        assert "BroadcastHashJoin" not in plan_of(joined)
        within = join_dimension(readings(spark), roads, "road_id", max_broadcast_bytes=10_000)
        assert "BroadcastHashJoin" in plan_of(within)
        assert joined.count() == within.count() == 9
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_revisions_and_snapshot_break_ties_as_documented(spark):
    t1, t2 = dt.datetime(2024, 3, 5, 1), dt.datetime(2024, 3, 5, 2)
    h = dt.datetime(2024, 3, 4, 7)
    history = spark.createDataFrame(
        [("Z1", h, 40.0, 20.0, 60.0, t1), ("Z1", h, 41.0, None, 60.0, t1),
         ("Z1", h, 45.0, None, 67.5, t2), ("Z1", h, 45.0, 25.5, 67.5, t2),
         ("Z1", h, 45.0, 25.5, 67.5, t2)],
        KPI_SCHEMA,
    )
    rev = H.kpi_revisions(history).first()
    assert (rev.runs, rev.first_avg_vehicle_count, rev.latest_avg_vehicle_count, rev.revision) == (2, 41.0, 45.0, 4.0)
    snap = H.latest_kpi_snapshot(history).collect()
    assert len(snap) == 1 and snap[0].avg_speed_kmh == 25.5


def test_filters_reach_the_parquet_scan(spark, small_tables):
    df = PR.occupancy_rule_violations(spark, small_tables)
    scan = [line for line in plan_of(df).splitlines() if "FileScan" in line][0]
    assert "IsNotNull(vehicle_count)" in scan and "IsNotNull(occupancy_rate)" in scan


@pytest.mark.parametrize(
    "report",
    [PR.road_speed_day_over_day, PR.slow_zone_hours, PR.sensor_silent_days,
     PR.peak_congestion_hour, PR.slowest_roads_per_day],
)
def test_trend_windows_run_over_aggregates_after_one_scan(spark, small_tables, report):
    plan = plan_of(report(spark, small_tables))
    assert plan.count("FileScan parquet") == 1
    assert not any(node in plan for node in PYTHON_NODES)
    # The window sits above the final aggregate, never directly above the scan,
    # and no filter on the parsed event time reaches the scan.
    lines = plan.splitlines()
    window = next(i for i, line in enumerate(lines) if "Window [" in line)
    assert any("HashAggregate" in line for line in lines[window:])
    scan = next(line for line in lines if "FileScan parquet" in line)
    assert "regexp_extract" not in scan


def test_top_roads_are_limited_before_the_shuffle(spark, small_tables):
    plan = plan_of(PR.slowest_roads_per_day(spark, small_tables))
    assert "WindowGroupLimit" in plan and ", Partial" in plan
