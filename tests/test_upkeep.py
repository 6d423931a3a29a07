"""Jobs that keep stored results right: publishing, refreshing, recovering, compacting.

All readings and messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections import Counter

import pytest
from golden import readings

from roadpulse.operators import means as M
from roadpulse.operators import trusted as TD
from roadpulse.schema import KPI_KEY, MESSAGE_SCHEMA, READING_SCHEMA, ROAD_SCHEMA
from roadpulse.sources import sql_tables as SQL
from roadpulse.streaming import live_means as LIVE


def message(**fields) -> bytes:
    base = {"road_id": "R1", "zone": "Z1", "vehicle_count": 10, "average_speed": 50.0, "occupancy_rate": 15}
    return json.dumps({**base, **fields}).encode()


def messages(spark, values, first=0):
    at = dt.datetime(2025, 6, 2, 12)
    rows = [(0, first + i, at, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1)


def database(spark, scratch):
    return SQL.create_catalog_database(spark, f"t_{uuid.uuid4().hex[:8]}", f"{scratch}/catalog")


def day(number, hour=8):
    return f"2025-06-{number:02d}T{hour:02d}:15:00"


def lines(spark, rows):
    """Raw-layer lines of (day, zone, count)."""
    made = [(json.dumps({"zone": z, "road_id": "R1", "vehicle_count": n, "event_time": day(d)}), day(d)[:10], z) for d, z, n in rows]
    return spark.createDataFrame(made, "line string, date string, zone string")


def test_single_days_need_a_day_column(spark):
    with pytest.raises(ValueError, match="no day column"):
        SQL.replace_days(spark.range(1), SQL.SqlTable("anything"))


def test_readings_are_cleaned_or_set_aside(spark):
    roads = spark.createDataFrame([
        ("R1", "street", "Z9", "a"), ("r1 ", "street", "Z9", "b"), ("R2", "avenue", None, None),
        ("R3", "avenue", "Z1", None), ("R3", "avenue", None, None), (None, "street", "Z1", None),
    ], ROAD_SCHEMA)
    extra = spark.createDataFrame([
        ("S1", " r1", "x", None, 40, 20.5, 60, "2024-03-04T07:00:00+02:00"),
        ("S1", None, None, "Z1", 1, 1.0, 1, "2024-03-04T07:00:00"),
        ("S1", "R7", None, "Z1", 1, 1.0, 1, "not a time"),
        ("S1", "R7", None, "Z1", 1, 1.0, 1, "2024-03-04T07:00:00"),
    ], READING_SCHEMA)
    judged = TD.judge_readings(readings(spark).union(extra), roads)
    clean = TD.clean_readings(judged).collect()
    aside = TD.set_aside_readings(judged)
    assert Counter(r.reason for r in aside.collect()) == {"conflicting_road": 1, "unknown_road": 2, "bad_event_time": 1}
    assert aside.columns == [*READING_SCHEMA.fieldNames(), "reason"]
    assert sum(r.copies for r in clean) == 9
    first = next(r for r in clean if r.vehicle_count == 40)
    assert (first.copies, first.road_id, first.road_type, first.zone) == (2, "R1", "street", "Z9")
    assert first.event_time == dt.datetime(2024, 3, 4, 7)
    assert {(r.copies, r.zone) for r in clean if r.vehicle_count == 10} == {(2, None)}


def test_published_means_equal_the_batch_means(spark, scratch):
    log = f"{scratch}/log"
    sent = messages(spark, [message(event_time=day(2, h), vehicle_count=h) for h in range(6)])
    LIVE.hourly_kpi_sums(sent).write.parquet(f"{log}/{LIVE.BATCH_ID}=0")
    table = LIVE.serving_table("kpis").in_database(database(spark, scratch))
    assert LIVE.publish_hourly_kpis(spark, log, table, f"{scratch}/published") == 6
    columns = [*KPI_KEY, *M.MEAN_NAMES.values()]
    means = LIVE.hourly_kpis(LIVE.hourly_kpi_sums(sent)).select(*columns)
    assert set(SQL.read_table(spark, table).select(*columns).collect()) == set(means.collect())
