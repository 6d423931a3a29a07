"""Event-time parsing, formatting, rush hours and the occupancy rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse import functions as RF

# Event times made up for the test: the layouts sensors write, and malformed ones.
EVENT_TIMES = [
    ("2025-06-02T14:57:27.565656", dt.datetime(2025, 6, 2, 14, 57, 27, 565656)),
    ("2025-06-02T14:57:27", dt.datetime(2025, 6, 2, 14, 57, 27)),
    ("2025-06-02 05:32:48.844863", dt.datetime(2025, 6, 2, 5, 32, 48, 844863)),
    ("2025-06-01T23:30:00-05:00", dt.datetime(2025, 6, 1, 23, 30)),
    ("2025-06-02T00:10:00+02:00", dt.datetime(2025, 6, 2, 0, 10)),
    ("2025-06-02T00:10:00.500000Z", dt.datetime(2025, 6, 2, 0, 10, 0, 500000)),
    ("2025-06-02T00:10:00Z", dt.datetime(2025, 6, 2, 0, 10)),
    ("2025-02-30T00:00:00", None),
    ("2025", None),
    ("nope", None),
    ("", None),
    ("2025-06-1T7:00", None),
    ("06/14/2025 08:15", None),
    ("2025-06-02T25:00:00", None),
    ("2025-06-02T10:00:00+25:00", None),
    ("2025-06-02T10:00:00\n", None),
    (None, None),
]


@pytest.fixture(scope="module")
def times(spark):
    return spark.createDataFrame([(t,) for t, _ in EVENT_TIMES], "event_time string")


def test_wall_clock_parses_strict_iso_and_ignores_offsets(times):
    got = [r.ts for r in times.select(RF.wall_clock("event_time").alias("ts")).collect()]
    assert got == [want for _, want in EVENT_TIMES]


def test_event_date_and_hour_stay_in_the_written_day(spark):
    df = spark.createDataFrame([("2025-06-01T23:30:00-05:00",)], "event_time string")
    row = df.select(RF.event_date("event_time").alias("d"), RF.event_hour("event_time").alias("h")).first()
    assert row.d == dt.date(2025, 6, 1)
    assert row.h == dt.datetime(2025, 6, 1, 23, 0)


def test_event_hour_ignores_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on the day clocks jump forward in New York still counts as hour 2.
        df = spark.createDataFrame([("2024-03-10T02:30:00",)], "event_time string")
        row = df.select(
            RF.event_hour("event_time").alias("h"),
            RF.format_iso(RF.wall_clock("event_time")).alias("f"),
        ).first()
        assert row.h == dt.datetime(2024, 3, 10, 2, 0)
        assert row.f == "2024-03-10T02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_format_round_trips_the_usual_layout(spark):
    texts = ["2025-06-02T14:57:27.565656", "2025-06-02T14:57:27", "2025-06-02T00:00:00.000001"]
    df = spark.createDataFrame([(t,) for t in texts], "event_time string")
    got = [r.f for r in df.select(RF.format_iso(RF.wall_clock("event_time")).alias("f")).collect()]
    assert got == texts


def test_rush_hour_boundaries(spark):
    cases = [
        ("2024-03-04T06:59:59.999999", False),
        ("2024-03-04T07:00:00", True),
        ("2024-03-04T09:59:59.999999", True),
        ("2024-03-04T10:00:00", False),
        ("2024-03-04T17:00:00", True),
        ("2024-03-04T19:59:00", True),
        ("2024-03-04T20:00:00", False),
        ("nope", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "event_time string")
    got = [r.r for r in df.select(RF.is_rush_hour("event_time").alias("r")).collect()]
    assert got == [want for _, want in cases]


def test_occupancy_rule_truncates_caps_and_keeps_nulls(spark):
    counts = [0, 1, 7, 66, 67, 99, None, -3, 2147483647]
    df = spark.createDataFrame([(c,) for c in counts], "vehicle_count int")
    got = [r.o for r in df.select(RF.estimated_occupancy("vehicle_count").alias("o")).collect()]
    assert got == [0, 1, 10, 99, 100, 100, None, -4, 100]


def test_speed_rounding_ties_to_even_and_keeps_two_decimals(spark):
    speeds = [57.39, 60.0, 0.125, 0.135, None]
    df = spark.createDataFrame([(s,) for s in speeds], "average_speed double")
    got = [r.s for r in df.select(RF.rounded_speed("average_speed").alias("s")).collect()]
    assert got == [57.39, 60.0, 0.12, 0.14, None]


def test_exact_speeds_keep_their_decimals_and_skip_non_numbers(spark):
    speeds = [57.39, 0.299, 130.91, float("nan"), float("inf"), None]
    df = spark.createDataFrame([(s,) for s in speeds], "average_speed double")
    got = [r.h for r in df.select(RF.exact_speed("average_speed").cast("double").alias("h")).collect()]
    assert got == [57.39, 0.299, 130.91, None, None, None]


def test_utc_helpers_do_not_depend_on_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2025-06-02T00:00:01.5",)], "event_time string")
        row = df.select(
            RF.utc_micros(RF.wall_clock("event_time")).alias("m"),
            RF.utc_date(F.timestamp_micros(RF.utc_micros(RF.wall_clock("event_time")))).alias("d"),
        ).first()
        assert row.m == int(dt.datetime(2025, 6, 2, 0, 0, 1, 500000, tzinfo=dt.timezone.utc).timestamp() * 1e6)
        assert row.d == dt.date(2025, 6, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
