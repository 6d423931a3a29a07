"""Edge cases of messages, speeds and the road list; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from roadpulse import functions as RF
from roadpulse.operators import means, quality, routing
from roadpulse.schema import READING_SCHEMA
from roadpulse.sources import files

GOOD = '{"event_time": "2025-06-02T07:00", "zone": "Z", "average_speed": 45.678}'


def messages(spark, texts):
    rows = [(0, i, bytearray(t.encode())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value binary")


def readings(spark, rows):
    """Readings from (sensor_id, road_id, road_type, zone, speed)."""
    full = [(s, r, t, z, 1, speed, 1, "2025-06-02T07:00:00") for s, r, t, z, speed in rows]
    return spark.createDataFrame(full, READING_SCHEMA)


def test_only_one_whole_object_is_a_message(spark):
    wrong = [GOOD + '{"a":1}', GOOD + " x}", GOOD + "," + GOOD, GOOD + "]", "[" + GOOD + "]", "", " ", "null"]
    rows = routing.route(messages(spark, [GOOD, f" {GOOD}\n", *wrong])).orderBy("kafka_offset").collect()
    assert [r.reason for r in rows] == [None, None] + ["not_json_object"] * len(wrong)
    decoded = routing.decode_readings(messages(spark, [GOOD, *wrong])).orderBy("kafka_offset").collect()
    assert [r.corrupt for r in decoded] == [False] + [True] * len(wrong)


def test_event_times_may_leave_out_seconds(spark):
    df = spark.createDataFrame([("2024-03-04T07:00",), ("2024-03-04 07:00Z",), ("2024-03-04T07",), ("",)], "t string")
    seven = dt.datetime(2024, 3, 4, 7)
    assert [r[0] for r in df.select(RF.wall_clock("t")).collect()] == [seven, seven, None, None]


def test_means_of_speeds_with_three_decimals_are_exact(spark):
    df = readings(spark, [("S", "R", "t", "Z", 45.678), ("S", "R", "t", "Z", 45.674)]).repartition(2)
    assert means.road_speed(df).first().avg_speed_kmh == pytest.approx(45.676, abs=1e-12)


def test_approximate_counts_include_an_empty_sensor_id(spark):
    df = readings(spark, [("", "R", "t", "Z", 1.0), ("S1", "R", "t", "Z", 1.0), (None, "R", "t", "Z", 1.0)])
    assert quality.approx_distinct_sensors_per_zone_day(df).first().approx_sensors == 2


def test_json_summaries_keep_microseconds(spark, tmp_path):
    at = "TIMESTAMP '2025-07-03 00:00:00.123456'"
    files.write_single_json(spark.sql(f"SELECT {at} AS processing_time"), str(tmp_path / "out"))
    back = spark.read.schema("processing_time timestamp").json(str(tmp_path / "out"))
    assert back.where(f"processing_time = {at}").count() == 1
