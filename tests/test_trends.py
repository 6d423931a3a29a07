"""Trends, slow hours, silences and the quarantine summary on small built rows,
against a brute-force computation in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from roadpulse import functions as RF
from roadpulse.operators import routing as RT
from roadpulse.operators import trends as TR

SCHEMA = "sensor_id string, road_id string, zone string, average_speed double, event_time string"

# Readings made up for the tests.  Odd rows: a null zone, a null sensor, a null
# speed, an unparseable time, a time with an offset, a repeated reading and a
# road whose speeds are all null on one day.
ROWS = [
    ("S1", "R1", "Z1", 50.0, "2025-06-02T08:10:00"),
    ("S1", "R1", "Z1", 30.0, "2025-06-02T08:40:00.5"),
    ("S1", "R1", "Z1", 30.0, "2025-06-02T08:40:00.5"),
    ("S1", "R1", "Z1", 60.0, "2025-06-03T08:05:00"),
    ("S1", "R1", "Z1", 62.5, "2025-06-06T09:00:00+02:00"),
    ("S2", "R2", "Z1", 40.0, "2025-06-02T09:15:00"),
    ("S2", "R2", "Z1", None, "2025-06-04T09:20:00"),
    ("S2", "R2", "Z1", 10.0, "2025-06-05 08:30:00"),
    ("S3", "R3", None, 20.0, "2025-06-02T17:00:00"),
    ("S3", "R3", None, 45.0, "2025-06-03T17:45:00Z"),
    ("S3", "R3", None, 44.0, "2025-06-10T17:59:59"),
    (None, "R3", "Z2", 33.0, "2025-06-04T01:00:00"),
    ("S4", None, "Z2", 70.0, "not a time"),
    ("S4", None, "Z2", 71.0, "2025-06-04T01:30:00"),
]


@pytest.fixture(scope="module")
def readings(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _day(text):
    return dt.date.fromisoformat(text[:10]) if text[:1].isdigit() else None


def _hour(text):
    if not text[:1].isdigit():
        return None
    return dt.datetime.fromisoformat(text[:19].replace(" ", "T")).replace(minute=0, second=0)


def _mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def _road_day(row):
    return (row[1] or "", row[0])


def test_road_speed_day_over_day_matches_brute_force(readings):
    groups = defaultdict(list)
    for _, road, _, speed, t in ROWS:
        if _day(t) is not None:
            groups[(road, _day(t))].append(speed)
    want = []
    for road in {k[0] for k in groups}:
        days = sorted(d for r, d in groups if r == road)
        prev = None
        for d in days:
            mean = _mean(groups[(road, d)])
            prev_mean = _mean(groups[(road, prev)]) if prev else None
            change = mean - prev_mean if mean is not None and prev_mean is not None else None
            want.append((d, road, len(groups[(road, d)]), mean, prev, prev_mean, change))
            prev = d
    got = [tuple(r) for r in TR.road_speed_day_over_day(readings).collect()]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=_road_day), sorted(want, key=_road_day)):
        assert g[:3] == w[:3] and g[4] == w[4]
        for a, b in ((g[3], w[3]), (g[5], w[5]), (g[6], w[6])):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12)


def test_road_speed_day_over_day_first_day_and_all_null_day(readings):
    got = {(r.road_id, r.event_date): r for r in TR.road_speed_day_over_day(readings).collect()}
    first = got[("R1", dt.date(2025, 6, 2))]
    assert first.previous_event_date is None and first.speed_change_kmh is None
    assert first.readings == 3
    null_day = got[("R2", dt.date(2025, 6, 4))]
    assert null_day.avg_speed_kmh is None and null_day.speed_change_kmh is None
    after = got[("R2", dt.date(2025, 6, 5))]
    assert after.previous_event_date == dt.date(2025, 6, 4) and after.speed_change_kmh is None
    # The reading without a parseable time is in no day.
    assert (None, None) not in got


def test_slow_zone_hours_matches_brute_force(readings):
    hours = defaultdict(list)
    for _, _, zone, speed, t in ROWS:
        if _hour(t) is not None:
            hours[(zone, _hour(t))].append(speed)
    typical = defaultdict(list)
    for (zone, h), speeds in hours.items():
        typical[(zone, h.hour)] += speeds
    want = set()
    for (zone, h), speeds in hours.items():
        mean, usual = _mean(speeds), _mean(typical[(zone, h.hour)])
        if mean is not None and usual is not None and mean < 0.8 * usual:
            want.add((zone, h))
    got = TR.slow_zone_hours(readings).collect()
    assert {(r.zone, r.event_hour) for r in got} == want
    assert want  # the rows hold slow hours, including the null zone's
    assert any(z is None for z, _ in want)
    for r in got:
        assert r.speed_ratio == pytest.approx(r.avg_speed_kmh / r.typical_speed_kmh)


def test_slow_zone_hours_ratio_is_a_parameter(readings):
    assert TR.slow_zone_hours(readings, ratio=0.0).count() == 0
    everything_known = TR.slow_zone_hours(readings, ratio=10.0).count()
    assert everything_known > TR.slow_zone_hours(readings).count()


def test_sensor_silent_days_matches_brute_force(readings):
    days = defaultdict(set)
    for sensor, _, _, _, t in ROWS:
        if sensor is not None and _day(t) is not None:
            days[sensor].add(_day(t))
    want = set()
    for sensor, ds in days.items():
        ordered = sorted(ds)
        for a, b in zip(ordered, ordered[1:]):
            if (b - a).days > 1:
                want.add((sensor, a, b, (b - a).days - 1))
    got = {tuple(r) for r in TR.sensor_silent_days(readings).collect()}
    assert got == want
    assert ("S3", dt.date(2025, 6, 3), dt.date(2025, 6, 10), 6) in got


def test_sensor_silent_days_within_a_window(readings):
    got = {
        tuple(r)
        for r in TR.sensor_silent_days(
            readings, from_date=dt.date(2025, 6, 3), to_date=dt.date(2025, 6, 6)
        ).collect()
    }
    assert got == {("S1", dt.date(2025, 6, 3), dt.date(2025, 6, 6), 2)}


def test_quarantine_summary_counts_each_message_once(spark):
    at = dt.datetime(2025, 6, 2, 10, tzinfo=dt.timezone.utc)
    # Quarantined messages made up for the test.
    quarantined = spark.createDataFrame(
        [
            (0, 5, at, "not_json_object", b"[1]"),
            (0, 9, at + dt.timedelta(hours=1), "not_json_object", b"nul"),
            (3, 2, at, "not_json_object", b"\xff"),
            (3, 7, at, "bad_event_time", b'{"event_time": "nope"}'),
        ],
        "kafka_partition int, kafka_offset bigint, arrival_time timestamp, reason string, value binary",
    )
    got = {
        (r.reason, r.kafka_partition): (r.rejected, r.first_offset, r.last_offset)
        for r in RT.quarantine_summary(quarantined).collect()
    }
    assert got == {
        ("not_json_object", 0): (2, 5, 9),
        ("not_json_object", 3): (1, 2, 2),
        ("bad_event_time", 3): (1, 7, 7),
    }


def test_event_day_helper_agrees_with_the_test_parser(spark, readings):
    got = {r.t: r.d for r in readings.select(
        readings.event_time.alias("t"), RF.event_date("event_time").alias("d")
    ).collect()}
    assert all(got[t] == _day(t) for *_, t in ROWS)


def test_peak_congestion_hour_matches_brute_force(spark):
    # Occupancies made up for the test; a tie at 08:00 and 17:00 on one day,
    # a null zone, a null occupancy and an hour whose occupancies are all null.
    rows = [
        ("Z1", 40, "2025-06-02T08:10:00"),
        ("Z1", 60, "2025-06-02T08:50:00"),
        ("Z1", 50, "2025-06-02T17:00:00"),
        ("Z1", 20, "2025-06-02T03:00:00"),
        ("Z1", None, "2025-06-02T22:00:00"),
        ("Z1", 90, "2025-06-03T07:00:00"),
        ("Z1", 10, "2025-06-03T08:00:00"),
        (None, 30, "2025-06-03T09:00:00"),
        ("Z2", None, "2025-06-03T09:00:00"),
        ("Z2", 70, "not a time"),
    ]
    df = spark.createDataFrame(rows, "zone string, occupancy_rate int, event_time string")
    hours = defaultdict(list)
    for zone, occ, t in rows:
        if _hour(t) is not None:
            hours[(zone, _hour(t))].append(occ)
    want = {}
    for (zone, h), occs in sorted(hours.items(), key=lambda kv: (repr(kv[0][0]), kv[0][1])):
        mean = _mean(occs)
        if mean is None:
            continue
        key = (h.date(), zone)
        day = [o for (z, hh), os_ in hours.items() if z == zone and hh.date() == h.date() for o in os_]
        if key not in want or mean > want[key][1]:
            want[key] = (h.hour, mean, _mean(day))
    got = {(r.event_date, r.zone): (r.peak_hour, r.peak_avg_occupancy_rate, r.day_avg_occupancy_rate)
           for r in TR.peak_congestion_hour(df).collect()}
    assert got == want
    assert got[(dt.date(2025, 6, 2), "Z1")][0] == 8


def test_slowest_roads_per_day_matches_brute_force(spark):
    # Speeds made up for the test: seven roads on one day with a tie, a road
    # without a known speed and a null road.
    rows = [
        ("R1", 50.0), ("R2", 20.0), ("R3", 20.0), ("R4", 35.5), ("R5", 80.0),
        ("R6", 10.0), ("R6", 90.0), ("R7", None), (None, 1.0), ("R8", 60.0),
    ]
    df = spark.createDataFrame(
        [(road, speed, "2025-06-02T10:00:00") for road, speed in rows],
        "road_id string, average_speed double, event_time string",
    )
    groups = defaultdict(list)
    for road, speed in rows:
        if road is not None:
            groups[road].append(speed)
    means = sorted((m, road) for road, v in groups.items() if (m := _mean(v)) is not None)
    want = [(i + 1, road, m) for i, (m, road) in enumerate(means[:5])]
    got = [(r.speed_rank, r.road_id, r.avg_speed_kmh)
           for r in TR.slowest_roads_per_day(df).orderBy("speed_rank").collect()]
    assert got == want
    assert [g[1] for g in got[:2]] == ["R2", "R3"]
    assert len(TR.slowest_roads_per_day(df, top=2).collect()) == 2
