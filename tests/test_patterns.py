"""Congestion spells and forecasts, speed summaries, lasting changes and peers, on
readings made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from roadpulse.operators import congestion as CG
from roadpulse.operators import speeds as SP
from roadpulse.plans import history as PH
from roadpulse.schema import KPI_SCHEMA, READING_SCHEMA
from roadpulse.sources import sql_tables as SQL

START = dt.datetime(2025, 6, 2)


def table(spark, rows):
    """Readings of (hours since the start, zone, road, sensor, count, speed, occupancy)."""
    made = [
        (sensor, road, None, zone, count, speed, occupancy, (START + dt.timedelta(hours=h)).isoformat())
        for h, zone, road, sensor, count, speed, occupancy in rows
    ]
    return spark.createDataFrame(made, READING_SCHEMA)


def test_spells_end_at_gaps_and_cross_midnight(spark):
    def hours(zone, values):
        return [(h, zone, "R", "S", 1, 1.0, v) for h, v in values.items()]

    rows = hours("A", {22: 50, 23: 70, 24: 70, 25: 49, 26: 90, 28: 60, 29: None, 30: 55}) + hours(None, {23: 51})
    rows += [(26, "A", "R", "S", 1, 1.0, 20), (30, "A", "R", "S", 1, 1.0, None)]
    invalid = spark.createDataFrame([("S", "R", None, "A", 1, 1.0, 99, "never")], READING_SCHEMA)
    found = CG.congestion_spells(table(spark, rows).union(invalid)).collect()
    hour = dt.timedelta(hours=1)
    got = {(r.zone, (r.spell_start - START) / hour, (r.spell_end - START) / hour,
            (r.peak_hour - START) / hour, r.peak_occupancy_rate) for r in found}
    assert got == {("A", 22, 25, 23, 70), ("A", 26, 27, 26, 55), ("A", 28, 29, 28, 60), ("A", 30, 31, 30, 55), (None, 23, 24, 23, 51)}


def test_forecast_follows_zone_hour_and_weekday_but_not_the_test_week(spark):
    def occupancy(zone, h):
        busy = 60 if h % 24 == 8 else 20
        return busy + (10 if zone == "A" else 0) + (15 if START.weekday() == (h // 24) % 7 else 0)

    rows = [(h, z, "R", "S", 1, 1.0, occupancy(z, h)) for h in range(24 * 70) for z in ("A", "B") for _ in range(20)]
    rows += [(24 * 69 + 8, "new", "R", "S", 1, 1.0, 40), (24 * 69 + 8, None, "R", "S", 1, 1.0, None)]

    def forecast(rows):
        hourly = CG.hourly_occupancy(table(spark, rows))
        return {(r.zone, r.event_hour): r for r in CG.backtest_forecast(hourly).collect()}

    found = forecast(rows)
    assert len(found) == 2 * 24 * 7 + 1
    assert max(abs(r.forecast_occupancy_rate - r.avg_occupancy_rate) for (z, _), r in found.items() if z != "new") < 6
    assert 60 < found["new", START + dt.timedelta(hours=24 * 69 + 8)].forecast_occupancy_rate < 75
    changed = forecast([(*r[:6], 100 if r[0] >= 24 * 63 else r[6]) for r in rows if r[6] is not None])
    assert {k: changed[k].forecast_occupancy_rate for k in found} == {k: r.forecast_occupancy_rate for k, r in found.items()}


def test_forecast_without_a_past(spark):
    rows = CG.backtest_forecast(CG.hourly_occupancy(table(spark, [(1, "A", "R", "S", 1, 1.0, 40)]))).collect()
    assert [r.forecast_occupancy_rate for r in rows] == [50.0]
    assert CG.backtest_forecast(CG.hourly_occupancy(table(spark, []))).collect() == []


def test_periods_are_answered_from_daily_summaries(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(24 * 20), "A", road, "S", 1, round(rng.gauss(50, 15), 2), 1) for road in ("R1", "R2") for _ in range(9000)]
    rows += [(3, "A", "R3", "S", 1, None, 1), (5, "A", None, "S", 1, 7.5, 1)]
    summaries = SP.daily_speed_summaries(table(spark, rows))
    assert max(len(r.summary or b"") for r in summaries.collect()) < 100_000
    found = {r.road_id: r for r in SP.speed_quantiles(summaries, summaries.event_date.substr(1, 7), "month").collect()}
    for road in ("R1", "R2"):
        speeds = sorted(r[5] for r in rows if r[2] == road)
        assert found[road].speeds == len(speeds)
        for name, share in SP.QUANTILES.items():
            assert abs(speeds.index(found[road][name]) / len(speeds) - share) <= 0.01
    assert (found["R3"].speeds, found["R3"].p50_speed) == (0, None)
    assert (found[None].speeds, found[None].p10_speed) == (1, 7.5)


@pytest.mark.parametrize(("change", "lasting"), [(8.0, True), (0.0, False), (0.9, False)])
def test_a_planted_shift_is_found(spark, change, lasting):
    rng = random.Random(4)
    rows = [(24 * d + h, "A", "R1", "S", 1, round(50 + rng.uniform(-1, 1) + (change if d >= 12 else 0), 2), 1)
            for d in range(30) for h in range(20)]
    rows += [(24 * d, "A", "short", "S", 1, 50.0, 1) for d in range(13)]
    found = SP.lasting_speed_changes(table(spark, rows)).collect()
    assert [(r.road_id, r.lasting) for r in found] == [("R1", lasting)]
    if lasting:
        assert found[0].change_date == dt.date(2025, 6, 14)
        assert found[0].speed_after - found[0].speed_before == pytest.approx(change, abs=0.2)


def test_raising_one_sensor_leaves_its_peers_alone(spark):
    rows = [(h, "A", "R1", s, n, 40.0 + n, 1) for h in range(5) for n, s in enumerate(["S1", "S2", "S2", "S3"])]
    rows += [(9, "A", "R1", "S1", 99, 99.0, 1), (1, "A", "R2", "S1", 5, 5.0, 1), (1, "A", "R1", None, 5, 5.0, 1)]

    def compare(raised):
        shifted = [(*r[:5], r[5] + (raised if r[3] == "S1" else 0), r[6]) for r in rows]
        return {r.sensor_id: r for r in SP.sensors_and_peers(table(spark, shifted)).collect()}

    before, after = compare(0), compare(5)
    assert (before["S1"].compared, before["S1"].avg_speed_kmh, before["S1"].peer_speed_kmh) == (5, 40.0, 42.0)
    assert (after["S1"].avg_speed_kmh, after["S1"].peer_speed_kmh) == (45.0, 42.0)
    assert before["S2"].peer_vehicle_count == 1.5 and before["S2"].compared == 10


def test_archiving_moves_superseded_rows_and_survives_a_stop(spark, scratch, monkeypatch):
    name = SQL.create_catalog_database(spark, "archive_test", f"{scratch}/catalog")
    kpis, archive = SQL.SqlTable("kpis").in_database(name), f"{scratch}/archive"

    def row(zone, run, count=1.0):
        return (zone, START, count, None, 2.0, START + dt.timedelta(days=run))

    first = [row("A", 1), row("A", 2), row("A", 2), row(None, 1), row(None, 3)]
    SQL.replace_table(spark.createDataFrame(first, KPI_SCHEMA), kpis)

    def stored():
        return ({(r.zone, r.processing_time.day) for r in SQL.read_table(spark, kpis).collect()},
                sorted((str(r.zone), r.processing_time.day) for r in PH.read_archive(spark, archive).collect()))

    def stop(df, target):
        replace(df.limit(0), target)  # the table is emptied, then the run stops
        raise RuntimeError("stopped")

    replace = SQL.replace_table
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(PH.SQL, "replace_table", stop)
        PH.archive_superseded(spark, kpis, archive)
    assert PH.archive_superseded(spark, kpis, archive) == 0
    assert stored() == ({("A", 4), (None, 5)}, [("A", 3), ("None", 3)])
    SQL.append_table(spark.createDataFrame([row("A", 6)], KPI_SCHEMA), kpis)
    assert [PH.archive_superseded(spark, kpis, archive) for _ in range(2)] == [1, 0]
    assert stored() == ({("A", 8), (None, 5)}, [("A", 3), ("A", 4), ("None", 3)])
