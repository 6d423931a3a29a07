"""The raw layer, file sinks, SQL tables and the jobs that write them."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import time

import pytest
from pyspark.sql import functions as F

from golden import readings
from roadpulse.operators import history as H
from roadpulse.operators import means as M
from roadpulse.plans import history as PH
from roadpulse.plans import jobs as J
from roadpulse.schema import KPI_SCHEMA
from roadpulse.sources import files as FS
from roadpulse.sources import sql_tables as SQL


def data_files(path):
    return [
        os.path.join(d, f)
        for d, _, files in os.walk(path)
        for f in files
        if not f.startswith((".", "_"))
    ]


def _same_rows(a, b):
    return sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)


def test_dynamic_date_overwrite_keeps_other_dates(spark, scratch):
    daily = M.daily_road_speed(readings(spark))
    path = f"{scratch}/by_date"
    FS.write_parquet_by_date(daily, path)
    FS.write_parquet_by_date(daily.where("event_date = DATE'2024-03-05'").withColumn("avg_speed_kmh", F.lit(1.0)), path, dynamic=True)
    back = spark.read.parquet(path)
    assert back.where("event_date = DATE'2024-03-04'").count() == 2
    assert {r.avg_speed_kmh for r in back.where("event_date = DATE'2024-03-05'").collect()} == {1.0}
    FS.write_parquet_by_date(daily.where("event_date = DATE'2024-03-05'"), path)
    assert spark.read.parquet(path).where("event_date = DATE'2024-03-04'").count() == 0


def test_single_json_is_one_file(spark, scratch):
    path = f"{scratch}/overall"
    FS.write_single_json(M.overall_occupancy(readings(spark), dt.datetime(2024, 3, 6)), path)
    FS.write_single_json(M.overall_occupancy(readings(spark), dt.datetime(2024, 3, 7)), path)
    assert len(data_files(path)) == 1
    assert spark.read.json(path).count() == 1


def test_sql_tables_replace_and_append(spark, scratch):
    db = SQL.create_catalog_database(spark, "sinks_test", f"{scratch}/catalog")
    table = SQL.SqlTable("traffic_by_zone_date").in_database(db)
    volume = M.daily_zone_volume(readings(spark))
    SQL.replace_table(volume, table)
    SQL.replace_table(volume, table)
    assert SQL.read_table(spark, table).count() == 4
    SQL.append_table(volume, table)
    assert SQL.read_table(spark, table).count() == 8


def test_refresh_skips_without_readings_and_is_idempotent(spark, scratch):
    targets = J.DailyTargets(parquet_root=f"{scratch}/daily")
    assert J.refresh_daily(spark, readings(spark).where("false"), targets) is False
    assert not os.path.exists(f"{scratch}/daily")
    assert J.refresh_daily(spark, readings(spark), targets) is True
    first = J.read_daily_parquet(spark, f"{scratch}/daily").collect()
    J.refresh_daily(spark, readings(spark), targets)
    second = J.read_daily_parquet(spark, f"{scratch}/daily").collect()
    assert sorted(first, key=repr) == sorted(second, key=repr)
    assert len(first) == 12


def test_hourly_job_uses_one_run_time_everywhere(spark, scratch):
    db = SQL.create_catalog_database(spark, "hourly_test", f"{scratch}/catalog")
    at = dt.datetime(2024, 3, 6, 12, tzinfo=dt.timezone.utc)
    targets = J.HourlyTargets(f"{scratch}/kpis", f"{scratch}/overall", SQL.SqlTable("traffic_kpis").in_database(db))
    assert J.run_hourly_kpis(spark, readings(spark), targets, at)
    stamps = {r.processing_time for r in spark.read.parquet(targets.kpi_parquet).select("processing_time").distinct().collect()}
    stamps |= {r.processing_time for r in SQL.read_table(spark, targets.kpi_table).select("processing_time").distinct().collect()}
    stamps |= {r.processing_time for r in spark.read.schema("processing_time timestamp").json(targets.overall_json).collect()}
    assert stamps == {at.replace(tzinfo=None)}


def test_history_dedup_in_place_and_upsert(spark, scratch):
    t1, t2 = dt.datetime(2024, 3, 5, 1), dt.datetime(2024, 3, 5, 2)
    h = dt.datetime(2024, 3, 4, 7)
    rows = [
        ("Z1", h, 40.0, 20.0, 60.0, t1),
        ("Z1", h, 40.0, 20.0, 60.0, t1),
        ("Z1", h, 45.0, 25.5, 67.5, t2),
        (None, None, 1.0, None, 1.0, t2),
    ]
    path = f"{scratch}/history"
    spark.createDataFrame(rows, KPI_SCHEMA).write.parquet(path)
    report = PH.dedup_history(spark, path)
    assert sorted(r.copies for r in report.collect()) == [1, 1, 2]
    assert spark.read.parquet(path).count() == 3

    serving = f"{scratch}/serving"
    H.latest_kpi_snapshot(spark.read.parquet(path)).write.parquet(serving)
    at = dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)
    PH.upsert_serving(spark, serving, readings(spark), at)
    once = sorted(spark.read.parquet(serving).collect(), key=repr)
    PH.upsert_serving(spark, serving, readings(spark), at)
    twice = sorted(spark.read.parquet(serving).collect(), key=repr)
    assert once == twice
    assert len(once) == 7
    z1 = [r for r in once if r.zone == "Z1" and r.event_hour == h][0]
    assert z1.processing_time == at.replace(tzinfo=None)


class _SessionWithout:
    """A stand-in session that names no checkpoint folder anywhere."""

    class conf:
        @staticmethod
        def get(key, default=None):
            return default

    class sparkContext:
        @staticmethod
        def getConf():
            return {}

        @staticmethod
        def getCheckpointDir():
            return None


def test_jobs_refuse_a_session_without_a_shared_checkpoint_folder(spark):
    from roadpulse import session

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_root(_SessionWithout())
    first, second = session.new_work_dir(spark, "x"), session.new_work_dir(spark, "x")
    assert first != second and first.startswith(session.checkpoint_root(spark))


def test_reports_over_a_folder_without_readings(spark, scratch):
    from roadpulse.plans import readings as PR
    from roadpulse.schema import LANDED_SCHEMA

    spark.createDataFrame([], LANDED_SCHEMA).write.parquet(f"{scratch}/landed_readings.parquet")
    assert J.refresh_daily_tables(spark, scratch).count() == 0
    assert J.hourly_kpi_job(spark, scratch).count() == 0
    assert PR.daily_zone_volume(spark, scratch).count() == 0
    one = PR.overall_congestion(spark, scratch).collect()
    assert len(one) == 1 and one[0].avg_occupancy_rate_percent is None
    summary = J.processed_summary_job(spark, scratch).collect()
    assert [(r.result, r.value) for r in summary] == [("overall_congestion", None)]


def test_replacing_in_place_keeps_a_complete_staged_copy(spark, scratch):
    path = f"{scratch}/table"
    spark.range(10).write.parquet(path)
    current = spark.read.parquet(path)
    staged = FS.replace_in_place(spark, current.where("id % 2 = 0"), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 2, 4, 6, 8]
    assert sorted(r.id for r in spark.read.parquet(staged).collect()) == [0, 2, 4, 6, 8]
    assert not staged.startswith(path)
