"""Reports and maintenance jobs over the append-only zone-hour KPI history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import history as H
from roadpulse.operators import means as M
from roadpulse.operators.readings import with_processing_time as _stamp
from roadpulse.plans.readings import REPORT_RUN_TIME
from roadpulse.schema import KPI_SCHEMA
from roadpulse.session import new_work_dir
from roadpulse.sources import files as FS
from roadpulse.sources import sql_tables as SQL
from roadpulse.sources import tables as T


def kpi_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much late readings revised each zone-hour across runs."""
    return H.kpi_revisions(T.kpi_history(spark, tables_dir))


KPI_REVISIONS_SQL = """
WITH ranked AS (
  SELECT zone, event_hour, avg_vehicle_count, processing_time,
         min(processing_time) OVER k AS first_run, max(processing_time) OVER k AS last_run
  FROM kpi_history
  WINDOW k AS (PARTITION BY zone, event_hour)
)
SELECT zone, event_hour, COUNT(DISTINCT processing_time) AS runs,
       MAX(avg_vehicle_count) FILTER (WHERE processing_time = first_run) AS first_avg_vehicle_count,
       MAX(avg_vehicle_count) FILTER (WHERE processing_time = last_run) AS latest_avg_vehicle_count,
       MAX(avg_vehicle_count) FILTER (WHERE processing_time = last_run)
         - MAX(avg_vehicle_count) FILTER (WHERE processing_time = first_run) AS revision
FROM ranked GROUP BY zone, event_hour
"""


def latest_kpi_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone-hour, the row of the latest run."""
    return H.latest_kpi_snapshot(T.kpi_history(spark, tables_dir))


LATEST_KPI_SNAPSHOT_SQL = """
SELECT zone, event_hour, avg_vehicle_count, avg_speed_kmh, avg_occupancy_rate, processing_time
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY zone, event_hour
           ORDER BY processing_time DESC, avg_vehicle_count DESC NULLS LAST,
                    avg_speed_kmh DESC NULLS LAST, avg_occupancy_rate DESC NULLS LAST) AS rn
  FROM kpi_history
) WHERE rn = 1
"""


def with_processing_time(
    spark: SparkSession, tables_dir: str, at: _dt.datetime = REPORT_RUN_TIME
) -> DataFrame:
    """History rows restamped with one run time."""
    return _stamp(T.kpi_history(spark, tables_dir), at).select(
        "zone", "event_hour", "processing_time"
    )


WITH_PROCESSING_TIME_SQL = """
SELECT zone, event_hour, TIMESTAMPTZ '2025-07-03 00:00:00+00' AS processing_time
FROM kpi_history
"""


# --- maintenance jobs on a stored history -------------------------------------------


def dedup_history(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite the Parquet history at ``path`` without rows a retried append
    wrote twice, keeping every run's rows once.

    Returns the distinct rows with their number of copies, as found before the
    rewrite.  That result is written in full under the shared checkpoint
    folder first, so it no longer depends on ``path`` when ``path`` is
    overwritten, and a rewrite that stops halfway can be repeated from it.
    """
    history = spark.read.schema(KPI_SCHEMA).parquet(path)
    staged = f"{new_work_dir(spark, 'kpi_history_dedup')}/rows"
    H.kpi_history_dedup(history).write.parquet(staged)
    report = spark.read.parquet(staged)
    FS.write_parquet(report.drop("copies"), path)
    return report


def archive_superseded(spark: SparkSession, table: SQL.SqlTable, archive: str) -> int:
    """Move the rows that later runs replaced out of the SQL history into files; returns
    how many were moved.

    A row is superseded when its zone-hour has a row of a later run.  Equal rows
    become one.  The rows go to ``archive/rows`` first; the others are copied to
    ``archive/kept`` and then replace the table.  A run that stops anywhere loses
    no row: the next one reads that copy beside the table, and archives nothing
    twice.  Copies of finished runs may be deleted at any time.
    """
    staged, done = (FS.last_run(spark, f"{archive}/{marks}") for marks in ("staged", "done"))
    history = SQL.read_table(spark, table).select(*KPI_SCHEMA.fieldNames())
    if staged > done:
        copy = FS.read_or_empty(spark, f"{archive}/kept/run={staged}", KPI_SCHEMA)
        history = history.union(copy)
    kept, superseded = H.split_superseded(history.distinct())
    run = staged + 1
    moved = f"{archive}/rows/run={run}"
    superseded.subtract(read_archive(spark, archive)).write.mode("overwrite").parquet(moved)
    kept.write.mode("overwrite").parquet(f"{archive}/kept/run={run}")
    FS.mark_run(spark, f"{archive}/staged", run)
    SQL.replace_table(FS.read_or_empty(spark, f"{archive}/kept/run={run}", KPI_SCHEMA), table)
    FS.mark_run(spark, f"{archive}/done", run)
    return FS.read_or_empty(spark, moved, KPI_SCHEMA).count()


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The rows that :func:`archive_superseded` has moved so far."""
    return FS.read_or_empty(spark, f"{archive}/rows", KPI_SCHEMA).select(*KPI_SCHEMA.fieldNames())


def append_run(readings: DataFrame, table: SQL.SqlTable, at: _dt.datetime) -> DataFrame:
    """Append one run's zone-hour KPIs, stamped ``at``, to the SQL table."""
    kpis = M.hourly_zone_kpis(readings, at)
    SQL.append_table(kpis, table)
    return kpis


def upsert_serving(
    spark: SparkSession, serving_path: str, readings: DataFrame, at: _dt.datetime
) -> None:
    """Merge the zone-hour KPIs of ``readings`` into the serving dataset at
    ``serving_path``: matched zone-hours are updated, new ones inserted, the
    rest kept."""
    table = spark.read.schema(KPI_SCHEMA).parquet(serving_path)
    merged = H.upsert_kpis(table, M.hourly_zone_kpis(readings, at))
    FS.replace_in_place(spark, merged, serving_path)
