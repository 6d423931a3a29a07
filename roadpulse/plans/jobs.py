"""Scheduled batch jobs that publish results, and reports that run them.

The jobs rebuild their outputs from all readings, so late readings correct
past days and a rerun on the same input gives the same outputs:

- :func:`refresh_daily` - the three daily serving tables (zone volume, road
  speed, zone congestion), replaced on every run.
- :func:`run_hourly_kpis` - zone-hour KPIs to a Parquet dataset and an
  append-only SQL table, plus a one-file all-history summary.
- :func:`run_processed_summary` - all-time zone volume, road speed and overall
  congestion to Parquet and JSON.
- :func:`refresh_days` - the daily tables for chosen days only, replacing just
  those date partitions.
- :func:`refresh_sql_since` - the same inside the SQL tables themselves, for the
  days that new landings touched.

Each job scans the readings once: it aggregates sums and counts at the finest
grain it needs, cuts the lineage of that small result into the shared
checkpoint folder, and derives every output from it, never averaging
averages.

The report functions at the end run a job into a fresh folder under the
session's checkpoint folder and return what the outputs hold afterwards.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import functions as RF
from roadpulse.operators import means as M
from roadpulse.operators import trusted as TD
from roadpulse.operators.readings import run_time
from roadpulse.plans import readings as PR
from roadpulse.plans.readings import READINGS_SQL, REPORT_RUN_TIME, SPEED_MEAN_SQL
from roadpulse.schema import (
    ALL_ZONES,
    KPI_SCHEMA,
    KPI_TABLE,
    ROAD_SPEED_TABLE,
    ZONE_CONGESTION_TABLE,
    ZONE_VOLUME_TABLE,
)
from roadpulse.session import ensure_rdd_checkpoint_dir, new_work_dir
from roadpulse.sources import files as FS
from roadpulse.sources import raw_layer as RAW
from roadpulse.sources import sql_tables as SQL
from roadpulse.sources import tables as T

DAILY_KEYS = ("event_date", "zone", "road_id")


def _settle(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise a small intermediate result in the shared checkpoint folder,
    so every output reads it instead of rescanning the readings."""
    ensure_rdd_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


# --- daily serving tables -----------------------------------------------------------


def daily_sums(readings: DataFrame) -> DataFrame:
    """Sums and counts per event day, zone and road: the grain all three daily
    tables roll up from."""
    dated = readings.withColumn("event_date", RF.event_date("event_time"))
    return M.measure_sums(dated, list(DAILY_KEYS))


def daily_tables(sums: DataFrame) -> dict[str, DataFrame]:
    """The three daily serving tables, by table name, from :func:`daily_sums`."""
    by_zone = M.roll_up(sums, ["event_date", "zone"], [M.VOLUME, M.OCCUPANCY])
    by_road = M.roll_up(sums, ["event_date", "road_id"], [M.SPEED])
    return {
        ZONE_VOLUME_TABLE: M.finish_means(by_zone, ["event_date", "zone"], [M.VOLUME]),
        ROAD_SPEED_TABLE: M.finish_means(by_road, ["event_date", "road_id"], [M.SPEED]),
        ZONE_CONGESTION_TABLE: M.finish_means(by_zone, ["event_date", "zone"], [M.OCCUPANCY]),
    }


# Group and value column of each daily table, for the long form.
_DAILY_COLUMNS = {
    ZONE_VOLUME_TABLE: ("zone", "avg_vehicle_count"),
    ROAD_SPEED_TABLE: ("road_id", "avg_speed_kmh"),
    ZONE_CONGESTION_TABLE: ("zone", "avg_occupancy_rate"),
}


def daily_long_form(tables: dict[str, DataFrame]) -> DataFrame:
    """The daily tables as ``(table_name, event_date, group_id, value)`` rows."""
    parts = [
        df.select(
            F.lit(name).alias("table_name"),
            "event_date",
            F.col(_DAILY_COLUMNS[name][0]).alias("group_id"),
            F.col(_DAILY_COLUMNS[name][1]).alias("value"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class DailyTargets:
    """Where the daily tables go: three SQL tables, or date-partitioned Parquet
    datasets ``<root>/<table name>``."""

    sql: dict[str, SQL.SqlTable] | None = None
    parquet_root: str | None = None

    @staticmethod
    def sql_tables(
        database: str | None = None, url: str | None = None, properties=None, by_day: bool = False
    ):
        """The three serving tables; ``by_day`` lets single days be replaced."""
        tables = {}
        for name in _DAILY_COLUMNS:
            t = SQL.SqlTable(name, url, dict(properties or {}), "event_date" if by_day else None)
            tables[name] = t.in_database(database) if database else t
        return DailyTargets(sql=tables)


def refresh_daily(spark: SparkSession, readings: DataFrame, targets: DailyTargets) -> bool:
    """Rebuild the three daily tables from all ``readings`` and replace them.

    Returns False, touching nothing, when there are no readings.  Emptiness is
    judged on the settled sums, so the readings are scanned once either way.
    """
    sums = _settle(spark, daily_sums(readings))
    if sums.isEmpty():
        return False
    for name, table in daily_tables(sums).items():
        if targets.sql is not None:
            SQL.replace_table(table, targets.sql[name])
        if targets.parquet_root is not None:
            FS.write_parquet_by_date(table, f"{targets.parquet_root}/{name}")
    return True


def _sums_of_days(spark: SparkSession, raw_root: str, dates: list[str]) -> DataFrame:
    """:func:`daily_sums` of some days, reading nothing but their folders."""
    # A reading lands under its event date, so the folder gives the day.
    readings = RAW.scan_landed(spark, raw_root, dates).withColumn(
        "event_date", F.col("landed_date").cast("date")
    )
    return _settle(spark, M.measure_sums(readings, list(DAILY_KEYS)))


def refresh_days(
    spark: SparkSession,
    raw_root: str,
    dates: Iterable[str],
    parquet_root: str,
    sql: dict[str, SQL.SqlTable] | None = None,
) -> list[str]:
    """Recompute the daily tables for ``dates`` only and replace just those
    date partitions of the datasets under ``parquet_root``.

    Only the date folders of ``dates`` are read from the raw layer.  A date that
    has no readings any more ends with an empty partition.  Returns the dates
    that have rows.

    With ``sql`` the serving tables are then replaced from those datasets, which
    must hold the whole history: they have one row per day and group, so
    serving them costs little and no reading of another day is read again.
    """
    wanted = sorted(set(dates))
    sums = _sums_of_days(spark, raw_root, wanted)
    present = sorted(str(r.event_date) for r in sums.select("event_date").distinct().collect())
    for name, table in daily_tables(sums).items():
        path = f"{parquet_root}/{name}"
        FS.write_parquet_by_date(table, path, dynamic=True)
        for d in wanted:
            if d not in present:
                empty = table.where(F.lit(False)).drop("event_date")
                empty.write.mode("overwrite").parquet(f"{path}/event_date={d}")
    if sql is not None:
        for name, table in _stored_daily_tables(spark, parquet_root).items():
            SQL.replace_table(table, sql[name])
    return present


def refresh_landed_since(
    spark: SparkSession,
    raw_root: str,
    since,
    parquet_root: str,
    sql: dict[str, SQL.SqlTable] | None = None,
) -> list[str]:
    """Recompute the daily tables for every event date that received readings
    landed at or after ``since``, replacing just those date partitions.

    The incremental form of :func:`refresh_daily` for a long history: an hourly
    run reads the day folders that late or current readings touched, not all
    days.  With ``sql`` the serving tables follow, as in :func:`refresh_days`.
    Returns the dates recomputed that still have rows.
    """
    dates = RAW.dates_landed_since(spark, raw_root, since)
    if not dates:
        return []
    return refresh_days(spark, raw_root, dates, parquet_root, sql)


def refresh_sql_since(
    spark: SparkSession, raw_root: str, since, tables: dict[str, SQL.SqlTable]
) -> list[str]:
    """Bring the three SQL serving tables up to date with the readings landed at or
    after ``since``; returns the days recomputed.

    Only the date folders that received files since then are read, and only
    those days are replaced in the tables (see :func:`sql_tables.replace_days`),
    so an hourly run costs as much as the days it touches, however long the
    history.  A run that stopped midway, or that overlaps the previous one, can
    be repeated with the same ``since``.
    """
    dates = RAW.dates_landed_since(spark, raw_root, since)
    if dates:
        for name, table in daily_tables(_sums_of_days(spark, raw_root, dates)).items():
            SQL.replace_days(table, tables[name])
    return dates


def _stored_daily_tables(spark: SparkSession, parquet_root: str) -> dict[str, DataFrame]:
    """The date-partitioned daily datasets, by table name, with the columns of
    :func:`daily_tables`."""
    return {
        name: spark.read.schema(f"{group} string, {value} double, event_date date")
        .parquet(f"{parquet_root}/{name}")
        .select("event_date", group, value)
        for name, (group, value) in _DAILY_COLUMNS.items()
    }


def read_daily_parquet(spark: SparkSession, parquet_root: str) -> DataFrame:
    """The date-partitioned daily datasets under ``parquet_root``, long form."""
    return daily_long_form(_stored_daily_tables(spark, parquet_root))


# --- hourly KPIs --------------------------------------------------------------------


@dataclass(frozen=True)
class HourlyTargets:
    """Outputs of the hourly job."""

    kpi_parquet: str
    overall_json: str
    kpi_table: SQL.SqlTable


def run_hourly_kpis(
    spark: SparkSession,
    readings: DataFrame,
    targets: HourlyTargets,
    at: _dt.datetime | None = None,
) -> bool:
    """Compute zone-hour KPIs over all readings with one run time and publish
    them: replace the Parquet dataset, replace the one-file all-history
    summary, append to the SQL table.  Returns False when there are no readings.
    """
    hourly = readings.withColumn("event_hour", RF.event_hour("event_time"))
    sums = _settle(spark, M.measure_sums(hourly, ["zone", "event_hour"]))
    if sums.isEmpty():
        return False
    stamp = F.lit(run_time(at)).cast("timestamp")
    kpis = M.finish_means(sums, ["zone", "event_hour"]).withColumn("processing_time", stamp)
    overall = (
        M.roll_up(sums, [], [M.OCCUPANCY])
        .select(M.mean_column(M.OCCUPANCY).alias("avg_occupancy_rate"))
        .select("avg_occupancy_rate", stamp.alias("processing_time"), F.lit(ALL_ZONES).alias("zone"))
    )
    FS.write_parquet(kpis, targets.kpi_parquet)
    FS.write_single_json(overall, targets.overall_json)
    SQL.append_table(kpis, targets.kpi_table)
    return True


# --- processed summaries ------------------------------------------------------------


def run_processed_summary(spark: SparkSession, readings: DataFrame, root: str) -> None:
    """Replace ``root/by_zone`` and ``root/by_route`` (Parquet) and
    ``root/overall_congestion`` (one JSON file) with all-time means."""
    sums = _settle(spark, M.measure_sums(readings, ["zone", "road_id"]))
    by_zone = M.finish_means(M.roll_up(sums, ["zone"], [M.VOLUME]), ["zone"], [M.VOLUME])
    by_route = M.finish_means(M.roll_up(sums, ["road_id"], [M.SPEED]), ["road_id"], [M.SPEED])
    overall = (
        M.roll_up(sums, [], [M.OCCUPANCY])
        .select(M.mean_column(M.OCCUPANCY).alias("avg_occupancy_rate_percent"))
        .withColumn("description", F.col("avg_occupancy_rate_percent"))
    )
    FS.write_parquet(by_zone, f"{root}/by_zone")
    FS.write_parquet(by_route, f"{root}/by_route")
    FS.write_single_json(overall, f"{root}/overall_congestion")


def read_processed_summary(spark: SparkSession, root: str) -> DataFrame:
    """The processed datasets as ``(result, group_id, value)`` rows."""
    by_zone = spark.read.schema("zone string, avg_vehicle_count double").parquet(f"{root}/by_zone")
    by_route = spark.read.schema("road_id string, avg_speed_kmh double").parquet(f"{root}/by_route")
    overall = spark.read.schema(
        "avg_occupancy_rate_percent double, description double"
    ).json(f"{root}/overall_congestion")
    return (
        by_zone.select(F.lit("by_zone").alias("result"), F.col("zone").alias("group_id"),
                       F.col("avg_vehicle_count").alias("value"))
        .unionByName(
            by_route.select(F.lit("by_route").alias("result"), F.col("road_id").alias("group_id"),
                            F.col("avg_speed_kmh").alias("value"))
        )
        .unionByName(
            overall.select(F.lit("overall_congestion").alias("result"),
                           F.lit(None).cast("string").alias("group_id"),
                           F.col("avg_occupancy_rate_percent").alias("value"))
        )
    )


# --- trusted readings -----------------------------------------------------------------


def build_trusted_readings(
    spark: SparkSession, readings: DataFrame, roads: DataFrame, root: str
) -> None:
    """Replace ``root/clean``, the distinct readings with the road list's attributes,
    and ``root/set_aside``, the readings that could not be cleaned, with their reasons."""
    judged = TD.judge_readings(readings, roads)
    FS.write_parquet(TD.clean_readings(judged), f"{root}/clean")
    FS.write_parquet(TD.set_aside_readings(judged), f"{root}/set_aside")


# --- reports that run a job into a fresh folder and read its outputs back -------------


def _catalog_database(spark: SparkSession, work: str) -> str:
    return SQL.create_catalog_database(spark, f"roadpulse_{uuid.uuid4().hex[:12]}", f"{work}/catalog")


LONG_FORM_SCHEMA = "table_name string, event_date date, group_id string, value double"


def refresh_daily_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily refresh into fresh SQL tables; return their rows, long form.

    Without readings the run is skipped, no table is written, and no rows come
    back.
    """
    work = new_work_dir(spark, "refresh_daily_tables")
    targets = DailyTargets.sql_tables(_catalog_database(spark, work))
    if not refresh_daily(spark, T.landed_readings(spark, tables_dir), targets):
        return spark.createDataFrame([], LONG_FORM_SCHEMA)
    return daily_long_form({n: SQL.read_table(spark, t) for n, t in targets.sql.items()})


def hourly_kpi_job(
    spark: SparkSession, tables_dir: str, at: _dt.datetime = REPORT_RUN_TIME
) -> DataFrame:
    """Run the hourly KPI job into fresh outputs; return the KPI dataset."""
    work = new_work_dir(spark, "hourly_kpi_job")
    table = SQL.SqlTable(KPI_TABLE).in_database(_catalog_database(spark, work))
    targets = HourlyTargets(f"{work}/by_zone", f"{work}/overall", table)
    if not run_hourly_kpis(spark, T.landed_readings(spark, tables_dir), targets, at):
        return spark.createDataFrame([], KPI_SCHEMA)
    return spark.read.schema(KPI_SCHEMA).parquet(targets.kpi_parquet)


def build_clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the trusted table of readings in a fresh folder; return it."""
    work = new_work_dir(spark, "trusted_readings")
    roads = T.road_segments(spark, tables_dir)
    build_trusted_readings(spark, T.landed_readings(spark, tables_dir), roads, work)
    return spark.read.parquet(f"{work}/clean")


def processed_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the processed-summary job into a fresh folder; return its rows."""
    work = new_work_dir(spark, "processed_summary_job")
    run_processed_summary(spark, T.landed_readings(spark, tables_dir), work)
    return read_processed_summary(spark, work)


def replace_sql_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace SQL table ``traffic_by_zone_date`` with the daily zone volume,
    twice, and return its rows: replacing leaves no earlier rows behind."""
    work = new_work_dir(spark, "replace_sql_table")
    table = SQL.SqlTable(ZONE_VOLUME_TABLE).in_database(_catalog_database(spark, work))
    volume = M.daily_zone_volume(T.landed_readings(spark, tables_dir))
    SQL.replace_table(volume, table)
    SQL.replace_table(volume, table)
    return SQL.read_table(spark, table)


def write_parquet_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a Parquet dataset with the all-time zone volume; return it."""
    path = f"{new_work_dir(spark, 'write_parquet_table')}/by_zone"
    FS.write_parquet(M.zone_volume(T.landed_readings(spark, tables_dir)), path)
    return spark.read.parquet(path)


def write_parquet_by_date(
    spark: SparkSession, tables_dir: str, dynamic: bool = False
) -> DataFrame:
    """Write the daily road speed by event date; return it with partition values."""
    path = f"{new_work_dir(spark, 'write_parquet_by_date')}/by_route_date"
    FS.write_parquet_by_date(M.daily_road_speed(T.landed_readings(spark, tables_dir)), path, dynamic)
    return spark.read.schema(
        "road_id string, avg_speed_kmh double, event_date date"
    ).parquet(path).select("event_date", "road_id", "avg_speed_kmh")


def write_single_json(
    spark: SparkSession, tables_dir: str, at: _dt.datetime = REPORT_RUN_TIME
) -> DataFrame:
    """Replace a folder with one JSON file of the all-history mean occupancy."""
    path = f"{new_work_dir(spark, 'write_single_json')}/overall"
    FS.write_single_json(M.overall_occupancy(T.landed_readings(spark, tables_dir), at), path)
    return spark.read.schema(
        "avg_occupancy_rate double, processing_time timestamp, zone string"
    ).json(path)


# --- DuckDB SQL of what the job reports above read back ------------------------------

DAILY_LONG_FORM_SQL = READINGS_SQL + f"""
, dated AS (SELECT *, CAST(event_ts AS DATE) AS event_date FROM readings)
SELECT 'traffic_by_zone_date' AS table_name, event_date, zone AS group_id,
       AVG(vehicle_count) AS value
FROM dated GROUP BY event_date, zone
UNION ALL
SELECT 'traffic_by_route_date', event_date, road_id, {SPEED_MEAN_SQL}
FROM dated GROUP BY event_date, road_id
UNION ALL
SELECT 'traffic_by_congestion_date', event_date, zone, AVG(occupancy_rate)
FROM dated GROUP BY event_date, zone
"""

REFRESH_DAILY_TABLES_SQL = DAILY_LONG_FORM_SQL

PROCESSED_SUMMARY_JOB_SQL = f"""
SELECT 'by_zone' AS result, zone AS group_id, AVG(vehicle_count) AS value
FROM landed_readings GROUP BY zone
UNION ALL
SELECT 'by_route', road_id, {SPEED_MEAN_SQL} FROM landed_readings GROUP BY road_id
UNION ALL
SELECT 'overall_congestion', NULL, AVG(occupancy_rate) FROM landed_readings
"""

BUILD_CLEAN_READINGS_SQL = READINGS_SQL + """
, listed AS (
  SELECT upper(trim(road_id, ' ')) AS road_id, any_value(road_type) AS road_type, any_value(zone) AS zone
  FROM road_segments GROUP BY 1
  HAVING COUNT(DISTINCT {'t': road_type, 'z': zone}) = 1
)
SELECT r.sensor_id, l.road_id, l.road_type, l.zone, r.vehicle_count, r.average_speed,
       r.occupancy_rate, r.event_ts AS event_time, COUNT(*) AS copies
FROM readings r JOIN listed l ON upper(trim(r.road_id, ' ')) = l.road_id
WHERE r.event_ts IS NOT NULL
GROUP BY ALL
"""

HOURLY_KPI_JOB_SQL = PR.HOURLY_ZONE_KPIS_SQL
REPLACE_SQL_TABLE_SQL = PR.DAILY_ZONE_VOLUME_SQL
WRITE_PARQUET_TABLE_SQL = PR.ZONE_VOLUME_SQL
WRITE_PARQUET_BY_DATE_SQL = PR.DAILY_ROAD_SPEED_SQL
WRITE_SINGLE_JSON_SQL = PR.OVERALL_OCCUPANCY_SQL
