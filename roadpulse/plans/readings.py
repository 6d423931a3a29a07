"""Reports over the landed readings of a tables folder.

Each function takes the session and a tables folder (see
:mod:`roadpulse.sources.tables`) and returns a lazy DataFrame.  Where a report
can be stated in plain SQL, the equivalent DuckDB statement sits beside it as a
``*_SQL`` constant over views named after the tables; the test suite runs both
and compares them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import functions as RF
from roadpulse.operators import means as M
from roadpulse.operators import quality as Q
from roadpulse.operators import readings as R
from roadpulse.operators import roads as RD
from roadpulse.operators import trends as TR
from roadpulse.sources import tables as T

# Run time stamped on reports when none is given, so that rerunning a report
# over the same tables reproduces it exactly.  Scheduled runs pass ``at``.
REPORT_RUN_TIME = _dt.datetime(2025, 7, 3, tzinfo=_dt.timezone.utc)

_FILE_KEY = ("landed_date", "landed_zone", "file_name")

# DuckDB: landed readings with the wall-clock event time parsed the same way
# (strict ISO-8601 text, offset ignored, impossible dates null).
READINGS_SQL = r"""
WITH readings AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_time,
                '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
              THEN TRY_CAST(replace(regexp_extract(event_time,
                '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?'), 'T', ' ') AS TIMESTAMP)
         END AS event_ts
  FROM landed_readings
)
"""

# DuckDB: the mean of two-decimal speeds, summed exactly.
SPEED_MEAN_SQL = (
    "CAST(SUM(TRY_CAST(average_speed AS DECIMAL(18,6))) AS DOUBLE)"
    " / COUNT(TRY_CAST(average_speed AS DECIMAL(18,6)))"
)


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.landed_readings(spark, tables_dir)


# --- row-wise operators ---------------------------------------------------------


def estimate_occupancy(
    spark: SparkSession,
    tables_dir: str,
    factor: float = RF.OCCUPANCY_FACTOR,
    cap: int = RF.OCCUPANCY_CAP,
) -> DataFrame:
    """Occupancy each reading's count implies, and whether the sensor agrees."""
    est = RF.estimated_occupancy("vehicle_count", factor, cap)
    return _landed(spark, tables_dir).select(
        *_FILE_KEY,
        est.alias("estimated_occupancy"),
        (est == F.col("occupancy_rate")).alias("matches_reported"),
    )


ESTIMATE_OCCUPANCY_SQL = """
WITH e AS (
  SELECT *, CASE WHEN vehicle_count IS NOT NULL
                 THEN CAST(least(100, trunc(vehicle_count * 1.5)) AS INTEGER) END AS est
  FROM landed_readings
)
SELECT landed_date, landed_zone, file_name, est AS estimated_occupancy,
       est = occupancy_rate AS matches_reported
FROM e
"""


def round_speed(spark: SparkSession, tables_dir: str, scale: int = 2) -> DataFrame:
    """Each reading's speed rounded to ``scale`` decimals."""
    return R.round_speed(_landed(spark, tables_dir), scale).select(*_FILE_KEY, "average_speed")


ROUND_SPEED_SQL = """
SELECT landed_date, landed_zone, file_name, round_even(average_speed, 2) AS average_speed
FROM landed_readings
"""


def with_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day written in each reading's event time."""
    return R.with_event_date(_landed(spark, tables_dir)).select(*_FILE_KEY, "event_date")


WITH_EVENT_DATE_SQL = READINGS_SQL + """
SELECT landed_date, landed_zone, file_name, CAST(event_ts AS DATE) AS event_date FROM readings
"""


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's event time as a wall-clock timestamp."""
    return R.parse_event_time(_landed(spark, tables_dir)).select(*_FILE_KEY, "event_time")


PARSE_EVENT_TIME_SQL = READINGS_SQL + """
SELECT landed_date, landed_zone, file_name, event_ts AS event_time FROM readings
"""


def with_event_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The start of the clock hour of each reading's event time."""
    return R.with_event_hour(_landed(spark, tables_dir)).select(*_FILE_KEY, "event_hour")


WITH_EVENT_HOUR_SQL = READINGS_SQL + """
SELECT landed_date, landed_zone, file_name, date_trunc('hour', event_ts) AS event_hour
FROM readings
"""


def format_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's parsed event time written back as ISO text."""
    parsed = R.parse_event_time(_landed(spark, tables_dir))
    return R.format_event_time(parsed).select(*_FILE_KEY, "event_time")


FORMAT_EVENT_TIME_SQL = READINGS_SQL + """
SELECT landed_date, landed_zone, file_name,
       replace(strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS event_time
FROM readings
"""


def with_rush_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each reading was taken in a rush hour by its written clock."""
    return R.with_rush_hour(_landed(spark, tables_dir)).select(*_FILE_KEY, "is_rush_hour")


WITH_RUSH_HOUR_SQL = READINGS_SQL + """
SELECT landed_date, landed_zone, file_name,
       hour(event_ts) IN (7, 8, 9, 17, 18, 19) AS is_rush_hour
FROM readings
"""


def encode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading as the one-line JSON message it would be published as."""
    return _landed(spark, tables_dir).select(*_FILE_KEY, RF.encoded_reading().alias("value"))


# --- means ------------------------------------------------------------------------


def daily_zone_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean vehicle count per event day and zone."""
    return M.daily_zone_volume(_landed(spark, tables_dir))


DAILY_ZONE_VOLUME_SQL = READINGS_SQL + """
SELECT CAST(event_ts AS DATE) AS event_date, zone, AVG(vehicle_count) AS avg_vehicle_count
FROM readings GROUP BY ALL
"""


def daily_road_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed per event day and road."""
    return M.daily_road_speed(_landed(spark, tables_dir))


DAILY_ROAD_SPEED_SQL = READINGS_SQL + f"""
SELECT CAST(event_ts AS DATE) AS event_date, road_id, {SPEED_MEAN_SQL} AS avg_speed_kmh
FROM readings GROUP BY ALL
"""


def daily_zone_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean occupancy per event day and zone."""
    return M.daily_zone_congestion(_landed(spark, tables_dir))


DAILY_ZONE_CONGESTION_SQL = READINGS_SQL + """
SELECT CAST(event_ts AS DATE) AS event_date, zone, AVG(occupancy_rate) AS avg_occupancy_rate
FROM readings GROUP BY ALL
"""


def zone_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time mean vehicle count per zone."""
    return M.zone_volume(_landed(spark, tables_dir))


ZONE_VOLUME_SQL = """
SELECT zone, AVG(vehicle_count) AS avg_vehicle_count FROM landed_readings GROUP BY ALL
"""


def road_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time mean speed per road."""
    return M.road_speed(_landed(spark, tables_dir))


ROAD_SPEED_SQL = f"""
SELECT road_id, {SPEED_MEAN_SQL} AS avg_speed_kmh FROM landed_readings GROUP BY ALL
"""


def overall_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: mean occupancy over all readings, repeated as ``description``."""
    return M.overall_congestion(_landed(spark, tables_dir))


OVERALL_CONGESTION_SQL = """
SELECT AVG(occupancy_rate) AS avg_occupancy_rate_percent,
       AVG(occupancy_rate) AS description
FROM landed_readings
"""


def overall_occupancy(
    spark: SparkSession, tables_dir: str, at: _dt.datetime = REPORT_RUN_TIME
) -> DataFrame:
    """One row: all-history mean occupancy, the run time and zone ``ALL``."""
    return M.overall_occupancy(_landed(spark, tables_dir), at)


OVERALL_OCCUPANCY_SQL = """
SELECT AVG(occupancy_rate) AS avg_occupancy_rate,
       TIMESTAMPTZ '2025-07-03 00:00:00+00' AS processing_time,
       'ALL' AS zone
FROM landed_readings
"""


def hourly_zone_kpis(
    spark: SparkSession, tables_dir: str, at: _dt.datetime = REPORT_RUN_TIME
) -> DataFrame:
    """Zone-hour means of count, speed and occupancy, stamped with the run time."""
    return M.hourly_zone_kpis(_landed(spark, tables_dir), at)


HOURLY_ZONE_KPIS_SQL = READINGS_SQL + f"""
SELECT zone, date_trunc('hour', event_ts) AS event_hour,
       AVG(vehicle_count) AS avg_vehicle_count,
       {SPEED_MEAN_SQL} AS avg_speed_kmh,
       AVG(occupancy_rate) AS avg_occupancy_rate,
       TIMESTAMPTZ '2025-07-03 00:00:00+00' AS processing_time
FROM readings GROUP BY zone, event_hour
"""


def daily_zone_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three daily means per zone with the reading count."""
    return M.daily_zone_kpis(_landed(spark, tables_dir))


DAILY_ZONE_KPIS_SQL = READINGS_SQL + f"""
SELECT CAST(event_ts AS DATE) AS event_date, zone, COUNT(*) AS readings,
       AVG(vehicle_count) AS avg_vehicle_count,
       {SPEED_MEAN_SQL} AS avg_speed_kmh,
       AVG(occupancy_rate) AS avg_occupancy_rate
FROM readings GROUP BY event_date, zone
"""


def daily_road_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three daily means per road with the reading count."""
    return M.daily_road_kpis(_landed(spark, tables_dir))


DAILY_ROAD_KPIS_SQL = READINGS_SQL + f"""
SELECT CAST(event_ts AS DATE) AS event_date, road_id, COUNT(*) AS readings,
       AVG(vehicle_count) AS avg_vehicle_count,
       {SPEED_MEAN_SQL} AS avg_speed_kmh,
       AVG(occupancy_rate) AS avg_occupancy_rate
FROM readings GROUP BY event_date, road_id
"""


def rush_hour_zone_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time zone means split by the rush-hour flag."""
    return M.rush_hour_zone_means(_landed(spark, tables_dir))


RUSH_HOUR_ZONE_MEANS_SQL = READINGS_SQL + f"""
SELECT zone, hour(event_ts) IN (7, 8, 9, 17, 18, 19) AS is_rush_hour, COUNT(*) AS readings,
       AVG(vehicle_count) AS avg_vehicle_count,
       {SPEED_MEAN_SQL} AS avg_speed_kmh,
       AVG(occupancy_rate) AS avg_occupancy_rate
FROM readings GROUP BY zone, is_rush_hour
"""


def zone_hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and hour of the day: means over all dates."""
    return M.zone_hour_of_day_profile(_landed(spark, tables_dir))


ZONE_HOUR_OF_DAY_PROFILE_SQL = READINGS_SQL + f"""
SELECT zone, CAST(hour(event_ts) AS INTEGER) AS hour_of_day, COUNT(*) AS readings,
       AVG(vehicle_count) AS avg_vehicle_count,
       {SPEED_MEAN_SQL} AS avg_speed_kmh,
       AVG(occupancy_rate) AS avg_occupancy_rate
FROM readings GROUP BY zone, hour_of_day
"""


# --- coverage and quality ------------------------------------------------------------


def distinct_sensors_per_zone_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reporting sensors and readings per event day and zone."""
    return Q.distinct_sensors_per_zone_day(_landed(spark, tables_dir))


DISTINCT_SENSORS_PER_ZONE_DAY_SQL = READINGS_SQL + """
SELECT CAST(event_ts AS DATE) AS event_date, zone,
       COUNT(DISTINCT sensor_id) AS sensors, COUNT(*) AS readings
FROM readings GROUP BY ALL
"""


def approx_distinct_sensors_per_zone_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting sensors per event day and zone."""
    return Q.approx_distinct_sensors_per_zone_day(_landed(spark, tables_dir))


def approx_speed_quantiles_per_road_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile speed per road and event day."""
    return Q.approx_speed_quantiles_per_road_day(_landed(spark, tables_dir))


def raw_partition_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, files and misrouted rows per raw-layer folder."""
    return Q.raw_partition_sizes(_landed(spark, tables_dir))


RAW_PARTITION_SIZES_SQL = """
SELECT landed_date, landed_zone, COUNT(*) AS readings, COUNT(DISTINCT file_name) AS files,
       COUNT(*) FILTER (WHERE coalesce(zone, 'None') <> landed_zone) AS zone_mismatches
FROM landed_readings GROUP BY ALL
"""


def days_touched_since(
    spark: SparkSession,
    tables_dir: str,
    from_ms: int | None = None,
    to_ms: int | None = None,
) -> DataFrame:
    """Folders that received readings arriving in ``[from_ms, to_ms)``.

    Without a window, the last whole UTC day of arrivals is taken: the day
    before the latest arrival's day, from midnight to midnight.
    """
    landed = _landed(spark, tables_dir)
    if from_ms is None or to_ms is None:
        latest = landed.agg(F.max(Q.arrival_ms()).alias("m")).first()["m"]
        day_ms = 86_400_000
        to_ms = (latest // day_ms) * day_ms if latest is not None else 0
        from_ms = to_ms - day_ms
    return Q.days_touched_since(landed, from_ms, to_ms)


DAYS_TOUCHED_SINCE_SQL = """
WITH arrivals AS (
  SELECT landed_date, landed_zone,
         TRY_CAST(regexp_extract(file_name, '^event_(\\d+)\\.json$', 1) AS BIGINT) AS arrival_ms
  FROM landed_readings
), window_end AS (
  SELECT (max(arrival_ms) // 86400000) * 86400000 AS to_ms FROM arrivals
)
SELECT landed_date, landed_zone, COUNT(*) AS readings,
       MIN(arrival_ms) AS earliest_arrival_ms, MAX(arrival_ms) AS latest_arrival_ms
FROM arrivals, window_end
WHERE arrival_ms >= to_ms - 86400000 AND arrival_ms < to_ms
GROUP BY landed_date, landed_zone
"""


def sensor_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and repeated readings per sensor and event day."""
    return Q.sensor_daily_counts(_landed(spark, tables_dir))


SENSOR_DAILY_COUNTS_SQL = READINGS_SQL + """
, copies AS (
  SELECT sensor_id, CAST(event_ts AS DATE) AS event_date, COUNT(*) AS n
  FROM readings
  GROUP BY sensor_id, road_id, road_type, zone, vehicle_count, average_speed,
           occupancy_rate, event_time, event_ts
)
SELECT sensor_id, event_date, CAST(SUM(n) AS BIGINT) AS readings,
       CAST(SUM(n - 1) AS BIGINT) AS repeated_readings
FROM copies GROUP BY ALL
"""


def sensor_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest event time and arrival, and readings, per sensor."""
    return Q.sensor_last_seen(_landed(spark, tables_dir))


SENSOR_LAST_SEEN_SQL = READINGS_SQL + """
SELECT sensor_id, MAX(event_ts) AS last_event_time,
       MAX(TRY_CAST(regexp_extract(file_name, '^event_(\\d+)\\.json$', 1) AS BIGINT))
         AS last_arrival_ms,
       COUNT(*) AS readings
FROM readings GROUP BY ALL
"""


def occupancy_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose occupancy differs from the sensors' rule."""
    return Q.occupancy_rule_violations(_landed(spark, tables_dir))


OCCUPANCY_RULE_VIOLATIONS_SQL = """
SELECT landed_date, landed_zone, file_name, sensor_id, vehicle_count, occupancy_rate,
       CAST(least(100, trunc(vehicle_count * 1.5)) AS INTEGER) AS expected_occupancy
FROM landed_readings
WHERE vehicle_count IS NOT NULL AND occupancy_rate IS NOT NULL
  AND occupancy_rate <> CAST(least(100, trunc(vehicle_count * 1.5)) AS INTEGER)
"""


def exact_duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of readings landed more than once."""
    return Q.exact_duplicate_readings(_landed(spark, tables_dir))


EXACT_DUPLICATE_READINGS_SQL = """
SELECT sensor_id, event_time, road_id, COUNT(*) AS copies,
       MIN(file_name) AS first_file, MAX(file_name) AS last_file
FROM landed_readings
GROUP BY sensor_id, road_id, road_type, zone, vehicle_count, average_speed,
         occupancy_rate, event_time
HAVING COUNT(*) >= 2
"""


# --- lookups in the road list --------------------------------------------------------


def with_road_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with its road's type and zone from the road list."""
    enriched = RD.with_road_attributes(_landed(spark, tables_dir), T.road_segments(spark, tables_dir))
    return enriched.select(*_FILE_KEY, "road_id", "list_road_type", "list_zone")


WITH_ROAD_ATTRIBUTES_SQL = """
WITH roads AS (SELECT DISTINCT road_id, road_type, zone FROM road_segments)
SELECT r.landed_date, r.landed_zone, r.file_name, r.road_id,
       l.road_type AS list_road_type, l.zone AS list_zone
FROM landed_readings r LEFT JOIN roads l ON r.road_id = l.road_id
"""


def validate_road_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roads of the road list with conflicting, repeated or missing values."""
    return RD.validate_road_list(T.road_segments(spark, tables_dir))


VALIDATE_ROAD_LIST_SQL = """
WITH per_road AS (
  SELECT road_id, COUNT(*) AS rows,
         COUNT(DISTINCT (coalesce(road_type, chr(0)), coalesce(zone, chr(0)),
                         road_type IS NULL, zone IS NULL)) AS variants,
         bool_or(road_type IS NULL OR zone IS NULL) AS has_null
  FROM road_segments GROUP BY road_id
)
SELECT road_id, rows,
       CASE WHEN variants >= 2 THEN 'conflicting'
            WHEN rows > 1 THEN 'repeated'
            WHEN has_null THEN 'missing_value' END AS problem
FROM per_road
WHERE variants >= 2 OR rows > 1 OR has_null
"""


def road_attribute_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose own road type or zone disagrees with the road list."""
    return RD.road_attribute_mismatches(
        _landed(spark, tables_dir), T.road_segments(spark, tables_dir)
    )


ROAD_ATTRIBUTE_MISMATCHES_SQL = """
WITH roads AS (SELECT DISTINCT road_id, road_type, zone FROM road_segments)
SELECT r.road_id, r.road_type AS reading_road_type, r.zone AS reading_zone,
       l.road_type AS list_road_type, l.zone AS list_zone, COUNT(*) AS readings
FROM landed_readings r JOIN roads l ON r.road_id = l.road_id
WHERE r.road_type IS DISTINCT FROM l.road_type OR r.zone IS DISTINCT FROM l.zone
GROUP BY ALL
"""


def readings_unknown_roads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per road id that the road list lacks."""
    return RD.readings_unknown_roads(_landed(spark, tables_dir), T.road_segments(spark, tables_dir))


READINGS_UNKNOWN_ROADS_SQL = READINGS_SQL + """
SELECT road_id, COUNT(*) AS readings,
       MIN(CAST(event_ts AS DATE)) AS first_event_date,
       MAX(CAST(event_ts AS DATE)) AS last_event_date
FROM readings
WHERE road_id IS NULL OR road_id NOT IN (SELECT road_id FROM road_segments)
GROUP BY road_id
"""


def road_type_daily_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily speed per listed road type."""
    return RD.road_type_daily_speed(_landed(spark, tables_dir), T.road_segments(spark, tables_dir))


ROAD_TYPE_DAILY_SPEED_SQL = READINGS_SQL + f"""
, roads AS (SELECT DISTINCT road_id, road_type FROM road_segments)
SELECT CAST(r.event_ts AS DATE) AS event_date, l.road_type, COUNT(*) AS readings,
       {SPEED_MEAN_SQL.replace('average_speed', 'r.average_speed')} AS avg_speed_kmh
FROM readings r LEFT JOIN roads l ON r.road_id = l.road_id
GROUP BY ALL
"""


# --- trends, slow hours and silences ---------------------------------------------------


def road_speed_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each road's daily mean speed and its change from the road's previous day."""
    return TR.road_speed_day_over_day(_landed(spark, tables_dir))


ROAD_SPEED_DAY_OVER_DAY_SQL = READINGS_SQL + f"""
, daily AS (
  SELECT road_id, CAST(event_ts AS DATE) AS event_date, COUNT(*) AS readings,
         {SPEED_MEAN_SQL} AS avg_speed_kmh
  FROM readings WHERE event_ts IS NOT NULL GROUP BY ALL
)
SELECT event_date, road_id, readings, avg_speed_kmh,
       lag(event_date) OVER w AS previous_event_date,
       lag(avg_speed_kmh) OVER w AS previous_avg_speed_kmh,
       avg_speed_kmh - lag(avg_speed_kmh) OVER w AS speed_change_kmh
FROM daily
WINDOW w AS (PARTITION BY road_id ORDER BY event_date)
"""


def slow_zone_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-hours markedly slower than the zone's typical speed at that hour."""
    return TR.slow_zone_hours(_landed(spark, tables_dir))


SLOW_ZONE_HOURS_SQL = READINGS_SQL + """
, hourly AS (
  SELECT zone, date_trunc('hour', event_ts) AS event_hour, COUNT(*) AS readings,
         SUM(TRY_CAST(average_speed AS DECIMAL(18,6))) AS speed_sum,
         COUNT(TRY_CAST(average_speed AS DECIMAL(18,6))) AS speeds
  FROM readings WHERE event_ts IS NOT NULL GROUP BY ALL
), typical AS (
  SELECT zone, hour(event_hour) AS hour_of_day,
         CAST(SUM(speed_sum) AS DOUBLE) / SUM(speeds) AS typical_speed_kmh
  FROM hourly GROUP BY ALL
), compared AS (
  SELECT h.zone, h.event_hour, h.readings,
         CAST(h.speed_sum AS DOUBLE) / h.speeds AS avg_speed_kmh, t.typical_speed_kmh
  FROM hourly h JOIN typical t
    ON h.zone IS NOT DISTINCT FROM t.zone AND hour(h.event_hour) = t.hour_of_day
)
SELECT *, avg_speed_kmh / typical_speed_kmh AS speed_ratio
FROM compared WHERE avg_speed_kmh < 0.8 * typical_speed_kmh
"""


def sensor_silent_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days without readings between two reporting days of a sensor."""
    return TR.sensor_silent_days(_landed(spark, tables_dir))


SENSOR_SILENT_DAYS_SQL = READINGS_SQL + """
, days AS (
  SELECT DISTINCT sensor_id, CAST(event_ts AS DATE) AS event_date FROM readings
  WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL
), paired AS (
  SELECT sensor_id,
         lag(event_date) OVER (PARTITION BY sensor_id ORDER BY event_date) AS last_day_before,
         event_date AS first_day_after
  FROM days
)
SELECT sensor_id, last_day_before, first_day_after,
       CAST(datediff('day', last_day_before, first_day_after) - 1 AS INTEGER) AS silent_days
FROM paired WHERE datediff('day', last_day_before, first_day_after) > 1
"""


def peak_congestion_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most congested clock hour of each zone and day."""
    return TR.peak_congestion_hour(_landed(spark, tables_dir))


PEAK_CONGESTION_HOUR_SQL = READINGS_SQL + """
, hourly AS (
  SELECT zone, date_trunc('hour', event_ts) AS event_hour,
         SUM(occupancy_rate) AS occ_sum, COUNT(occupancy_rate) AS occs
  FROM readings WHERE event_ts IS NOT NULL GROUP BY ALL
), scored AS (
  SELECT zone, CAST(event_hour AS DATE) AS event_date, event_hour,
         CAST(occ_sum AS DOUBLE) / occs AS avg_occupancy_rate,
         CAST(SUM(occ_sum) OVER d AS DOUBLE) / SUM(occs) OVER d AS day_avg_occupancy_rate,
         row_number() OVER (PARTITION BY zone, CAST(event_hour AS DATE)
                            ORDER BY CAST(occ_sum AS DOUBLE) / occs DESC NULLS LAST, event_hour)
           AS rn
  FROM hourly
  WINDOW d AS (PARTITION BY zone, CAST(event_hour AS DATE))
)
SELECT event_date, zone, CAST(hour(event_hour) AS INTEGER) AS peak_hour,
       avg_occupancy_rate AS peak_avg_occupancy_rate, day_avg_occupancy_rate
FROM scored WHERE rn = 1 AND avg_occupancy_rate IS NOT NULL
"""


def slowest_roads_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five roads with the lowest mean speed on each day."""
    return TR.slowest_roads_per_day(_landed(spark, tables_dir))


SLOWEST_ROADS_PER_DAY_SQL = READINGS_SQL + f"""
, daily AS (
  SELECT CAST(event_ts AS DATE) AS event_date, road_id, COUNT(*) AS readings,
         {SPEED_MEAN_SQL} AS avg_speed_kmh
  FROM readings WHERE road_id IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY avg_speed_kmh, road_id) AS rn
  FROM daily WHERE avg_speed_kmh IS NOT NULL
)
SELECT event_date, CAST(rn AS INTEGER) AS speed_rank, road_id, readings, avg_speed_kmh
FROM ranked WHERE rn <= 5
"""
