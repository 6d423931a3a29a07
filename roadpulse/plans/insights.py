"""Reports that look for patterns in the landed readings of a tables folder:
congestion spells and forecasts, the spread of speeds, lasting changes, and
sensors that disagree with their peers.

DuckDB SQL of the same result sits beside each report that SQL can state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import congestion as CG
from roadpulse.operators import speeds as SP
from roadpulse.plans.readings import READINGS_SQL
from roadpulse.session import new_work_dir
from roadpulse.sources import tables as T


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = f"{new_work_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def congestion_spells(
    spark: SparkSession, tables_dir: str, threshold: float = CG.CONGESTED_PERCENT
) -> DataFrame:
    """When each zone was congested without a break, with start, end and peak."""
    return CG.congestion_spells(T.landed_readings(spark, tables_dir), threshold)


CONGESTION_SPELLS_SQL = READINGS_SQL + """
, hours AS (
  SELECT zone, date_trunc('hour', event_ts) AS h, AVG(occupancy_rate) AS m
  FROM readings WHERE event_ts IS NOT NULL GROUP BY 1, 2 HAVING AVG(occupancy_rate) >= 50
), numbered AS (
  SELECT *, epoch_us(h) // 3600000000 - row_number() OVER (PARTITION BY zone ORDER BY h) AS spell FROM hours
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY zone, spell ORDER BY m DESC, h) AS rn FROM numbered
)
SELECT zone, min(h) AS spell_start, max(h) + INTERVAL 1 HOUR AS spell_end,
       max(h) FILTER (WHERE rn = 1) AS peak_hour, max(m) AS peak_occupancy_rate
FROM ranked GROUP BY zone, spell
"""


def forecast_zone_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the last week's occupancy per zone and hour from the time before it,
    beside the occupancy measured."""
    hourly = _stored(CG.hourly_occupancy(T.landed_readings(spark, tables_dir)), "hourly-occupancy")
    return CG.backtest_forecast(hourly)


def speed_quantiles_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one speed summary per road and day, then answer each calendar month from
    the stored summaries."""
    summaries = _stored(SP.daily_speed_summaries(T.landed_readings(spark, tables_dir)), "speed-summaries")
    month = F.make_date(F.year("event_date"), F.month("event_date"), F.lit(1))
    return SP.speed_quantiles(summaries, month, "month")


def find_lasting_speed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since when each road has been faster or slower, and whether that lasts."""
    return SP.lasting_speed_changes(T.landed_readings(spark, tables_dir))


FIND_LASTING_SPEED_CHANGES_SQL = READINGS_SQL + """
, days AS (
  SELECT road_id, CAST(event_ts AS DATE) AS day, COUNT(*) AS n,
         CAST(SUM(CAST(average_speed AS DECIMAL(18,6))) AS DOUBLE) AS s
  FROM readings WHERE road_id IS NOT NULL AND average_speed IS NOT NULL AND event_ts IS NOT NULL
  GROUP BY 1, 2
), splits AS (
  SELECT c.road_id, c.day, COUNT(*) AS d,
         SUM(o.n) FILTER (WHERE o.day < c.day) AS b, SUM(o.n) FILTER (WHERE o.day >= c.day) AS a,
         SUM(o.s) FILTER (WHERE o.day < c.day) / b AS before, SUM(o.s) FILTER (WHERE o.day >= c.day) / a AS after,
         (after - before) ** 2 * a * b / (a + b) AS gain
  FROM days c JOIN days o USING (road_id)
  GROUP BY c.road_id, c.day
  HAVING COUNT(*) FILTER (WHERE o.day < c.day) >= 7 AND COUNT(*) FILTER (WHERE o.day >= c.day) >= 7
), best AS (
  SELECT * FROM splits QUALIFY row_number() OVER (PARTITION BY road_id ORDER BY gain DESC, day) = 1
), rests AS (
  SELECT x.road_id, SUM(o.n * (o.s / o.n - CASE WHEN o.day < x.day THEN x.before ELSE x.after END) ** 2) AS r
  FROM best x JOIN days o USING (road_id) GROUP BY x.road_id
)
SELECT road_id, day AS change_date, before AS speed_before, after AS speed_after,
       abs(after - before) >= 1 AND gain >= 50 * r / (d - 2) AS lasting
FROM best JOIN rests USING (road_id)
"""


def compare_sensors_with_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's mean speed and count beside those of other sensors on the same road
    at the same hour."""
    return SP.sensors_and_peers(T.landed_readings(spark, tables_dir))


COMPARE_SENSORS_WITH_PEERS_SQL = READINGS_SQL + """
, own AS (
  SELECT road_id, date_trunc('hour', event_ts) AS h, sensor_id, COUNT(*) AS n,
         SUM(CAST(average_speed AS DECIMAL(18,6))) AS speed, SUM(vehicle_count) AS vehicles
  FROM readings
  WHERE sensor_id IS NOT NULL AND road_id IS NOT NULL AND vehicle_count IS NOT NULL
    AND average_speed IS NOT NULL AND event_ts IS NOT NULL
  GROUP BY ALL
), pairs AS (
  SELECT a.sensor_id, a.road_id, a.h, any_value(a.n) AS n, any_value(a.speed) AS speed,
         any_value(a.vehicles) AS vehicles, CAST(SUM(b.speed) AS DOUBLE) / SUM(b.n) AS peer_speed,
         SUM(b.vehicles) / SUM(b.n) AS peer_vehicles
  FROM own a JOIN own b ON a.road_id = b.road_id AND a.h = b.h AND a.sensor_id <> b.sensor_id
  GROUP BY a.sensor_id, a.road_id, a.h
)
SELECT sensor_id, road_id, CAST(SUM(n) AS BIGINT) AS compared,
       CAST(SUM(speed) AS DOUBLE) / SUM(n) AS avg_speed_kmh, SUM(n * peer_speed) / SUM(n) AS peer_speed_kmh,
       SUM(vehicles) / SUM(n) AS avg_vehicle_count, SUM(n * peer_vehicles) / SUM(n) AS peer_vehicle_count
FROM pairs GROUP BY sensor_id, road_id
"""
