"""Reports over the records of the reading topic in a tables folder.

The topic table holds what a stream reader of the topic receives: partition,
offset, broker append time and the raw message bytes.  These reports decode,
route and count messages in one batch; :mod:`roadpulse.streaming` does the same
continuously.  DuckDB SQL of the same results sits beside each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import routing as RT
from roadpulse.sources import tables as T

# DuckDB: messages with their text (null unless valid UTF-8), the text when it
# is one JSON object, the event time text when it is a JSON string, and the
# routing outcome with the same rules as the Spark code.
MESSAGES_SQL = r"""
WITH texts AS (
  SELECT kafka_partition, kafka_offset, arrival_time, TRY(decode(value)) AS text
  FROM traffic_messages
), docs AS (
  SELECT *, CASE WHEN text IS NOT NULL AND json_valid(text) AND json_type(text) = 'OBJECT'
                 THEN text END AS obj
  FROM texts
), timed AS (
  SELECT *,
         CASE WHEN json_type(obj, '$.event_time') = 'VARCHAR'
              THEN json_extract_string(obj, '$.event_time') END AS et
  FROM docs
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(et,
                '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
              THEN TRY_CAST(replace(regexp_extract(et,
                '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?'), 'T', ' ') AS TIMESTAMP)
         END AS event_ts
  FROM timed
), messages AS (
  SELECT *,
         CASE WHEN obj IS NULL THEN 'not_json_object'
              WHEN event_ts IS NULL THEN 'bad_event_time'
              WHEN json_type(obj, '$.zone') IS NULL THEN 'missing_zone' END AS reason
  FROM parsed
)
"""

# DuckDB: one declared reading field read with its JSON kind.
_STRING_FIELD = (
    "CASE WHEN json_type(obj, '$.{f}') = 'VARCHAR' THEN json_extract_string(obj, '$.{f}') END"
)
_INT_FIELD = (
    "CASE WHEN json_type(obj, '$.{f}') IN ('UBIGINT', 'BIGINT')"
    " THEN TRY_CAST(json_extract(obj, '$.{f}') AS INTEGER) END"
)
_NUMBER_FIELD = (
    "CASE WHEN json_type(obj, '$.{f}') IN ('UBIGINT', 'BIGINT', 'DOUBLE')"
    " THEN TRY_CAST(json_extract(obj, '$.{f}') AS DOUBLE) END"
)
_FIELD_SQL = {
    "sensor_id": _STRING_FIELD,
    "road_id": _STRING_FIELD,
    "road_type": _STRING_FIELD,
    "zone": _STRING_FIELD,
    "vehicle_count": _INT_FIELD,
    "average_speed": _NUMBER_FIELD,
    "occupancy_rate": _INT_FIELD,
    "event_time": _STRING_FIELD,
}
DECODED_COLUMNS_SQL = ",\n       ".join(
    f"{sql.format(f=name)} AS {name}" for name, sql in _FIELD_SQL.items()
)
_FITS = " AND ".join(
    f"(json_type(obj, '$.{name}') IS NULL OR json_type(obj, '$.{name}') = 'NULL'"
    f" OR {sql.format(f=name)} IS NOT NULL)"
    for name, sql in _FIELD_SQL.items()
)


def decode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded into the eight declared fields, with ``corrupt``."""
    return RT.decode_readings(T.traffic_messages(spark, tables_dir))


DECODE_READINGS_SQL = MESSAGES_SQL + f"""
SELECT kafka_partition, kafka_offset,
       {DECODED_COLUMNS_SQL},
       obj IS NULL OR NOT ({_FITS}) AS corrupt
FROM messages
"""


def with_routing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing date and zone of every message, from its own content."""
    return RT.with_routing_keys(T.traffic_messages(spark, tables_dir))


WITH_ROUTING_KEYS_SQL = MESSAGES_SQL + """
SELECT kafka_partition, kafka_offset, CAST(event_ts AS DATE) AS date,
       CASE WHEN json_type(obj, '$.zone') = 'VARCHAR' THEN json_extract_string(obj, '$.zone')
            WHEN json_type(obj, '$.zone') <> 'NULL' THEN CAST(json_extract(obj, '$.zone') AS VARCHAR)
       END AS zone
FROM messages
"""


def split_routable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with ``accepted`` and its reject ``reason``."""
    return RT.split_routable(T.traffic_messages(spark, tables_dir))


SPLIT_ROUTABLE_SQL = MESSAGES_SQL + """
SELECT kafka_partition, kafka_offset, reason IS NULL AS accepted, reason FROM messages
"""


def reject_counts_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per UTC arrival day and reason, with their share."""
    return RT.reject_counts_by_reason(T.traffic_messages(spark, tables_dir))


REJECT_COUNTS_BY_REASON_SQL = MESSAGES_SQL + """
, daily AS (
  SELECT CAST(timezone('UTC', arrival_time) AS DATE) AS arrival_date, reason FROM messages
)
SELECT arrival_date, reason, COUNT(*) AS rejected,
       COUNT(*) / (SELECT COUNT(*) FROM daily d WHERE d.arrival_date = r.arrival_date) AS share
FROM daily r WHERE reason IS NOT NULL
GROUP BY arrival_date, reason
"""


def event_lateness_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: messages, those that arrived on a later day, largest delay."""
    return RT.event_lateness_by_day(T.traffic_messages(spark, tables_dir))


EVENT_LATENESS_BY_DAY_SQL = MESSAGES_SQL + """
SELECT CAST(event_ts AS DATE) AS event_date, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE CAST(timezone('UTC', arrival_time) AS DATE) > CAST(event_ts AS DATE))
         AS late_day_messages,
       MAX(epoch_us(timezone('UTC', arrival_time)) - epoch_us(event_ts)) / 1e6
         AS max_lateness_seconds
FROM messages WHERE reason IS NULL
GROUP BY 1
"""


def hourly_kpis_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-hour means of routable messages in one batch over the topic."""
    return RT.hourly_kpis_from_messages(T.traffic_messages(spark, tables_dir))


HOURLY_KPIS_FROM_MESSAGES_SQL = MESSAGES_SQL + f"""
, readings AS (
  SELECT {DECODED_COLUMNS_SQL}, event_ts FROM messages WHERE reason IS NULL
)
SELECT zone, date_trunc('hour', event_ts) AS event_hour, COUNT(*) AS messages,
       AVG(vehicle_count) AS avg_vehicle_count,
       CAST(SUM(TRY_CAST(average_speed AS DECIMAL(18,6))) AS DOUBLE)
         / COUNT(TRY_CAST(average_speed AS DECIMAL(18,6))) AS avg_speed_kmh,
       AVG(occupancy_rate) AS avg_occupancy_rate
FROM readings GROUP BY zone, event_hour
"""
