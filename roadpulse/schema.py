"""Declared schemas of the road-sensor data model.

A *reading* is one observation of one sensor on one road: how many vehicles
passed, their mean speed (km/h, two decimals) and the lane occupancy
(percent).  Readings travel as JSON *messages* on a broker topic, are landed as
JSON lines under ``date=<day>/zone=<zone>/`` folders (the *raw layer*), and are
summarised into daily, hourly and all-time means.

Every field is nullable: sensors drop values, and a mistyped value becomes null
instead of failing a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The eight fields of a reading, in the order they are published.
READING_FIELDS = (
    "sensor_id",
    "road_id",
    "road_type",
    "zone",
    "vehicle_count",
    "average_speed",
    "occupancy_rate",
    "event_time",
)

READING_SCHEMA = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("road_id", StringType()),
        StructField("road_type", StringType()),
        StructField("zone", StringType()),
        StructField("vehicle_count", IntegerType()),
        StructField("average_speed", DoubleType()),
        StructField("occupancy_rate", IntegerType()),
        StructField("event_time", StringType()),
    ]
)

# A record of the reading topic, with the broker's own coordinates.
MESSAGE_SCHEMA = StructType(
    [
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("arrival_time", TimestampType()),
        StructField("value", BinaryType()),
    ]
)

# A message set aside by ingest, with the reason it could not be routed.
QUARANTINE_SCHEMA = StructType(
    [
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("arrival_time", TimestampType()),
        StructField("reason", StringType()),
        StructField("value", BinaryType()),
    ]
)

# The raw layer read back with its folder values and the file each line is in.
LANDED_SCHEMA = StructType(
    [
        StructField("landed_date", StringType()),
        StructField("landed_zone", StringType()),
        StructField("file_name", StringType()),
        *READING_SCHEMA.fields,
    ]
)

# The hand-maintained road list.
ROAD_SCHEMA = StructType(
    [
        StructField("road_id", StringType()),
        StructField("road_type", StringType()),
        StructField("zone", StringType()),
        StructField("road_name", StringType()),
    ]
)

# One row of the zone-hour KPI table, as appended by each hourly run.
KPI_SCHEMA = StructType(
    [
        StructField("zone", StringType()),
        StructField("event_hour", TimestampNTZType()),
        StructField("avg_vehicle_count", DoubleType()),
        StructField("avg_speed_kmh", DoubleType()),
        StructField("avg_occupancy_rate", DoubleType()),
        StructField("processing_time", TimestampType()),
    ]
)

KPI_KEY = ("zone", "event_hour")

# Names of the serving tables that the daily refresh replaces.
ZONE_VOLUME_TABLE = "traffic_by_zone_date"
ROAD_SPEED_TABLE = "traffic_by_route_date"
ZONE_CONGESTION_TABLE = "traffic_by_congestion_date"
KPI_TABLE = "traffic_kpis"

# The topic readings are published to.
READING_TOPIC = "traffic-events"

# Routing reject reasons, in the order they are tested.
NOT_JSON_OBJECT = "not_json_object"
BAD_EVENT_TIME = "bad_event_time"
MISSING_ZONE = "missing_zone"

# Label of the one-row all-history summary.
ALL_ZONES = "ALL"
