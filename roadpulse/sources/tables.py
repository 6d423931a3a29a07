"""Loading the project's tables from a folder of Parquet datasets.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet``: ``landed_readings``, ``traffic_messages``,
``road_segments`` and ``kpi_history``.  Each is read with its declared schema,
so a drifting file schema fails loudly instead of silently retyping a column,
and Catalyst prunes unused columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadpulse.schema import KPI_SCHEMA, LANDED_SCHEMA, MESSAGE_SCHEMA, ROAD_SCHEMA

LANDED_READINGS = "landed_readings"
TRAFFIC_MESSAGES = "traffic_messages"
ROAD_SEGMENTS = "road_segments"
KPI_HISTORY = "kpi_history"

TABLE_SCHEMAS: dict[str, StructType] = {
    LANDED_READINGS: LANDED_SCHEMA,
    TRAFFIC_MESSAGES: MESSAGE_SCHEMA,
    ROAD_SEGMENTS: ROAD_SCHEMA,
    KPI_HISTORY: KPI_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def landed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw layer as a table: folder values, file name and the eight fields."""
    return load_table(spark, tables_dir, LANDED_READINGS)


def traffic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the reading topic: partition, offset, arrival time, raw bytes."""
    return load_table(spark, tables_dir, TRAFFIC_MESSAGES)


def road_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hand-maintained road list."""
    return load_table(spark, tables_dir, ROAD_SEGMENTS)


def kpi_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The append-only zone-hour KPI history."""
    return load_table(spark, tables_dir, KPI_HISTORY)
