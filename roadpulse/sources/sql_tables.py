"""SQL tables that serve results to dashboards.

A :class:`SqlTable` is either a table in a database reached over JDBC (the
production case, e.g. PostgreSQL) or a table of the Spark catalog.  Jobs only
replace, append to and read tables, so both kinds behave the same to them.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadpulse.session import new_work_dir


@dataclass(frozen=True)
class SqlTable:
    """Where a SQL table lives.

    ``url`` and ``properties`` (user, password, driver) address a JDBC
    database; without ``url`` the table is ``name`` in the Spark catalog.
    ``day_column`` names the date column by which a catalog table is stored, so
    that :func:`replace_days` writes nothing but the days it is given.
    """

    name: str
    url: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    day_column: str | None = None

    def in_database(self, database: str) -> SqlTable:
        """The same table name in another catalog database or JDBC schema."""
        return replace(self, name=f"{database}.{self.name.split('.')[-1]}")


# Most concurrent connections a write opens to a JDBC database; a result with
# more partitions is coalesced to this many writers.
JDBC_WRITERS = 8


# Whether an overwrite of a partitioned table replaces all of it ("static") or only the
# partitions it writes ("dynamic").  Spark takes this from the session for catalog tables.
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def _jdbc_properties(table: SqlTable) -> dict[str, str]:
    props = {"numPartitions": str(JDBC_WRITERS), "batchsize": "10000"}
    props.update(table.properties)
    return props


def _save(df: DataFrame, table: SqlTable, mode: str) -> None:
    """Write a catalog table; each day is written by one task, so it has one file."""
    if table.day_column:
        df = df.repartition(table.day_column)
    writer = df.write.mode(mode)
    if table.day_column:
        writer = writer.partitionBy(table.day_column)
    writer.saveAsTable(table.name)


def replace_table(df: DataFrame, table: SqlTable) -> None:
    """Replace the table's rows with ``df``; rows from before are gone.

    Over JDBC the table is truncated rather than dropped, so its definition,
    indexes and grants (dashboards read it) survive the refresh.
    """
    if table.url:
        props = {"truncate": "true", **_jdbc_properties(table)}
        df.write.mode("overwrite").jdbc(table.url, table.name, properties=props)
    else:
        _save(df, table, "overwrite")


def append_table(df: DataFrame, table: SqlTable) -> None:
    """Append ``df`` to the table, creating it if needed; stored rows are kept."""
    if table.url:
        df.write.mode("append").jdbc(table.url, table.name, properties=_jdbc_properties(table))
    else:
        _save(df, table, "append")


def ensure_table(spark: SparkSession, table: SqlTable, schema: StructType) -> None:
    """Create the table without rows unless it exists."""
    append_table(spark.createDataFrame([], schema), table)


def replace_days(df: DataFrame, table: SqlTable) -> None:
    """Replace the rows of every day that ``df`` holds; other days stay as they are.

    A catalog table is stored by ``table.day_column``, and only the folders of
    those days are written.  Over JDBC, Spark can only append to a table or
    replace it, so the stored rows of the other days are first copied, together
    with the new ones, into a dataset under the shared checkpoint folder, which
    then replaces the table.  Either way ``df`` may be computed from the table
    itself only if its lineage was cut before.
    """
    spark, day = df.sparkSession, table.day_column
    if not day:
        raise ValueError(f"table {table.name} has no day column")
    stored = read_table(spark, table)
    if table.url:
        staged = f"{new_work_dir(spark, 'replace_days')}/rows"
        kept = stored.join(df.select(day).distinct(), day, "left_anti")
        kept.unionByName(df).write.parquet(staged)
        replace_table(spark.read.parquet(staged), table)
    else:
        before = spark.conf.get(_OVERWRITE_MODE)
        spark.conf.set(_OVERWRITE_MODE, "dynamic")
        try:
            df.repartition(day).select(*stored.columns).write.mode("overwrite").insertInto(table.name)
        finally:
            spark.conf.set(_OVERWRITE_MODE, before)


def read_table(spark: SparkSession, table: SqlTable) -> DataFrame:
    """The table's current rows."""
    if table.url:
        return spark.read.jdbc(table.url, table.name, properties=_jdbc_properties(table))
    return spark.table(table.name)


def create_catalog_database(spark: SparkSession, name: str, location: str) -> str:
    """Create a Spark catalog database whose tables are stored under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
