"""Means kept current from the message stream.

Instead of recomputing all history every hour, a streaming aggregation keeps
per-key sums and non-null counts in Spark's state store and, after each
micro-batch, emits the keys that changed (update mode).  Each batch's changed
rows are written to a *changelog* folder named after the batch id; writing a
batch again replaces its own folder, so a batch replayed after a failure never
counts twice.  The current table is the latest changelog row per key; a
periodic snapshot of it (:func:`snapshot_changelog`) keeps that read bounded
on a stream that runs for years.

Without a watermark every accepted message counts however late it is, and the
state keeps one row per key forever (one per zone-hour, say).  With a
watermark, state for old windows is dropped and messages later than the
watermark are ignored.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from roadpulse import functions as RF
from roadpulse.operators import means as M
from roadpulse.operators import routing as RT
from roadpulse.operators.readings import run_time
from roadpulse.schema import ALL_ZONES, KPI_KEY, KPI_SCHEMA, MESSAGE_SCHEMA
from roadpulse.session import ensure_rdd_checkpoint_dir
from roadpulse.sources import sql_tables as SQL
from roadpulse.sources.files import read_or_empty

BATCH_ID = "batch_id"


def _readings(messages: DataFrame) -> DataFrame:
    return RT.accepted_readings(messages)


def hourly_kpi_sums(messages: DataFrame) -> DataFrame:
    """Running sums per zone and written clock hour of routable messages."""
    readings = _readings(messages).withColumn("event_hour", RF.event_hour("event_time"))
    return M.measure_sums(readings, ["zone", "event_hour"])


def daily_zone_sums(messages: DataFrame) -> DataFrame:
    """Running count and occupancy sums per written event day and zone."""
    readings = _readings(messages).withColumn("event_date", RF.event_date("event_time"))
    return M.measure_sums(readings, ["event_date", "zone"], [M.VOLUME, M.OCCUPANCY])


def daily_road_sums(messages: DataFrame) -> DataFrame:
    """Running speed sums per written event day and road."""
    readings = _readings(messages).withColumn("event_date", RF.event_date("event_time"))
    return M.measure_sums(readings, ["event_date", "road_id"], [M.SPEED])


def overall_occupancy_sums(messages: DataFrame) -> DataFrame:
    """Running occupancy sum over all routable messages (one row)."""
    return M.measure_sums(_readings(messages), [], [M.OCCUPANCY])


def watermarked_hourly_kpi_sums(messages: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Running sums per zone and clock hour, ignoring messages whose event time
    is more than ``lateness`` behind the latest event time seen.

    Watermarks need an instant, so the written wall-clock time is read as UTC
    for the watermark; the output hour stays the written wall-clock hour.  Routable
    messages always have one.  A filter on it would be pushed below the decoding and
    parse every message again for each part of the expression.
    """
    readings = _readings(messages)
    ts = RF.wall_clock("event_time")
    timed = readings.select(
        "*",
        RF.hour_start(ts).alias("event_hour"),
        F.timestamp_micros(RF.utc_micros(ts)).alias("event_instant"),
    )
    windowed = timed.withWatermark("event_instant", lateness)
    return M.measure_sums(
        windowed, ["zone", F.window("event_instant", "1 hour").alias("hour_window"), "event_hour"]
    ).drop("hour_window")


def start_changelog(
    sums: DataFrame,
    changelog: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    output_mode: str = "update",
    query_name: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation, writing each batch's changed rows to
    ``changelog/batch_id=<n>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changelog}/{BATCH_ID}={batch_id}")

    writer = (
        sums.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _latest_per_key(rows: DataFrame, schema: StructType, keys: Sequence[str]) -> DataFrame:
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = F.max(F.struct(F.col(BATCH_ID), *[F.col(c) for c in values]))
    return rows.groupBy(*keys).agg(latest.alias("_latest")).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in values]
    )


def _with_batch(schema: StructType, column: str = BATCH_ID) -> StructType:
    return StructType([*schema.fields, StructField(column, IntegerType())])


SNAPSHOT_UPTO = "upto"


def latest_snapshot(spark: SparkSession, snapshots: str) -> int | None:
    """Highest batch id covered by a snapshot under ``snapshots``, if any."""
    found = read_or_empty(spark, snapshots, StructType([StructField(SNAPSHOT_UPTO, IntegerType())]))
    return found.agg(F.max(SNAPSHOT_UPTO).alias("m")).first()["m"]


def _current_rows(
    spark: SparkSession, changelog: str, schema: StructType, snapshots: str | None
) -> DataFrame:
    rows = read_or_empty(spark, changelog, _with_batch(schema))
    if snapshots is None:
        return rows
    upto = latest_snapshot(spark, snapshots)
    if upto is None:
        return rows
    snapshot = (
        read_or_empty(spark, snapshots, _with_batch(schema, SNAPSHOT_UPTO))
        .where(F.col(SNAPSHOT_UPTO) == upto)
        .withColumnRenamed(SNAPSHOT_UPTO, BATCH_ID)
    )
    return rows.where(F.col(BATCH_ID) > upto).unionByName(snapshot)


def read_changelog(
    spark: SparkSession,
    changelog: str,
    schema: StructType,
    keys: Sequence[str],
    snapshots: str | None = None,
) -> DataFrame:
    """The current table: for each key, its row from the latest batch.

    With ``snapshots``, the newest snapshot stands in for every batch it covers,
    and only later batch folders of the changelog are read.
    """
    return _latest_per_key(_current_rows(spark, changelog, schema, snapshots), schema, keys)


def snapshot_changelog(
    spark: SparkSession,
    changelog: str,
    snapshots: str,
    schema: StructType,
    keys: Sequence[str],
) -> int | None:
    """Write the current table as a snapshot covering every batch so far.

    Readers given ``snapshots`` then skip the batch folders it covers, so
    reading the current table costs one snapshot plus recent batches however
    long the stream has run.  The stream may keep running: batches after the
    covered one are left to readers.  The snapshot goes to its own folder
    ``upto=<batch id>``; batch folders are left in place.  Returns the batch id
    covered, or None before the first batch.
    """
    rows = _current_rows(spark, changelog, schema, snapshots)
    upto = rows.agg(F.max(BATCH_ID).alias("m")).first()["m"]
    if upto is None:
        return None
    current = _latest_per_key(rows.where(F.col(BATCH_ID) <= upto), schema, keys)
    current.write.mode("overwrite").parquet(f"{snapshots}/{SNAPSHOT_UPTO}={upto}")
    return upto


def hourly_kpis(current_sums: DataFrame) -> DataFrame:
    """Zone-hour means from current sums."""
    return M.finish_means(current_sums, ["zone", "event_hour"])


def daily_zone_means(current_sums: DataFrame) -> DataFrame:
    """Daily zone volume and congestion means from current sums."""
    return M.finish_means(current_sums, ["event_date", "zone"], [M.VOLUME, M.OCCUPANCY])


def daily_road_speed(current_sums: DataFrame) -> DataFrame:
    """Daily road speed means from current sums."""
    return M.finish_means(current_sums, ["event_date", "road_id"], [M.SPEED])


def overall_occupancy(current_sums: DataFrame) -> DataFrame:
    """The one-row all-history mean occupancy labelled ``ALL``; null before any
    message has arrived.  A global aggregate always yields exactly one row."""
    return current_sums.agg(F.max(M.mean_column(M.OCCUPANCY)).alias("avg_occupancy_rate")).select(
        "avg_occupancy_rate", F.lit(ALL_ZONES).alias("zone")
    )


# --- a serving table of finished zone-hour means ---------------------------------------

SERVING_DAY = "event_date"
SERVING_SCHEMA = StructType([*KPI_SCHEMA.fields, StructField(SERVING_DAY, DateType())])


def serving_table(name: str, url: str | None = None, properties: dict | None = None) -> SQL.SqlTable:
    """A SQL table for :func:`publish_hourly_kpis`, stored by day."""
    return SQL.SqlTable(name, url, dict(properties or {}), SERVING_DAY)


def publish_hourly_kpis(
    spark: SparkSession,
    changelog: str,
    table: SQL.SqlTable,
    progress: str,
    at: _dt.datetime | None = None,
    snapshots: str | None = None,
) -> int:
    """Bring a serving table of zone-hour means up to date with the changelog of
    :func:`hourly_kpi_sums`; returns how many rows changed.

    Only days with a zone-hour that changed since the last publishing are
    computed and replaced.  A row whose means changed is stamped with this run's
    time; every other row keeps its values and its time.  ``progress`` is a
    folder that notes the last batch published: it is written after the table,
    so a run that stops midway is made up for by the next one, and publishing
    without new messages changes nothing.  Whole days are computed from the
    changelog, never from the table, so a day lost in a crash comes back.
    """
    schema = hourly_kpi_sums(spark.createDataFrame([], MESSAGE_SCHEMA)).schema
    SQL.ensure_table(spark, table, SERVING_SCHEMA)
    rows = _current_rows(spark, changelog, schema, snapshots)
    upto = rows.agg(F.max(BATCH_ID).alias("m")).first()["m"]
    published = latest_snapshot(spark, progress)
    if upto is None or upto == published:
        return 0
    day = F.to_date("event_hour").alias(SERVING_DAY)
    recent = rows.where(F.col(BATCH_ID) > (-1 if published is None else published))
    touched = recent.select(day).distinct()
    current = hourly_kpis(_latest_per_key(rows.where(F.col(BATCH_ID) <= upto), schema, KPI_KEY))
    current = current.select("*", day).join(touched, SERVING_DAY, "left_semi")
    stored = SQL.read_table(spark, table).join(touched, SERVING_DAY, "left_semi")

    new, old = current.alias("new"), stored.alias("old")
    same = F.lit(True)
    for mean in M.MEAN_NAMES.values():
        same = same & F.col(f"new.{mean}").eqNullSafe(F.col(f"old.{mean}"))
    keys = [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in KPI_KEY]
    stamp = F.lit(run_time(at)).cast("timestamp")
    kept = F.when(same, F.col("old.processing_time"))
    merged = new.join(old, keys, "left").select(
        "new.*", F.coalesce(kept, stamp).alias("processing_time"), kept.isNull().alias("changed")
    )
    ensure_rdd_checkpoint_dir(spark)
    merged = merged.checkpoint(eager=True)
    SQL.replace_days(merged.drop("changed"), table)
    spark.range(1).write.mode("overwrite").parquet(f"{progress}/{SNAPSHOT_UPTO}={upto}")
    return merged.where("changed").count()
