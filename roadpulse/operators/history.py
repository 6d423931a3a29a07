"""Operators on the append-only zone-hour KPI history.

Each hourly run appends one row per zone-hour it saw, stamped with the run
time, so a zone-hour reappears in every run with values drifting as late
readings arrive; a retried append can also write a run's rows twice.

Picking one row per key is done with ``max``/``min`` over a struct whose
fields are the ordering.  Spark aggregates that partially on the map side, so
no task holds all rows of a busy key; struct buffers run as a sort-based
aggregation, which spills instead of running out of memory.  In struct
ordering a null field sorts first, so ``max`` prefers known values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.schema import KPI_KEY, KPI_SCHEMA

KPI_COLUMNS = tuple(f.name for f in KPI_SCHEMA.fields)
KPI_VALUES = tuple(c for c in KPI_COLUMNS if c not in KPI_KEY)


def kpi_history_dedup(history: DataFrame) -> DataFrame:
    """Distinct history rows (nulls equal), with the number of copies of each."""
    return history.groupBy(*KPI_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def kpi_revisions(history: DataFrame) -> DataFrame:
    """Per zone-hour: runs, first and latest published mean count, and revision.

    Among rows sharing the first (or latest) run time, the greatest mean count
    is taken.
    """
    count = F.col("avg_vehicle_count")
    first = F.min(
        F.struct(
            F.col("processing_time").alias("run"),
            count.isNull().alias("unknown"),
            (-count).alias("negated"),
        )
    )
    latest = F.max(
        F.struct(
            F.col("processing_time").alias("run"),
            count.isNotNull().alias("known"),
            count.alias("value"),
        )
    )
    per_key = history.groupBy(*KPI_KEY).agg(
        F.count_distinct("processing_time").alias("runs"),
        first.alias("_first"),
        latest.alias("_latest"),
    )
    first_value = -F.col("_first").getField("negated")
    latest_value = F.col("_latest").getField("value")
    return per_key.select(
        *KPI_KEY,
        "runs",
        first_value.alias("first_avg_vehicle_count"),
        latest_value.alias("latest_avg_vehicle_count"),
        (latest_value - first_value).alias("revision"),
    )


def _latest_row(rows: DataFrame, rank: list) -> DataFrame:
    ranked = [r.alias(f"_rank{i}") for i, r in enumerate(rank)]
    best = F.max(F.struct(*ranked, *[F.col(c).alias(f"_{c}") for c in KPI_VALUES]))
    return rows.groupBy(*KPI_KEY).agg(best.alias("_best")).select(
        *KPI_KEY, *[F.col("_best").getField(f"_{c}").alias(c) for c in KPI_VALUES]
    )


def latest_kpi_snapshot(history: DataFrame) -> DataFrame:
    """One row per zone-hour: the row of the latest run.

    Ties between distinct rows of that run go to the greatest mean count, then
    the greatest known mean speed, then the greatest mean occupancy.
    """
    rank = [
        F.col("processing_time"),
        F.col("avg_vehicle_count"),
        F.col("avg_speed_kmh"),
        F.col("avg_occupancy_rate"),
    ]
    return _latest_row(history, rank)


def split_superseded(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(current, superseded)`` rows: superseded ones have a row of the same zone-hour from
    a later run.  A zone-hour has one row per run, so its window stays small."""
    latest = F.max("processing_time").over(Window.partitionBy(*KPI_KEY))
    rows = history.withColumn("_latest", latest)
    old = F.col("processing_time") < F.col("_latest")
    return rows.where(~old).drop("_latest"), rows.where(old).drop("_latest")


def upsert_kpis(table: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge ``fresh`` zone-hour rows into a serving ``table`` keyed by zone-hour.

    A key with a fresh row takes it in full; other stored rows stay unchanged;
    keys match exactly, null equal to null.  Written as a union and one keyed
    aggregation rather than a full outer join, so it shuffles each side once
    and merging the same rows twice changes nothing.  ``fresh`` must hold one
    row per key.
    """
    tagged = table.select(*KPI_COLUMNS, F.lit(0).alias("_fresh")).unionByName(
        fresh.select(*KPI_COLUMNS, F.lit(1).alias("_fresh"))
    )
    return _latest_row(tagged, [F.col("_fresh")]).select(*KPI_COLUMNS)
