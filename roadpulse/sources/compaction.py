"""Gathering the small files of chosen days inside a raw layer.

Every landing adds files of its own, so a day that late readings keep touching
ends up in many small ones.  :func:`compact_days` rewrites just those days in
place.  Their lines are first copied to a staging folder; a run that stops while
it replaces a day therefore loses nothing, and the next one finishes its work.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from roadpulse.session import new_work_dir
from roadpulse.sources.files import last_run, mark_run, read_or_empty
from roadpulse.sources.raw_layer import BATCH, folder_runs, numbered_files, with_places

_LINE_SCHEMA = StructType([StructField(c, StringType()) for c in ("value", "date", "zone", BATCH)])
_STAGED_SCHEMA = StructType(
    [*_LINE_SCHEMA.fields, StructField("part", IntegerType()), StructField("place", LongType())]
)
_RUNS_SCHEMA = "date string, zone string, part int, shift long"


def _batch_name(run: int) -> str:
    return f"compacted-{run}"


def _lines_of(spark: SparkSession, root: str, dates: list[str]) -> DataFrame:
    reader = spark.read.schema(_LINE_SCHEMA).option("basePath", root)
    return reader.text(f"{root.rstrip('/')}/date={{{','.join(dates)}}}").select(*_LINE_SCHEMA.fieldNames())


def compact_days(
    spark: SparkSession, root: str, dates: Iterable[str], max_lines_per_file: int, staging: str
) -> list[str]:
    """Rewrite the date folders ``dates`` of the raw layer at ``root`` into the fewest files
    of at most ``max_lines_per_file`` lines; returns the dates rewritten.

    Lines are neither added, lost nor changed, and folders of other dates are not
    touched.  ``staging`` is a folder kept for this layer.  When a run stops
    halfway, the next one, whatever dates it is given, also completes the days
    left open: it takes their staged lines, and beside them what has landed
    there since.  No ingest may land into these dates while their folders are
    replaced.  Staged copies of finished runs may be deleted at any time.
    """
    staged, done = last_run(spark, f"{staging}/staged"), last_run(spark, f"{staging}/done")
    dates = set(dates)
    held = None
    if staged > done:
        copies = read_or_empty(spark, f"{staging}/lines/run={staged}", _STAGED_SCHEMA)
        dates |= {r.date for r in copies.select("date").distinct().collect()}
        held = copies.select(*_LINE_SCHEMA.fieldNames())
    if not dates:
        return []
    wanted = sorted(dates)
    lines = _lines_of(spark, root, wanted)
    if held is not None:
        rewritten = held.select("date", F.lit(_batch_name(staged)).alias(BATCH))
        known = held.select("date", BATCH).union(rewritten).distinct()
        lines = lines.join(known, ["date", BATCH], "left_anti").unionByName(held)

    run = staged + 1
    folder = ["date", "zone"]
    placed = with_places(lines, folder)
    placed.write.mode("overwrite").partitionBy("date").parquet(f"{staging}/lines/run={run}")
    mark_run(spark, f"{staging}/staged", run)
    copies = read_or_empty(spark, f"{staging}/lines/run={run}", _STAGED_SCHEMA)
    # Once stored, their size is known, so Spark joins them without shuffling the lines.
    stored_runs = new_work_dir(spark, "compact_days")
    folder_runs(copies, folder).write.partitionBy("date").parquet(stored_runs)
    runs = spark.read.schema(_RUNS_SCHEMA).parquet(stored_runs)
    for date in wanted:
        day = F.col("date") == date
        rows = numbered_files(copies.where(day), runs.where(day), folder, max_lines_per_file)
        _replace_day(rows, f"{root}/date={date}", run, max_lines_per_file)
    mark_run(spark, f"{staging}/done", run)
    return wanted


def _replace_day(lines: DataFrame, folder: str, run: int, max_lines: int) -> None:
    (
        lines.repartition("zone", "file")
        .select("value", "zone", F.lit(_batch_name(run)).alias(BATCH))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_lines)
        .partitionBy("zone", BATCH)
        .text(folder)
    )
