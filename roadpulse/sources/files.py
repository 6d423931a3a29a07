"""File sinks for results: Parquet datasets and one-file JSON summaries."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from roadpulse.session import new_work_dir


def path_missing(error: AnalysisException) -> bool:
    """Whether a read failed because its path does not exist."""
    return "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet dataset at ``path``, or no rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return spark.createDataFrame([], schema)


_RUN_SCHEMA = StructType([StructField("run", IntegerType())])


def last_run(spark: SparkSession, marks: str) -> int:
    """The highest run marked under ``marks``, or 0."""
    found = read_or_empty(spark, marks, _RUN_SCHEMA)
    return found.agg(F.coalesce(F.max("run"), F.lit(0)).alias("run")).first()["run"]


def mark_run(spark: SparkSession, marks: str, run: int) -> None:
    """Note under ``marks`` that a run got this far."""
    spark.range(1).write.mode("overwrite").parquet(f"{marks}/run={run}")


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet dataset at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_parquet_by_date(
    df: DataFrame, path: str, dynamic: bool = False, date_column: str = "event_date"
) -> None:
    """Write a dataset partitioned by ``date_column``.

    By default every date folder is replaced.  With ``dynamic`` only the dates
    present in ``df`` are replaced and all other date folders are left as they
    were, which is what a refresh of selected days needs.
    """
    mode = "dynamic" if dynamic else "static"
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(date_column)
        .parquet(path)
    )


def write_single_json(df: DataFrame, path: str) -> None:
    """Replace the folder ``path`` with one JSON data file.

    Meant for one-row summaries: the rows are gathered into a single writing
    task, so the input must be small by construction.  ``repartition(1)``
    rather than ``coalesce(1)`` keeps the work that produces the rows spread
    over all tasks; only the finished rows move to the writer.
    """
    # By default the writer cuts timestamps to milliseconds.
    writer = df.repartition(1).write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    writer.mode("overwrite").json(path)


def replace_in_place(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Overwrite the dataset at ``path`` with ``df`` computed from that same path.

    Spark refuses to overwrite a path it is reading, so the result is first
    written in full as a dataset of its own under the shared checkpoint folder,
    which cuts its lineage to ``path``, and that copy then replaces ``path``.
    Nothing at ``path`` is touched before the copy is complete; if the job
    stops while replacing, the copy at the returned location holds the whole
    result and the replacement can be repeated from it.
    """
    staged = f"{new_work_dir(spark, 'staged')}/data"
    df.write.format(fmt).save(staged)
    spark.read.schema(df.schema).format(fmt).load(staged).write.mode("overwrite").format(
        fmt
    ).save(path)
    return staged
