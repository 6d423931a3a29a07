"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables_dir) that returns a DataFrame; all but
the last return the columns of ``docs``.  Between stages the documents are written and
read again, so a lost executor never sends the work back to an earlier stage.

A row without a doc_id is no document and leaves in the first stage; a null text counts as
empty; an empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import exact_copies, packing, quality, secrets, simhash
from roadpulse.llm.byte_bpe import default_tokenizer
from roadpulse.llm.common import stored
from roadpulse.sources.tables import table_path


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from all labels."""
    measured = stored(quality.document_statistics(docs), "statistics")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    scores = quality.score(measured, quality.fit(measured, labels))
    return _only(docs, scores.where(F.col("score") >= quality.THRESHOLD))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, white space aside."""
    return _only(docs, exact_copies.exact_groups(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    return _only(docs, simhash.near_duplicates(docs).where("doc_id = component_id"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    cleaned = secrets.redact_documents(docs, secrets.train(secrets.training_examples(docs)))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("secret redaction", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a tables folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
