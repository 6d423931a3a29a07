"""The corpus operators applied to the tables of a folder, whole tables at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import (
    byte_bpe, exact_copies, fingerprints, language_model, lexical_search, neighbours, packing,
    quality, resampling, secrets, simhash, unigram, warc, wavelet,
)
from roadpulse.llm.common import stored
from roadpulse.session import new_work_dir
from roadpulse.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all token ids as wavelet shards, read them back, and list each
    document's place, length and checksum there."""
    folder = new_work_dir(spark, "wavelet")
    documents = _table(spark, tables_dir, "documents")
    shards = wavelet.write_token_shards(documents, folder, byte_bpe.default_tokenizer())
    return wavelet.read_token_shards(spark, folder, shards)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: one row per piece."""
    documents = _table(spark, tables_dir, "documents")
    return packing.pack_documents(documents, byte_bpe.default_tokenizer()).drop("ids")


def exact_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the copy of its exact-duplicate group that stays."""
    groups = exact_copies.exact_groups(_table(spark, tables_dir, "documents"))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and read every record back."""
    folder = new_work_dir(spark, "warc")
    warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    embeddings = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"), count=5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a quarter of the labels is held out of the training."""
    measured = stored(quality.document_statistics(_table(spark, tables_dir, "documents")), "statistics")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    scores = quality.score(measured, quality.fit(measured, labels))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment every document into pieces, decode them, and list sizes and digests."""
    model = unigram.default_model()
    pieces = unigram.encode_pieces(_table(spark, tables_dir, "documents"), model)
    return unigram.decode_pieces(pieces, model).select(
        "doc_id", "n_pieces", "score", F.crc32("ids").alias("ids_crc32"),
        F.length("text").cast("long").alias("decoded_chars"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document, by fixed patterns and by a field trained on them."""
    documents = _table(spark, tables_dir, "documents")
    field = secrets.train(secrets.training_examples(documents))
    found = secrets.find_secrets(documents, field)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, secrets.KINDS[:3])
    base = listed(F.filter("spans", lambda s: s.kind != "tagged"))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document under a model of six sevenths of them."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model, words = language_model.train(documents.where(~held_out))
    return language_model.score(documents, model, words).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = _table(spark, tables_dir, "benchmark").withColumnRenamed("item_id", "query_id")
    found = lexical_search.search(_table(spark, tables_dir, "documents"), items, count=10)
    return found.withColumnRenamed("query_id", "item_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, beside that of the same text with its last
    quarter taken from the next document."""
    rows = fingerprints.fingerprint_with_next(_table(spark, tables_dir, "documents"))
    chars, moved = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), chars - moved), F.col("next_text").substr(F.lit(1), moved))
    rows = rows.select("doc_id", "tree", "next_tree", chars.cast("long").alias("n_chars"), edited.alias("edited"))
    rows = rows.withColumn("edited_tree", fingerprints.merkle_tree(F.col("edited")))
    held = {name: fingerprints.phrases(F.col(name)) for name in ("tree", "edited_tree", "next_tree")}
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint(F.col("tree")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited_tree")).alias("edited_fingerprint"),
        fingerprints.likeness(held["tree"], held["edited_tree"]).alias("near_edited"),
        fingerprints.likeness(held["tree"], held["next_tree"]).alias("near_next"),
        fingerprints.first_difference(F.col("tree"), F.col("edited_tree")).alias("first_edit"),
    )


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the longer documents, preferring those that read like the benchmark."""
    return resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
