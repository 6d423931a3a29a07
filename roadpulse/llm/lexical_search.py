"""Ranked lexical search by accumulators, one query term at a time, rarest first.

Documents are indexed in shards: for each term of the queries, the documents that hold
it and how often.  A query adds the scores of its rarest term to one accumulator per
document, then those of the next.  Once all terms still to come could not lift an unseen
document to the score that the k-th best already has, no accumulator is created any more;
those that exist are still updated by every term, so the scores of the best are exact.
Statistics cover all documents, so the best of all shards are the best of the table.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.common import chunks, ship_package, stored, texts, utf8, words

# Entries of one shard's index held by a task: about 16 bytes each.
SHARD_ENTRIES = 4_000_000
# Query text searched in one pass over the documents; more queries take more passes.
BLOCK_BYTES = 8_000_000

INDEX_SCHEMA = (
    "documents long, words long, terms array<int>, found array<int>, "
    "doc_ids binary, lengths binary, places binary, times binary"
)
FOUND_SCHEMA = "query_id long, doc_id long, score long"
RANKED_SCHEMA = "query_id long, rank int, doc_id long, score long"


def query_blocks(queries: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[dict[int, Counter[bytes]]]:
    """The terms of each query, a bounded number of queries at a time."""
    rows = queries.select("query_id", "text").where("query_id IS NOT NULL").distinct().orderBy("query_id", "text")
    block: dict[int, Counter[bytes]] = {}
    held = 0
    for row in rows.toLocalIterator():
        if held > block_bytes and row.query_id not in block:
            yield block
            block, held = {}, 0
        text = (row.text or "").encode()
        block.setdefault(row.query_id, Counter()).update(words(text))
        held += len(text)
    if block:
        yield block


def index_documents(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Shards of an inverted index of ``docs`` over the terms in ``numbers``.

    A shard has one row: how many documents hold a word at all, the number of all their
    words, each term that occurs with its number of documents, and, sorted by term, the
    place of each such document in the shard and how often it holds the term.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        documents = entries = 0

        def flush() -> pa.RecordBatch:
            nonlocal held, documents, entries
            doc_ids, lengths, terms, places, times = map(np.concatenate, zip(*held, strict=True))
            order = np.argsort(terms, kind="stable")
            present, found = np.unique(terms, return_counts=True)
            held, documents, entries = [], 0, 0
            return pa.RecordBatch.from_pydict({
                "documents": [int((lengths > 0).sum())], "words": [int(lengths.sum())],
                "terms": [present.astype(np.int32)], "found": [found.astype(np.int32)],
                "doc_ids": [doc_ids.tobytes()], "lengths": [lengths.tobytes()],
                "places": [places[order].astype(np.int32).tobytes()],
                "times": [times[order].astype(np.int32).tobytes()],
            })

        for batch in batches:
            for rows in chunks(batch):
                found = [words(t) for t in utf8(rows.column("text"))]
                lengths = np.fromiter(map(len, found), np.int64, len(found))
                terms = map(numbers.get, chain.from_iterable(found), repeat(-1))
                terms = np.fromiter(terms, np.int64, int(lengths.sum()))
                keys = (terms * len(found) + np.repeat(np.arange(len(found)), lengths))[terms >= 0]
                keys, times = np.unique(keys, return_counts=True)
                doc_ids = rows.column("doc_id").to_numpy(False)
                held.append((doc_ids, lengths, keys // len(found), keys % len(found) + documents, times))
                documents, entries = documents + len(found), entries + len(found) + len(keys)
                if entries >= SHARD_ENTRIES:
                    yield flush()
        if held:
            yield flush()

    return texts(docs).mapInArrow(index, INDEX_SCHEMA)


class Shard:
    """One shard of the index, with the score that each term adds to each document."""

    def __init__(self, row: dict, weights: np.ndarray, documents: int, total_words: int):
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        lengths = np.frombuffer(row["lengths"], np.int64)
        found = np.array(row["found"], np.int64)
        ends = np.cumsum(found)
        self._parts = {t: slice(e - n, e) for t, n, e in zip(row["terms"], found.tolist(), ends.tolist(), strict=True)}
        self._places = np.frombuffer(row["places"], np.int32)
        times = np.frombuffer(row["times"], np.int32).astype(np.int64)
        size = 25 + 75 * lengths * documents // max(total_words, 1)
        gain = 1_000_000_000 * times // (1000 * times + 8 * size[self._places])
        self._scores = np.repeat(weights[row["terms"]], found) * gain
        _, first = np.unique(self.doc_ids, return_index=True)
        if len(first) < len(self.doc_ids):  # rows repeated under one id: one of them is found
            self._scores[~np.isin(self._places, first)] = 0
        self._most = {t: int(self._scores[part].max()) for t, part in self._parts.items()}

    def best(self, query: list[tuple[int, int]], count: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``count`` best documents, best first, for a query
        given as terms, rarest first, with how often it holds each."""
        query = [(term, times) for term, times in query if term in self._parts]
        to_come = sum(self._most[term] * times for term, times in query)
        totals = np.zeros(len(self.doc_ids), np.int64)
        survivors: np.ndarray | None = None
        for term, times in query:
            part = self._parts[term]
            places, scores = self._places[part], self._scores[part] * times
            if survivors is None:
                totals[places] += scores
            else:
                at = np.minimum(np.searchsorted(places, survivors), len(places) - 1)
                hit = places[at] == survivors
                totals[survivors[hit]] += scores[at[hit]]
            to_come -= self._most[term] * times
            if survivors is None and len(totals) > count:
                if to_come < np.partition(totals, -count)[-count]:
                    survivors = np.flatnonzero(totals)
        places = np.flatnonzero(totals)
        order = np.lexsort((self.doc_ids[places], -totals[places]))[:count]
        return places[order], totals[places[order]]


def _search_block(docs: DataFrame, queries: dict[int, Counter[bytes]], count: int) -> DataFrame:
    terms = sorted(set().union(*queries.values()))
    numbers = {term: i for i, term in enumerate(terms)}
    index = stored(index_documents(docs, numbers), "lexical-index")
    sums = index.agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()
    documents, total_words = sums["documents"] or 0, sums["words"] or 0
    # One number per term of the queries.
    found = np.zeros(len(terms), np.int64)
    per_term = index.select(F.inline(F.arrays_zip("terms", "found"))).groupBy("terms").agg(F.sum("found").alias("n"))
    for row in per_term.toLocalIterator():
        found[row["terms"]] = row["n"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in found.tolist()], np.int64)
    plans = {
        query_id: sorted(((numbers[t], n) for t, n in held.items()), key=lambda term: (found[term[0]], term[0]))
        for query_id, held in queries.items()
    }

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = Shard(batch.slice(i, 1).to_pylist()[0], weights, documents, total_words)
                best = [shard.best(plan, count) for plan in plans.values()]
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(list(plans), [len(places) for places, _ in best]),
                    "doc_id": shard.doc_ids[np.concatenate([places for places, _ in best])],
                    "score": np.concatenate([scores for _, scores in best]),
                })

    return index.mapInArrow(search, FOUND_SCHEMA)


def search(docs: DataFrame, queries: DataFrame, count: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``count`` highest-scoring documents of each query, best first.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` ``query_id`` and ``text``; other
    columns are not read.  Rows repeated under one doc_id all count in the statistics and
    take one rank.  Only documents that share a weighty word with a query
    are found, so null and empty texts, on either side, give no rows; neither does an
    empty table.  Equal scores rank by ascending doc_id.  Equal query rows count once;
    different texts under one query_id are one query.  Returns query_id, rank, doc_id, score.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = spark.createDataFrame([], FOUND_SCHEMA)
    for block in query_blocks(queries, block_bytes):
        found = found.unionByName(_search_block(docs, block, count))
    ranks = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    found = found.groupBy("query_id", "doc_id").agg(F.max("score").alias("score"))
    ranked = found.withColumn("rank", ranks).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "doc_id", "score")
