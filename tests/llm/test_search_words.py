"""Ranked search, importance resampling and Merkle fingerprints, against brute force."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from corpus import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from roadpulse.llm import fingerprints, lexical_search, resampling


def words(text):
    """The words of a text as a pattern states them."""
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def slow_search(texts, queries, count):
    held = [Counter(words(t)) for t in texts]
    sizes = [sum(c.values()) for c in held]
    documents, total = sum(n > 0 for n in sizes), sum(sizes)
    found = Counter(w for c in held for w in c)
    ranked = {}
    for number, query in enumerate(queries):
        scores = []
        for i, c in enumerate(held):
            norm = 25 + 75 * sizes[i] * documents // total
            scores.append((-sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * found[w] + 1)))
                * (10**9 * c[w] // (1000 * c[w] + 8 * norm)) for w in words(query) if c[w]
            ), i))
        ranked[number] = [(i, -s) for s, i in sorted(scores)[:count] if s < 0]
    return ranked


@pytest.mark.parametrize(("shard_entries", "block_bytes"), [(4_000_000, 8_000_000), (900, 200)])
def test_search_finds_the_best_documents(spark, monkeypatch, shard_entries, block_bytes):
    monkeypatch.setattr(lexical_search, "SHARD_ENTRIES", shard_entries)
    texts = [*ODD_TEXTS, *prose(300), *prose(40), "common " * 30] + [t + " common" for t in prose(80, 2)]
    queries = [*prose(12, 7), "common common words", None, "", "unheard of", texts[40]]
    table = documents(spark, queries).withColumnRenamed("doc_id", "query_id")
    table = table.union(table.where("query_id < 3"))
    rows = lexical_search.search(documents(spark, texts), table, 5, block_bytes).collect()
    found = {i: [] for i in range(len(queries))}
    for r in sorted(rows, key=lambda r: r.rank):
        found[r.query_id].append((r.doc_id, r.score))
        assert r.rank == len(found[r.query_id])
    assert found == slow_search(texts, queries, 5)


def test_no_accumulators_for_documents_that_can_not_catch_up():
    # Ten documents hold a rare word; all others hold only a frequent one.
    documents = 1000
    row = {
        "doc_ids": np.arange(documents).tobytes(), "lengths": np.full(documents, 10).tobytes(),
        "terms": [0, 1], "found": [10, documents],
        "places": np.concatenate([np.arange(10), np.arange(documents)]).astype(np.int32).tobytes(),
        "times": np.ones(10 + documents, np.int32).tobytes(),
    }
    shard = lexical_search.Shard(row, np.array([5000, 3]), documents, 10 * documents)
    places, scores = shard.best([(0, 1), (1, 1)], 5)
    assert places.tolist() == [0, 1, 2, 3, 4] and len(set(scores.tolist())) == 1
    everyone = shard.best([(1, 1)], 5)[1]
    assert scores[0] == 5000 * (everyone[0] // 3) + everyone[0]


def test_repeated_rows_take_one_rank(spark):
    texts = ["red apple", "red pear", "green pear", "blue plum"]
    docs = documents(spark, texts)
    queries = documents(spark, ["red apple pear"]).withColumnRenamed("doc_id", "query_id")
    rows = lexical_search.search(docs.union(docs.where("doc_id = 0")).coalesce(1), queries).collect()
    assert sorted((r.rank, r.doc_id) for r in rows) == [(1, 0), (2, 1), (3, 2)]


def test_searching_nothing(spark):
    docs = documents(spark, ["a b"])
    queries = docs.withColumnRenamed("doc_id", "query_id")
    assert lexical_search.search(docs.where("doc_id < 0"), queries).collect() == []
    assert lexical_search.search(docs, queries.where("query_id < 0")).collect() == []


@pytest.mark.parametrize("ngrams", [1, 3])
def test_runs_hash_like_their_own_bytes(ngrams):
    texts = [*ODD_TEXTS, *prose(5), "x" * 70_000 + " y " + "z" * 5000]
    split = [[w.encode() for w in words(t)] for t in texts]
    hashes, counts = resampling.run_hashes(split, ngrams)
    ends = np.cumsum(counts)
    for text, end, n in zip(split, ends, counts, strict=True):
        runs = [b" ".join(text[i : i + k]) for k in range(1, ngrams + 1) for i in range(len(text) - k + 1)]
        assert hashes[end - n : end].tolist() == [zlib.crc32(r) for r in runs]


def test_resampling_equals_its_definition(spark):
    texts = [*ODD_TEXTS, *prose(200), *["the same text " * 8] * 30]
    targets = prose(9, 5) + [None]
    buckets = 50
    drawn = resampling.resample(documents(spark, texts), documents(spark, targets), 20, buckets=buckets)
    features = [[zlib.crc32(w.encode()) % buckets for w in words(t)] for t in texts]
    ours = Counter(b for f in features for b in f)
    theirs = Counter(zlib.crc32(w.encode()) % buckets for t in targets for w in words(t))
    size, target = ours.total() + buckets, theirs.total() + buckets
    gain = [math.floor(1000 * math.log((theirs[b] + 1) * size / ((ours[b] + 1) * target))) for b in range(buckets)]
    expected = {}
    for i, f in enumerate(features):
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        number = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((number + 0.5) / 2**32))))
    order = sorted((-expected[i][2], i) for i, f in enumerate(features) if len(f) >= 20)
    ranks = {i: place + 1 for place, (_, i) in enumerate(order[: 20 * len(order) // 100])}
    found = {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in drawn.collect()}
    assert found == {i: (*e, ranks.get(i)) for i, e in expected.items()}


def test_resampling_empty_tables(spark):
    docs = documents(spark, ["a b c", None])
    none = docs.where("doc_id < 0")
    assert resampling.resample(none, docs).collect() == []
    assert {r["rank"] for r in resampling.resample(docs, none, percent=50, min_words=0).collect()} == {1, None}


def tree_rows(spark, texts):
    return {r.doc_id: r for r in fingerprints.fingerprint_with_next(documents(spark, texts)).collect()}


@pytest.mark.parametrize("first", [0, 1000, -3])
def test_next_documents_across_blocks(spark, first):
    texts = ODD_TEXTS + prose(30)
    docs = documents(spark, texts, first)
    # Ids with wide gaps, so that blocks are small and some are missing.
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") % 5 == 0, F.col("doc_id") * 7000).otherwise(F.col("doc_id")))
    order = sorted((r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect())
    rows = {r.doc_id: r for r in fingerprints.fingerprint_with_next(docs).collect()}
    assert len(rows) == len(texts)
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1], strict=True):
        assert (rows[doc_id].text, rows[doc_id].next_text) == (text, following)
    trees = {r.text: r.tree for r in rows.values()}
    assert all(r.next_tree == trees[r.next_text] for r in rows.values())


def test_roots_tell_texts_apart(spark):
    texts = ["a", "a ", "a\n", "\na", "a\n\n", "a\n\n\n", "a. b", "a.\nb", "a.\n\nb", "a.b", "", None, "a. b"]
    rows = tree_rows(spark, texts)
    roots = {}
    for i, text in enumerate(texts):
        roots.setdefault(rows[i].tree["hash"], set()).add(text or "")
    assert len(roots) == 11 and all(len(same) == 1 for same in roots.values())


def test_edits_are_measured_and_located(spark):
    text = "One, two, three.\nFour, five, six.\n\nSeven, eight.\nNine, ten, eleven.\nTwelve."
    pairs = [(text, text), (text, text.replace("ten", "zero")), (text, "Other words."), ("", "")]
    table = spark.createDataFrame(pairs, "a string, b string")
    table = table.select(*[fingerprints.merkle_tree(F.col(c)).alias(c) for c in "ab"])
    a, b = fingerprints.phrases(F.col("a")), fingerprints.phrases(F.col("b"))
    rows = table.select(
        fingerprints.likeness(a, b).alias("near"), fingerprints.first_difference(F.col("a"), F.col("b")).alias("at"),
        fingerprints.fingerprint(F.col("a")).alias("ours"), fingerprints.fingerprint(F.col("b")).alias("theirs"),
    ).collect()
    assert [round(r.near, 3) for r in rows] == [1, round(24 / 26, 3), 0, 1]
    assert [tuple(r["at"]) for r in rows] == [(0, 0), (2, 2), (1, 1), (0, 0)]
    assert [r.ours == r.theirs for r in rows] == [True, False, False, True]
    assert rows[0].ours.split(":")[1].count("/") == 1 and rows[0].ours.count(".") == 4


def test_fingerprints_of_small_tables(spark):
    assert tree_rows(spark, []) == {}
    alone = tree_rows(spark, ["only one"])
    assert alone[0].next_text == "only one"
    docs = documents(spark, ["twice", "twice"]).withColumn("doc_id", F.lit(4).cast("long"))
    assert [r.next_text for r in fingerprints.fingerprint_with_next(docs).collect()] == ["twice", "twice"]


def test_trees_use_no_python_workers(spark):
    plan = fingerprints.fingerprint_with_next(documents(spark, ["a"]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
