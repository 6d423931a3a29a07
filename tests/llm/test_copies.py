"""Exact and near-duplicate documents, against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from corpus import ODD_TEXTS, documents, prose

from roadpulse.llm import exact_copies, simhash
from roadpulse.llm.components import components

SPACE = re.compile(r"[\x20\x09-\x0D]")


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda content: b"same"])
def test_exact_groups_compare_content_even_where_digests_clash(spark, digest):
    texts = ODD_TEXTS + prose(20) + ["copy  of this"] * 50 + prose(20)
    rows = {r.doc_id: r for r in exact_copies.exact_groups(documents(spark, texts), digest, salts=4).collect()}
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(SPACE.sub("", text or ""), []).append((-len(text or ""), i))
    assert len(rows) == len(texts)
    for members in groups.values():
        for _, i in members:
            assert (rows[i].keep_id, rows[i].group_size) == (min(members)[1], len(members))
            assert rows[i].kept == (i == min(members)[1])


def test_one_of_repeated_rows_is_kept(spark):
    once = documents(spark, ["same text", "other", "same  text"])
    rows = exact_copies.exact_groups(once.union(once).union(once.where("doc_id = 0")), salts=2).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in rows) == [(0, 2, 5)] * 3 + [(1, 1, 2)] * 2 + [(2, 2, 5)] * 2
    assert sorted(r.doc_id for r in rows if r.kept) == [1, 2]


def slow_fingerprint(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_roots(points: np.ndarray, max_bits: int) -> np.ndarray:
    near = np.bitwise_count(points[:, None] ^ points[None]) <= max_bits
    labels = np.arange(len(points))
    while True:
        lower = np.array([labels[row].min() for row in near])
        if (lower == labels).all():
            return labels
        labels = lower


def test_near_duplicates_equal_brute_force(spark):
    base = prose(40, words=300)
    texts = ODD_TEXTS + base + [t + " end" for t in base[:20]] + [t.upper() for t in base[5:9]]
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    points = np.array([slow_fingerprint(t) for t in texts], np.uint64)
    assert [rows[i].fingerprint % (1 << 64) for i in range(len(texts))] == points.tolist()
    assert [rows[i].component_id for i in range(len(texts))] == slow_roots(points, 3).tolist()


@pytest.mark.parametrize("max_bits", [3, 4])
def test_vantage_point_shards_lose_no_link(spark, max_bits):
    rng = np.random.default_rng(5)
    points = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 2, False)) for _ in range(900)], np.uint64)
    points = np.unique(np.concatenate([points, rng.choice(points, 900) ^ flips]))
    table = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    links = simhash.near_links(table, max_bits, shard_points=100)
    roots = {r.node: r.root for r in components(links).collect()}
    signed = points.view(np.int64).tolist()
    groups = {}
    for p, label in zip(signed, slow_roots(points, max_bits).tolist(), strict=True):
        groups.setdefault(label, set()).add(roots.get(p, p))
    assert all(len(g) == 1 for g in groups.values())
    assert len(set().union(*groups.values())) == len(groups)


def test_components_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 103), (103, 101), (7, 7)]
    found = {(r.node, r.root) for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(1, 41)} | {(103, 100), (101, 100)}


def test_empty_tables_give_no_rows(spark):
    none = documents(spark, ["x"]).where("doc_id < 0")
    assert exact_copies.exact_groups(none).collect() == []
    assert simhash.near_duplicates(none).collect() == []
