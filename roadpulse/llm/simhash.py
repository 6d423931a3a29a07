"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint sums up a document's word shingles in 64 bits; similar documents
differ in few bits.  Fingerprints within ``max_bits`` are found with trees over
Hamming distance: a node keeps a vantage point and a radius, points within the
radius lie on one side and the rest on the other, and the triangle inequality
tells which sides a search must enter.

Two fingerprints at most k bits apart have a half (32 bits) in which they are at
most k // 2 apart.  There is one tree for each half, with that much smaller search
radius, so that far fewer searches cross a boundary than in one tree over all 64
bits.  The top of each tree deals the fingerprints to shards; a fingerprint whose
search crosses into other shards visits those too.  Links are checked on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import LOWER, chunks, ship_package, stored, texts, utf8
from roadpulse.llm.components import components

SHARD_POINTS = 8_000
# Fingerprints that shape the top of the trees; they affect balance, never results.
SAMPLE_POINTS = 50_000
_LEAF = 256
_BLOCK = 1 << 22  # distances computed at once


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: bit i is set if it is set in over half of the
    shingles' XXH64 hashes (seed 42).  Without words it is zero."""
    from xxhash import xxh64_intdigest

    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[: max(1, len(words) - shingle + 1)].tolist()
    ends = (ends - 1)[min(shingle, len(words)) - 1 :].tolist()
    hashes = np.fromiter(
        (xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, ends, strict=True)),
        np.uint64, len(starts),
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) of every document, by its whole text."""
    ship_package(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch):
                prints = [fingerprint(t, shingle) for t in utf8(rows.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), pa.array(np.array(prints, np.uint64).view(np.int64))],
                    names=["doc_id", "fingerprint"],
                )

    return texts(docs).mapInArrow(hashed, "doc_id long, fingerprint long")


def half(points: np.ndarray, side: int) -> np.ndarray:
    """The lower (0) or upper (1) 32 bits of each fingerprint."""
    return (points.view(np.uint64) >> np.uint64(32 * side)).astype(np.uint32)


def _split(values: np.ndarray) -> tuple[np.uint32, int] | None:
    """A vantage point and the radius that divides ``values`` best; None if alike.

    The candidate whose distances spread most leaves the fewest points near the
    boundary."""
    tried = values[:: max(1, len(values) // 16)][:16]
    best = None
    for point in tried:
        seen = np.bincount(np.bitwise_count(values ^ point), minlength=34)
        inside = np.cumsum(seen)[:33]
        radius = int(np.argmin(np.abs(2 * inside - len(values))))
        near = seen[radius] + seen[radius + 1]
        uneven = abs(2 * int(inside[radius]) - len(values))
        if 0 < inside[radius] < len(values) and (best is None or near + uneven < best[0]):
            best = (near + uneven, point, radius)
    return best and best[1:]


def top_tree(values: np.ndarray, depth: int) -> list | None:
    """Nested [point, radius, inside, outside]; None is a leaf."""
    if not depth or not (node := _split(values) if len(values) > 1 else None):
        return None
    inside = np.bitwise_count(values ^ node[0]) <= node[1]
    return [int(node[0]), node[1], top_tree(values[inside], depth - 1), top_tree(values[~inside], depth - 1)]


def _route(tree, values: np.ndarray, reach: int, shard: int = 1, rows=None, home=None):
    """Yield (shard, rows that search it, which of them live there)."""
    if rows is None:
        rows, home = np.arange(len(values)), np.ones(len(values), bool)
    if not len(rows):
        return
    if tree is None:
        yield shard, rows, home
        return
    point, radius, inside, outside = tree
    away = np.bitwise_count(values[rows] ^ np.uint32(point)).astype(np.int64)
    for side, subtree, enter, lives in (
        (0, inside, away <= radius + reach, away <= radius),
        (1, outside, away > radius - reach, away > radius),
    ):
        yield from _route(subtree, values, reach, 2 * shard + side, rows[enter], (home & lives)[enter])


class _Sets:
    """Disjoint sets of numbered points, joined by arrays of links."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root != (up := self.root[self.root])).any():
                self.root = up


def _search(points, values, members, searching, reach, max_bits, sets) -> None:
    """Join all points of ``searching`` with the ``members`` within ``max_bits``."""
    if not len(members) or not len(searching):
        return
    node = _split(values[members]) if len(members) > _LEAF else None
    if node is None:
        step = max(1, _BLOCK // len(members))
        for at in range(0, len(searching), step):
            some = searching[at : at + step]
            close = np.bitwise_count(points[some, None] ^ points[None, members]) <= max_bits
            a, b = np.nonzero(close)
            sets.join(some[a], members[b])
        return
    point, radius = node
    lives = np.bitwise_count(values[members] ^ point) <= radius
    away = np.bitwise_count(values[searching] ^ point).astype(np.int64)
    _search(points, values, members[lives], searching[away <= radius + reach], reach, max_bits, sets)
    _search(points, values, members[~lives], searching[away > radius - reach], reach, max_bits, sets)


def near_links(distinct: DataFrame, max_bits: int = 3, shard_points: int = SHARD_POINTS) -> DataFrame:
    """Links (a, b) that connect all of ``distinct`` (fingerprint) that a chain of
    steps of at most ``max_bits`` connects.  A shard gives one link for each of its
    points at most, however many pairs it finds."""
    spark = distinct.sparkSession
    ship_package(spark)
    count = distinct.count()
    share = min(1.0, SAMPLE_POINTS / max(count, 1))
    sample = distinct.sample(share, seed=7).limit(2 * SAMPLE_POINTS).toPandas()["fingerprint"]
    depth = max(0, int(np.ceil(np.log2(max(count, 1) / shard_points))))
    sampled = np.sort(sample.to_numpy(np.int64))
    trees = [top_tree(half(sampled, side), depth) for side in (0, 1)]
    reach = max_bits // 2

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(False)
            for side, tree in enumerate(trees):
                for shard, rows, home in _route(tree, half(points, side), reach):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), 2 * shard + side)), pa.array(points[rows]), pa.array(home)],
                        names=["shard", "fingerprint", "home"],
                    )

    def links(table: pa.Table) -> pa.Table:
        side = table.column("shard")[0].as_py() % 2
        signed = table.column("fingerprint").to_numpy()
        order = np.argsort(signed)
        signed = signed[order]
        home = table.column("home").to_numpy()[order]
        sets = _Sets(len(signed))
        _search(
            signed.view(np.uint64), half(signed, side), np.flatnonzero(home), np.arange(len(signed)),
            reach, max_bits, sets,
        )
        moved = np.flatnonzero(sets.root != np.arange(len(signed)))
        return pa.table({"a": signed[moved], "b": signed[sets.root[moved]]})

    dealt = distinct.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long, home boolean")
    return dealt.groupBy("shard").applyInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id it is linked to.

    Documents link when their fingerprints differ in ``max_bits`` or fewer bits;
    component_id is the smallest doc_id reachable over such links, the document's
    own included.  ``docs`` needs ``doc_id`` and ``text``; null counts as empty, and
    texts without words share fingerprint zero.  Repeated rows keep their number.
    An empty table gives no rows.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    root = F.coalesce("root", "fingerprint")
    labelled = stored(
        distinct.join(roots, "fingerprint", "left").select("fingerprint", "first_id", root.alias("root")),
        "labelled",
    )
    first = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = labelled.join(first, "root").select("fingerprint", "component_id")
    return prints.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")
