"""Drawing documents that read like a target: importance resampling on hashed n-grams.

Each run of one to ``ngrams`` consecutive words is a feature, hashed by CRC-32 to one of a
fixed number of buckets.  A bucket frequent in the target and rare among the documents
gains, and a document weighs the mean gain of its features.

The CRC of every run comes from one scan.  The text, its words joined by single spaces, is
read once and the running CRC noted after each word.  Appending bytes to a text changes its
CRC by a linear map over GF(2) that depends on their number alone, so the CRC of a run is
the running CRC at its end, less the one at its start carried over the run's length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.common import chunks, ship_package, stored, texts, utf8, words

_HASHED_SCHEMA = "doc_id long, n_words long, n_features long, buckets binary"
_DIGIT = 64  # lengths are carried over in digits of this base


def _byte_table() -> np.ndarray:
    """What shifting out each value of the lowest byte adds to a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * np.uint32(0xEDB88320)
    return table


_TABLE = _byte_table()


class ZeroBytes:
    """The map that appending zero bytes applies to a CRC-32, for any number of bytes.

    A linear map is held as its values for each byte at each of the four places.
    """

    def __init__(self):
        self._levels: list[np.ndarray] = []

    def _level(self, level: int) -> np.ndarray:
        """The maps for 0, 1, ... 63 times ``64 ** level`` bytes."""
        while len(self._levels) <= level:
            maps = [np.arange(256, dtype=np.uint32) << np.uint32(8 * place) for place in range(4)]
            maps = [np.array(maps)]
            if self._levels:
                below = self._levels[-1]
                step = self._apply(below[1], self._apply(below[-1], maps[0]))
            else:
                step = _TABLE[maps[0] & 255] ^ maps[0] >> 8
            while len(maps) < _DIGIT:
                maps.append(self._apply(step, maps[-1]))
            self._levels.append(np.array(maps))
        return self._levels[level]

    @staticmethod
    def _apply(maps: np.ndarray, crcs: np.ndarray, which: np.ndarray | tuple = ()) -> np.ndarray:
        if len(which):
            values = [maps[which, place, crcs >> 8 * place & 255] for place in range(4)]
        else:
            values = [maps[place][crcs >> 8 * place & 255] for place in range(4)]
        return values[0] ^ values[1] ^ values[2] ^ values[3]

    def append(self, crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """``crcs`` after as many zero bytes as ``lengths`` says for each."""
        level = 0
        while lengths.any():
            crcs = self._apply(self._level(level), crcs, lengths % _DIGIT)
            lengths, level = lengths // _DIGIT, level + 1
        return crcs


_zero_bytes = ZeroBytes()


def run_hashes(documents: list[list[bytes]], ngrams: int) -> tuple[np.ndarray, np.ndarray]:
    """The CRC-32 of every run of up to ``ngrams`` words, joined by spaces, and the number
    of runs of each document.  The runs of a document lie together."""
    counts = np.fromiter(map(len, documents), np.int64, len(documents))
    spaced = b"".join(b" " + b" ".join(d) for d in documents if d).replace(b" ", b"\n ").split(b"\n")[1:]
    after = np.fromiter(accumulate(spaced, lambda crc, word: crc32(word, crc), initial=0), np.uint32, len(spaced) + 1)
    places = np.cumsum(np.fromiter(map(len, spaced), np.int64, len(spaced)))
    # The running CRC behind the space before each word.
    turned = ~after[:-1]
    before = ~(_TABLE[(turned ^ 0x20) & 255] ^ turned >> 8)
    starts = np.concatenate([[0], places[:-1]]) + 1 if len(places) else places
    owner = np.repeat(np.arange(len(documents)), counts)
    hashes, owners = [], []
    for size in range(1, ngrams + 1):
        first = np.arange(len(spaced) - size + 1)
        first = first[owner[first] == owner[first + size - 1]]
        last = first + size - 1
        hashes.append(after[last + 1] ^ _zero_bytes.append(before[first], places[last] - starts[first]))
        owners.append(owner[first])
    found, owners = np.concatenate(hashes), np.concatenate(owners)
    return found[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(documents))


def hashed_features(docs: DataFrame, ngrams: int, buckets: int) -> DataFrame:
    """Per document its numbers of words and features and the bucket of each feature."""

    def hash_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch):
                found = [words(t) for t in utf8(rows.column("text"))]
                hashes, sizes = run_hashes(found, ngrams)
                parts = np.split((hashes % buckets).astype(np.uint32), np.cumsum(sizes)[:-1])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n_words": list(map(len, found)),
                    "n_features": sizes, "buckets": [p.tobytes() for p in parts],
                })

    return docs.select("doc_id", "text").mapInArrow(hash_batch, _HASHED_SCHEMA)


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all documents fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for held in batch.column("buckets"):
                total += np.bincount(np.frombuffer(held.as_buffer(), np.uint32), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    totals = np.zeros(buckets, np.int64)
    counted = hashed.select("buckets").mapInArrow(count, "bucket long, n long")
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        totals[row.bucket] = row.n
    return totals


def gains(targets: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share in the target over its share among
    the documents, both with one more feature in every bucket."""
    size = len(targets)
    in_target, in_documents = int(targets.sum()) + size, int(documents.sum()) + size
    counts = zip(targets.tolist(), documents.tolist(), strict=True)
    ratios = [(t + 1) * in_documents / ((s + 1) * in_target) for t, s in counts]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(hashed: DataFrame, gain: np.ndarray) -> DataFrame:
    """The mean gain of each document's features, rounded down; 0 without features."""

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(b.as_buffer(), np.uint32) for b in batch.column("buckets")]
            weights = [int(gain[b].sum()) // max(len(b), 1) for b in held]
            kept = batch.select(["doc_id", "n_words", "n_features"])
            yield kept.append_column("weight", pa.array(weights, pa.int64()))

    return hashed.mapInArrow(mean, "doc_id long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, targets: DataFrame, percent: int = 10, ngrams: int = 1,
    buckets: int = 10_000, min_words: int = 20, seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, without
    replacement, each with odds that follow its weight.

    ``docs`` needs ``doc_id`` (unique) and ``text``, ``targets`` only ``text``; other
    columns are not read.  A null text has no words: its document has weight 0 and is
    drawn only if ``min_words`` is 0.  Repeated rows are each drawn or not.  An empty
    table of documents gives no rows; with an empty target all features gain alike.

    Returns every document: doc_id, n_features, weight, score (the weight plus a random
    number fixed by ``seed`` and doc_id) and rank, which is null for those not drawn.
    """
    ship_package(docs.sparkSession)
    hashed = stored(hashed_features(texts(docs), ngrams, buckets), "features")
    target = hashed_features(targets.select(F.lit(0).cast("long").alias("doc_id"), "text"), ngrams, buckets)
    gain = gains(bucket_counts(target, buckets), bucket_counts(hashed, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scores = weigh(hashed, gain).select(
        "doc_id", "n_features", "weight", (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score"),
        (F.col("n_words") >= min_words).alias("eligible"),
    )
    scores = stored(scores, "scores")
    # Scores are whole numbers in a narrow range: at most some hundred thousand of them,
    # and the random part spreads even equal documents over thousands.
    counts = scores.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counts = counts.select(
        "score", F.lit(True).alias("eligible"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("higher"),
        F.floor(F.sum("n").over(everything) * percent / 100).alias("drawn"),
    )
    place = F.col("higher") + F.row_number().over(Window.partitionBy("score", "eligible").orderBy("doc_id"))
    ranked = scores.join(F.broadcast(counts), ["score", "eligible"], "left").withColumn("place", place)
    return ranked.select(
        "doc_id", "n_features", "weight", "score",
        F.when(F.col("place") <= F.col("drawn"), F.col("place")).alias("rank"),
    )
