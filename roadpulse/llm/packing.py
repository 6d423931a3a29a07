"""Packing token pieces into training sequences by harmonic classes.

With sequences of C tokens, class j takes pieces longer than C/(j+1) and up to
C/j tokens, and each of its sequences holds exactly j pieces.  No piece needs to
know of any other class or task, so tasks fill sequences on their own, in one
pass.  Documents may be cut, so their ends are cut to lengths close to C/j, which
keeps padding to a few percent; what a task has left over when its input ends
goes on to fewer tasks, until one fills the last sequences end to end.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.byte_bpe import text_encoder
from roadpulse.llm.common import chunks, ship_package, stored, texts

# A piece may leave its share of a full sequence unused by 1/WASTE at most.
WASTE = 32
# Left-over tokens that one task takes on.
MERGE_TOKENS = 4_000_000

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)
_FIELDS = [x.split()[0] for x in PIECE_SCHEMA.split(", ")]


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document: whole sequences first, then shares of
    one, each the largest C/j that fits, until the rest is close to a share."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        share = capacity // rest
        if capacity - share * rest <= capacity // WASTE:
            lengths.append(rest)
            break
        lengths.append(capacity // (share + 1))
        rest -= lengths[-1]
    return lengths


class _Filler:
    """Fills sequences class by class; ``rows`` collects the placed pieces."""

    def __init__(self, capacity: int, level: int, part: int):
        self.capacity, self.next_id = capacity, level << 56 | part << 32
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, piece: tuple) -> None:
        share = self.capacity // piece[2]
        held = self.open[share]
        held.append(piece)
        if len(held) == share:
            self._place(held)
            self.open[share] = []

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1

    def pass_on(self) -> None:
        """Give out the pieces of sequences that are not full, unplaced."""
        for _, held in sorted(self.open.items()):
            self.rows += [(*piece, None, None) for piece in held]
        self.open.clear()

    def finish(self) -> None:
        """Place the pieces left, end to end, cutting them where a sequence ends."""
        held: list[tuple] = []
        room = self.capacity
        for _, pieces in sorted(self.open.items()):
            for doc_id, start, length, ids, crc, doc_tokens in pieces:
                while length > room:
                    head, ids = ids[: 4 * room], ids[4 * room :]
                    held.append((doc_id, start, room, head, zlib.crc32(head), doc_tokens))
                    self._place(held)
                    start, length, crc = start + room, length - room, zlib.crc32(ids)
                    held, room = [], self.capacity
                held.append((doc_id, start, length, ids, crc, doc_tokens))
                room -= length
                if not room:
                    self._place(held)
                    held, room = [], self.capacity
        if held:
            self._place(held)
        self.open.clear()

    def batch(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if f == "ids" else pa.int64())
             for f, c in zip(_FIELDS, zip(*rows, strict=True), strict=True)], names=_FIELDS
        )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1
) -> DataFrame:
    """Pack every text into sequences of at most ``capacity`` tokens.

    Returns one row per piece: its document, first token's place in it, length,
    token ids (32-bit little-endian) and their CRC-32, the document's tokens with
    ``end_id``, the sequence and the place there.  ``docs`` needs ``doc_id`` and
    ``text``; other columns are not read.  A null or empty text gives only
    ``end_id``; each repeated row is packed; an empty table gives no piece.

    Documents stay where they were read; only left-over pieces move between
    tasks, less than one sequence per class and task.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        filler = _Filler(capacity, 0, TaskContext.get().partitionId())
        for batch in batches:
            for rows in chunks(batch):
                ids, sizes = encoder.encode(rows.column("text").fill_null("").to_pylist())
                ends = np.cumsum(sizes)
                for doc_id, end, size in zip(
                    rows.column("doc_id").to_pylist(), ends.tolist(), sizes.tolist(), strict=True
                ):
                    data = np.append(ids[end - size : end], end_id).astype("<u4").tobytes()
                    start = 0
                    for length in cut_lengths(size + 1, capacity):
                        piece = data[4 * start : 4 * (start + length)]
                        filler.add((doc_id, start, length, piece, zlib.crc32(piece), size + 1))
                        start += length
                if filler.rows:
                    yield filler.batch()
        filler.pass_on()
        if filler.rows:
            yield filler.batch()

    def merge(level: int, last: bool):
        def fill_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filler = _Filler(capacity, level, TaskContext.get().partitionId())
            for batch in batches:
                for piece in zip(*(c.to_pylist() for c in batch.columns[:6]), strict=True):
                    filler.add(piece)
                if filler.rows:
                    yield filler.batch()
            filler.finish() if last else filler.pass_on()
            if filler.rows:
                yield filler.batch()

        return fill_again

    level, most_tasks = 0, 1 << 20
    packed = stored(texts(docs).mapInArrow(fill, PIECE_SCHEMA), "packed")
    placed = packed.where("sequence_id IS NOT NULL")
    while True:
        left = packed.where("sequence_id IS NULL")
        tokens = left.agg(F.sum("length")).first()[0] or 0
        if not tokens:
            return placed
        # At most half as many tasks each time, so that the last one comes.
        most_tasks = max(1, min(-(-tokens // MERGE_TOKENS), most_tasks // 2))
        level, tasks = level + 1, most_tasks
        dealt = left.repartition(tasks, "doc_id", "start")
        packed = stored(dealt.mapInArrow(merge(level, tasks == 1), PIECE_SCHEMA), "packed")
        placed = placed.unionByName(packed.where("sequence_id IS NOT NULL"))
