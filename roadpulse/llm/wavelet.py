"""Token files as wavelet matrices, one per shard of consecutive documents.

A wavelet matrix stores one bit-plane per bit of the token ids, highest bit
first, the tokens stably reordered by each bit before the next plane.  Counting
ones up to a place (*rank*) and finding the n-th one (*select*) walk the planes,
so one compressed file answers which token stands at a place, how often a token
occurs in a range, and where.

File layout, little-endian: magic; numbers of tokens, documents and planes (three
unsigned 64-bit); document ids (signed 64-bit); tokens per document (unsigned
64-bit); zeros per plane (unsigned 64-bit); compressed size of each plane (unsigned
64-bit); the planes, each packed eight bits to a byte, first bit lowest, and
compressed with Zstandard.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.byte_bpe import text_encoder
from roadpulse.llm.common import chunks, ship_package, stored, texts

MAGIC = b"WAVELET1"
SHARD_TOKENS = 2_000_000
_BLOCK = 64  # bytes of a plane between two stored counts of ones


class WaveletMatrix:
    """Rank, select and access over the bit-planes of one token sequence."""

    def __init__(self, size: int, zeros: np.ndarray, planes: list[np.ndarray]):
        self.size, self.zeros, self.planes = size, zeros, planes
        self._counts: dict[int, np.ndarray] = {}

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        highest = int(ids.max()) if len(ids) else 0
        bits = max(1, highest.bit_length())
        rest = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        zeros, planes = np.zeros(bits, np.int64), []
        for level in range(bits):
            ones = (rest & rest.dtype.type(1 << (bits - 1 - level))) != 0
            planes.append(np.packbits(ones, bitorder="little"))
            low = rest.compress(~ones)
            zeros[level] = len(low)
            rest = np.concatenate([low, rest.compress(ones)])
        return cls(len(ids), zeros, planes)

    def tokens(self) -> np.ndarray:
        """The whole sequence, by undoing the reordering plane by plane."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        values = np.zeros(self.size, kind)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = self._bits(level).view(bool)
            before = np.empty_like(values)
            before[np.flatnonzero(~ones)] = values[: self.zeros[level]]
            before[np.flatnonzero(ones)] = values[self.zeros[level] :] | kind(1 << self._shift(level))
            values = before
        return values.astype(np.uint32)

    def _shift(self, level: int) -> int:
        return len(self.planes) - 1 - level

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level], count=self.size, bitorder="little")

    def _ones_before(self, level: int, place: int) -> int:
        if level not in self._counts:
            plane = self.planes[level]
            padded = np.zeros(-(-len(plane) // _BLOCK) * _BLOCK, np.uint8)
            padded[: len(plane)] = plane
            per_block = np.bitwise_count(padded.reshape(-1, _BLOCK)).sum(1, dtype=np.int64)
            self._counts[level] = np.concatenate([[0], np.cumsum(per_block)])
        byte, bit = divmod(place, 8)
        block = byte // _BLOCK
        ones = self._counts[level][block]
        ones += np.bitwise_count(self.planes[level][block * _BLOCK : byte]).sum(dtype=np.int64)
        if bit:
            ones += int(self.planes[level][byte] & ((1 << bit) - 1)).bit_count()
        return int(ones)

    def access(self, place: int) -> int:
        """The token at ``place``."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        token = 0
        for level in range(len(self.planes)):
            ones = self._ones_before(level, place)
            bit = int(self.planes[level][place // 8]) >> (place % 8) & 1
            token = token << 1 | bit
            place = int(self.zeros[level]) + ones if bit else place - ones
        return token

    def _narrow(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` in ``[start, stop)`` lie after the last plane."""
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones_before(level, start), self._ones_before(level, stop)
            if token >> self._shift(level) & 1:
                start, stop = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                start, stop = start - a, stop - b
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often ``token`` occurs in ``[start, stop)``."""
        a, b = self._narrow(token, start, self.size if stop is None else stop)
        return b - a

    def select(self, token: int, number: int) -> int:
        """The place of occurrence ``number`` of ``token``, counted from 0."""
        start, stop = self._narrow(token, 0, self.size)
        if not 0 <= number < stop - start:
            raise IndexError(number)
        place = start + number
        for level in range(len(self.planes) - 1, -1, -1):
            if token >> self._shift(level) & 1:
                place = self._select_bit(level, 1, place - int(self.zeros[level]))
            else:
                place = self._select_bit(level, 0, place)
        return place

    def _select_bit(self, level: int, bit: int, number: int) -> int:
        """The place of the ``number``-th bit of this value, by bisecting its rank."""
        low, high = 0, self.size
        while high - low > 1:
            middle = (low + high) // 2
            ones = self._ones_before(level, middle)
            if (ones if bit else middle - ones) <= number:
                low = middle
            else:
                high = middle
        return low


def to_bytes(doc_ids: np.ndarray, lengths: np.ndarray, matrix: WaveletMatrix) -> bytes:
    """The file of one shard."""
    codec = pa.Codec("zstd", 1)
    planes = [codec.compress(p.tobytes(), asbytes=True) for p in matrix.planes]
    head = np.array([matrix.size, len(doc_ids), len(planes)], "<u8").tobytes()
    sizes = np.array([len(p) for p in planes], "<u8").tobytes()
    return b"".join(
        [MAGIC, head, doc_ids.astype("<i8").tobytes(), lengths.astype("<u8").tobytes(),
         matrix.zeros.astype("<u8").tobytes(), sizes, *planes]
    )


def from_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, tokens per document and the matrix of a shard file."""
    if data[: len(MAGIC)] != MAGIC:
        raise ValueError("not a wavelet token file")
    at = len(MAGIC)

    def numbers(count: int, kind: str) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, count, at).astype(np.int64)
        at += 8 * count
        return out

    size, documents, bits = map(int, numbers(3, "<u8"))
    doc_ids, lengths = numbers(documents, "<i8"), numbers(documents, "<u8")
    zeros, sizes = numbers(bits, "<u8"), numbers(bits, "<u8")
    codec, planes = pa.Codec("zstd"), []
    for n in sizes:
        raw = codec.decompress(data[at : at + n], (size + 7) // 8, asbytes=True)
        planes.append(np.frombuffer(raw, np.uint8))
        at += int(n)
    return doc_ids, lengths, WaveletMatrix(size, zeros, planes)


def _put(folder: str, name: str, data: bytes) -> None:
    """Write a file whole or not at all: a repeated task replaces it with the same bytes."""
    files, path = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    unfinished = f"{path}/_{name}.{uuid.uuid4().hex}"
    with files.open_output_stream(unfinished) as out:
        out.write(data)
    files.move(unfinished, f"{path}/{name}")


SHARD_SCHEMA = "part long, shard long, tokens long"
TOKEN_SCHEMA = "part long, shard long, doc_id long, place long, n_tokens long, ids_crc32 long"


def write_token_shards(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encode every text and write the ids, in ascending ``doc_id`` order, as
    shard files in ``folder``; returns one row per file (part, shard, tokens).

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  A null
    or empty text gives only ``end_id``.  Repeated rows are each written; rows
    that share a doc_id lie side by side.  An empty table writes no file.
    Documents are dealt to tasks by ranges of doc_id, so a frequent source or
    text has no influence, and a task holds one shard at a time.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = text_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        tokens = 0

        def flush() -> pa.RecordBatch:
            doc_ids, lengths, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            data = to_bytes(doc_ids, lengths, WaveletMatrix.build(ids))
            _put(folder, f"part-{part:07d}-{shard:05d}.wavelet", data)
            return pa.RecordBatch.from_pydict({"part": [part], "shard": [shard], "tokens": [tokens]})

        for batch in batches:
            for rows in chunks(batch):
                ids, sizes = encoder.encode(rows.column("text").fill_null("").to_pylist())
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                held.append((rows.column("doc_id").to_numpy(False), sizes + 1, ids))
                tokens += len(ids)
                if tokens >= shard_tokens:
                    yield flush()
                    held, tokens, shard = [], 0, shard + 1
        if held:
            yield flush()

    ship_package(docs.sparkSession)
    ordered = texts(docs).repartitionByRange("doc_id")
    return stored(
        ordered.sortWithinPartitions("doc_id").mapInArrow(write, SHARD_SCHEMA), "token-shards"
    )


def read_token_shards(spark: SparkSession, folder: str, shards: DataFrame) -> DataFrame:
    """Read the shard files back: per document its first token's place among all
    tokens, its number of tokens and the CRC-32 of its ids (32-bit little-endian)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                part, shard = map(int, path.rsplit("part-", 1)[1].split(".")[0].split("-"))
                doc_ids, lengths, matrix = from_bytes(data.as_py())
                ids, ends = matrix.tokens().astype("<u4"), np.cumsum(lengths)
                crc = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends, lengths, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(len(crc), part), "shard": np.full(len(crc), shard),
                    "doc_id": doc_ids, "place": ends - lengths, "n_tokens": lengths, "ids_crc32": crc,
                })

    # One row per task that wrote: few enough to number in one place.
    parts = shards.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    parts = parts.select("part", before.alias("part_start"))
    inside = F.sum("tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("tokens")
    starts = shards.select("part", "shard", inside.alias("shard_start")).join(parts, "part")
    if shards.isEmpty():
        files = spark.createDataFrame([], "path string, content binary")
    else:
        files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(read, TOKEN_SCHEMA).join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("part_start") + F.col("shard_start") + F.col("place")).alias("start"),
        "n_tokens", "ids_crc32",
    )
