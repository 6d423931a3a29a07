"""Web archives (WARC 1.1): written in parallel, read back in splits of any size.

Each record is compressed as a gzip member of its own, the usual form of such
archives.  A member starts with three fixed bytes, but so may anything inside
another one.  Reading therefore verifies the chain of records: each task lists, for
every place in its split that looks like a record, where the record after it would
start; pointer jumping from the start of each file then keeps only the places that a
chain of whole records reaches.  An archive inside a payload is not torn apart.
"""

from __future__ import annotations

import base64
import hashlib
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.common import ship_package, stored
from roadpulse.sources.files import path_missing

SPLIT_BYTES = 8_000_000
# Splits read by one task.
SPLITS_PER_TASK = 4
_PART_BYTES = 1 << 20  # of a long record that are inflated at once
_GZIP = 31  # zlib's number for a gzip member
_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/1."
_LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)\r\n", re.IGNORECASE)
_URI_SAFE = "".join(chr(c) for c in range(33, 127))

RECORD_SCHEMA = (
    "file string, place long, page_id long, uri string, record_type string, refers_to long, "
    "payload binary, payload_bytes long, payload_digest string"
)


def page_roles(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, digest hex, bytes, response_id): of pages with the same payload of at
    least ``min_bytes``, response_id is the largest page_id; smaller ones stand alone.
    Rows repeated under one page_id are one page: of different ones, that with the
    greatest digest."""
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    payload = F.struct(F.sha1(html).alias("digest"), F.octet_length(html).cast("long").alias("bytes"))
    digests = pages.where("page_id IS NOT NULL").groupBy("page_id").agg(F.max(payload).alias("payload"))
    digests = digests.select("page_id", "payload.*")
    groups = digests.groupBy("digest", "bytes").agg(F.max("page_id").alias("response_id"))
    return digests.join(groups, ["digest", "bytes"]).withColumn(
        "response_id", F.when(F.col("bytes") >= min_bytes, F.col("response_id")).otherwise(F.col("page_id"))
    )


def record(page_id: int, url: str | None, html: bytes, digest: str, size: int, response_id: int) -> bytes:
    """One record; a revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    block = http.encode() + (html if page_id == response_id else b"")
    kind = "response" if page_id == response_id else "revisit"
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:x-page:{page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {urllib.parse.quote(url, safe=_URI_SAFE)}")
    if kind == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:x-page:{response_id}>")
    lines.append(f"Content-Length: {len(block)}\r\n\r\n")
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """A record as a gzip member."""
    return zlib.compress(data, wbits=_GZIP)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write one record per page into archives in ``folder``; returns (file, records).

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are not read.  A
    null html is an empty payload, a null url is left out of the header.  Rows
    repeated under one page_id become one record.  An empty table writes no archive.
    """
    ship_package(pages.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        files, path = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        written: set[int] = set()
        name = f"pages-{TaskContext.get().partitionId():07d}.warc.gz"
        unfinished = f"{path}/_{name}.{uuid.uuid4().hex}"
        with files.open_output_stream(unfinished) as out:
            while first is not None:
                for row in zip(*(c.to_pylist() for c in first.columns), strict=True):
                    if row[0] not in written:
                        out.write(member(record(*row)))
                        written.add(row[0])
                first = next(batches, None)
        files.move(unfinished, f"{path}/{name}")
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [len(written)]})

    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    html = F.when(F.col("page_id") == F.col("response_id"), payload).otherwise(F.lit(b"")).alias("html")
    # Rows of one page_id meet in one task, which writes the first of them.
    rows = pages.select("page_id", "url", "html").repartition("page_id")
    rows = rows.join(page_roles(pages, min_bytes), "page_id").where(F.sha1(payload) == F.col("digest"))
    rows = rows.select("page_id", "url", html, "digest", "bytes", "response_id")
    return stored(rows.mapInArrow(write, "file string, records long"), "archives")


class _Reader:
    """A part of a file, and the records that start in it and may reach past it."""

    def __init__(self, path: str, start: int, stop: int):
        files, path = pyarrow.fs.FileSystem.from_uri(path)
        self.file, self.start = files.open_input_file(path), start
        self.size = self.file.size()
        # A member's first bytes may lie across the end of the part.
        self.data = self._read(start, stop + len(_MAGIC) - 1)

    def _read(self, start: int, stop: int) -> bytes:
        self.file.seek(start)
        return self.file.read(max(0, min(stop, self.size) - start))

    def _part(self, start: int, stop: int) -> bytes:
        held = self.data[start - self.start : stop - self.start]
        return held or self._read(start, stop)

    def record(self, place: int, keep: bool = True) -> tuple[bytes, int] | None:
        """The record at ``place`` and where the next one starts, if a whole one is here.
        Without ``keep`` only the record's first bytes are returned."""
        inflate, at, wanted, parts = zlib.decompressobj(wbits=_GZIP), place, 4096, []
        while not inflate.eof:
            part = self._part(at, at + wanted)
            try:
                out = inflate.decompress(part)
            except zlib.error:
                return None
            if keep or sum(map(len, parts)) < len(_RECORD_START):
                parts.append(out)
            if not part or not b"".join(parts[:9]).startswith(_RECORD_START[: sum(map(len, parts))]):
                return None
            at, wanted = at + len(part), min(2 * wanted, _PART_BYTES)
        return b"".join(parts), at - len(inflate.unused_data)


def _field(header: bytes, name: bytes) -> str | None:
    found = re.search(rb"\r\n" + name + rb": *([^\r]*)", header, re.IGNORECASE)
    return found[1].decode() if found else None


def _page(urn: str | None) -> int | None:
    return int(urn.removeprefix("<urn:x-page:").removesuffix(">")) if urn else None


def _candidates(path: str, start: int, stop: int) -> list[tuple[int, int]]:
    """(place, exit): the places of a split that look like records, and where the
    chain of records from there leaves the split, or breaks off."""
    reader = _Reader(path, start, stop)
    after, at = {}, reader.data.find(_MAGIC)
    while at >= 0:
        if found := reader.record(start + at, keep=False):
            after[start + at] = found[1]
        at = reader.data.find(_MAGIC, at + 1)
    exits: dict[int, int] = {}
    for place in sorted(after, reverse=True):
        exits[place] = exits.get(after[place], after[place])
    return list(exits.items())


def _records(path: str, place: int, stop: int) -> Iterator[tuple]:
    """The records from ``place`` up to the first that starts at ``stop`` or later."""
    reader = _Reader(path, place, stop)
    while place < min(stop, reader.size) and (found := reader.record(place)):
        header, _, block = found[0].partition(b"\r\n\r\n")
        http, _, payload = block[:-4].partition(b"\r\n\r\n")
        size = int(_LENGTH.search(http + b"\r\n")[1])
        kind = _field(header, b"WARC-Type")
        digest = _field(header, b"WARC-Payload-Digest").removeprefix("sha1:")
        if kind == "response":
            if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"{path}: payload at {place} does not match its digest")
        yield (
            path, place, _page(_field(header, b"WARC-Record-ID")), _field(header, b"WARC-Target-URI"),
            kind, _page(_field(header, b"WARC-Refers-To")), payload if kind == "response" else None, size, digest,
        )
        place = found[1]


def _reachable(jumps: DataFrame) -> DataFrame:
    """(file, place) of the jumps that the start of their file reaches.

    Each round follows the jumps of all places reached so far and then doubles
    every jump, so n splits take about log2(n) rounds."""
    reached = jumps.where("place = 0").select("file", "place")
    count = reached.count()
    while True:
        steps = reached.join(jumps, ["file", "place"]).select("file", F.col("exit").alias("place"))
        reached = stored(reached.union(steps).distinct(), "reached")
        if (found := reached.count()) == count:
            return reached
        count = found
        onward = jumps.select("file", F.col("place").alias("exit"), F.col("exit").alias("next"))
        jumps = stored(
            jumps.join(onward, ["file", "exit"], "left").select(
                "file", "place", F.coalesce("next", "exit").alias("exit")
            ), "jumps",
        )


def read_archives(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record of the archives in ``folder``, payloads checked against digests.

    Only records that a chain of whole records connects to the start of their file
    are returned; a truncated last record is not.  A folder without archives, or
    none at all, gives no rows.
    """
    ship_package(spark)
    try:
        found = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        found = spark.createDataFrame([], "path string, length long")
    files = found.select(F.col("path").alias("file"), F.col("length").alias("bytes")).where("bytes > 0")
    splits = files.select(
        "file", F.explode(F.expr(f"sequence(0L, bytes - 1, {split_bytes}L)")).alias("start")
    )
    splits = stored(splits, "splits")
    # By number: Spark would merge the few bytes of these rows into a single task.
    tasks = -(-splits.count() // SPLITS_PER_TASK) or 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                places = _candidates(path, start, start + split_bytes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(places), pa.string()), *(
                        pa.array([p[i] for p in places], pa.int64()) for i in (0, 1))],
                    names=["file", "place", "exit"],
                )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
        kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
        types = [kinds[x.split()[1]] for x in RECORD_SCHEMA.split(", ")]

        def rows(held: list[tuple]) -> pa.RecordBatch:
            columns = zip(types, zip(*held, strict=True), strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for t, c in columns], names=names)

        for batch in batches:
            for path, place in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held, size = [], 0
                for one in _records(path, place, place - place % split_bytes + split_bytes):
                    held.append(one)
                    size += one[7]
                    if size >= split_bytes:
                        yield rows(held)
                        held, size = [], 0
                if held:
                    yield rows(held)

    candidates = stored(splits.repartition(tasks).mapInArrow(scan, "file string, place long, exit long"), "candidates")
    targets = candidates.select("file", F.col("exit").alias("place")).distinct()
    jumps = candidates.join(targets, ["file", "place"], "left_semi").union(candidates.where("place = 0"))
    entries = _reachable(stored(jumps, "jumps"))
    entries = entries.join(files, "file").where("place < bytes").select("file", "place")
    return entries.repartition(tasks).mapInArrow(read, RECORD_SCHEMA)
