"""Helpers shared by the corpus operators: storage, text batches, flat arrays."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from roadpulse.session import new_work_dir

# A-Z to a-z and nothing else, on UTF-8 bytes.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

# Every ASCII character but letters and digits to a space, A-Z to a-z; the rest stays.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
).translate(LOWER)

# Text handled at once by a task, so that Python lists of its words stay small.
CHUNK_BYTES = 4_000_000


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's workers, once per session."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        top = Path(__file__).resolve().parents[2]
        archive = Path(tempfile.mkdtemp(prefix="roadpulse-")) / "roadpulse"
        context.addPyFile(shutil.make_archive(str(archive), "zip", top, "roadpulse"))
        _shipped.add(context.applicationId)


def stored(df: DataFrame, purpose: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read
    it back.  Later steps then start from files every executor can read, so a
    lost executor costs only its own running tasks."""
    path = new_work_dir(df.sparkSession, purpose)
    writer = df.write.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame) -> DataFrame:
    """The ``doc_id`` and ``text`` of a table of documents, whatever else it holds.
    A row without a doc_id is no document and is left out."""
    return docs.select("doc_id", "text").where("doc_id IS NOT NULL")


def chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of a batch holding about ``CHUNK_BYTES`` of text, or one long row."""
    if batch.num_rows == 0:
        return
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start, base = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, base + CHUNK_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        base, start = int(ends[stop - 1]), stop


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8 bytes; null counts as empty."""
    return column.fill_null("").cast(pa.binary()).to_pylist()


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text with A-Z lower-cased: runs of ASCII letters, digits
    and any characters beyond ASCII."""
    return text.translate(_WORD_BYTES).split()


def runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``flat[s:s+n]`` for every start and length, joined end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


def batch_of(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A record batch of the named columns, cast to ``schema``."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], type=f.type) for f in schema], schema=schema
    )
