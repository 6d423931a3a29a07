"""Exact duplicate documents, with the content itself compared at every stage.

Copies are merged three times: within each batch a task reads, then among rows
that share a digest and a salt, then among the winners of the salts.  However
many copies a text has, no task sees more than a salt's share of them, and only
winners carry their text to the next stage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.common import chunks, ship_package, stored, texts, utf8

WHITE_SPACE = b" \t\n\v\f\r"
SALTS = 32

_LOCAL_SCHEMA = (
    "doc_id long, row long, digest binary, chars long, local_row long, content binary, copies long"
)


def sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def exact_groups(
    docs: DataFrame, digest: Callable[[bytes], bytes] = sha256, salts: int = SALTS
) -> DataFrame:
    """For every document, the copy of its group that stays.

    Texts are equal when the same after deleting ASCII white space; null counts
    as empty.  The copy with the most code points stays, then the smallest
    doc_id.  Returns doc_id, keep_id, group_size, kept and digest, one row for
    each of ``docs``, which needs ``doc_id`` and ``text``; other columns are not
    read.  Rows that repeat a doc_id are copies like any others: each counts, and
    just one row of a group is kept.  An empty table gives no rows.  ``digest`` only spreads and sorts the contents:
    texts that share one but differ are told apart.
    """
    ship_package(docs.sparkSession)

    def merge_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40  # number of the next row, unlike any other
        for batch in batches:
            for rows in chunks(batch):
                ids = rows.column("doc_id").to_pylist()
                numbers = range(first, first := first + len(ids))
                chars = pc.utf8_length(rows.column("text").fill_null("")).to_pylist()
                contents = [t.translate(None, WHITE_SPACE) for t in utf8(rows.column("text"))]
                best: dict[bytes, tuple[int, int, int]] = {}
                copies: dict[bytes, int] = {}
                for doc_id, row, n, content in zip(ids, numbers, chars, contents, strict=True):
                    mine = (-n, doc_id, row)
                    best[content] = min(best.get(content, mine), mine)
                    copies[content] = copies.get(content, 0) + 1
                digests = {c: digest(c) for c in best}
                won = [best[c][2] == row for row, c in zip(numbers, contents, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, pa.int64()),
                        pa.array(numbers, pa.int64()),
                        pa.array([digests[c] for c in contents], pa.binary()),
                        pa.array(chars, pa.int64()),
                        pa.array([best[c][2] for c in contents], pa.int64()),
                        pa.array([c if w else None for c, w in zip(contents, won, strict=True)], pa.binary()),
                        pa.array([copies[c] if w else None for c, w in zip(contents, won, strict=True)], pa.int64()),
                    ],
                    names=["doc_id", "row", "digest", "chars", "local_row", "content", "copies"],
                )

    def winner(*keys: str) -> list[Column]:
        """The row and doc_id of the copy that stays, and the number of copies."""
        group = Window.partitionBy(*keys).orderBy(F.desc("chars"), "doc_id", "row")
        group = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return [F.first("row").over(group), F.first("doc_id").over(group), F.sum("copies").over(group)]

    local = stored(texts(docs).mapInArrow(merge_batch, _LOCAL_SCHEMA), "copies")
    salted = local.where("content IS NOT NULL").withColumn("salt", F.pmod(F.hash("row"), F.lit(salts)))
    salt_row, _, copies = winner("digest", "salt", "content")
    salted = salted.select(
        "row", "doc_id", "digest", "chars", "content", salt_row.alias("salt_row"), copies.alias("copies")
    ).withColumn("content", F.when(F.col("row") == F.col("salt_row"), F.col("content")))
    salted = stored(salted, "salted-copies")
    keep_row, keep_id, size = winner("digest", "content")
    groups = salted.where("content IS NOT NULL").select(
        "salt_row", keep_row.alias("keep_row"), keep_id.alias("keep_id"), size.alias("group_size")
    )
    locals_ = salted.select(F.col("row").alias("local_row"), "salt_row").join(groups, "salt_row").drop("salt_row")
    return local.select("doc_id", "row", "digest", "local_row").join(locals_, "local_row").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest"
    )
