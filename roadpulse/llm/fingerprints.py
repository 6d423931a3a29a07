"""Merkle trees of documents, built of Spark's own functions.

A text falls into sections (up to an empty line), these into paragraphs (up to a line
break) and these into phrases (up to a punctuation mark or other sign before a space).
Nothing is left out, so the phrases joined give the text.  Each phrase is hashed, and every node
above hashes the hashes below it.  Equal roots thus mean equal texts, and comparing the
nodes of two trees from the root downwards leads to the paragraphs that differ without
looking into equal sections.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.common import stored, texts
from roadpulse.operators.joins import join_dimension

# Each part but the last ends right behind one of these.
_SECTION_END = r"(?<=\n\n)(?!\z)"
_PARAGRAPH_END = r"(?<=\n)(?!\z)"
_PHRASE_END = r"(?<=[^\p{L}\p{N}\s][ \t])(?!\z)"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _paragraph(text: Column) -> Column:
    hashes = F.transform(F.split(text, _PHRASE_END), lambda phrase: F.xxhash64(phrase))
    return _once(hashes, lambda h: F.struct(F.xxhash64(h).alias("hash"), h.alias("phrases")))


def _node(children: Column) -> Column:
    return _once(children, lambda c: F.struct(F.xxhash64(c["hash"]).alias("hash"), c.alias("parts")))


def _section(text: Column) -> Column:
    return _node(F.transform(F.split(text, _PARAGRAPH_END), _paragraph))


def merkle_tree(text: Column) -> Column:
    """The tree of a text; null counts as empty.

    A struct of ``hash`` and ``parts``, the sections; each of those has the same two
    fields for its paragraphs, and a paragraph has ``hash`` and the hashes of its ``phrases``.
    """
    return _node(F.transform(F.split(F.coalesce(text, F.lit("")), _SECTION_END), _section))


def fingerprint(tree: Column) -> Column:
    """A tree as text: the root in hexadecimal, a colon, then half of each phrase's hash,
    with a dot between paragraphs and a slash between sections."""

    def joined(children: Column, sign: str, text: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform(children, text), sign)

    def phrase(value: Column) -> Column:
        return F.right(F.concat(F.lit("0000000"), F.hex(value)), F.lit(8))

    def section(node: Column) -> Column:
        return joined(node["parts"], ".", lambda p: joined(p["phrases"], "", phrase))

    root = F.lpad(F.hex(tree["hash"]), 16, "0")
    return F.lower(F.concat(root, F.lit(":"), joined(tree["parts"], "/", section)))


def phrases(tree: Column) -> Column:
    """The different phrase hashes of a tree."""
    in_sections = F.transform(tree["parts"], lambda s: F.flatten(s["parts"]["phrases"]))
    return F.array_distinct(F.flatten(in_sections))


def likeness(ours: Column, theirs: Column) -> Column:
    """How much two trees have in common, from 0 to 1, given their :func:`phrases`:
    twice the shared ones over all of both."""
    return 2 * F.size(F.array_intersect(ours, theirs)) / (F.size(ours) + F.size(theirs))


def first_difference(tree: Column, other: Column) -> Column:
    """Where two trees part first: the number of the ``section``, and of the ``paragraph``
    in it, counted from 1; both 0 when the texts are equal."""

    def place(ours: Column, theirs: Column) -> Column:
        same = F.zip_with(ours, theirs, lambda a, b: a.eqNullSafe(b))
        return F.array_position(same, F.lit(False))

    section = place(tree["parts"]["hash"], other["parts"]["hash"])

    def paragraphs(node: Column, number: Column) -> Column:
        none = F.array().cast("array<bigint>")
        return F.coalesce(F.get(node["parts"], (number - 1).cast("int"))["parts"]["hash"], none)

    return _once(section, lambda s: F.struct(
        s.alias("section"), place(paragraphs(tree, s), paragraphs(other, s)).alias("paragraph"),
    ))


# A block holds the documents whose ids differ in this many lowest bits alone.
BLOCK_BITS = 10


def _blocks_before(rows: DataFrame) -> DataFrame:
    """The first ``doc_id`` of every block and the block ``before`` it; the last block
    stands before the first.  No task sees more than a range of the blocks."""
    firsts = rows.groupBy("block").agg(F.min("doc_id").alias("doc_id"))
    firsts = firsts.repartitionByRange("block").withColumn("part", F.spark_partition_id())
    firsts = stored(firsts, "first-documents")
    # One row per partition.
    parts = firsts.groupBy("part").agg(F.max("block").alias("last"))
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last = F.coalesce(F.lag("last").over(Window.orderBy("part")), F.last("last").over(everything))
    parts = parts.select("part", last.alias("last"))
    before = F.coalesce(F.lag("block").over(Window.partitionBy("part").orderBy("block")), F.col("last"))
    return firsts.join(F.broadcast(parts), "part").select("doc_id", before.alias("before"))


def fingerprint_with_next(docs: DataFrame) -> DataFrame:
    """Every document's tree, beside the text and tree of the next one by ``doc_id``; the
    first follows the last.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  A null text counts
    as empty; a document alone follows itself; repeated rows follow each other; an empty
    table gives no rows.  Returns doc_id, text, tree, next_text and next_tree.

    Documents meet in blocks of neighbouring ids, so each text moves once.  The first of a
    block is also sent, as a visitor, to the block before.
    """
    rows = texts(docs).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.shiftright("doc_id", BLOCK_BITS).alias("block")
    )
    rows = join_dimension(rows, _blocks_before(rows), "doc_id", "left")
    visit = F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("block"), F.lit(True).alias("visitor")))
    home = F.struct(F.col("block"), F.lit(False).alias("visitor"))
    rows = rows.select("doc_id", "text", F.inline(F.array_compact(F.array(home, visit))))
    rows = rows.repartition("block").withColumn("tree", merkle_tree(F.col("text")))
    order = Window.partitionBy("block").orderBy("visitor", "doc_id")
    rows = rows.withColumn("next_text", F.lead("text").over(order)).withColumn("next_tree", F.lead("tree").over(order))
    return rows.where(~F.col("visitor")).drop("block", "visitor")
