"""Joining readings with small dimension tables.

A side is broadcast only after measuring it: its rows are counted and the
bytes of its values summed in one pass, and a dimension that has grown past
either limit falls back to a shuffle join instead of being shipped whole to
every executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Largest dimension, in rows, that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 1_000_000

# Largest dimension, in bytes of its values, that is shipped whole.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024

# Bytes counted for a value that is not text or binary, and per row on top.
_FIXED_VALUE_BYTES = 8
_ROW_OVERHEAD_BYTES = 16


def row_bytes(df: DataFrame) -> Column:
    """An upper estimate of the bytes of each row of ``df``, as a column."""
    sizes = [F.lit(_ROW_OVERHEAD_BYTES)]
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            sizes.append(F.lit(_FIXED_VALUE_BYTES))
    total = sizes[0]
    for size in sizes[1:]:
        total = total + size
    return total.cast("long")


def dimension_size(dimension: DataFrame) -> tuple[int, int]:
    """Rows of ``dimension`` and an upper estimate of its bytes, in one pass."""
    row = dimension.agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row_bytes(dimension)).alias("bytes")
    ).first()
    return row["rows"], row["bytes"] or 0


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
    max_broadcast_bytes: int = BROADCAST_BYTE_LIMIT,
    size: tuple[int, int] | None = None,
) -> DataFrame:
    """Join ``facts`` with ``dimension``, broadcasting it when its rows and bytes
    are within the limits, else letting Spark shuffle both sides.

    ``size`` is the dimension's ``(rows, bytes)`` when the caller has already
    measured it (see :func:`dimension_size`), saving a pass over it.
    """
    rows, size = size if size is not None else dimension_size(dimension)
    small = rows <= max_broadcast_rows and size <= max_broadcast_bytes
    side = F.broadcast(dimension) if small else dimension
    return facts.join(side, on=on, how=how)
