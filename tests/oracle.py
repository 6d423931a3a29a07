"""Compare a Spark result with a DuckDB statement over the same tables.

Both results are turned into lists of plain Python rows, normalised
(timestamps to naive UTC, dates to ISO text), sorted, and compared as
multisets.  Doubles must agree to a relative 1e-12, which still catches any
difference in grouping, filtering or null handling.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("landed_readings", "traffic_messages", "road_segments", "kpi_history")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    cols = table.column_names
    data = table.to_pylist()
    return cols, [tuple(r[c] for c in cols) for r in data]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan", 0)
        return ("num", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v).hex())
    if v is None:
        return ("null", 0)
    return ("str", str(v))


def _sort_key(row):
    return tuple((k, repr(x)) for k, x in row)


def _close(a, b, rel):
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        x, y = a[1], b[1]
        if x == y:
            return True
        return abs(x - y) <= rel * max(abs(x), abs(y))
    return a == b


def compare(df, tables_dir: str, sql: str, rel: float = 1e-12) -> list[str]:
    """Differences between ``df`` and ``sql``; an empty list when they agree."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark {s_cols} vs sql {d_cols}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}")
    s_norm = sorted(([(_norm(v)) for v in r] for r in s_rows), key=_sort_key)
    d_norm = sorted(([(_norm(v)) for v in r] for r in d_rows), key=_sort_key)
    for a, b in zip(s_norm, d_norm):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"first differing row: spark {a} vs sql {b}")
            break
    return problems
