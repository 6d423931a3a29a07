"""Nearest neighbours against brute force, and archives read back in small splits."""

from __future__ import annotations

import base64
import hashlib
import zlib

import numpy as np

from roadpulse.llm import neighbours, warc


def test_neighbours_of_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=8).tolist() for i in range(400)}
    vectors |= {i: vectors[3] for i in range(400, 460)}
    odd = {500: None, 501: [0.0] * 8, 502: [float("nan")] * 8, 503: [None] * 8, 504: [float("inf")] * 8}
    table = spark.createDataFrame(
        [(i, v, "x") for i, v in (vectors | odd).items()], "vec_id long, embedding array<double>, shard string"
    )
    queries = table.where("vec_id % 50 = 0 OR vec_id >= 500")
    found = neighbours.nearest_neighbours(table, queries, count=5, shard_vectors=90).collect()
    ids = np.array(sorted(vectors))
    units = neighbours.unit(np.array([vectors[i] for i in ids]))
    hits = 0
    for query in range(0, 460, 50):
        scores = np.round(units @ units[ids == query][0], 12)
        best = [int(i) for i in ids[np.lexsort((ids, -scores))] if i != query][:5]
        rows = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
        assert all(abs(s - scores[ids == v][0]) < 1e-9 for _, v, s in rows)
        hits += len({v for _, v, _ in rows} & set(best))
        if query == 400:
            assert [v for _, v, _ in rows] == [3, 401, 402, 403, 404]
    assert hits >= 0.9 * 5 * 10
    assert len(found) == 50


def test_repeated_vectors_take_one_rank(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.1]), (1, [1.0, 0.1]), (2, [0.0, 1.0]), (0, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id = 0")).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(1, 1), (2, 2)]


def test_neighbours_when_there_are_few(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<double>")
    rows = neighbours.nearest_neighbours(table, table).collect()
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in rows} == {(0, 1, 1, 0.0), (1, 1, 0, 0.0)}
    assert neighbours.nearest_neighbours(table.where("vec_id > 5"), table).collect() == []


def test_archives_survive_records_inside_payloads(spark, tmp_path):
    trap = warc.record(99, "u", b"inner", hashlib.sha1(b"inner").hexdigest(), 5, 99).decode()
    pages = [None, "", "page", "page", trap, trap * 40, "WARC/1.1\r\nContent-Length: 9\r\n\r\n", "é" * 900, "page"]
    pages += [f"page {i} " * (i % 7) for i in range(60)]
    table = spark.createDataFrame(
        [(i, None if i == 1 else f"http://a.b/é {i}\r\n", h, 0) for i, h in enumerate(pages)],
        "page_id long, url string, html string, place int",
    ).repartition(2)
    folder = str(tmp_path / "archive")
    warc.write_archives(table, folder)
    payloads = [(h or "").encode() for h in pages]
    largest = {p: i for i, p in enumerate(payloads)}
    for split in (300, 100_000):
        rows = {r.page_id: r for r in warc.read_archives(spark, folder, split).collect()}
        assert sorted(rows) == list(range(len(pages)))
        for i, payload in enumerate(payloads):
            assert rows[i].payload_bytes == len(payload)
            assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert rows[i].refers_to == (None if largest[payload] == i else largest[payload])
            assert rows[i].payload == (payload if largest[payload] == i else None)


def test_members_inside_payloads_are_no_records(spark, tmp_path):
    def record(page, payload):
        return warc.record(page, "u", payload, hashlib.sha1(payload).hexdigest(), len(payload), page)

    def as_it_is(data):
        """A gzip member that holds its data uncompressed."""
        return zlib.compress(data, 0, wbits=31)

    noise = np.random.default_rng(3).bytes(3000)
    inner = b"".join(warc.member(record(100 + i, noise[i:])) for i in range(5))
    assert inner in as_it_is(record(1, inner))
    folder = tmp_path / "archive"
    folder.mkdir()
    whole = b"".join(as_it_is(record(i, inner)) for i in (1, 2, 3))
    (folder / "a.warc.gz").write_bytes(whole + as_it_is(record(4, inner))[:-9])
    for split in (700, 1_000_000):
        rows = warc.read_archives(spark, str(folder), split).collect()
        assert sorted((r.page_id, r.payload == inner) for r in rows) == [(1, True), (2, True), (3, True)]


def test_archives_of_odd_tables(spark, tmp_path):
    table = spark.createDataFrame([(1, "u", "ab")] * 3 + [(2, None, "ab"), (None, "u", "x")], "page_id long, url string, html string")
    warc.write_archives(table.where("page_id > 5"), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []
    warc.write_archives(table, str(tmp_path / "some"))
    rows = warc.read_archives(spark, str(tmp_path / "some")).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in rows) == [(1, "revisit", 2), (2, "response", None)]


def test_reading_tasks_grow_with_the_splits(spark, tmp_path):
    table = spark.createDataFrame([(i, "u", f"page {i}") for i in range(300)], "page_id long, url string, html string")
    warc.write_archives(table.coalesce(1), str(tmp_path / "pages"))
    assert warc.read_archives(spark, str(tmp_path / "pages"), 2000).rdd.getNumPartitions() > 8


def test_small_payloads_are_not_revisited(spark):
    table = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    roles = {r.page_id: r.response_id for r in warc.page_roles(table, min_bytes=3).collect()}
    assert roles == {1: 1, 2: 2, 3: 4, 4: 4}
