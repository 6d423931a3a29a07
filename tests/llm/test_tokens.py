"""Token shards, packing and piece segmentation."""

from __future__ import annotations

import itertools
import random
import uuid
import zlib

import numpy as np
import pytest
from corpus import ODD_TEXTS, documents, prose
from tokenizers import Tokenizer

from roadpulse.llm import packing, unigram, wavelet
from roadpulse.llm.byte_bpe import TextEncoder, default_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    own = Tokenizer.from_file(default_tokenizer())
    own.encode_special_tokens = True
    return own


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_piecewise_encoding_equals_encoding_whole_texts(tokenizer):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "a", "the", "é", "'s", "12", "!", "\t", "\x1c", "—", "\0", "\x85", "\r\n", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    encoder = TextEncoder(default_tokenizer(), max_pieces=500)
    for at in range(0, len(texts), 500):
        some = texts[at : at + 500]
        ids, sizes = encoder.encode(some)
        ends = np.cumsum(sizes)
        assert [ids[e - n : e].tolist() for e, n in zip(ends, sizes, strict=True)] == [whole(tokenizer, t) for t in some]


def test_wavelet_matrix_answers_rank_select_and_access():
    ids = np.random.default_rng(1).integers(0, 70_000, 3000).astype(np.uint32)
    ids[::3] = 5
    matrix = wavelet.WaveletMatrix.build(ids)
    data = wavelet.to_bytes(np.array([4, 9]), np.array([1000, 2000]), matrix)
    docs, lengths, matrix = wavelet.from_bytes(data)
    assert docs.tolist() == [4, 9] and lengths.tolist() == [1000, 2000]
    assert (matrix.tokens() == ids).all()
    for token in (5, int(ids[1]), 123_456_789):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places)
        assert matrix.count(token, 700, 2100) == ((places >= 700) & (places < 2100)).sum()
        assert [matrix.select(token, i) for i in range(0, len(places), 97)] == places[::97].tolist()
    assert [matrix.access(i) for i in range(0, 3000, 101)] == ids[::101].tolist()
    with pytest.raises(IndexError):
        matrix.select(5, 3000)


def test_token_shards_round_trip(spark, tmp_path, tokenizer):
    docs = documents(spark, ODD_TEXTS + prose(30))
    folder = f"{tmp_path}/{uuid.uuid4().hex}"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files
    try:
        shards = wavelet.write_token_shards(docs, folder, default_tokenizer(), shard_tokens=500)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert shards.count() > 3
    rows = {r.doc_id: r for r in wavelet.read_token_shards(spark, folder, shards).collect()}
    start = 0
    for i, text in enumerate(ODD_TEXTS + prose(30)):
        ids = np.array([*whole(tokenizer, text), 2], "<u4")
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_token_shards_of_an_empty_table(spark, tmp_path):
    docs = documents(spark, ["x"]).where("doc_id < 0")
    shards = wavelet.write_token_shards(docs, str(tmp_path / "none"), default_tokenizer())
    assert wavelet.read_token_shards(spark, str(tmp_path / "none"), shards).collect() == []


@pytest.mark.parametrize("merge_tokens", [4_000_000, 30_000])
def test_packing_keeps_every_token_once(spark, tokenizer, monkeypatch, merge_tokens):
    monkeypatch.setattr(packing, "MERGE_TOKENS", merge_tokens)
    texts = ODD_TEXTS + prose(200, words=400)
    pieces = packing.pack_documents(documents(spark, texts), default_tokenizer(), capacity=512).collect()
    found = {i: [] for i in range(len(texts))}
    for p in pieces:
        assert len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32
        found[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    for i, text in enumerate(texts):
        parts = sorted(found[i])
        assert [s for s, _ in parts] == [0, *itertools.accumulate(len(x) for _, x in parts)][:-1]
        assert [t for _, x in parts for t in x] == [*whole(tokenizer, text), 1]
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 512
    assert sum(sequences.values()) > 0.95 * 512 * (len(sequences) - 1)


def test_full_classes_hold_a_fixed_number_of_pieces():
    for tokens in range(1, 5000, 7):
        lengths = packing.cut_lengths(tokens, 2048)
        assert sum(lengths) == tokens
        assert all(2048 - n * (2048 // n) <= 2048 // packing.WASTE for n in lengths)


def test_segmentation_is_the_best_of_all_and_decodes(spark):
    pieces = ["<0x%02X>" % b for b in range(256)] + ["▁", "a", "b", "ab", "▁a", "ba", "bab", "▁ab"]
    scores = [0.0] * 256 + [-2.5, -1.0, -1.5, -1.7, -2.2, -2.6, -3.0, -3.1]
    vocabulary = unigram.Vocabulary(pieces, scores, list(range(256)), list(range(256, 264)))
    trie = unigram.DoubleArrayTrie({pieces[i].encode(): i for i in vocabulary.text_ids})
    segmenter = unigram.Segmenter(vocabulary, trie)
    known = {pieces[i]: scores[i] for i in vocabulary.text_ids}

    def best(text):
        if not text:
            return 0.0
        return max(known[text[:n]] + best(text[n:]) for n in range(1, 4) if text[:n] in known and n <= len(text))

    for word in map("".join, itertools.product("ab ", repeat=6)):
        ids, score = segmenter.best(word)
        assert "".join(pieces[i] for i in ids) == word.replace(" ", "▁")
        assert score == pytest.approx(best(word.replace(" ", "▁")))


def test_pieces_round_trip(spark):
    texts = ODD_TEXTS + prose(5)
    model = unigram.default_model()
    encoded = unigram.encode_pieces(documents(spark, texts), model)
    decoded = {r.doc_id: r.text for r in unigram.decode_pieces(encoded, model).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(texts)}
