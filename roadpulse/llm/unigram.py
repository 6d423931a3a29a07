"""Unigram segmentation into pieces of a SentencePiece vocabulary, and back.

Of all ways to cut a text into pieces, the one with the largest sum of log scores
is taken (Viterbi).  Pieces that start at a place are found by walking a double-array
trie: from state s, byte b leads to ``base[s] + b`` if ``check`` there names s.
A character without a piece becomes its UTF-8 bytes.  Spaces are written as the marker
U+2581, and one stands before the text; decoding reverses both.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from roadpulse.llm.common import chunks, runs, ship_package, texts

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
# How far below the lowest score of any piece a character without a piece counts.
UNKNOWN_PENALTY = 10.0
_UNITS = re.compile(" *[^ ]+| +")


def default_model() -> str:
    """The piece model in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@dataclass
class Vocabulary:
    """Pieces with their scores; ``byte_ids`` maps a byte to its own piece."""

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]
    text_ids: list[int]  # pieces that stand for text, not for bytes or control

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        numbers = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in numbers]
        special = {i for i in numbers if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        text_ids = [i for i in numbers if i not in special and not model.is_byte(i)]
        scores = np.array([model.get_score(i) for i in numbers])
        ranks = -scores[text_ids]
        if (ranks == np.round(ranks)).all():
            # The file orders pieces by merge rank instead of giving probabilities.
            # Zipf's law turns ranks into log probabilities that sum to one.
            weights = 1 / (ranks - ranks.min() + 1)
            scores[text_ids] = np.log(weights / weights.sum())
        return cls(pieces, scores.tolist(), byte_ids, text_ids)


class DoubleArrayTrie:
    """Byte strings with numbers; state 0 is the root, ``value`` is -1 inside."""

    def __init__(self, keys: dict[bytes, int]):
        self.base, self.check, self.value = array("i", [0]), array("i", [0]), array("i", [-1])
        children: dict[bytes, set[int]] = defaultdict(set)
        for key in keys:
            for i in range(len(key)):
                children[key[:i]].add(key[i])
        states, first_free, roomy = {b"": 0}, 257, 257
        for prefix in sorted(children, key=len):
            wanted = sorted(children[prefix])
            while first_free < len(self.check) and self.check[first_free] >= 0:
                first_free += 1
            # One child fits any free cell; several start where room was found last.
            at = first_free if len(wanted) == 1 else max(first_free, roomy)
            base = first = at - wanted[0]
            while any(base + b < len(self.check) and self.check[base + b] >= 0 for b in wanted):
                base += 1
            if base - first > 32:
                roomy = base + wanted[0]
            missing = base + 256 - len(self.check)
            if missing > 0:
                self.base.extend([0] * missing)
                self.check.extend([-1] * missing)
                self.value.extend([-1] * missing)
            state = states[prefix]
            self.base[state] = base
            for b in wanted:
                self.check[base + b] = state
                states[prefix + bytes([b])] = base + b
                self.value[base + b] = keys.get(prefix + bytes([b]), -1)


class Segmenter:
    """Best segmentation of texts; each distinct word is worked out once."""

    def __init__(self, vocabulary: Vocabulary, trie: DoubleArrayTrie, max_words: int = 1_000_000):
        self.vocabulary, self.max_words = vocabulary, max_words
        self.trie_lists = [list(part) for part in (trie.base, trie.check, trie.value)]
        self.unknown = min(vocabulary.scores[i] for i in vocabulary.text_ids) - UNKNOWN_PENALTY
        # Words can be cut apart only if no piece reaches from one into the next.
        self.whole = any(MARKER in vocabulary.pieces[i].lstrip(MARKER) for i in vocabulary.text_ids)
        self._clear()

    def _clear(self) -> None:
        self.words: dict[str, int] = {}
        self.ids, self.starts, self.scores = array("i"), array("q", [0]), array("d")

    def best(self, word: str) -> tuple[list[int], float]:
        """Piece ids and summed score of a word whose spaces are still spaces.

        A marker that is in the text itself is spelt in bytes, so it stays one."""
        data, literal = word.replace(" ", MARKER).encode(), set()
        if MARKER in word:
            places = np.cumsum([0, *(len((MARKER if c == " " else c).encode()) for c in word)])
            literal = {int(p) for p, c in zip(places, word, strict=False) if c == MARKER}
        scores, base, check, value = self.vocabulary.scores, *self.trie_lists
        size, nowhere = len(data), -np.inf
        reached = [nowhere] * (size + 1)
        back = [(0, -1)] * (size + 1)
        reached[0] = 0.0
        for at in range(size):
            here = reached[at]
            if here == nowhere:
                continue
            lead = data[at]
            char_end = at + (1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
            single, state = False, 0
            for end in range(at, size):
                step = base[state] + data[end]
                if check[step] != state or end in literal:
                    break
                state, number = step, value[step]
                if number >= 0:
                    single |= end + 1 == char_end
                    total = here + scores[number]
                    if total > reached[end + 1]:
                        reached[end + 1], back[end + 1] = total, (at, number)
            if not single and here + self.unknown > reached[char_end]:
                reached[char_end], back[char_end] = here + self.unknown, (at, -1)
        ids, at = [], len(data)
        while at:
            start, number = back[at]
            ids += [number] if number >= 0 else [self.vocabulary.byte_ids[b] for b in reversed(data[start:at])]
            at = start
        return ids[::-1], reached[-1]

    def _learn(self, word: str) -> int:
        ids, score = self.best(word)
        self.ids.extend(ids)
        self.starts.append(len(self.ids))
        self.scores.append(score)
        number = self.words[word] = len(self.words)
        return number

    def encode(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts end to end; the number of ids and the score of each text."""
        if len(self.words) > self.max_words:
            self._clear()
        words: list[str] = []
        counts = np.zeros(len(batch), np.int64)
        for i, text in enumerate(batch):
            if not text:
                continue
            if self.whole:
                parts = [" " + text]
            elif "  " in text or text[0] == " " or text[-1] == " ":
                parts = _UNITS.findall(" " + text)
            else:
                parts = text.replace(" ", "\n ").split("\n") if "\n" not in text else _UNITS.findall(" " + text)
                if parts[0][0] != " ":
                    parts[0] = " " + parts[0]
            counts[i] = len(parts)
            words += parts
        known, learn = self.words.get, self._learn
        numbers = np.fromiter(
            (n if (n := known(w)) is not None else learn(w) for w in words), np.int64, len(words)
        )
        all_starts = np.frombuffer(self.starts, np.int64).copy()
        starts, lengths = all_starts[numbers], all_starts[numbers + 1] - all_starts[numbers]
        ids = runs(np.array(self.ids, np.int32), starts, lengths)
        ends = np.cumsum(counts)

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], values.cumsum()])[np.concatenate([[0], ends])])

        return ids, per_text(lengths), per_text(np.array(self.scores)[numbers])


_segmenters: dict[str, Segmenter] = {}


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, n_pieces, score) of every text: piece ids as 32-bit little-endian
    bytes and their summed log score.  ``docs`` needs ``doc_id`` and ``text``; a null
    or empty text has no pieces.  An empty table gives no rows."""
    ship_package(docs.sparkSession)
    vocabulary = Vocabulary.load(model_file)
    trie = DoubleArrayTrie({vocabulary.pieces[i].encode(): i for i in vocabulary.text_ids})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _segmenters.setdefault(model_file, Segmenter(vocabulary, trie))
        for batch in batches:
            for rows in chunks(batch):
                ids, sizes, scores = segmenter.encode(rows.column("text").fill_null("").to_pylist())
                data = ids.astype("<i4").tobytes()
                ends = (4 * np.cumsum(sizes)).tolist()
                pieces = [data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), pa.array(pieces, pa.binary()), pa.array(sizes), pa.array(scores)],
                    names=["doc_id", "ids", "n_pieces", "score"],
                )

    return texts(docs).mapInArrow(encode, "doc_id long, ids binary, n_pieces long, score double")


def piece_bytes(vocabulary: Vocabulary) -> list[bytes]:
    """The bytes that each piece stands for in a decoded text."""
    out = [b""] * len(vocabulary.pieces)
    for i in vocabulary.text_ids:
        out[i] = vocabulary.pieces[i].replace(MARKER, " ").encode()
    for byte, i in enumerate(vocabulary.byte_ids):
        out[i] = bytes([byte])
    return out


def decode_pieces(pieces: DataFrame, model_file: str) -> DataFrame:
    """Add ``text`` to a table with ``ids``: the inverse of ``encode_pieces``."""
    ship_package(pieces.sparkSession)
    spelt = piece_bytes(Vocabulary.load(model_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = [
                b"".join(map(spelt.__getitem__, np.frombuffer(ids, "<i4").tolist()))[1:].decode("utf-8", "replace")
                for ids in batch.column("ids").fill_null(b"").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(decoded, pa.string())], names=[*batch.schema.names, "text"]
            )

    kept = pieces.drop("text")
    return kept.mapInArrow(decode, StructType([*kept.schema.fields, StructField("text", StringType())]))
