"""Token ids of whole texts by the ``tokenizers`` library, each word encoded once.

Byte-level BPE with the usual split pattern never joins text across a single
space that follows anything and precedes a character that is not white space.
A text can therefore be cut at such spaces, and each distinct piece encoded
once per process.  Ids are those of encoding the whole text in one call.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

from roadpulse.llm.common import runs

TOKENIZER_FILE = "byte_bpe_50k.json"

_UNSAFE_ASCII = ("  ", " \n", " \t", " \r", " \v", " \f")
_UNSAFE = re.compile(r" \s")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


# One encoder per worker process: later tasks find the pieces of earlier ones.
_encoders: dict[str, TextEncoder] = {}


def text_encoder(tokenizer_file: str) -> TextEncoder:
    """This process's encoder for a tokenizer file."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TextEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


class _Pieces(dict):
    """Piece to number; pieces seen for the first time are listed in ``new``."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        self.new.append(piece)
        return number


class TextEncoder:
    """Encodes batches of texts; holds at most about ``max_pieces`` pieces."""

    def __init__(self, tokenizer_file: str, max_pieces: int = 1_500_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True
        with open(tokenizer_file, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        # In this vocabulary every character of a token stands for one byte.
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self._bytes[number] = len(token)
        self._max_pieces = max_pieces
        self._clear()

    def _clear(self) -> None:
        self._pieces = _Pieces()
        self._ids = np.zeros(0, np.uint32)
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)

    def _encoded(self, text: str) -> np.ndarray:
        # The same ids as from ``encode``, without the places of tokens in the text.
        found = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, np.uint32)

    def _learn(self) -> None:
        """Encode the new pieces, end to end in one text, and note where each lies."""
        new, self._pieces.new = self._pieces.new, []
        if not new:
            return
        ids = self._encoded("".join(new))
        token_ends = np.cumsum(self._bytes[ids])
        sizes = np.fromiter((len(p.encode()) for p in new), np.int64, len(new))
        ends = np.searchsorted(token_ends, np.cumsum(sizes), side="right")
        starts = np.concatenate([[0], ends[:-1]])
        # A line break stands before pieces that open a text; it is no part of them.
        starts += np.fromiter((p[0] == "\n" for p in new), np.int64, len(new))
        self._starts = np.concatenate([self._starts, starts + len(self._ids)])
        self._lengths = np.concatenate([self._lengths, ends - starts])
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each text."""
        if len(self._pieces) > self._max_pieces:
            self._clear()
        words: list[str] = []
        counts = np.zeros(len(texts), np.int64)
        whole: dict[int, np.ndarray] = {}
        for i, text in enumerate(texts):
            if not text:
                continue
            if text.isascii():
                unsafe = any(u in text for u in _UNSAFE_ASCII)
            else:
                unsafe = _UNSAFE.search(text) is not None
            if unsafe or text[0].isspace() or text[-1] == " ":
                whole[i] = self._encoded(text)
                continue
            parts = ("\n" + text).replace(" ", "\0 ").split("\0") if "\0" not in text else None
            if parts is None:
                whole[i] = self._encoded(text)
                continue
            counts[i] = len(parts)
            words += parts
        numbers = np.fromiter(map(self._pieces.__getitem__, words), np.int64, len(words))
        self._learn()
        starts, lengths = self._starts[numbers], self._lengths[numbers]
        ids = runs(self._ids, starts, lengths)
        piece_ends = np.concatenate([[0], np.cumsum(lengths)])
        text_ends = piece_ends[np.cumsum(counts)]
        sizes = np.diff(np.concatenate([[0], text_ends]))
        if whole:
            parts = []
            for i, end in enumerate(text_ends):
                parts.append(whole[i] if i in whole else ids[end - sizes[i] : end])
            sizes = np.fromiter(map(len, parts), np.int64, len(parts))
            ids = np.concatenate(parts)
        return ids, sizes
