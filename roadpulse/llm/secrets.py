"""Secrets in texts: fixed patterns, and a linear-chain conditional random field.

The patterns find secrets with a known form.  The field tags every word as the begin
of a secret, inside one, or outside, from the word's shape, its neighbours and the kind
of file, and so finds secrets under other names.  It learns from the places that the
patterns find, with the telling names taken out of half of them, and from harmless
words with digits.

Decoding is exact.  A word whose score for *outside* leads by more than transitions
could ever make up is outside on the best path, so only the short runs between such
words are worked out by Viterbi.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import chunks, ship_package, stored, texts

KINDS = ("assign", "access", "hex", "tagged")
PATTERNS = (
    re.compile(
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    re.compile(r"AKIA[A-Z0-9]+"),
    re.compile(r"[0-9a-f]{24,}"),  # runs are taken whole, so a shorter one cannot hide a longer
)
LEAST = (6, 20, 24)
PLACEHOLDER = "[secret]"

# Examples of each kind, secret and harmless, that training takes at most.
TRAINING_WINDOWS = 4_000
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_VALUE = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")
_DIGIT = re.compile("[0-9]")
_AROUND = 100  # characters on each side of an example
BEGIN, INSIDE, OUTSIDE = 0, 1, 2


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the secret value) of every pattern match, in order."""
    spans = []
    for kind, pattern in enumerate(PATTERNS):
        group = 2 if kind == 0 else 0
        for m in pattern.finditer(text):
            if m.end() - m.start(group) >= LEAST[kind]:
                spans.append((m.start(), kind, m.end(), m.start(group)))
    return sorted(spans)


_MARKS = "\"'.,;:!?()<>[]"


def word_features(word: str) -> list[str]:
    """What a word says of itself: its form, length, character mix and opening name."""
    core = word.strip(_MARKS)
    if core.isalpha():
        return [f"letters {min(len(core) // 6, 4)}", f"is {core.lower()}"]
    name, _, value = word.partition("=") if "=" in word[:-1] else ("", "", word)
    core = value.strip(_MARKS)
    digits = sum(c.isdigit() for c in core)
    letters = sum(c.isalpha() for c in core)
    mixed = digits >= 2 and letters >= 2
    rest = len(core) - digits - letters
    form = "upper" if core.isupper() else "lower" if core.islower() else "both" if letters else "none"
    features = [
        f"mixed {mixed} {min(len(core) // 4, 6)}", f"form {form} {mixed}", f"rest {min(rest, 3)}",
        f"digits {round(4 * digits / max(len(core), 1))} {mixed}", f"turns {min(len(re.findall('[0-9][A-Za-z]', core)), 4)}",
    ]
    if name:
        features += ["assigned", f"name {name.lower()[:20]}"]
    if not core:
        features.append(f"is {word[:4]}")
    if word != core:
        features.append(f"wrapped {word[0] in chr(34) + chr(39)}")
    return features


def is_odd(word: str) -> bool:
    """Whether a word is more than letters and the marks around them."""
    return not word.strip(_MARKS).isalpha()


PLACES = ("", "before ", "before that ", "after ")


def file_features(words: int, odd_words: int) -> list[str]:
    """The kind of file: how many of its words are not plain, and its length."""
    share = odd_words / max(words, 1)
    return [f"file odd {sum(share > s for s in (0.01, 0.1, 0.3, 0.6))}", f"file long {words > 1000}"]


class Field:
    """Weights of a linear-chain field: per feature and tag, and between tags."""

    def __init__(self, features: dict[str, int], weights: np.ndarray, moves: np.ndarray):
        self.features, self.weights, self.moves = features, weights, moves
        # The most that moves into and out of a word can favour another tag over outside.
        best = (moves[:, :2, None] + moves[None, :2, :]).max(1) - (
            moves[:, OUTSIDE, None] + moves[None, OUTSIDE, :]
        )
        self.margin = float(best.max())

    def word_scores(self, features: tuple[str, ...]) -> np.ndarray:
        """Tag scores that a word gives itself and the words around it: (place, tag)."""
        out = np.zeros((len(PLACES), 3))
        for feature in features:
            for i, place in enumerate(PLACES):
                if (number := self.features.get(place + feature)) is not None:
                    out[i] += self.weights[number]
        return out

    def file_scores(self, words: int, odd_words: int) -> np.ndarray:
        numbers = [self.features[f] for f in file_features(words, odd_words) if f in self.features]
        return self.weights[numbers].sum(0) if numbers else np.zeros(3)

    def viterbi(self, scores: np.ndarray, moves_in: np.ndarray | None, moves_out: np.ndarray | None) -> np.ndarray:
        """The best tags of a run, given the moves from and to the tags around it."""
        reached, back = scores[0] + (0 if moves_in is None else moves_in), []
        for here in scores[1:]:
            ways = reached[:, None] + self.moves
            back.append(ways.argmax(0))
            reached = ways.max(0) + here
        tags = [int(np.argmax(reached + (0 if moves_out is None else moves_out)))]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return np.array(tags[::-1])

    def tags(self, scores: np.ndarray) -> np.ndarray:
        """The best tags of a whole text."""
        tags = np.full(len(scores), OUTSIDE)
        unsure = np.flatnonzero(scores[:, OUTSIDE] - scores[:, :2].max(1) <= self.margin)
        if len(unsure):
            for run in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1):
                a, b = run[0], run[-1] + 1
                tags[a:b] = self.viterbi(
                    scores[a:b], self.moves[OUTSIDE] if a else None,
                    self.moves[:, OUTSIDE] if b < len(scores) else None,
                )
        return tags


class Tagger:
    """Applies a field to whole texts.  Words with the same known features share a row
    of scores, and each distinct word's row is kept."""

    def __init__(self, field: Field, max_words: int = 1_000_000):
        self.field, self.max_words = field, max_words
        names = sorted(PLACES, key=len, reverse=True)
        self.known = {f.removeprefix(next(p for p in names if f.startswith(p))) for f in field.features}
        self.words: dict[str, int] = {}
        self.rows: dict[tuple, int] = {}
        self.table = np.zeros((0, len(PLACES), 3))
        self.odd = np.zeros(0, bool)

    def _learn(self, word: str) -> int:
        features = tuple(f for f in word_features(word) if f in self.known)
        key = (features, is_odd(word))
        if (row := self.rows.get(key)) is None:
            row = self.rows[key] = len(self.rows)
            if row >= len(self.table):
                self.table = np.concatenate([self.table, np.zeros((row + 256, len(PLACES), 3))])
                self.odd = np.concatenate([self.odd, np.zeros(row + 256, bool)])
            self.table[row], self.odd[row] = self.field.word_scores(features), key[1]
        self.words[word] = row
        return row

    def spans(self, text: str) -> list[tuple[int, int]]:
        """(start, end) of the secrets the field finds in a text, each within one word."""
        words = _split(text)
        if not words:
            return []
        if len(self.words) > self.max_words:
            self.words = {}
        known, learn = self.words.get, self._learn
        numbers = np.fromiter(
            (n if (n := known(w)) is not None else learn(w) for w in words), np.int64, len(words)
        )
        table = self.table[numbers]
        scores = table[:, 0] + self.field.file_scores(len(words), int(self.odd[numbers].sum()))
        scores[1:] += table[:-1, 1]
        scores[2:] += table[:-2, 2]
        scores[:-1] += table[1:, 3]
        tags = self.field.tags(scores)
        if (tags == OUTSIDE).all():
            return []
        found: list[tuple[int, int]] = []
        open_, short = False, []  # short words count where the same secret goes on behind them
        for tag, m in zip(tags, _WORD.finditer(text), strict=True):
            if tag == OUTSIDE:
                open_, short = False, []
                continue
            value = list(_VALUE.finditer(text, m.start() + _name_length(m[0]), m.end()))
            if value:
                found += short if tag == INSIDE else []
                found.append((value[0].start(), value[-1].end()))
                open_, short = True, []
            elif open_:
                short.append(m.span())
        return found


# Characters that str.split takes for white space besides the six of ASCII.
_OTHER_SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace() and c not in (32, *range(9, 14))]


def _split(text: str) -> list[str]:
    """Words between ASCII white space."""
    others = _OTHER_SPACES[:4] if text.isascii() else _OTHER_SPACES
    return _WORD.findall(text) if any(c in text for c in others) else text.split()


def _name_length(word: str) -> int:
    """Length of an opening ``name=`` or ``name:``; a value of padding has none."""
    found = re.match(r"[A-Za-z_]+[\"']?[=:](?=.)", word)
    return found.end() if found else 0


class _Covered:
    """The places that some spans cover, looked up without walking all of them."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        self._starts: list[int] = []
        self._ends: list[int] = []
        for start, end in sorted(spans):
            if self._ends and start <= self._ends[-1]:
                self._ends[-1] = max(self._ends[-1], end)
            else:
                self._starts.append(start)
                self._ends.append(end)

    def within(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """The covered stretches that overlap ``[start, end)``, in order."""
        i = bisect.bisect_right(self._ends, start)
        while i < len(self._starts) and self._starts[i] < end:
            yield self._starts[i], self._ends[i]
            i += 1

    def touches(self, start: int, end: int) -> bool:
        return next(self.within(start, end), None) is not None


def examples(text: str) -> Iterator[tuple[bool, list[str], list[int], int, int]]:
    """Training windows of a text: (secret, words, tags, words and odd words of the file).

    One for every secret, and one for every number that lies beyond the last such window."""
    spans = pattern_spans(text)
    places = [(True, value, end) for _, _, end, value in spans]
    matched, values = _Covered((s, e) for s, _, e, _ in spans), _Covered((v, e) for _, _, e, v in spans)
    shown = 0
    for m in _DIGIT.finditer(text):
        if m.start() >= shown and not matched.touches(m.start(), m.start() + 1):
            places.append((False, m.start(), m.end()))
            shown = m.end() + _AROUND
    if not places:
        return
    all_words = _split(text)
    odd = sum(map(is_odd, all_words))
    for secret, start, end in places:
        first, last = max(0, start - _AROUND), min(len(text), end + _AROUND)
        words, tags = [], []
        for m in _WORD.finditer(text, first, last):
            # A word beside the place that the window cuts is no whole word.
            if m.end() <= start and m.start() == first > 0 and _WORD.match(text, first - 1):
                continue
            if m.start() >= end and m.end() == last and _WORD.match(text, last):
                continue
            inside = values.touches(*m.span())
            tags.append(OUTSIDE if not inside else INSIDE if tags and tags[-1] != OUTSIDE else BEGIN)
            words.append(m[0])
        yield secret, words, tags, len(all_words), odd


def training_examples(docs: DataFrame) -> list[tuple]:
    """At most ``TRAINING_WINDOWS`` different windows with and as many without a secret."""
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch):
                found = [e for t in rows.column("text").fill_null("").to_pylist() for e in examples(t)]
                columns = list(zip(*found, strict=True)) or [[]] * 5
                kinds = (pa.bool_(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                    names=["secret", "words", "tags", "n_words", "n_odd"],
                )

    schema = "secret boolean, words array<string>, tags array<long>, n_words long, n_odd long"
    found = stored(texts(docs).mapInArrow(find, schema), "windows")
    # Copies lie side by side in the order below and could fill the sample.
    found = found.groupBy("secret", "words", "tags").agg(F.min(F.struct("n_words", "n_odd")).alias("file"))
    found = found.select("secret", "words", "tags", "file.*", F.xxhash64("words").alias("place"))
    rows = []
    for part in (found.where("secret"), found.where("NOT secret")):
        rows += part.orderBy("place", "tags").limit(TRAINING_WINDOWS).collect()
    return [(r.words, r.tags, r.n_words, r.n_odd) for r in rows]


def train(windows: list[tuple], steps: int = 150, decay: float = 1e-3, seed: int = 7) -> Field | None:
    """Fit a field by gradient ascent on the likelihood of the tags; None without secrets."""
    if not any(min(tags, default=OUTSIDE) != OUTSIDE for _, tags, _, _ in windows):
        return None
    rng = np.random.default_rng(seed)
    features: dict[str, int] = {}
    width = max(len(w) for w, *_ in windows)
    rows, columns, gold = [], [], np.full((len(windows), width), -1)
    for i, (words, tags, n_words, n_odd) in enumerate(windows):
        if rng.random() < 0.5:  # learn the value and its surroundings, not only the name
            first = next((k for k, t in enumerate(tags) if t == BEGIN), 0)
            words = [
                w[_name_length(w) :].strip(_MARKS) if t != OUTSIDE else "name" if 0 < first - k <= 2 else w
                for k, (w, t) in enumerate(zip(words, tags, strict=True))
            ]
        own = [word_features(w) for w in words]
        for k in range(len(words)):
            names = [f for f in file_features(n_words, n_odd)]
            for place, at in zip(PLACES, (k, k - 1, k - 2, k + 1), strict=True):
                if 0 <= at < len(words):
                    names += [place + f for f in own[at]]
            numbers = [features.setdefault(f, len(features)) for f in names]
            rows += [i * width + k] * len(numbers)
            columns += numbers
        gold[i, : len(tags)] = tags
    rows, columns = np.array(rows), np.array(columns)
    real = gold >= 0
    wanted = np.zeros((len(windows), width, 3))
    wanted[real, gold[real]] = 1
    pairs = real[:, 1:] & real[:, :-1]
    moved = np.zeros((3, 3))
    np.add.at(moved, (gold[:, :-1][pairs], gold[:, 1:][pairs]), 1)
    weights, moves = np.zeros((len(features), 3)), np.zeros((3, 3))
    pace_w, pace_m = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(steps):
        scores = np.zeros((len(windows) * width, 3))
        for tag in range(3):
            scores[:, tag] = np.bincount(rows, weights[columns, tag], len(scores))
        scores = scores.reshape(len(windows), width, 3)
        tags, between = _expected(scores, moves, real)
        off = (wanted - tags).reshape(-1, 3)
        step = np.column_stack([np.bincount(columns, off[rows, t], len(features)) for t in range(3)])
        step = step / len(windows) - decay * weights
        turn = (moved - between) / len(windows) - decay * moves
        pace_w += step**2
        pace_m += turn**2
        weights += 0.3 * step / np.sqrt(pace_w)
        moves += 0.3 * turn / np.sqrt(pace_m)
    return Field(features, weights, moves)


def _expected(scores: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected tags and moves of all windows at once, forwards and backwards."""
    local, step = np.exp(scores - scores.max(2, keepdims=True)), np.exp(moves)
    ahead, behind = np.zeros_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for k in range(1, local.shape[1]):
        here = (ahead[:, k - 1] @ step) * local[:, k]
        ahead[:, k] = here / here.sum(1, keepdims=True)
    for k in range(local.shape[1] - 2, -1, -1):
        here = (behind[:, k + 1] * local[:, k + 1]) @ step.T
        behind[:, k] = np.where(real[:, k + 1, None], here / here.sum(1, keepdims=True), 1)
    tags = ahead * behind
    tags = tags / tags.sum(2, keepdims=True) * real[:, :, None]
    joint = ahead[:, :-1, :, None] * step * (local[:, 1:] * behind[:, 1:])[:, :, None, :]
    joint = joint / joint.sum((2, 3), keepdims=True) * real[:, 1:, None, None]
    return tags, joint.sum((0, 1))


def all_spans(text: str, tagger: Tagger | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the pattern spans, and of what the field tags besides them.

    Where a pattern covers a part of a tagged span, the rest is a span of its own, unless
    it is nothing but marks."""
    spans = [(start, kind, end) for start, kind, end, _ in pattern_spans(text)]
    matched, rest = _Covered((s, e) for s, _, e in spans), []
    for start, end in tagger.spans(text) if tagger else []:
        for s, e in matched.within(start, end):
            rest.append((start, s))
            start = e
        rest.append((start, end))
    tagged = [(s, len(KINDS) - 1, e) for s, e in rest if any(map(str.isalnum, text[s:e]))]
    return sorted(spans + tagged)


SPANS_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"


def find_secrets(docs: DataFrame, field: Field | None) -> DataFrame:
    """(doc_id, spans) of every document: kind, start and end in code points, by start.

    ``docs`` needs ``doc_id`` and ``text``; null counts as empty and has no spans.  Kind
    ``tagged`` marks spans, or the rest of spans, that only the field found.  An empty table gives no rows."""
    ship_package(docs.sparkSession)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(field) if field else None
        for batch in batches:
            for rows in chunks(batch):
                spans = [
                    [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in all_spans(t, tagger)]
                    for t in rows.column("text").fill_null("").to_pylist()
                ]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), pa.array(spans, kind)], names=["doc_id", "spans"]
                )

    return texts(docs).mapInArrow(find, SPANS_SCHEMA)


def redact(text: str, tagger: Tagger | None) -> str:
    """The text with every secret span replaced by a placeholder."""
    out, at = [], 0
    for start, _, end in all_spans(text, tagger):
        if start >= at:
            out += [text[at:start], PLACEHOLDER]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_documents(docs: DataFrame, field: Field | None) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced; rows and other columns stay."""
    ship_package(docs.sparkSession)
    place = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(field) if field else None
        for batch in batches:
            for rows in chunks(batch):
                cleaned = [None if t is None else redact(t, tagger) for t in rows.column("text").to_pylist()]
                columns = list(rows.columns)
                columns[place] = pa.array(cleaned, pa.string())
                yield pa.RecordBatch.from_arrays(columns, names=rows.schema.names)

    return docs.mapInArrow(clean, docs.schema)
