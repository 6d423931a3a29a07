"""A hierarchical Pitman-Yor language model over words, trained and applied at scale.

Every context, which is the word before, has a restaurant of its own.  Its customers are
the words seen in it, and its tables are customers of one shared parent; the parent draws
on all words alike.  A Gibbs sweep takes the customers of each word out of each restaurant
and seats them anew, given everybody else: what matters of a seating is its number of
tables, which is drawn from its exact distribution.  All restaurants do so at the same
time, given the state after the last sweep.  The predictive probabilities of the sweeps
after the first are averaged.

Pairs of a context and a word are dealt to parts by a hash of both, and words by their own
hash, so neither a frequent word nor a frequent context lies in one part.  Most pairs
occur once and have one table for ever; only the others take part in the sweeps.  In each
sweep their numbers of tables go to the parts of their words, where they are added up per
word and per context, and the sums are sent back.  Texts are scored in blocks that ask for
each of their distinct words and pairs once.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import gamma, lgamma

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import LOWER, chunks, ship_package, stored, texts, utf8

SWEEPS = 4
CONCENTRATION = 1.0
PART_BYTES = 32_000_000  # training text whose pairs one part of the model holds
_HELD_TOKENS = 2_400_000
_END = b"\n"  # no word holds white space
# Within a part, this much of a pair's hash tells it from others: of a hundred million
# pairs never seen in training, about one is taken for a pair that was.
_PAIR_BITS = np.uint64((1 << 48) - 1)


def word_hashes(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of all documents, each with an end token
    after it, and the number of tokens of each document."""
    from xxhash import xxh64_intdigest

    words: list[bytes] = []
    sizes = np.zeros(len(documents), np.int64)
    for i, text in enumerate(documents):
        found = text.translate(LOWER).split()
        words += found
        words.append(_END)
        sizes[i] = len(found) + 1
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)), sizes


def _pairs(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word and its context."""
    return words + contexts * np.uint64(0x9E3779B97F4A7C15)


def _dealt(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes, part by part and sorted in each; the place of every given hash
    among them; and where each part starts and the last one ends."""
    own, place = np.unique(hashes, return_inverse=True)
    owners = ((own >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(owners, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return own[order], rank[place], np.searchsorted(owners[order], np.arange(parts + 1))


def _packed(data: tuple) -> bytes:
    """Compressed arrays and plain values.  Ascending hashes become differences, and numbers
    are split into their first bytes, their second bytes and so on, as the high ones are
    mostly zero.  The length comes first."""
    parts = []
    for item in data:
        if isinstance(item, np.ndarray):
            rising = item.dtype == np.uint64 and bool((item[1:] >= item[:-1]).all())
            flat = np.diff(item, prepend=np.uint64(0)) if rising else np.ascontiguousarray(item)
            item = (item.dtype.str, rising, flat.view(np.uint8).reshape(-1, item.itemsize).T.tobytes())
        parts.append(item)
    plain = pickle.dumps(parts)
    return len(plain).to_bytes(8, "little") + pa.compress(plain, "zstd", asbytes=True)


def _unpacked(data: bytes) -> tuple:
    found = pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True))
    for i, item in enumerate(found):
        if isinstance(item, tuple):
            kind, rising, planes = np.dtype(item[0]), *item[1:]
            planes = np.frombuffer(planes, np.uint8).reshape(kind.itemsize, -1)
            flat = np.ascontiguousarray(planes.T).reshape(-1).view(kind)
            found[i] = np.cumsum(flat, dtype=kind) if rising else flat
    return tuple(found)


def _small(numbers: np.ndarray) -> np.ndarray:
    """Whole numbers in the smallest type that holds them all."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


_LISTED = 256  # customers up to which the number of seatings is worked out exactly


@functools.cache
def _listed_seatings(discount: float) -> np.ndarray:
    """The logarithm of the weight of all seatings of n customers at t tables, at ``[n, t]``:
    generalised Stirling numbers."""
    found = np.full((_LISTED + 1, _LISTED + 1), -np.inf)
    found[0, 0] = 0
    tables = np.arange(1, _LISTED + 1)
    for n in range(_LISTED):
        with np.errstate(divide="ignore"):
            joined = found[n, 1:] + np.log(np.maximum(n - discount * tables, 0))
        found[n + 1, 1:] = np.logaddexp(found[n, :-1], joined)
    return found


def _log_factorial(n: np.ndarray) -> np.ndarray:
    """Stirling's series; within 1e-5 from n = 2 on."""
    n = n + 1.0
    return (n - 0.5) * np.log(n) - n + 0.9189385332 + 1 / (12 * n) - 1 / (360 * n**3)


def _seatings(customers: np.ndarray, tables: np.ndarray, discount: float) -> np.ndarray:
    """The same weight for many customers, but for a term that depends on their number
    alone.  It comes from the coefficient of z**n in (1 - (1 - z)**discount)**t: the first
    terms of its binomial series where tables are few, else its value at the saddle point."""
    low, high = np.full(len(tables), 1e-12), np.full(len(tables), 1 - 1e-12)

    def slope(z: np.ndarray) -> np.ndarray:
        return z * discount * (1 - z) ** (discount - 1) / -np.expm1(discount * np.log1p(-z))

    for _ in range(45):
        z = (low + high) / 2
        over = slope(z) * tables > customers
        low, high = np.where(over, low, z), np.where(over, z, high)
    z = (low + high) / 2
    steep = slope(z)
    spread = tables * steep * (1 + (1 - discount) * z / (1 - z) - steep)
    power = tables * np.log(-np.expm1(discount * np.log1p(-z))) - customers * np.log(z)
    power -= 0.5 * np.log(2 * np.pi * np.maximum(spread, 1e-9))
    few = np.flatnonzero(tables < 1.5 * customers**discount)
    n, t, chosen, series = customers[few], tables[few], 1.0, 0.0
    for k in range(1, 15):
        chosen = chosen * (t - k + 1) / k
        size = np.exp(_log_factorial(n - discount * k - 1) - _log_factorial(n) + (1 + discount) * np.log(n))
        series = series - (-1) ** k * chosen * np.sin(np.pi * discount * k) * gamma(1 + discount * k) * size
    power[few] = np.log(np.maximum(series, 1e-300) / np.pi) - (1 + discount) * np.log(n)
    return power - _log_factorial(tables) - tables * np.log(discount)


def reseat(
    customers: np.ndarray, tables: np.ndarray, others: np.ndarray, base: np.ndarray, discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Draw anew at how many tables the customers of each dish sit, given all other dishes.

    ``tables`` are those they sat at, ``others`` the tables of other dishes in the same
    restaurant, and ``base`` the chance that a new table serves this dish.  Up to 256
    customers the number is drawn from all possible ones; beyond, by Metropolis steps."""
    drawn = tables.astype(np.int64)
    start = CONCENTRATION / discount + others
    log_base = np.log(base) + np.log(discount)
    order = np.argsort(customers, kind="stable")
    sizes, firsts = np.unique(customers[order], return_index=True)
    for size, cells in zip(sizes.tolist(), np.split(order, firsts[1:]), strict=True):
        if not 1 < size <= _LISTED:
            continue
        possible = np.arange(size)
        for some in np.array_split(cells, 1 + len(cells) * size // 4_000_000):
            odds = np.cumsum(np.log(start[some, None] + possible) + log_base[some, None], axis=1)
            odds += _listed_seatings(discount)[size, 1 : size + 1]
            odds = np.cumsum(np.exp(odds - odds.max(axis=1, keepdims=True)), axis=1)
            drawn[some] = 1 + (odds < rng.random((len(some), 1)) * odds[:, -1:]).sum(axis=1)
    many = np.flatnonzero(customers > _LISTED)
    if len(many):
        n, first, t = customers[many].astype(float), start[many], drawn[many]
        rising = np.vectorize(lgamma, otypes=[float])

        def weight(t: np.ndarray) -> np.ndarray:
            return _seatings(n, t.astype(float), discount) + rising(first + t) + t * log_base[many]

        now, reach = weight(t), np.maximum(1, n ** (discount / 2)).astype(np.int64)
        for step in range(60):
            far = reach * 8 ** (step % 2)
            other = t + rng.integers(-far, far + 1)
            valid = (other >= 1) & (other < n)
            then = weight(np.where(valid, other, t))
            moved = valid & (np.log(rng.random(len(t))) < then - now)
            t, now = np.where(moved, other, t), np.where(moved, then, now)
        drawn[many] = t
    return drawn


def _first_tables(customers: np.ndarray, discount: float) -> np.ndarray:
    """Where sampling starts: one table, or for many customers about as many as they would take."""
    many = np.maximum(1, customers.astype(float) ** discount / 2)
    return np.where(customers > _LISTED, many, np.minimum(customers, 1)).astype(np.int64)


@dataclass
class Totals:
    """What all parts need to know of the parent after a sweep."""

    customers: int
    tables: int


@dataclass
class Model:
    """The numbers that every task needs.  All that grows with the words lies in a table."""

    parts: int
    tokens: int
    words: int
    discount: float
    parent_discount: float
    sweeps: list[Totals] = field(default_factory=list)

    def spare(self, after: Totals) -> float:
        """The weight of a new table of the parent, for any word."""
        return (CONCENTRATION + self.parent_discount * after.tables) / (self.words + 1)

    def parent(self, customers: np.ndarray, tables: np.ndarray, after: Totals) -> np.ndarray:
        """The parent's probability of words with so many customers and tables."""
        kept = np.maximum(customers - self.parent_discount * tables, 0)
        return (kept + self.spare(after)) / (CONCENTRATION + after.customers)


# Rows that parts keep or send: ``data`` from part ``source`` for part ``part``.
_ROWS = "part long, source long, data binary, sums array<long>, kind string"


def _rows(rows: Iterable[tuple]) -> pa.Table:
    """(kind, part, source, data, sums) as a table of ``_ROWS``."""
    kinds, parts, sources, data, sums = list(zip(*rows, strict=True)) or [[]] * 5
    return pa.table({
        "part": pa.array(parts, pa.int64()), "source": pa.array(sources, pa.int64()),
        "data": pa.array(map(_packed, data), pa.binary()),
        "sums": pa.array([[int(n) for n in s] for s in sums], pa.list_(pa.int64())), "kind": pa.array(kinds, pa.string()),
    })


def _loaded(table: pa.Table) -> list[tuple]:
    """The data of all rows, by source."""
    return [_unpacked(d.as_py()) for d in table.sort_by("source").column("data")]


def _joined(found: list[tuple]) -> list[np.ndarray]:
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def _of(rows: DataFrame, *kinds: str) -> DataFrame:
    return rows.where(F.col("kind").isin(*kinds))


def _own(table: pa.Table) -> dict[str, tuple]:
    """The data of a part's own rows, by kind."""
    return {row["kind"]: _unpacked(row["data"]) for row in table.to_pylist()}


def _sums(rows: DataFrame, size: int) -> list[int]:
    found = rows.agg(*(F.sum(F.col("sums")[i]) for i in range(size))).first()
    return [n or 0 for n in found]


def _count(docs: DataFrame, parts: int) -> DataFrame:
    """How often each word was seen in each context.  Per part a row ``pairs`` of all pairs
    and their counts, a row ``seats`` of those that occur more than once with the
    ``seating`` they start from, and rows ``asks`` that tell the parts of the words."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            words = np.concatenate(held)
            contexts = np.roll(words, 1)  # the last token is an end, so a text begins after one
            pairs, place, cuts = _dealt(_pairs(words, contexts), parts)
            counts, first = np.bincount(place, minlength=len(pairs)), np.empty(len(pairs), np.int64)
            first[place] = np.arange(len(place))
            for part in np.flatnonzero(np.diff(cuts)):
                mine = slice(cuts[part], cuts[part + 1])
                order = np.argsort(words[first[mine]])
                at = first[mine][order]
                own, runs = np.unique(words[at], return_counts=True)
                before, context = np.unique(contexts[at], return_inverse=True)
                data = _packed((own, _small(runs), before, _small(context), _small(counts[mine][order])))
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "counts": pa.array([data], pa.binary())})

        size = 0
        for batch in batches:
            for rows in chunks(batch):
                held.append(word_hashes(utf8(rows.column("text")))[0])
                size += len(held[-1])
                if size > _HELD_TOKENS:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    def merge(table: pa.Table) -> pa.Table:
        me = table.column("part")[0].as_py()
        found = (_unpacked(c.as_py()) for c in table.column("counts"))
        words, contexts, counts = _joined([(np.repeat(own, runs), before[c], n) for own, runs, before, c, n in found])
        pairs, first, place = np.unique(_pairs(words, contexts) & _PAIR_BITS, return_index=True, return_inverse=True)
        counts = np.bincount(place, counts).astype(np.int64)
        known, index, cuts = _dealt(np.concatenate([words[first], contexts[first]]), parts)
        word, context = index[: len(first)], index[len(first) :]
        again = counts > 1
        moving = np.zeros(len(known), bool)
        moving[word[again]] = moving[context[again]] = True
        # Per word: its customers, and its pairs with one customer, as the word and as the context.
        sums = [np.bincount(i, n, len(known)).astype(np.int64) for n in (counts, ~again) for i in (word, context)]
        number, moving_cuts = np.cumsum(moving) - 1, np.concatenate([[0], np.cumsum(moving)])[cuts]
        once = [counts.sum(), (counts == 1).sum(), (counts == 2).sum()]
        seats = (moving_cuts, *(_small(number[i[again]]) for i in (word, context)), _small(counts[again]))
        rows = [("pairs", me, me, (pairs, _small(counts)), once), ("seats", me, me, seats, [])]
        for part in np.flatnonzero(np.diff(cuts)):
            mine = slice(cuts[part], cuts[part + 1])
            rows.append(("asks", part, me, (known[mine], moving[mine], *(_small(s[mine]) for s in sums)), []))
        return _rows(rows)

    counted = texts(docs).mapInArrow(tally, "part long, counts binary").groupBy("part").applyInArrow(merge, _ROWS)
    return stored(counted, "word-counts", ["kind"])


def _meet(asks: DataFrame) -> DataFrame:
    """Per part a row ``words`` of its words and their counts, and a row ``places`` of where
    each source's moving words are among them and of the tables that never move."""

    def meet(table: pa.Table) -> pa.Table:
        me, sources = table.column("part")[0].as_py(), np.sort(table.column("source").to_numpy())
        found = _loaded(table)
        hashes, moving, *sums = _joined(found)
        own, place = np.unique(hashes, return_inverse=True)
        counts, customers, fixed, fixed_after = (np.bincount(place, s).astype(np.int64) for s in sums)
        ends = np.cumsum([f[1].sum() for f in found])
        places = (_small(place[moving]), sources, ends, _small(fixed), _small(fixed_after))
        once = [len(own), (counts == 1).sum(), (counts == 2).sum()]
        return _rows([("words", me, me, (own, _small(counts), _small(customers)), once), ("places", me, me, places, [])])

    return stored(asks.groupBy("part").applyInArrow(meet, _ROWS), "words", ["kind"])


def _discount(once: float, twice: float) -> float:
    """The usual estimate from how many counts are one and two."""
    return min(max(once / (once + 2 * twice), 0.1), 0.95) if once else 0.5


def train(docs: DataFrame, sweeps: int = SWEEPS, seed: int = 7) -> tuple[Model, DataFrame]:
    """The model and the table of its words, learnt from every whole text of ``docs`` (doc_id, text); null counts as empty.
    Repeated rows each count.  Without documents every word is as likely as any other."""
    ship_package(docs.sparkSession)
    size = texts(docs).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    counted = _count(docs, parts)
    pairs, seats = _of(counted, "pairs"), _of(counted, "seats")
    met = _meet(_of(counted, "asks"))
    words, places = _of(met, "words"), _of(met, "places")
    tokens, *once = _sums(pairs, 3)
    kinds, *once_in_parent = _sums(words, 3)
    model = Model(parts, tokens, kinds, _discount(*once), _discount(*once_in_parent))

    def start(own: pa.Table) -> pa.Table:
        """Seat everybody for the first time, and tell the parts of the words."""
        me, (cuts, word, context, counts) = own.column("part")[0].as_py(), _own(own)["seats"]
        return told(me, cuts, word, context, _first_tables(counts, model.discount))

    def told(me: int, cuts: np.ndarray, word: np.ndarray, context: np.ndarray, tables: np.ndarray) -> pa.Table:
        sums = [np.bincount(i, tables, cuts[-1]).astype(np.int64) for i in (word, context)]
        rows = [("seating", me, me, (_small(tables),), [])]
        for part in np.flatnonzero(np.diff(cuts)):
            rows.append(("tables", part, me, tuple(_small(s[cuts[part] : cuts[part + 1]]) for s in sums), []))
        return _rows(rows)

    seated = stored(seats.groupBy("part").applyInArrow(start, _ROWS), "seating", ["kind"])
    before, samples, sample = None, [], None
    for sweep in range(sweeps + 1):

        def gather(own: pa.Table, sent: pa.Table, *, before=before, sweep=sweep) -> pa.Table:
            """Seat the parent's customers, and answer the parts of the pairs."""
            me, mine = own.column("part")[0].as_py(), _own(own)
            place, sources, ends, fixed, fixed_after = mine["places"]
            customers, tables = fixed.astype(np.int64), fixed_after.astype(np.int64)
            if sent.num_rows:
                more = _joined(_loaded(sent))
                customers += np.bincount(place, more[0], len(fixed)).astype(np.int64)
                tables += np.bincount(place, more[1], len(fixed)).astype(np.int64)
            if before is None:
                upper = _first_tables(customers, model.parent_discount)
            else:
                upper = np.clip(mine["sample"][1].astype(np.int64), np.minimum(customers, 1), customers)
                rng, base = np.random.default_rng([seed, sweep, 1, me]), np.full(len(upper), 1 / (kinds + 1))
                upper = reseat(customers, upper, before.tables - upper, base, model.parent_discount, rng)
            state = tuple(map(_small, (customers, upper, tables)))
            rows = [("sample", me, sweep, state, [customers.sum(), upper.sum()])]
            for source, at in zip(sources.tolist(), np.split(place, ends[:-1]), strict=True):
                if len(at):
                    rows.append(("answers", source, me, tuple(s[at] for s in state), []))
            return _rows(rows)

        own = places if sample is None else places.unionByName(sample)
        gathered = own.groupBy("part").cogroup(_of(seated, "tables").groupBy("part")).applyInArrow(gather, _ROWS)
        gathered = stored(gathered, "tables", ["kind"])
        sample = _of(gathered, "sample")
        before = Totals(*_sums(sample, 2))
        if sweep > 1 or sweep == sweeps:  # the first sweep only moves away from the start
            model.sweeps.append(before)
            samples += [_of(seated, "seating").withColumn("source", F.lit(sweep).cast("long")), sample]
        if sweep == sweeps:
            break

        def seat(own: pa.Table, answers: pa.Table, *, before=before, sweep=sweep) -> pa.Table:
            """Seat the customers of every pair, given the parent and the rest of the context."""
            me, mine = own.column("part")[0].as_py(), _own(own)
            (cuts, word, context, counts), (old,) = mine["seats"], mine["seating"]
            if len(counts):
                customers, upper, tables = (x.astype(np.int64) for x in _joined(_loaded(answers)))
                old, rng = old.astype(np.int64), np.random.default_rng([seed, sweep, 0, me])
                left = customers[word] - old  # in the parent, without this pair's tables
                base = model.parent(left, np.minimum(upper[word], left), before)
                old = reseat(counts.astype(np.int64), old, tables[context] - old, base, model.discount, rng)
            return told(me, cuts, word, context, old)

        own, answers = seats.unionByName(_of(seated, "seating")), _of(gathered, "answers")
        seated = stored(own.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(seat, _ROWS), "seating", ["kind"])
    state = pairs.unionByName(words)
    for rows in samples:
        state = state.unionByName(rows)
    return model, state.select("part", "source", "kind", "data")


class _Part:
    """The words and pairs of one part of the model, ready to be looked up.  The last row
    of each column of values is for what was never seen."""

    def __init__(self, model: Model, rows: pa.Table):
        found: dict[str, list] = {"pairs": [], "words": [], "seating": [], "sample": []}
        for row in rows.sort_by("source").to_pylist():
            found[row["kind"]].append(_unpacked(row["data"]))
        self.words = self.pairs = np.zeros(0, np.uint64)
        self.values = [np.zeros(1, np.uint8)] * (2 + 3 * len(model.sweeps))
        self.pair_values = [np.zeros(1, np.uint8)] * 2
        if found["words"]:
            self.words, *values = found["words"][0]
            self.values = [np.append(v, v.dtype.type(0)) for v in (*values, *(v for s in found["sample"] for v in s))]
        if found["pairs"]:
            self.pairs, counts = found["pairs"][0]
            tables = np.full(len(counts), len(model.sweeps))
            tables[counts > 1] = sum(s.astype(np.int64) for s, in found["seating"])
            self.pair_values = [np.append(v, v.dtype.type(0)) for v in (counts, _small(tables))]

    @staticmethod
    def places(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Where the wanted hashes are; behind the last one if nowhere."""
        at = np.searchsorted(known, wanted)
        return np.where(np.append(known, np.uint64(0))[at] == wanted, at, len(known)) if len(known) else np.zeros_like(at)


SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def score(docs: DataFrame, model: Model, model_words: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text); null counts as empty.

    Returns per document its tokens, those seen in training, the log10 probability
    under single-word counts with one added to each, and under the model.  The
    perplexity is 10 ** (-score / n_tokens).  Each row is a text of its own; an
    empty table gives no rows."""
    ship_package(docs.sparkSession)
    floor = np.log10(model.tokens + model.words + 1)
    names = [x.split()[0] for x in SCORE_SCHEMA.split(", ")]
    nothing = pa.schema([(n, pa.int64() if n in names[:3] else pa.float64()) for n in names]).empty_table()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            ids, sizes, hashes = _joined(held)
            words, index, word_cuts = _dealt(hashes, model.parts)
            pairs = np.sort(_pairs(hashes, np.roll(hashes, 1)))
            pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
            owners = (pairs >> np.uint64(32)) % np.uint64(model.parts)
            pairs = pairs[np.argsort(owners, kind="stable")]
            pair_cuts = np.concatenate([[0], np.cumsum(np.bincount(owners.astype(np.int64), minlength=model.parts))])
            # Frequent words get small numbers, which take less room.
            common = np.argsort(-np.bincount(index, minlength=len(words)), kind="stable")
            rank = np.empty(len(words), np.uint32)
            rank[common] = np.arange(len(words))
            out = [(-1 - block, _packed((ids, _small(sizes), _small(common), _small(rank[index]))))]
            for part in np.flatnonzero(np.diff(word_cuts) + np.diff(pair_cuts)):
                # The low bits of the hashes need not ascend as the hashes do.
                asked = np.sort(pairs[pair_cuts[part] : pair_cuts[part + 1]] & _PAIR_BITS)
                out.append((int(part), _packed((words[word_cuts[part] : word_cuts[part + 1]], asked))))
            for part, data in out:
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int64()), "source": pa.array([-1 - block], pa.int64()),
                    "data": pa.array([data], pa.binary()),
                })

        size = 0
        for batch in batches:
            for rows in chunks(batch):
                hashes, sizes = word_hashes(utf8(rows.column("text")))
                held.append((rows.column("doc_id").to_numpy(False), sizes, hashes))
                size += len(hashes)
                if size > _HELD_TOKENS:
                    yield from flush()
                    held, size, block = [], 0, block + 1
        if held:
            yield from flush()

    def answer(model_rows: pa.Table, asked: pa.Table) -> pa.Table:
        out, me = [], asked.column("part")[0].as_py() if asked.num_rows else -1
        if me < 0:  # nobody asks this part, or these are a block's documents
            return asked.slice(0, 0)
        part = _Part(model, model_rows)
        for data in asked.column("data"):
            words, pairs = _unpacked(data.as_py())
            at, pair_at = part.places(part.words, words), part.places(part.pairs, pairs)
            values = [_small(v[i]) for column, i in ((part.values, at), (part.pair_values, pair_at)) for v in column]
            out.append(_packed((words, *values)))
        return pa.table({"part": asked.column("source"), "source": asked.column("part"), "data": pa.array(out, pa.binary())})

    def total(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not answers.num_rows:  # what was asked of a part, not a block's documents
            return nothing
        ids, sizes, common, rank = _unpacked(block.column("data")[0].as_py())
        words, *values, pair_counts, pair_tables = _joined(_loaded(answers))
        index = common[rank]
        counts, customers, *states = (v.astype(np.int64) for v in values)
        before, samples = np.roll(index, 1), len(model.sweeps)
        pairs, pair, cuts = _dealt(_pairs(words[index], words[before]), model.parts)
        # Answers follow the low bits of the hashes within each part.
        order = np.lexsort((pairs & _PAIR_BITS, np.repeat(np.arange(model.parts), np.diff(cuts))))
        kept = np.empty(len(pairs))
        kept[order] = np.maximum(pair_counts - model.discount * pair_tables / samples, 0)
        share, chances = 1 / (CONCENTRATION + customers), np.zeros(len(index))
        for i, after in enumerate(model.sweeps):
            seated, upper, tables = states[3 * i : 3 * i + 3]
            chances += model.parent(seated, upper, after)[index] * ((CONCENTRATION + model.discount * tables) * share)[before]
        chances = chances / samples + kept[pair] * share[before]
        starts = np.cumsum(sizes, dtype=np.int64) - sizes  # every text has an end token at least
        known, single = (counts > 0).astype(np.int64), np.log10(counts + 1) - floor
        sums = [np.add.reduceat(x, starts) for x in (known[index], single[index], np.log10(chances))]
        return pa.table([ids, sizes.astype(np.int64), *sums], names=names)

    # Questions go to the parts of the model.  Each block's documents wait for the answers at a
    # place of their own, below zero: both steps read the same shuffled rows.
    rows = "part long, source long, data binary"
    dealt = texts(docs).mapInArrow(deal, rows).groupBy("part")
    told = model_words.groupBy("part").cogroup(dealt).applyInArrow(answer, rows)
    return dealt.cogroup(told.groupBy("part")).applyInArrow(total, SCORE_SCHEMA)
