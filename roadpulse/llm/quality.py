"""Document quality by regularised quadratic discriminant analysis.

Each class is a normal distribution over transformed document statistics, its
covariance shrunk towards a diagonal.  A document's score comes from the difference
of the two log densities; each is a Mahalanobis distance, computed with the inverse
Cholesky factor that is worked out once per class.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import chunks, ship_package, texts

SHRINKAGE = 0.05
# Labelled documents that turn density differences into probabilities, at most.
CALIBRATION_ROWS = 20_000
THRESHOLD = 0.7

STATISTICS = [
    "words", "word_length", "long_words", "distinct_words", "repeated_words", "repeated_lines",
    "upper", "digits", "punctuation", "symbols", "line_breaks",
]
_UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _BREAK = 1, 2, 3, 4, 5
_classes: list[np.ndarray] = []


def _character_classes() -> np.ndarray:
    """The class of every character; built once per process."""
    if not _classes:
        table = np.zeros(sys.maxunicode + 1, np.uint8)
        for code in range(len(table)):
            kind = unicodedata.category(chr(code))
            if kind == "Lu":
                table[code] = _UPPER
            elif kind[0] == "N":
                table[code] = _DIGIT
            elif chr(code) in ".,;:?'\"()-":
                table[code] = _PUNCTUATION
            elif kind[0] in "PS":
                table[code] = _SYMBOL
        table[ord("\n")] = _BREAK
        _classes.append(table)
    return _classes[0]


def statistics(text: str) -> np.ndarray:
    """The transformed statistics of one text, in the order of ``STATISTICS``.

    Counts are taken as logarithms and shares as log odds, both offset so that an
    empty text has defined values."""
    words = text.split()
    n, chars = len(words), max(len(text), 1)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    seen = np.bincount(_character_classes()[codes], minlength=6)
    lengths = np.fromiter(map(len, words), np.int64, n)
    lines = text.split("\n")
    shares = np.array([
        (lengths > 12).sum() / max(n, 1),
        sum(map(eq, words, words[1:])) / max(n, 1),
        1 - len(set(lines)) / len(lines),
        *(seen[1:] / chars),
    ])
    odds = np.log((shares + 1e-3) / (1 - shares + 1e-3))
    counts = np.log1p([n, lengths.mean() if n else 0.0])
    variety = np.log((len(set(words)) + 1) / (n + 1))
    return np.array([*counts, odds[0], variety, *odds[1:]])


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, one column per statistic) of every document, by its whole text."""
    ship_package(docs.sparkSession)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch):
                values = np.array([statistics(t) for t in rows.column("text").fill_null("").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), *map(pa.array, values.T.copy())],
                    names=["doc_id", *STATISTICS],
                )

    return texts(docs).mapInArrow(measured, f"doc_id long, {', '.join(f'{s} double' for s in STATISTICS)}")


@dataclass
class ClassDensity:
    """A normal density, ready to be evaluated."""

    mean: np.ndarray
    whitening: np.ndarray  # inverse of the covariance's Cholesky factor
    constant: float  # log prior minus half the log determinant

    def log(self, values: np.ndarray) -> np.ndarray:
        distances = (((values - self.mean) @ self.whitening.T) ** 2).sum(1)
        return self.constant - distances / 2


@dataclass
class Model:
    """Class densities, and the line from their difference to the log odds of quality 1."""

    densities: dict[int, ClassDensity]
    slope: float = 1.0
    offset: float = 0.0

    def gap(self, values: np.ndarray) -> np.ndarray:
        """The difference of log densities; its logarithm where large, so that far
        outliers of either class stay comparable."""
        gap = self.densities[1].log(values) - self.densities[0].log(values)
        return np.sign(gap) * np.log1p(np.abs(gap))

    def scores(self, values: np.ndarray) -> np.ndarray:
        if len(self.densities) < 2:
            return np.full(len(values), float(next(iter(self.densities), 0.5)))
        return 1 / (1 + np.exp(-(self.slope * self.gap(values) + self.offset)))

    def calibrate(self, values: np.ndarray, labels: np.ndarray) -> None:
        """Fit the line by Newton's method, to targets slightly inside 0 and 1."""
        ones = labels.sum()
        targets = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
        inputs, line = np.column_stack([self.gap(values), np.ones(len(values))]), np.array([1.0, 0.0])
        for _ in range(30):
            odds = 1 / (1 + np.exp(-inputs @ line))
            slopes = (inputs * (odds * (1 - odds))[:, None]).T @ inputs + 1e-3 * np.eye(2)
            step = np.linalg.solve(slopes, inputs.T @ (odds - targets) + 1e-3 * (line - [1.0, 0.0]))
            line -= np.clip(step, -1, 1)
        self.slope, self.offset = max(float(line[0]), 1e-3), float(line[1])


def fit(measured: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> Model:
    """Class densities from all rows of ``labels`` (doc_id, quality 0 or 1).

    Sums, squares and products are aggregated in Spark; one row per class reaches
    the driver, and ``CALIBRATION_ROWS`` rows at most to calibrate the scores.
    Other values of quality, null included, are left out, and so is a class without
    two documents."""
    pairs = [(i, j) for i in range(len(STATISTICS)) for j in range(i + 1)]
    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    known = measured.join(known, "doc_id")
    sums = known.groupBy("quality").agg(
        F.count("*").alias("n"),
        F.array(*(F.sum(s) for s in STATISTICS)).alias("sums"),
        F.array(*(F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs)).alias("products"),
    )
    rows = [r for r in sums.collect() if r.n > 1]
    total = sum(r.n for r in rows)
    model = Model({})
    for r in rows:
        mean, size = np.array(r.sums) / r.n, len(STATISTICS)
        covariance = np.zeros((size, size))
        for (i, j), product in zip(pairs, r.products, strict=True):
            covariance[i, j] = covariance[j, i] = product / r.n - mean[i] * mean[j]
        spread = np.diag(np.maximum(np.diag(covariance), 1e-4))
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + 1e-6 * np.eye(size))
        constant = np.log(r.n / total) - np.log(np.diag(factor)).sum()
        model.densities[r.quality] = ClassDensity(mean, np.linalg.inv(factor), float(constant))
    if len(model.densities) == 2:
        share = min(1.0, CALIBRATION_ROWS / total)
        some = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
        some = some.select("quality", *STATISTICS).limit(2 * CALIBRATION_ROWS).toPandas().to_numpy(float)
        model.calibrate(some[:, 1:], some[:, 0])
    return model


def score(measured: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score): the probability of quality 1.  With labels of one class only,
    every score is that class; with none it is 0.5."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch.column(s).to_numpy(False) for s in STATISTICS])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(values))], names=["doc_id", "score"]
            )

    return measured.mapInArrow(scored, "doc_id long, score double")
