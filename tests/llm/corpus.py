"""Small documents for the corpus operators; every text is made up for the tests."""

from __future__ import annotations

import random

ODD_TEXTS = [
    None, "", " ", "\n\n", "same words here", "same words here", "same  words\there", "é€𝄞 ▁ \x1c x\0y",
    "long " * 5000, "word", "a  b \n c ", "Zeichen ß und Größe", "same words here",
]


def documents(spark, texts: list[str | None], first: int = 0):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(first + i, t, None, "x", None, i) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, ids string, digest string, n_chars long, start int"
    return spark.createDataFrame(rows, schema).repartition(3)


def prose(count: int, seed: int = 1, words: int = 60) -> list[str]:
    """Random sentences over a small vocabulary."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(300)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(words // 2, words))) for _ in range(count)]
