"""A small made-up corpus with the odd rows that every text operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size long, shard int"


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """Made-up rows: copies, near copies, nulls, empty and long texts, shared passages."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeüéñ", k=rng.randint(2, 6))) for _ in range(400)] + ["the"] * 60

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    passage, copied = prose(60), prose(150)
    rows = [None, "", "   \t\n", "One", "ONE two", "one TWO", "Éa éa ÉA", "İstanbul K"]
    rows += [prose(rng.randint(3, 200)) for _ in range(150)]
    rows += [f"{prose(20)} {passage} {prose(rng.randint(0, 20))}" for _ in range(12)]
    rows += [copied] * 25 + [copied.replace(" ", "  "), copied.upper()]
    rows += [copied + f" {rng.choice(vocabulary)}" for _ in range(25)]
    rows += [prose(20_000), "x" * 30_000, "ab " * 500, "same line\n" * 30]
    rng.shuffle(rows)
    return [(3 * i, text, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"src{min(i % 9, 4)}", None, "clash", -1, None)
            for i, text in enumerate(rows)]


@pytest.fixture(scope="session")
def corpus(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)
