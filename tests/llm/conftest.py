"""Fixtures of the corpus jobs' tests."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs."""
    def build(rows):
        return spark.createDataFrame(
            [(i, t, "en", "s", None if t is None else len(t)) for i, t in rows], DOCS)
    return build


@pytest.fixture()
def prose():
    """Makes reproducible sentences of invented words."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9)))
                  for _ in range(3000)]

    def text(words: int) -> str:
        return " ".join(rng.choices(vocabulary, k=words))
    return text
