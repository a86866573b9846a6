"""Small tables that the operators must handle; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EN = "the quick brown fox jumps over a lazy dog while seven ships sail past the old harbour wall at dawn".split()
DE = "der schnelle braune Fuchs springt über einen faulen Hund während sieben Schiffe am alten Hafen vorbeifahren".split()


def prose(words: list[str], n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and empty texts, white space only, repeated rows, null ids, a long text, near copies."""
    base = " ".join(f"w{i}" for i in range(120))
    rows = [(i, prose(EN if i % 2 else DE, 60 + i, i), "en" if i % 2 else "de", f"s{i % 3}", 1) for i in range(40)]
    rows += [(100, None, "en", "s0", None), (101, "", None, None, 0), (102, " \n\t ", "de", "s1", 4), (103, "one two", "en", "s1", 7),
             (104, "ONE  two", "en", "s1", 8), (105, base, "en", "s2", 1), (106, base + " extra", "en", "s2", 1),
             (107, prose(EN, 30_000, 7), "en", "s0", 1), (108, "héllo\x0bwörld 漢字 \U0001f600", "en", "s0", 1), (3, rows[3][1], "en", "s0", 1),
             (None, base, None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
