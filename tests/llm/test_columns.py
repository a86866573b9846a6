"""Columns that documents bring along come through every stage unchanged, whatever their names."""

from __future__ import annotations

import pytest
from loanlytics.llm import secrets

CLASHING = ["_row", "_id", "_hash", "_spans", "_hash_of_text", "_others", "_kept", "_0", "score", "rejected", "domain", "tokens", "copies", "epoch",
            "epochs", "end", "component_id", "text_hash", "spans", "a.b"]


def test_an_address_of_very_many_parts_is_scanned(spark):
    texts = ["x@a" + ".a" * 200_000, "x@a" + ".a" * 200_000 + " password: abcdefghijkl"]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: len(r.spans) for r in secrets.scan(docs).collect()} == {0: 0, 1: 2}
