"""Hard negatives against scoring all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from loanlytics.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label string, score string"


def plain_negatives(rows: list[tuple], is_anchor, k: int = 5, floor: int = 80) -> set[tuple]:
    usable = {}
    for vec_id, vector, label, *_ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = max(usable.get(vec_id, ([], "")), (vector, label))
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, (v, label) in usable.items()}
    found = set()
    for anchor in filter(is_anchor, whole):
        vector, own = whole[anchor]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, label) for i, (v, label) in whole.items() if i != anchor)
        for top, positive, _ in [s for s in scored if s[2] == own][:k]:
            near = [s for s in scored if s[2] != own and floor * -top <= 100 * -s[0] <= 100 * -top][:k]
            found |= {(anchor, positive, rank, i, -top, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("block", [32_000, 20])
def test_negatives_equal_all_pairs(spark, monkeypatch, block):
    draw = random.Random(block)
    rows = [(i, [draw.choice([-0.25, 0.0, 0.5, 1.0, 0.3]) for _ in range(4)], draw.choice("aaabc"), "clash") for i in range(-60, 240)]
    rows += [(300, None, "a", None), (310, [1.0, None], "a", None), (320, [1.0, math.nan], "b", None), (330, [math.inf], "b", None),
             (340, [1.0] * 4, None, None), (None, [1.0] * 4, "a", None), (350, [], "a", None), (360, [1.0], "b", None),
             (370, [40_000.0] * 4, "a", None), (371, [39_999.5] * 4, "b", None), rows[3], (0, [2.0] * 4, "z", None)]
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", block)
    monkeypatch.setattr(negatives, "ROW_BLOCK", block)
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    expected = plain_negatives([(i, v, label) for i, v, label, _ in rows], lambda i: i % 10 == 0)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 200


def test_keys_sort_by_anchor_falling_score_positives_and_id():
    import numpy as np

    draw = random.Random(1)
    rows = [(draw.randrange(-3, 3), draw.choice([-(2**62), -1, 0, 5, 2**40]), draw.randrange(2), draw.randrange(-9, 9)) for _ in range(500)]
    keys = [negatives.pack_keys(*(np.array([v]) for v in (a, s)), bool(n), np.array([i]))[0].as_py() for a, s, n, i in rows]
    assert [negatives.unpack_key(k) for k in keys] == rows
    assert [negatives.unpack_key(k) for k in sorted(keys)] == sorted(rows, key=lambda r: (r[0], -r[1], r[2], r[3]))


def test_no_rows_have_no_negatives(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(none, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(0, [1.0], "a", None), (1, [1.0], "a", None)], SCHEMA)
    assert negatives.hard_negatives(alone, F.lit(True)).count() == 0
