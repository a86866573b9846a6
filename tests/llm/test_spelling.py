"""Spelling variants against all pairs of words; every text is made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from loanlytics.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and (a[same + 1 :] == b[same:] if len(a) > len(b) else len(a) == len(b) and a[same + 1 :] == b[same + 1 :])


def plain_variants(texts: list[str | None], min_length: int = 5, min_count: int = 3) -> dict[str, tuple]:
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v.encode())) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    found = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        found[w] = (form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w)))
    return found


def found_by(docs) -> dict[str, tuple]:
    rows = spelling.variants(docs).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_variants_equal_all_pairs(spark, monkeypatch):
    draw = random.Random(5)
    bases = ["harbour", "banana", "aaaaaa", "größer", "ÀÉîöÿ", "lantern", "x" * 300]
    words = []
    for base in bases * 30:
        word = list(base)
        for _ in range(draw.choice([0, 0, 0, 1, 1, 2])):
            at, kind = draw.randrange(len(word)), draw.randrange(3)
            word[at : at + (kind != 1)] = [] if kind == 0 else [draw.choice("abé")]
        words += ["".join(word)] * draw.choice([1, 2, 3, 4, 9, 30])
    draw.shuffle(words)
    texts = [draw.choice([" ", ", ", "1", "_", "€"]).join(words[i : i + 50]) for i in range(0, len(words), 50)]
    texts += [None, "", "12 ÷", "HARBOUR harbouR×", " ".join(["lantern"] * 40_000), "lanters " * 100 + "lanterss " * 10, texts[0], texts[0]]
    docs = spark.createDataFrame([(t, i, "clash") for i, t in enumerate(texts)], "text string, n long, word string")
    expected = plain_variants(texts)
    assert sum(1 for f in expected.values() if f[0]) > 20 and any(f[0] and f[0] != f[1] for f in expected.values())
    assert found_by(docs) == expected
    monkeypatch.setattr(spelling, "SHARE", 2)  # every shared half is dealt to several tasks
    assert found_by(docs) == expected


def test_forms_are_followed_to_the_end(spark):
    chain = ["aaaaa" + "b" * i for i in range(9)]
    forms = spark.createDataFrame(list(zip(chain, chain[1:])), "word string, form string")
    assert {tuple(r) for r in spelling.roots(forms).collect()} == {(w, chain[-1]) for w in chain[:-1]}


def test_no_texts_have_no_words(no_docs):
    assert spelling.variants(no_docs).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert spelling.variants(no_docs).count() == 0
