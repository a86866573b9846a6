"""Token counts against encoding whole texts; every text is made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from loanlytics.llm import token_counts


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


PIECES = ["the", " harbour", "'s", "n't", "  ", "\n\n", " \t ", "\x1c", "12345", "²", "漢字", "👩‍👩‍👧", "é", "ह", "ि", "<|endoftext|>", "<|endof", "--", "…", " ", "x"]


def test_spliced_chunks_count_like_whole_texts(path):
    encode, draw = token_counts.tokenizer(path), random.Random(3)
    for _ in range(400):
        kinds = draw.sample(PIECES, draw.choice([1, 2, 5, len(PIECES)]))
        text = "".join(draw.choices(kinds, k=draw.randrange(400)))
        expected = len(encode.encode(text, add_special_tokens=False))
        assert token_counts.count_long(text, encode, chunk=draw.choice([17, 60, 200]), overlap=draw.choice([1, 8, 30])) == expected


def test_texts_without_any_edge_widen_to_one_chunk(path):
    encode = token_counts.tokenizer(path)
    for text in ("x" * 5_000, " " * 5_000, "漢" * 3_000 + "." + "字" * 3_000, "-" * 4_000 + " end"):
        assert token_counts.count_long(text, encode, chunk=100, overlap=10) == len(encode.encode(text, add_special_tokens=False))


def test_all_rows_keep_their_columns(spark, odd_docs, no_docs, path):
    encode = token_counts.tokenizer(path)
    docs = odd_docs.withColumnRenamed("n_chars", "n_tokens")
    rows = token_counts.count_tokens(docs, path, chunk=5_000).collect()
    expected = sorted((r.doc_id or -1, len(encode.encode(r.text or "", add_special_tokens=False))) for r in docs.collect())
    assert sorted((r.doc_id or -1, r.n_tokens) for r in rows) == expected
    assert set(rows[0].asDict()) == set(docs.columns) and token_counts.count_tokens(no_docs, path).count() == 0


def test_documents_over_the_limit(spark, tmp_path, path):
    texts = [None, "", "é <|endoftext|>", "the " * 400, "the " * 600]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: tuple(r)[1:] for r in token_counts.document_tokens(spark, str(tmp_path), path).collect()}
    encode = token_counts.tokenizer(path)
    counts = [len(encode.encode(t or "", add_special_tokens=False)) for t in texts]
    assert rows == {i: (len((t or "").encode()), n, n > 512) for i, (t, n) in enumerate(zip(texts, counts))}
    assert [r[2] for r in rows.values()].count(True) == 1
