"""Each operator against a plain version of itself, on odd rows and on empty tables."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from loanlytics.llm import language_id, language_model, mixing, ngram_join, packing, repetition, search, secrets, sharding, warc
from loanlytics.llm.texts import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")


EN = "the quick brown fox jumps over a lazy dog while seven ships sail past the old harbour wall at dawn".split()
DE = "der schnelle braune Fuchs springt über einen faulen Hund während sieben Schiffe am alten Hafen vorbeifahren".split()


def prose(words: list[str], n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(words, k=n))


def lower(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_shards_are_an_invertible_shuffle(odd_docs, no_docs):
    for n in (1, 2, 5, 1000, 4097):
        moved = sharding.permute(np.arange(n), n, seed=3)
        assert sorted(moved) == list(range(n))
        assert list(sharding.row_at(moved % 7, moved // 7, n, 7, seed=3)) == list(range(n))
    own = {c: F.lit("own") for c in ("_row", "_from", "_range", "_before", "_position", "_rows")}
    rows = sharding.shard_rows(odd_docs.withColumns({"shard": F.lit("clash"), **own}), ["doc_id", "text"], 5).collect()
    assert all(r[c] == "own" for r in rows for c in own)
    slots = Counter(r.shard for r in rows)
    assert max(slots.values()) - min(slots.values()) <= 1 and len(rows) == odd_docs.count()
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in slots.items() for i in range(n)}
    assert sharding.shard_rows(no_docs, ["doc_id"], 5).count() == 0


def test_secrets_need_their_complement(spark, no_docs):
    mail, key = "jo@example.org", "Ab3" * 12
    texts = [f"password: abcdefghijkl {mail}", f"{mail} writes", f"see {key}", f"login {mail} with {key}", f"{mail}{' ' * 400}{key}",
             "token=short", "AKIA" + "A" * 14, "é 0123456789abcdef", None, ""]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.scan(docs).collect()}
    assert found == {0: [("assign", 0, 22), ("mail", 23, 37)], 1: [], 2: [], 3: [("mail", 6, 20), ("token", 26, 62)], 4: [], 5: [],
                     6: [("access", 0, 18)], 7: [("hex", 2, 18)], 8: [], 9: []}
    masked = {r.doc_id: r for r in secrets.mask(docs).collect()}
    assert masked[3].text == "login [secret] with [secret]" and masked[1].text == texts[1] and masked[8].text is None
    assert masked[7].text == "é [secret]" and masked[0].spans == "kept" and len(masked) == len(texts)
    assert secrets.scan(no_docs).count() == secrets.mask(no_docs).count() == 0


def test_links_alone_are_no_secrets(spark):
    links = ["https://www.example.com/Some-Product-Name-For-Tests/dp/B07XJ8C8F5", "https://en.example.org/wiki/List_of_2010_FIFA_World_Cup_matches"]
    key = "Ab3" * 12  # made up for the test, like all links and names here
    texts = [*links, " ".join(links), f"{links[0]} {key}", f"{links[0]} jo@example.org"]
    found = secrets.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [s.kind for s in r.spans] for r in found} == {0: [], 1: [], 2: [], 3: ["endpoint", "token"], 4: ["token", "mail"]}


def test_secrets_are_near_a_long_part_that_ends_beside_them(spark):
    key, link = "Ab3" * 12, "https://example.org/?" + "q=1&" * 100  # made up for the test
    texts = [f"{link} {key}", f"{key} {link}", f"{link}{' ' * 200}{key}", f"{link}{' ' * 201}{key}", f"{key}{' ' * 200}{link}", f"{key}{' ' * 201}{link}"]
    found = secrets.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: len(r.spans) for r in found} == {0: 2, 1: 2, 2: 2, 3: 0, 4: 2, 5: 0}


def test_scores_beat_word_frequencies(spark, odd_docs, no_docs):
    rows = language_model.score_texts(odd_docs, F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True))).collect()
    texts = [(r.doc_id, r.text) for r in odd_docs.collect()]
    counts = Counter(w for i, t in texts if i is None or i % 5 for w in [*lower(t), None])
    total = sum(counts.values())
    expected = sorted(round(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*lower(t), None]), 6) for _, t in texts)
    np.testing.assert_allclose(sorted(r.base_score for r in rows), expected, atol=1e-5)
    assert all(r.score < 0 for r in rows)
    texts = spark.createDataFrame([(i, prose(EN if i % 2 else DE, 60, i)) for i in range(600)], "doc_id long, text string")
    held = language_model.score_texts(texts, F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]
    assert language_model.score_texts(no_docs, F.lit(True)).count() == 0


def test_thousands_of_words_have_outputs_of_their_own(spark):
    texts = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(i, i + 40))) for i in range(0, 5000, 20)], "doc_id long, text string")
    vocabulary = language_model.Vocabulary(language_model.count_tokens(texts))
    assert vocabulary.outputs == vocabulary.distinct > 5000 and vocabulary.rest == 0


def test_search_is_exact_with_ties(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.integers(-2, 3, 6) / 4]) for i in range(90)]
    vectors += [(200, None), (201, [None] * 6), (202, [float("nan")] * 6), (203, [0.5, 0.5]), (None, [1.0] * 6), (5, vectors[5][1])]
    rows = search.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, 4).collect()
    plain = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors if i is not None and i not in (200, 201, 202)}
    for q in range(0, 90, 10):
        scores = sorted((-sum(a * b for a, b in zip(plain[q], v)), i) for i, v in plain.items() if i != q)[:4]
        assert [(-r.score, r.vec_id) for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] == scores
    assert search.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True), 4).count() == 0


def test_mix_meets_weights_and_moves_shortages_to_siblings(spark, odd_docs, no_docs):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 1000), ("b", "z", 1000), (None, "z", 10)], "top string, leaf string, tokens long")
    even = {"top": "if(top is null, 0, 1)", "leaf": "1"}
    shares = {(r.top, r.leaf): r.share for r in mixing.budgets(leaves, even, 800, 1).collect()}
    assert shares == {("a", "x"): 100, ("a", "y"): 300, ("b", "z"): 400, (None, "z"): 0}
    docs = spark.createDataFrame([(i, "w " * (1 + i % 9), "en" if i % 3 else "de") for i in range(3000)], "doc_id long, text string, lang string")
    mixed = mixing.mix(docs, {"lang": "1"}, seed=2).groupBy("lang").agg(F.sum(F.col("tokens") * F.col("copies")).alias("n"))
    share = sum(1 + i % 9 for i in range(3000)) / 2
    assert all(share - 9 < r.n <= share for r in mixed.collect())
    full = mixing.mix(odd_docs, {"lang": "tokens", "source": "tokens"}, 2.0)
    assert {r.copies for r in full.where("tokens > 0").collect()} <= {1, 2, 3} and full.count() > 0
    assert mixing.mix(no_docs, {"lang": "1"}).count() == 0


def test_packed_pieces_rebuild_every_text(odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = odd_docs.coalesce(2).withColumn("doc_id", F.monotonically_increasing_id())
    pieces = packing.pack(docs, path.replace(".json", ".tiktoken")).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc in docs.collect():
        own = sorted((p for p in pieces if p.doc_id == doc.doc_id), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1]
    sequences: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sum(q.length for q in sequences.setdefault(p.sequence_id, []))
        sequences[p.sequence_id].append(p)
    fill = [sum(p.length for p in s) for s in sequences.values()]
    assert max(fill) <= 2048 and sum(f < 2048 for f in fill) <= 2
    assert packing.pack(no_docs, path.replace(".json", ".tiktoken")).count() == 0


def test_white_space_runs_are_encoded_like_whole_texts():
    encode = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for text in ["a b", " a", "a ", "a  b", "a   b", "\n a", "a \n b", "a\n \n b", "a\t b  c", "it's  1 2", " ", "", "a<|endoftext|> b"]:
        assert encode(text) == encode._encode([text])[0], repr(text)


def test_groups_equal_those_of_all_pairs(spark, odd_docs, no_docs):
    base = [f"t{i}" for i in range(80)]
    changed = [(i, " ".join("x" if j in (i, i * 7 % 80)[: i % 3] else w for j, w in enumerate(base[: 80 - i % 4]))) for i in range(60)]
    docs = spark.createDataFrame(changed + [(200, "a b"), (201, "A  b"), (202, "a"), (203, None), (204, " ")], "doc_id long, text string")
    sets = {}
    for i, t in ((r.doc_id, r.text) for r in docs.collect()):
        w = lower(t)
        sets[i] = {tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 90 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.group_texts(docs).collect()} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert ngram_join.group_texts(odd_docs).count() == odd_docs.count()
    assert ngram_join.group_texts(no_docs).count() == ngram_join.keep_one_of_each(no_docs).count() == 0


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    a, b, c = (" ".join(f"{k}{i}" for i in range(50)) for k in "abc")
    rows = [(7, a), (1, a), (1, a), (1, b), (7, c), (None, c), (None, a), (None, "x y z"), (None, "x y z")]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, a), (1, b), (7, c), (None, "x y z")])


def test_archives_round_trip_with_revisits(spark, tmp_path):
    page = "<p>" + "é" * 600
    pages = spark.createDataFrame([(1, "http://a/ü", page), (2, None, page), (9, "u", page), (3, "u", "small"), (4, "u", "small"), (5, "u", None),
                                   (None, "u", page), (6, "u", "a\r\n\r\nb")], "page_id long, url string, html string")
    archives = warc.write_archives(pages, str(tmp_path / "a")).persist()
    rows = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {1: 9, 2: 9, 9: None, 3: None, 4: None, 5: None, None: None, 6: None}
    assert {r.payload_bytes for r in rows.values()} == {1203, 5, 0, 6} and rows[1].payload_digest == rows[9].payload_digest
    assert warc.write_archives(pages.limit(0), str(tmp_path / "b")).count() == 0


def test_languages_are_told_apart(odd_docs, no_docs):
    models = language_id.fit_languages(odd_docs.where("doc_id < 30"))
    rows = language_id.identify(odd_docs, models).collect()
    assert all(r.lang_pred == ("en" if r.doc_id % 2 else "de") and 0.5 < r.score <= 1 for r in rows if r.doc_id is not None and r.doc_id < 40)
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {100, 101, 102, None} and len(rows) == odd_docs.count()
    assert language_id.identify(no_docs, language_id.fit_languages(no_docs)).count() == 0


def test_scoring_a_long_batch_takes_little_memory():
    # made-up words, all different, so that every one is scored
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(2000)) for _ in range(60)]
    words = pa.table({"lang": ["en"] * len(EN) + ["de"] * len(DE), "word": EN + DE, "n": [5] * len(EN + DE)})
    models = language_id.Models.fit(["de", "en"], words)
    models.entropies(pa.array(texts[:1]))  # tables that stay are not counted
    tracemalloc.start()
    parts = slices(iter([pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])]), "text", language_id.SCORED_BYTES)
    assert sum(len(models.entropies(part.column("text"))[0]) for part in parts) == len(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60_000_000


def test_a_rare_label_does_not_switch_rejection_off(spark):
    rng = random.Random(5)
    noise = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(400)]
    finnish = "tämä on suomenkielinen teksti jossa kerrotaan vanhasta talosta järven rannalla ja sen asukkaista".split()
    dutch = "de oude man liep langzaam door het dorp en keek naar de huizen waar zijn vrienden vroeger woonden " * 2
    rows = [(i, prose(EN if i % 2 else DE, 60, i), "en" if i % 2 else "de") for i in range(400)] + [(1000, dutch, "nl")]
    models = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert np.isfinite(models.limits).all()
    texts = [(0, prose(noise, 40, 1)), (1, prose(finnish, 40, 2)), (2, dutch), (3, prose(EN, 40, 3)), (4, prose(DE, 40, 4))]
    found = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(texts, "doc_id long, text string"), models).collect()}
    assert [found[i].rejected for i in range(5)] == [True, True, False, False, False]
    assert [found[i].lang_pred for i in (2, 3, 4)] == ["nl", "en", "de"] and all(0 <= r.score <= 1 for r in found.values())


def test_repetition_counts_equal_plain_ones(spark, odd_docs, no_docs):
    extra = spark.createDataFrame([(300, "a b c d e f g h i\na b c d e f g h i\n#$ a\n\n", "x"), (301, "r " * 50, "x")], "doc_id long, text string, lang string")
    docs = odd_docs.select("doc_id", "text", "lang").unionByName(extra)
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in repetition.repetition(docs).collect())
    expected = Counter()
    for r in docs.collect():
        w, lines = WORD.findall(r.text or ""), [x for x in (r.text or "").split("\n") if WORD.search(x)]
        seen = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        inside = {j for i in range(len(w) - 7) if seen[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        expected[(r.doc_id, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in r.text or ""), len(lines) - len(set(lines)), len(inside))] += 1
    assert got == expected
    assert repetition.repetition(no_docs).count() == 0


def test_held_out_folds_follow_the_checksum(spark):
    ids = spark.range(50).withColumnRenamed("id", "doc_id")
    for fold, n in ((language_id.held_out(), 4), (language_model.held_out(), 7)):
        assert [r[0] for r in ids.select(fold).collect()] == [zlib.crc32(str(i).encode()) % n == 2 for i in range(50)]
