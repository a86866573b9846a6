"""Identify languages by character n-gram models with interpolated Kneser-Ney smoothing.

All languages share sorted arrays of n-gram hashes, each entry holding the probability in every
language, so one search serves them all. A text gets the language with the lowest cross-entropy per
character, and is rejected when even that is far above what the language's own texts have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.llm.tables import read, written
from loanlytics.llm.texts import range_hashes, slices, sums, words

ORDER = 5
#: The models are fitted on about so many texts per language; the rest of the work covers every text.
SAMPLE_TEXTS = 1500
#: Of these, one in so many is kept aside to calibrate the rejection.
CALIBRATION = 5
#: Languages with fewer texts to calibrate on take their limit from the others.
CALIBRATED = 20
#: Cross-entropy (nats per character) allowed above the highest of a language's own texts.
MARGIN = 1.0
#: Texts shorter than this many characters are too noisy to reject by their cross-entropy.
MIN_REJECTED = 50
ALPHABET = 2000
#: Words whose n-grams are counted at once when models are fitted.
WORDS_AT_ONCE = 20_000
#: Text scored at once; its n-grams take about a hundred times as much memory.
SCORED_BYTES = 1 << 18
UNKNOWN = "und"
WORD = r"[^\x20\x09-\x0D]+"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


@dataclass
class Spelling:
    """Characters of many words in one array, each word led by spaces, and the positions to score."""

    codes: np.ndarray
    at: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, joined: str) -> Spelling:
        """``joined`` has ORDER - 1 line feeds before each word and at the end."""
        codes = np.frombuffer(joined.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        word = np.cumsum(codes == 10) // (ORDER - 1) - 1
        before = np.concatenate(([False], letter[:-1]))
        at = np.flatnonzero(letter | before)  # letters, and the end of each run of them
        return cls(np.where(letter, codes, 32), at, word[at - before[at] * ~letter[at]])

    def grams(self, size: int, shift: int = 0) -> np.ndarray:
        """Hash of the ``size`` characters that end ``shift`` before each scored position."""
        end = self.at + 1 - shift
        return range_hashes(self.codes, end - size, end)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each wanted value in sorted ``keys``, and whether it is there."""
    i = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return i, keys[i] == wanted


def count_grams(languages: list[str], counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Characters of the different n-grams of the longest order, and how often each language has them.

    ``counts`` has lang, word and n. Words are taken block by block, so memory follows the different
    n-grams, not the words.
    """
    pad = "\n" * (ORDER - 1)
    keys, chars, held = np.zeros(0, np.uint64), np.zeros((0, ORDER), np.uint32), np.zeros((0, len(languages)))
    for block in counts.to_batches(max_chunksize=WORDS_AT_ONCE):
        spelling = Spelling.of(pad + pad.join(block.column("word").to_pylist()) + pad)
        language = pa.compute.index_in(block.column("lang"), pa.array(languages)).to_numpy(zero_copy_only=False)
        new, first, inverse = np.unique(spelling.grams(ORDER), return_index=True, return_inverse=True)
        cell = inverse * len(languages) + language[spelling.word]
        n = np.bincount(cell, block.column("n").to_numpy()[spelling.word], len(new) * len(languages))
        keys, first_row, inverse = np.unique(np.concatenate((keys, new)), return_index=True, return_inverse=True)
        chars = np.concatenate((chars, spelling.codes[spelling.at[first][:, None] + np.arange(1 - ORDER, 1)]))[first_row]
        rows = np.concatenate((held, n.reshape(-1, len(languages))))
        held = np.stack([np.bincount(inverse, rows[:, k], len(keys)) for k in range(len(languages))], axis=1)
    return chars, held


@dataclass
class Models:
    """Per order: n-gram hashes with log probabilities, context hashes with log back-off weights."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    limits: np.ndarray
    few: np.ndarray  # languages with too few texts for a limit of their own

    @classmethod
    def fit(cls, languages: list[str], words_held: pa.Table) -> Models:
        """``words_held`` has a row per language and word, with its count: lang, word, n.

        Without any letters in them there are no models.
        """
        n_langs = len(languages)
        chars, counts = count_grams(languages, words_held)
        if not len(chars):
            return cls([], [], [], np.zeros(0), np.zeros(0, bool))
        spelling = Spelling(chars.ravel(), np.arange(ORDER - 1, chars.size, ORDER), np.arange(len(chars)))
        keys, first = np.unique(spelling.grams(ORDER), return_index=True)
        counts = counts[first]
        levels = []
        for size in range(ORDER, 0, -1):
            here = Spelling(spelling.codes, spelling.at[first], spelling.word[first])
            context, within = np.unique(here.grams(size - 1, 1), return_inverse=True)
            suffix, first_suffix, tail = np.unique(here.grams(size - 1), return_index=True, return_inverse=True)
            levels.append((keys, counts, context, within, tail))
            # shorter n-grams count the different characters seen before them
            seen = np.stack([np.bincount(tail, counts[:, k] > 0, len(suffix)) for k in range(n_langs)], axis=1)
            keys, first, counts = suffix, first[first_suffix], seen
        lower = np.full((1, n_langs), 1.0 / ALPHABET)
        grams, contexts = [], []
        for keys, counts, context, within, tail in reversed(levels):
            once, twice = (counts == 1).sum(0), (counts == 2).sum(0)
            discount = np.clip(once / np.maximum(1, once + 2 * twice), 0.1, 0.9)
            total = np.stack([np.bincount(within, counts[:, k], len(context)) for k in range(n_langs)], axis=1)
            kinds = np.stack([np.bincount(within, counts[:, k] > 0, len(context)) for k in range(n_langs)], axis=1)
            back = np.where(total > 0, discount * kinds / np.maximum(1, total), 1.0)
            lower = np.maximum(counts - discount, 0) / np.maximum(1, total)[within] + back[within] * lower[tail]
            grams.append((keys, np.log(lower).astype(np.float32)))
            contexts.append((context, np.log(back).astype(np.float32)))
        return cls(languages, grams, contexts, np.full(n_langs, np.inf), np.zeros(n_langs, bool))

    def word_scores(self, spelling: Spelling, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each word in every language, and its scored characters."""
        out = np.zeros((len(spelling.at), len(self.languages)), dtype=np.float32)
        left = np.arange(len(out))
        for size in range(ORDER, 0, -1):
            here = Spelling(spelling.codes, spelling.at[left], spelling.word)
            i, there = _find(self.grams[size - 1][0], here.grams(size))
            out[left[there]] += self.grams[size - 1][1][i[there]]
            left, here.at = left[~there], here.at[~there]
            i, there = _find(self.contexts[size - 1][0], here.grams(size - 1, 1))
            out[left[there]] += self.contexts[size - 1][1][i[there]]
        out[left] -= np.log(ALPHABET)
        bounds = np.searchsorted(spelling.word, np.arange(n_words + 1))
        total = np.concatenate((np.zeros((1, out.shape[1])), np.cumsum(out, axis=0, dtype=np.float64)))
        return total[bounds[1:]] - total[bounds[:-1]], np.diff(bounds)

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in every language, and its scored characters.

        Each different word is scored once.
        """
        found = words(texts, lower=False)
        _, first, inverse = np.unique(found.word_hashes(), return_index=True, return_inverse=True)
        starts, lengths = found.starts[first], (found.ends - found.starts)[first]
        ends = np.cumsum(lengths + ORDER - 1)
        joined = np.full((ends[-1] if len(ends) else 0) + ORDER - 1, 10, dtype=np.uint8)
        offset = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        joined[np.repeat(ends - lengths, lengths) + offset] = found.data[np.repeat(starts, lengths) + offset]
        scores, chars = self.word_scores(Spelling.of(joined.tobytes().decode("utf-8", "replace")), len(first))
        bounds = np.concatenate(([0], np.cumsum(found.per_doc)))
        n_chars = sums(chars[inverse], bounds)
        total = np.zeros((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            run = np.concatenate(([0.0], np.cumsum(scores[inverse, k])))
            total[:, k] = run[bounds[1:]] - run[bounds[:-1]]
        return -total / np.maximum(1, n_chars)[:, None], n_chars


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Models:
    """Fit a model per language on about ``SAMPLE_TEXTS`` texts each, drawn by a hash of their id.

    Rows with a null text or language are left out; without any others, or without letters in them,
    there are no languages. The sample's word counts, which that number bounds, are all that comes to
    the driver. A model of few texts gives any text a low cross-entropy, so languages with few have the
    lowest limit of the others; those with under ``CALIBRATION`` texts learn from all of them.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    rows = rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return Models([], [], [], np.zeros(0), np.zeros(0, bool))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 40)) / float(1 << 40)
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, SAMPLE_TEXTS / n)]), F.col("lang"))
    aside = (F.pmod(F.xxhash64(F.lit("aside"), "id"), F.lit(CALIBRATION)) == 0) & (share <= SAMPLE_TEXTS / CALIBRATION)
    sample = written(rows.where(draw < share).withColumn("aside", F.coalesce(aside, F.lit(False))), "sample")
    counts = (sample.where(~F.col("aside"))
              .select("lang", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
              .groupBy("lang", "word").agg(F.count("*").alias("n")).toArrow())
    models = Models.fit(sorted(sizes), counts)
    languages = models.languages
    if not languages:
        return models

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            entropy, chars = models.entropies(part.column("text"))
            code = pa.compute.index_in(part.column("lang"), pa.array(languages)).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(entropy[np.arange(len(code)), code]), pa.array(chars)],
                                             names=["lang", "entropy", "chars"])

    def highest(texts: DataFrame) -> dict[str, tuple[float, int]]:
        scored = texts.select("lang", "text").mapInArrow(own, "lang string, entropy double, chars long")
        tops = scored.where(F.col("chars") >= MIN_REJECTED).groupBy("lang").agg(F.max("entropy").alias("top"), F.count("*").alias("n"))
        return {r.lang: (r.top, r.n) for r in tops.collect()}

    # without any text kept aside, those learned from are the only measure
    tops = highest(sample.where("aside")) or highest(sample)
    if tops:
        top, n = np.array([tops.get(lang, (np.inf, 0)) for lang in languages]).T
        models.few = n < min(CALIBRATED, n.max())
        models.limits = np.where(models.few, top[~models.few].min(), top) + MARGIN
    return models


def identify(docs: DataFrame, models: Models, id_col: str | None = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text: lang_pred, score and rejected.

    ``score`` is the share of the language's likelihood of 20 average characters. A text that is null or
    has no letter gets ``und``, score 0 and is rejected. Of languages that tie, the first by name wins.
    Rows that repeat, or have a null id, are judged like others. Columns of those names are replaced.
    A language with few texts to learn from gets only texts within its limit. Without languages every text
    is rejected. ``id_col`` leaves only that column; None keeps all.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    keep = [id_col] if id_col else docs.columns
    if not models.languages:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    rows = docs.select(*[c for c in keep if c != text_col], text_col)
    fields = [f for f in rows.schema.fields if f.name != text_col or not id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*models.languages, UNKNOWN])
        for part in slices(batches, text_col, SCORED_BYTES):
            entropy, chars = models.entropies(part.column(text_col))
            entropy[models.few & (entropy > models.limits)] = np.inf
            best = np.argmin(entropy, axis=1)
            low = entropy[np.arange(len(best)), best]
            score = 1 / np.exp(20 * (low[:, None] - entropy)).sum(axis=1)
            none = chars == 0
            rejected = none | ((low > models.limits[best]) & (chars >= MIN_REJECTED))
            yield pa.RecordBatch.from_arrays(
                [*[part.column(f.name) for f in fields], pa.array(names[np.where(none, len(names) - 1, best)]),
                 pa.array(np.where(none, 0.0, score)), pa.array(rejected)],
                names=[*[f.name for f in fields], "lang_pred", "score", "rejected"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return rows.mapInArrow(run, f"{schema}, lang_pred string, score double, rejected boolean")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """The quarter of documents that models never learn from."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read(spark, data_dir, "documents")
    models = fit_languages(docs.where(~held_out()))
    return identify(docs, models).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
