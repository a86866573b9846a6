"""Score rows by models exported as rules, one per leaf of their trees.

A rule fires when all its conditions hold and then adds its value to the log-odds of approval. The
bounds of a feature cut its range into intervals, and a bit mask per interval tells which rules are
still possible there. A row's rules are those left by the masks of all its features, so its cost
follows the number of features, not that of conditions. The rules of a model go to every task, as a
saved model does: their number follows the models' trees, not the rows.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import BUCKET_LABELS, MODEL_FEATURES, MODEL_NAME

# The functions below run on executors; ship them by value, so that executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A rule's value and its conditions: feature, exclusive lower and inclusive upper bound, None if open.
Rule = tuple[float, list[tuple[str, float | None, float | None]]]


def rules_by_version(rules: DataFrame, model_name: str = MODEL_NAME,
                     versions: Sequence[int] | None = None) -> dict[int, list[Rule]]:
    """The rules of the given versions, by default of all."""
    rows = rules.where(F.col("model_name") == model_name)
    if versions is not None:
        rows = rows.where(F.col("version").isin([int(v) for v in versions]))
    found: dict[int, list[Rule]] = defaultdict(list)
    for row in rows.select("version", "conditions", "value").collect():
        found[row.version].append((row.value, [(c.feature, c.above, c.at_most) for c in row.conditions]))
    return dict(found)


def _numbers(column: pa.Array) -> np.ndarray:
    """A feature as numbers; a missing value, NaN too, is larger than every number."""
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        column = pc.index_in(column, pa.array(BUCKET_LABELS, column.type))
    x = column.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    return np.where(np.isnan(x), np.inf, x)


class RuleMasks:
    """One model's rules, eight to a byte: the possible ones per interval of each feature, and their sums."""

    def __init__(self, rules: list[Rule]):
        n = len(rules)
        bounds = defaultdict(set)
        for _, conditions in rules:
            for feature, *ends in conditions:
                bounds[feature].update(e for e in ends if e is not None)
        self.edges = {feature: np.array(sorted(ends)) for feature, ends in bounds.items()}
        first = {f: np.zeros(n, dtype=np.int64) for f in self.edges}
        last = {f: np.full(n, len(edges)) for f, edges in self.edges.items()}
        for r, (_, conditions) in enumerate(rules):
            for feature, above, at_most in conditions:
                if above is not None:
                    first[feature][r] = max(first[feature][r], np.searchsorted(self.edges[feature], above) + 1)
                if at_most is not None:
                    last[feature][r] = min(last[feature][r], np.searchsorted(self.edges[feature], at_most))
        self.possible = {}
        for f, edges in self.edges.items():
            interval = np.arange(len(edges) + 1)[:, None]
            self.possible[f] = np.packbits((first[f] <= interval) & (interval <= last[f]), axis=1)
        values = np.zeros(-(-n // 8) * 8)
        values[:n] = [value for value, _ in rules]
        self.all = np.packbits(np.ones(n, dtype=bool))
        self.sums = values.reshape(-1, 8) @ np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).T

    def log_odds(self, features: dict[str, np.ndarray], n_rows: int) -> np.ndarray:
        left = np.tile(self.all, (n_rows, 1))
        for f, edges in self.edges.items():
            left &= self.possible[f][np.searchsorted(edges, features[f])]
        return self.sums[np.arange(len(self.all)), left].sum(axis=1)

    def probability(self, features: dict[str, np.ndarray], n_rows: int) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(features, n_rows)))


def rule_scores(rows: DataFrame, rules: DataFrame, model_name: str = MODEL_NAME, version: str = "version",
                out: str = "score", versions: Sequence[int] | None = None) -> DataFrame:
    """Add ``out``, the approval probability under the rules of the version each row names.

    It is NULL where that version has no rules. The credit bucket counts by credit quality, from
    poor 0 to excellent 3; any other text there is a missing value. Name the ``versions`` that
    occur, where they are known, so that only their rules are read.
    """
    rows = rows.drop(out)
    models = {v: RuleMasks(r) for v, r in rules_by_version(rules, model_name, versions).items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = batch.column(version)
            score = np.full(batch.num_rows, np.nan)
            features = {f: _numbers(batch.column(f)) for f in MODEL_FEATURES}
            for v in named.unique().to_pylist():
                if v in models:
                    at = np.flatnonzero(pc.fill_null(pc.equal(named, v), False))
                    score[at] = models[v].probability({f: x[at] for f, x in features.items()}, len(at))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, from_pandas=True)],
                                             names=[*batch.schema.names, out])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(out, T.DoubleType())]))


def scores_by_version(rows: DataFrame, rules: DataFrame, versions: Sequence[int], keep: Sequence[str],
                      model_name: str = MODEL_NAME, out: str = "scores") -> DataFrame:
    """The ``keep`` columns and ``out``, each row's probability under every one of ``versions``.

    The rows are read once whatever the number of versions. A version without rules scores NULL.
    """
    found = rules_by_version(rules, model_name, versions)
    models = [RuleMasks(found[v]) if v in found else None for v in versions]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = {f: _numbers(batch.column(f)) for f in MODEL_FEATURES}
            scores = np.full((batch.num_rows, len(models)), np.nan)
            for i, model in enumerate(models):
                if model is not None:
                    scores[:, i] = model.probability(features, batch.num_rows)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * len(models)
            lists = pa.ListArray.from_arrays(ends, pa.array(scores.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), lists], names=[*keep, out])

    fields = [*(rows.schema[c] for c in keep), T.StructField(out, T.ArrayType(T.DoubleType()))]
    return rows.select(*dict.fromkeys([*keep, *MODEL_FEATURES])).mapInArrow(run, T.StructType(fields))


def log_odds_if(rows: DataFrame, rules: DataFrame, version: int, cases: Sequence[Mapping[str, str]], keep: Sequence[str],
                model_name: str = MODEL_NAME, out: str = "log_odds") -> DataFrame:
    """The ``keep`` columns and ``out``, each row's log-odds of approval in every one of ``cases``.

    A case names, for some features, the columns that stand in for them; an empty one is the row as it is.
    """
    model = RuleMasks(rules_by_version(rules, model_name, [version]).get(version, []))
    columns = sorted({*MODEL_FEATURES, *(c for case in cases for c in case.values())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = {c: _numbers(batch.column(c)) for c in columns}
            odds = np.stack([model.log_odds({f: values[case.get(f, f)] for f in MODEL_FEATURES}, batch.num_rows) for case in cases], axis=1)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * len(cases)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.ListArray.from_arrays(ends, pa.array(odds.ravel()))],
                                             names=[*keep, out])

    fields = [*(rows.schema[c] for c in keep), T.StructField(out, T.ArrayType(T.DoubleType()))]
    return rows.select(*dict.fromkeys([*keep, *columns])).mapInArrow(run, T.StructType(fields))
