"""Model pipelines, fitting, scoring and candidate comparison with MLlib.

The encoder travels inside the saved ``PipelineModel``: the credit bucket is coded by credit
quality (poor 0, fair 1, good 2, excellent 3) by a SQL stage, so training and serving cannot
disagree on the coding. The code is a plain number, not categorical metadata, so trees split on it
as an ordered feature.

On a large table a forest grows in parts of a few trees each. The statistics of one part's nodes fit
a core's cache, and the bootstrap counts kept per row stay small; both grow with the trees fitted at
once. The parts are stages of one pipeline, and ``score`` counts the votes of all their trees.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import add

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import BUCKET_LABELS, LABEL, MODEL_FEATURES
from .metrics import classification_metrics, roc_auc

BUCKET_CODE = "credit_score_bucket_code"

# From this many rows on, a pass over the rows takes longer than starting its tasks.
LARGE_TABLE = 100_000
TREES_PER_PART = 20
# Keeps the draws of a forest's parts apart: MLlib adds the partition's number to the seed.
PART_SEED_STEP = 1_000_003
VOTES = "votes_"


def bucket_code_stage(categories: Sequence[str] = BUCKET_LABELS) -> SQLTransformer:
    values = ", ".join(f"'{c}'" for c in categories)
    return SQLTransformer(statement=(
        f"SELECT *, CAST(array_position(array({values}), credit_score_bucket) - 1 AS DOUBLE) "
        f"AS {BUCKET_CODE} FROM __THIS__"))


def model_inputs(features: Sequence[str] = MODEL_FEATURES) -> list[str]:
    return [BUCKET_CODE if f == "credit_score_bucket" else f for f in features]


@dataclass(frozen=True)
class CandidateSpec:
    """A named classifier and its parameters."""

    model_type: str
    params: dict = field(default_factory=dict)

    def estimators(self, large: bool = False) -> list:
        """The estimators whose models make up this classifier: one, or the parts of a large table's forest."""
        whole = ESTIMATORS[self.model_type](self.params)
        if not large or self.model_type != "random_forest" or whole.getNumTrees() <= TREES_PER_PART:
            return [whole]
        return _forest_parts(whole)


def _random_forest(params: dict) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=params.get("n_estimators", 200), maxDepth=params.get("max_depth", 8),
        seed=params.get("random_state", 42), impurity="gini", bootstrap=True,
        featureSubsetStrategy="sqrt", labelCol="label", featuresCol="features")


def _forest_parts(forest: RandomForestClassifier) -> list[RandomForestClassifier]:
    """Forests of at most ``TREES_PER_PART`` trees that together have the trees of ``forest``."""
    parts = []
    for i, first in enumerate(range(0, forest.getNumTrees(), TREES_PER_PART)):
        part = forest.copy()
        part.setParams(numTrees=min(TREES_PER_PART, forest.getNumTrees() - first),
                       seed=forest.getSeed() + i * PART_SEED_STEP, cacheNodeIds=True, rawPredictionCol=f"{VOTES}{i}",
                       probabilityCol="", predictionCol="")
        parts.append(part)
    return parts


def _gradient_boosting(params: dict) -> GBTClassifier:
    return GBTClassifier(
        maxIter=params.get("n_estimators", 150), maxDepth=params.get("max_depth", 3),
        stepSize=params.get("learning_rate", 0.1), seed=params.get("random_state", 42),
        lossType="logistic", labelCol="label", featuresCol="features")


ESTIMATORS: dict[str, Callable[[dict], object]] = {
    "random_forest": _random_forest,
    "gradient_boosting": _gradient_boosting,
}

RANDOM_FOREST = CandidateSpec("random_forest", {"n_estimators": 200, "max_depth": 8, "random_state": 42})
GRADIENT_BOOSTING = CandidateSpec(
    "gradient_boosting", {"n_estimators": 150, "max_depth": 3, "learning_rate": 0.1, "random_state": 42})
CANDIDATES = (RANDOM_FOREST, GRADIENT_BOOSTING)


def encoder(features: Sequence[str] = MODEL_FEATURES) -> list:
    assembler = VectorAssembler(inputCols=model_inputs(features), outputCol="features", handleInvalid="keep")
    return [bucket_code_stage(), assembler]


def with_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def spread_evenly(rows: DataFrame) -> DataFrame:
    """``rows`` in one equal share per core, in an order that depends on their values only."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores, *rows.columns).sortWithinPartitions(*rows.columns)


def fit(spec: CandidateSpec, train: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> PipelineModel:
    large = train.count() >= LARGE_TABLE
    stages = encoder(features)
    rows = with_label(spread_evenly(train) if large else train)
    # trees pass over the encoded rows many times
    encoded = PipelineModel(stages).transform(rows).select("label", "features").persist()
    try:
        return PipelineModel([*stages, *(e.fit(encoded) for e in spec.estimators(large))])
    finally:
        encoded.unpersist()


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``probability`` (positive class) and ``prediction`` (p > 0.5)."""
    out = model.transform(df)
    parts = [s for s in model.stages if s.hasParam("rawPredictionCol") and s.getRawPredictionCol().startswith(VOTES)]
    if parts:
        in_favour = reduce(add, (vector_to_array(F.col(s.getRawPredictionCol())).getItem(1) for s in parts))
        p = in_favour / sum(s.getNumTrees for s in parts)
    else:
        p = vector_to_array(F.col("probability")).getItem(1)
    return out.select(*keep, p.alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("bigint"))


def evaluate(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: test_rows, accuracy, positive-class f1_score and exact roc_auc."""
    m = classification_metrics(scored, label, "prediction")
    auc = roc_auc(scored, label, "probability")
    return m.crossJoin(auc).select(F.col("rows").alias("test_rows"), "accuracy", "f1_score", "roc_auc")
