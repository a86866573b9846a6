"""Declared schemas, column lists and domain constants, stated once for the whole library."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw application record as delivered.
APPLICATION_SCHEMA = T.StructType(
    [
        T.StructField("applicant_id", T.LongType()),
        T.StructField("age", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("annual_income", T.DoubleType()),
        T.StructField("credit_score", T.LongType()),
        T.StructField("loan_amount", T.DoubleType()),
        T.StructField("employment_years", T.LongType()),
        T.StructField("debt_to_income", T.DoubleType()),
        T.StructField("previous_defaults", T.LongType()),
        T.StructField("approved", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

DECISION_SCHEMA = T.StructType(
    [
        T.StructField("decision_id", T.LongType()),
        T.StructField("decided_at", T.TimestampType()),
        T.StructField("applicant_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("approval_probability", T.DoubleType()),
        T.StructField("approved", T.BooleanType()),
        T.StructField("outcome", T.LongType()),
    ]
)

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("applicant_id", T.LongType()),
        T.StructField("decided_at", T.TimestampType()),
        T.StructField("approved", T.LongType()),
    ]
)

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("f1_score", T.DoubleType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("training_rows", T.LongType()),
        T.StructField("demographic_parity_diff_before", T.DoubleType()),
        T.StructField("equalized_odds_diff_before", T.DoubleType()),
        T.StructField("demographic_parity_diff_after", T.DoubleType()),
        T.StructField("bias_flagged", T.LongType()),
        T.StructField("feature_columns", T.ArrayType(T.StringType())),
        T.StructField("params", T.StringType()),
    ]
)

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("source_run_id", T.StringType()),
        T.StructField("promoted_by", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

ALIAS_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("set_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "loan_applications": APPLICATION_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
    "decision_log": DECISION_SCHEMA,
    "loan_outcomes": OUTCOME_SCHEMA,
    "training_runs": RUN_SCHEMA,
    "model_versions": VERSION_SCHEMA,
    "model_aliases": ALIAS_SCHEMA,
}

RAW_COLUMNS = [f.name for f in APPLICATION_SCHEMA.fields]

# Columns that must be present (not NULL, not NaN) for a row to be cleaned into the feature table.
CHECKED_COLUMNS = [
    "applicant_id",
    "age",
    "gender",
    "annual_income",
    "credit_score",
    "loan_amount",
    "employment_years",
    "debt_to_income",
    "previous_defaults",
    "approved",
]

# Accepted age range, both ends kept.
AGE_RANGE = (18, 100)

# Credit-score bins, right-closed: (0,580] poor, (580,670] fair, (670,740] good, (740,850] excellent.
BUCKET_EDGES = [0, 580, 670, 740, 850]
BUCKET_LABELS = ["poor", "fair", "good", "excellent"]

# Model inputs, in the order the model sees them.
MODEL_FEATURES = [
    "annual_income",
    "credit_score",
    "loan_amount",
    "employment_years",
    "debt_to_income",
    "previous_defaults",
    "income_to_loan_ratio",
    "credit_score_bucket",
    "age",
]
LABEL = "approved"
SENSITIVE = "gender"

# Numeric columns watched for drift.
MONITORED_COLUMNS = [
    "annual_income",
    "credit_score",
    "loan_amount",
    "employment_years",
    "debt_to_income",
    "previous_defaults",
    "income_to_loan_ratio",
    "age",
]

MODEL_NAME = "loan_approval_model"
EXPERIMENT = "loan_approval"
CHAMPION = "champion"


@dataclass(frozen=True)
class FeatureView:
    """A named, typed projection of a timestamped feature table keyed by entity columns."""

    name: str
    keys: tuple[str, ...]
    timestamp: str
    ttl_days: int
    fields: tuple[tuple[str, T.DataType], ...] = field(default_factory=tuple)

    @property
    def field_names(self) -> list[str]:
        return [name for name, _ in self.fields]


APPLICANT_VIEW = FeatureView(
    name="applicant_features",
    keys=("applicant_id",),
    timestamp="event_timestamp",
    ttl_days=365,
    fields=(
        ("annual_income", T.DoubleType()),
        ("credit_score", T.LongType()),
        ("loan_amount", T.DoubleType()),
        ("employment_years", T.LongType()),
        ("debt_to_income", T.DoubleType()),
        ("previous_defaults", T.LongType()),
        ("income_to_loan_ratio", T.DoubleType()),
        ("credit_score_bucket", T.StringType()),
        ("age", T.LongType()),
        ("gender", T.StringType()),
    ),
)

VIEW_FIELDS = APPLICANT_VIEW.field_names
