"""Each job with a reference SQL statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from loanlytics.plans import applications as apps
from loanlytics.plans import decisions as dec
from loanlytics.plans import drift
from loanlytics.plans import registry as reg
from loanlytics.plans import requests as reqs
from loanlytics.plans import review
from loanlytics.plans import sampling as samp
from loanlytics.plans import served
from loanlytics.plans import serving
from loanlytics.plans import store
from loanlytics.streaming import jobs as streams

from helpers import assert_same_rows

CASES = [
    (apps.ingest_applications, apps.INGEST_APPLICATIONS_SQL),
    (apps.csv_round_trip, apps.CSV_ROUND_TRIP_SQL),
    (apps.prepare_features_job, apps.PREPARE_FEATURES_SQL),
    (apps.rejected_rows_job, apps.REJECTED_ROWS_SQL),
    (apps.age_range_filter, apps.AGE_RANGE_FILTER_SQL),
    (apps.income_to_loan_ratio, apps.INCOME_TO_LOAN_RATIO_SQL),
    (apps.credit_score_buckets, apps.CREDIT_SCORE_BUCKETS_SQL),
    (apps.stamp_event_time_job, apps.STAMP_EVENT_TIME_SQL),
    (apps.clip_values, apps.CLIP_VALUES_SQL),
    (apps.round_half_even_job, apps.ROUND_HALF_EVEN_SQL),
    (apps.scorecard_score, apps.SCORECARD_SCORE_SQL),
    (apps.planted_group_offset, apps.PLANTED_GROUP_OFFSET_SQL),
    (apps.approval_rate, apps.APPROVAL_RATE_SQL),
    (apps.approval_rate_by_gender, apps.APPROVAL_RATE_BY_GENDER_SQL),
    (apps.approval_rate_by_bucket_and_gender, apps.APPROVAL_RATE_BY_BUCKET_AND_GENDER_SQL),
    (apps.bucket_codes_fitted, apps.BUCKET_CODES_FITTED_SQL),
    (apps.bucket_codes_fixed, apps.BUCKET_CODES_FIXED_SQL),
    (apps.bucket_code_mismatch, apps.BUCKET_CODE_MISMATCH_SQL),
    (apps.feature_view_scan_job, apps.FEATURE_VIEW_SCAN_SQL),
    (apps.lookback_filter_job, apps.LOOKBACK_FILTER_SQL),
    (store.materialize_online_snapshot, store.MATERIALIZE_ONLINE_SNAPSHOT_SQL),
    (store.materialize_incremental, store.MATERIALIZE_INCREMENTAL_SQL),
    (store.lookup_features_job, store.LOOKUP_FEATURES_SQL),
    (store.missing_applicants, store.MISSING_APPLICANTS_SQL),
    (store.lookup_features_with_ttl, store.LOOKUP_FEATURES_WITH_TTL_SQL),
    (store.point_in_time_training_set, store.POINT_IN_TIME_TRAINING_SET_SQL),
    (store.request_point_in_time_features, store.REQUEST_POINT_IN_TIME_FEATURES_SQL),
    (reqs.parse_requests_job, reqs.PARSE_REQUESTS_SQL),
    (reqs.request_quarantine, reqs.REQUEST_QUARANTINE_SQL),
    (reqs.threshold_decisions, reqs.THRESHOLD_DECISIONS_SQL),
    (samp.seeded_noise, samp.SEEDED_NOISE_SQL),
    (samp.shift_columns, samp.SHIFT_COLUMNS_SQL),
    (samp.quantile_label, samp.QUANTILE_LABEL_SQL),
    (samp.stratified_split_job, samp.STRATIFIED_SPLIT_SQL),
    (samp.sample_exact_job, samp.SAMPLE_EXACT_SQL),
    (dec.decision_accuracy, dec.DECISION_ACCURACY_SQL),
    (dec.decision_f1, dec.DECISION_F1_SQL),
    (dec.decision_roc_auc, dec.DECISION_ROC_AUC_SQL),
    (dec.decision_quality_by_version, dec.DECISION_QUALITY_BY_VERSION_SQL),
    (dec.monthly_decision_quality, dec.MONTHLY_DECISION_QUALITY_SQL),
    (dec.group_metrics, dec.GROUP_METRICS_SQL),
    (dec.demographic_parity_difference, dec.DEMOGRAPHIC_PARITY_DIFFERENCE_SQL),
    (dec.equalized_odds_difference, dec.EQUALIZED_ODDS_DIFFERENCE_SQL),
    (dec.bias_flag, dec.BIAS_FLAG_SQL),
    (dec.bias_by_version, dec.BIAS_BY_VERSION_SQL),
    (reg.best_candidate, reg.BEST_CANDIDATE_SQL),
    (reg.resolve_alias, reg.RESOLVE_ALIAS_SQL),
    (reg.champion_timeline, reg.CHAMPION_TIMELINE_SQL),
    (reg.decisions_by_champion_period, reg.DECISIONS_BY_CHAMPION_PERIOD_SQL),
    (reg.version_lineage, reg.VERSION_LINEAGE_SQL),
    (drift.wasserstein_drift, drift.WASSERSTEIN_DRIFT_SQL),
    (drift.ks_drift, drift.KS_DRIFT_SQL),
    (drift.jensen_shannon_drift, drift.JENSEN_SHANNON_DRIFT_SQL),
    (drift.drift_histograms, drift.DRIFT_HISTOGRAMS_SQL),
    (drift.score_drift_by_version, drift.SCORE_DRIFT_BY_VERSION_SQL),
    (streams.stream_request_validation, streams.VALID_REQUEST_STREAM_SQL),
    (streams.stream_snapshot_upsert, streams.NEWEST_ROW_PER_APPLICANT_SQL),
    (streams.stream_approval_rate_by_gender, streams.DAILY_APPROVAL_RATE_BY_GENDER_SQL),
    (streams.stream_decision_parity_monitor, streams.DAILY_PARITY_GAP_SQL),
    (streams.stream_missing_applicants, streams.DAILY_MISSING_APPLICANTS_SQL),
    (streams.windowed_drift_stream, streams.WEEKLY_DRIFT_SQL),
    (reqs.request_arrival_delay, reqs.REQUEST_ARRIVAL_DELAY_SQL),
    (store.feature_staleness, store.FEATURE_STALENESS_SQL),
    (store.snapshot_backfill, store.SNAPSHOT_BACKFILL_SQL),
    (served.served_vs_logged_scores, served.SERVED_VS_LOGGED_SCORES_SQL),
    (served.serving_feature_skew, served.SERVING_FEATURE_SKEW_SQL),
    (serving.promotion_backtest, serving.PROMOTION_BACKTEST_SQL),
    (streams.stream_score_alias_move, streams.SCORE_BY_ARRIVAL_SQL),
    (streams.stream_label_scores, streams.LABELLED_SCORES_SQL),
    (review.rejection_reasons, review.REJECTION_REASONS_SQL),
    (review.version_aging, review.VERSION_AGING_SQL),
]

# the dirty copy of the tables exercises nulls, repeats and repeated keys; sf0.01 is the scale
FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
