"""Jobs whose result SQL states exactly, compared with DuckDB at sf0.01."""

import pytest

from curelens.plans import activity, evaluation, features, history, monitoring, portfolio, repayments, runs, scores
from tests.oracle import assert_same, duck

CASES = [
    ("ledger_customer_activity", activity.ledger_customer_activity, activity.LEDGER_CUSTOMER_ACTIVITY_SQL),
    ("message_activity", activity.message_activity, activity.MESSAGE_ACTIVITY_SQL),
    ("instalment_settlement", portfolio.instalment_settlement, portfolio.INSTALMENT_SETTLEMENT_SQL),
    ("vintage_delinquency", portfolio.vintage_delinquency, portfolio.VINTAGE_DELINQUENCY_SQL),
    ("threshold_sweep", evaluation.threshold_sweep, evaluation.THRESHOLD_SWEEP_SQL),
    ("threshold_select", evaluation.threshold_select, evaluation.THRESHOLD_SELECT_SQL),
    ("threshold_candidates", evaluation.threshold_candidates, evaluation.THRESHOLD_CANDIDATES_SQL),
    ("decision_flag", evaluation.decision_flag, evaluation.DECISION_FLAG_SQL),
    ("precision_recall", evaluation.precision_recall, evaluation.PRECISION_RECALL_SQL),
    ("roc_auc_gini", evaluation.roc_auc_gini, evaluation.ROC_AUC_GINI_SQL),
    ("roc_curve", evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    ("ks_statistic", evaluation.ks_statistic, evaluation.KS_STATISTIC_SQL),
    ("score_band_gains", evaluation.score_band_gains, evaluation.SCORE_BAND_GAINS_SQL),
    ("gini_by_segment", evaluation.gini_by_segment, evaluation.GINI_BY_SEGMENT_SQL),
    ("model_version_comparison", evaluation.model_version_comparison, evaluation.MODEL_VERSION_COMPARISON_SQL),
    ("champion_challenger_auc", evaluation.champion_challenger_auc, evaluation.CHAMPION_CHALLENGER_AUC_SQL),
    ("daily_model_metrics", evaluation.daily_model_metrics, evaluation.DAILY_MODEL_METRICS_SQL),
    ("exposure_by_score_band", evaluation.exposure_by_score_band, evaluation.EXPOSURE_BY_SCORE_BAND_SQL),
    ("master_scores_upsert", scores.master_scores_upsert, scores.MASTER_SCORES_UPSERT_SQL),
    ("module_score_assembly", scores.module_score_assembly, scores.MODULE_SCORE_ASSEMBLY_SQL),
    ("rolling_dpd_entries", history.rolling_dpd_entries, history.ROLLING_DPD_ENTRIES_SQL),
    ("days_since_dpd_level", history.days_since_dpd_level, history.DAYS_SINCE_DPD_LEVEL_SQL),
    ("loan_episode_summary", history.loan_episode_summary, history.LOAN_EPISODE_SUMMARY_SQL),
    ("roll_rate_matrix", history.roll_rate_matrix, history.ROLL_RATE_MATRIX_SQL),
    ("time_to_cure_curve", history.time_to_cure_curve, history.TIME_TO_CURE_CURVE_SQL),
    ("user_exposure_rollup", history.user_exposure_rollup, history.USER_EXPOSURE_ROLLUP_SQL),
    ("repayment_dedup", repayments.repayment_dedup, repayments.REPAYMENT_DEDUP_SQL),
    ("daily_repayment_totals", repayments.daily_repayment_totals, repayments.DAILY_REPAYMENT_TOTALS_SQL),
    ("repayment_channel_totals", repayments.repayment_channel_totals, repayments.REPAYMENT_CHANNEL_TOTALS_SQL),
    ("repayment_outcome_merge", repayments.repayment_outcome_merge, repayments.REPAYMENT_OUTCOME_MERGE_SQL),
    ("scoring_start_date", runs.scoring_start_date, runs.SCORING_START_DATE_SQL),
    ("run_log_health", runs.run_log_health, runs.RUN_LOG_HEALTH_SQL),
    ("time_split", features.time_split, features.TIME_SPLIT_SQL),
    ("loan_day_dedup", features.loan_day_dedup, features.LOAN_DAY_DEDUP_SQL),
    ("feature_window_scan", features.feature_window_scan, features.FEATURE_WINDOW_SCAN_SQL),
    ("late_arrival_report", features.late_arrival_report, features.LATE_ARRIVAL_REPORT_SQL),
    ("label_rate_by_day", features.label_rate_by_day, features.LABEL_RATE_BY_DAY_SQL),
    ("feature_type_resolution", features.feature_type_resolution, features.FEATURE_TYPE_RESOLUTION_SQL),
    ("feature_list_load", features.feature_list_load, features.FEATURE_LIST_LOAD_SQL),
    ("score_psi", monitoring.score_psi, monitoring.SCORE_PSI_SQL),
    ("kl_divergence", monitoring.kl_divergence, monitoring.KL_DIVERGENCE_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, con, name, job, sql):
    assert_same(job(spark, sf001), con, sql)
