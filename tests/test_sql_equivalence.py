"""Each job against a SQL statement of the same result, run by DuckDB."""

import pytest

from oracle import assert_same, duck
from panelguard.plans import extract, panel, scores, sites, trials
from panelguard.streaming import flags

CASES = [
    (panel.scan_panels, panel.PANEL_SCAN_SQL),
    (panel.label_panels, panel.ENCODE_LABEL_SQL),
    (panel.label_panels_signed, panel.ENCODE_LABEL_SIGNED_SQL),
    (panel.select_panels, panel.SELECT_PANEL_SQL),
    (panel.clamp_panels, panel.CLAMP_NEGATIVE_SQL),
    (panel.complete_panels, panel.DROP_INCOMPLETE_SQL),
    (panel.write_clean_panels, panel.CLEAN_PANEL_SQL),
    (panel.panel_features, panel.ASSEMBLE_FEATURES_SQL),
    (panel.panel_moments, panel.FEATURE_MOMENTS_SQL),
    (panel.standardized_panels, panel.STANDARDIZE_SQL),
    (panel.destandardized_panels, panel.DESTANDARDIZE_SQL),
    (panel.panel_prior, panel.CLASS_PRIOR_SQL),
    (panel.panel_row_at, panel.ROW_AT_SQL),
    (panel.write_hashed_split, panel.SPLIT_WRITE_SQL),
    (sites.site_flag_rates, sites.SITE_FLAG_RATES_SQL),
    (scores.run_confusion, scores.CONFUSION_SQL),
    (scores.run_accuracy, scores.ACCURACY_SQL),
    (scores.run_lift, scores.BASELINE_LIFT_SQL),
    (scores.run_sensitivity, scores.SENSITIVITY_SQL),
    (scores.run_specificity, scores.SPECIFICITY_SQL),
    (scores.run_predictive_values, scores.PREDICTIVE_VALUES_SQL),
    (scores.run_balanced_accuracy, scores.HARD_LABEL_AUC_SQL),
    (scores.run_auc, scores.ROC_AUC_SQL),
    (scores.run_roc_curve, scores.ROC_CURVE_SQL),
    (scores.run_log_loss, scores.LOG_LOSS_SQL),
    (scores.run_positive_counts, scores.POSITIVE_COUNTS_SQL),
    (scores.threshold_scores, scores.THRESHOLD_SCORE_SQL),
    (scores.filter_outcome, scores.FILTER_OUTCOME_SQL),
    (scores.test_report, scores.TEST_REPORT_SQL),
    (scores.training_report, scores.TRAINING_REPORT_SQL),
    (scores.split_report, scores.SPLIT_REPORT_SQL),
    (scores.run_reports, scores.RUN_REPORTS_SQL),
    (scores.classifier_comparison, scores.CLASSIFIER_COMPARISON_SQL),
    (scores.export_predictions, scores.PREDICTION_EXPORT_SQL),
    (trials.best_trials, trials.BEST_TRIAL_SQL),
    (trials.trial_log, trials.TRIAL_HISTORY_SQL),
    (extract.usable_splits, extract.SPLIT_SCAN_SQL),
    (extract.overlapping_samples, extract.SPLIT_OVERLAP_SQL),
    (flags.flag_panels_stream, flags.FLAG_PANELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_sf001(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_site_drift_matches_sql(spark, sf001, odd):
    # Means of 64 rows end in a 5 at the seventh place, where rounding to six would depend on the last bit.
    for folder in (sf001, odd):
        assert_same(sites.site_drift(spark, folder), duck(folder), sites.SITE_DRIFT_SQL, places=9)
