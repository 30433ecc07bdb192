"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from cohortlab.plans import cohort, person_features, reports
from cohortlab.streaming import cohort_stream, site_stream

from conftest import duck_for, same_rows

CASES = {
    "ingest_cohort": (person_features.ingest_cohort, cohort.INGEST_COHORT_SQL),
    "cohort_as_of": (person_features.cohort_as_of, cohort.COHORT_AS_OF_SQL),
    "merge_late_submissions": (person_features.merge_late_submissions, cohort.MERGE_LATE_SUBMISSIONS_SQL),
    "quarantined_forms": (person_features.quarantined_forms, cohort.QUARANTINED_FORMS_SQL),
    "validation_summary": (person_features.validation_summary, cohort.VALIDATION_SUMMARY_SQL),
    "clamp_ranges": (person_features.clamp_ranges, cohort.CLAMP_RANGES_SQL),
    "featurize_cohort": (person_features.featurize_cohort, person_features.FEATURIZE_COHORT_SQL),
    "gate_running_columns": (person_features.gate_running_columns, person_features.GATE_RUNNING_COLUMNS_SQL),
    "activity_volume": (person_features.activity_volume, person_features.ACTIVITY_VOLUME_SQL),
    "cap_race_level": (person_features.cap_race_level, person_features.CAP_RACE_LEVEL_SQL),
    "systolic_baseline_score": (person_features.systolic_baseline_score, person_features.SYSTOLIC_BASELINE_SCORE_SQL),
    "obesity_flag": (person_features.obesity_flag, person_features.OBESITY_FLAG_SQL),
    "hypertension_flag": (person_features.hypertension_flag, person_features.HYPERTENSION_FLAG_SQL),
    "activity_category": (person_features.activity_category, person_features.ACTIVITY_CATEGORY_SQL),
    "bmi_category": (person_features.bmi_category, person_features.BMI_CATEGORY_SQL),
    "threshold_flags": (person_features.threshold_flags, person_features.THRESHOLD_FLAGS_SQL),
    "lifestyle_score": (person_features.lifestyle_score, person_features.LIFESTYLE_SCORE_SQL),
    "log_features": (person_features.log_features, person_features.LOG_FEATURES_SQL),
    "diabetes_risk_score": (person_features.diabetes_risk_score, person_features.DIABETES_RISK_SCORE_SQL),
    "ckd_risk_score": (person_features.ckd_risk_score, person_features.CKD_RISK_SCORE_SQL),
    "risk_tier": (person_features.risk_tier, person_features.RISK_TIER_SQL),
    "runner_subgroups": (person_features.runner_subgroups, person_features.RUNNER_SUBGROUPS_SQL),
    "weekly_km_quintiles": (person_features.weekly_km_quintiles, person_features.WEEKLY_KM_QUINTILES_SQL),
    "cohort_overview": (reports.cohort_overview, reports.COHORT_OVERVIEW_SQL),
    "activity_category_share": (reports.activity_category_share, reports.ACTIVITY_CATEGORY_SHARE_SQL),
    "disease_prevalence": (reports.disease_prevalence, reports.DISEASE_PREVALENCE_SQL),
    "outcomes_by_activity": (reports.outcomes_by_activity, reports.OUTCOMES_BY_ACTIVITY_SQL),
    "sleep_stress_interaction": (reports.sleep_stress_interaction, reports.SLEEP_STRESS_INTERACTION_SQL),
    "diet_profile_by_activity": (reports.diet_profile_by_activity, reports.DIET_PROFILE_BY_ACTIVITY_SQL),
    "compare_subgroups": (reports.compare_subgroups, reports.COMPARE_SUBGROUPS_SQL),
    "runner_share": (reports.runner_share, reports.RUNNER_SHARE_SQL),
    "prevalence_difference": (reports.prevalence_difference, reports.PREVALENCE_DIFFERENCE_SQL),
    "monthly_prevalence": (reports.monthly_prevalence, reports.MONTHLY_PREVALENCE_SQL),
    "outcomes_by_site": (reports.outcomes_by_site, reports.OUTCOMES_BY_SITE_SQL),
    "formula_tier_calibration": (reports.formula_tier_calibration, reports.FORMULA_TIER_CALIBRATION_SQL),
    "accuracy_at_threshold": (reports.accuracy_at_threshold, reports.ACCURACY_AT_THRESHOLD_SQL),
    "confusion_counts": (reports.confusion_counts, reports.CONFUSION_COUNTS_SQL),
    "calibration_by_band": (reports.calibration_by_band, reports.CALIBRATION_BY_BAND_SQL),
    "roc_auc_formula": (reports.roc_auc_formula, reports.ROC_AUC_FORMULA_SQL),
    "dose_response": (reports.dose_response, reports.DOSE_RESPONSE_SQL),
    "streaming_ingest_cohort": (cohort_stream.streaming_ingest_cohort, cohort.INGEST_COHORT_SQL),
    "streaming_site_prevalence": (site_stream.streaming_site_prevalence, site_stream.STREAMING_SITE_PREVALENCE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, statement = CASES[name]
    path = f"{data_root}/{folder}"
    got = job(spark, path).collect()
    expected = duck_for(path).execute(statement).fetchall()
    assert len(got) == len(expected)
    assert same_rows(got, expected)
