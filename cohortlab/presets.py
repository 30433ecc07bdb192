"""The lifestyle and chronic-disease study as parameters.

Every threshold, coefficient, label and column list the study uses lives here, so that the
operators stay generic and a different study can pass its own values.
"""

from __future__ import annotations

# Seed of the study: keyed train/test split and random forest.
STUDY_SEED = 20260301

# Declared ranges of the 21 double measures of a survey form, ends included: (low, high).
MEASURE_RANGES: dict[str, tuple[float, float]] = {
    "age": (18.0, 80.0),
    "pir": (0.5, 5.0),
    "run_days_wk": (1.0, 6.0),
    "run_km_session": (1.0, 42.0),
    "weekly_km": (0.0, 252.0),
    "pace_min_km": (3.2, 11.95),
    "run_years": (0.0, 19.0),
    "race_level": (0.0, 4.0),
    "sleep_hrs": (4.0, 10.0),
    "sleep_quality": (1.0, 10.0),
    "stress_score": (1.0, 10.0),
    "mental_score": (1.0, 10.0),
    "calories": (1200.0, 5000.0),
    "protein_g": (20.0, 300.0),
    "sugar_g": (10.0, 300.0),
    "fiber_g": (2.0, 60.0),
    "sodium_mg": (500.0, 7000.0),
    "bmi": (15.0, 50.0),
    "waist_cm": (55.0, 150.0),
    "sbp": (80.0, 200.0),
    "dbp": (50.0, 120.0),
}

# Running measures whose declared range is "0, or low-high": 0 for non-runners.
ZERO_OR_RANGE = ("run_days_wk", "run_km_session", "pace_min_km")

MEASURES = tuple(MEASURE_RANGES)

# Decimals with which forms record a measure, where it isn't one.
MEASURE_DECIMALS = {
    "age": 0, "pir": 2, "run_days_wk": 0, "pace_min_km": 2, "run_years": 0, "race_level": 0,
    "calories": 0, "sodium_mg": 0, "sbp": 0, "dbp": 0,
}

# 0/1 coded integer columns of a survey form; anything else but null is a bad code.
CODE_COLUMNS = ("sex", "is_runner", "diabetes_risk", "ckd_risk")
# Intake requests carry no kidney label, so only these codes are checked there.
INTAKE_CODE_COLUMNS = ("sex", "is_runner", "diabetes_risk")

# Running measures that are 0 for anyone not marked as a runner.
RUNNING_COLUMNS = ("run_days_wk", "run_km_session", "weekly_km", "pace_min_km", "run_years", "race_level")

# Activity categories by weekly running distance, first match wins.
SEDENTARY = "Sedentary"
LOW_ACTIVITY = "Low (<20km/wk)"
MODERATE_ACTIVITY = "Moderate (20-40km/wk)"
HIGH_ACTIVITY = "High (40+km/wk)"
ACTIVITY_EDGES = (20.0, 40.0)

# WHO weight categories: upper bounds (exclusive) and labels.
BMI_EDGES = (18.5, 25.0, 30.0)
BMI_LABELS = ("Underweight", "Normal", "Overweight", "Obese")

# Kidney-risk tiers: upper bounds (exclusive) and labels.
RISK_TIER_EDGES = (0.20, 0.45)
RISK_TIER_LABELS = ("Low", "Moderate", "High")

OBESITY_BMI = 30.0
HYPERTENSION_SBP = 130.0
HYPERTENSION_DBP = 80.0

# Lifestyle cutoffs: short sleep below 7 h, high stress at 7 or more, high sugar above 100 g,
# low fiber below 15 g.
SHORT_SLEEP_HRS = 7.0
HIGH_STRESS_SCORE = 7.0
HIGH_SUGAR_G = 100.0
LOW_FIBER_G = 15.0

# Race level may rise by one level per this many whole years of running.
YEARS_PER_RACE_LEVEL = 4.0

# Diabetes logit: intercept and weights, labelled 1 above the cutoff.
DIABETES_INTERCEPT = -4.5
DIABETES_WEIGHTS = {
    "age": 0.03,
    "bmi": 0.12,
    "weekly_km": -0.012,
    "sleep_hrs": -0.08,
    "stress_score": 0.05,
    "sugar_g": 0.008,
    "fiber_g": -0.04,
}
DIABETES_CUTOFF = 0.35

# Kidney-disease logit: intercept and weights, labelled 1 above the cutoff. htn is the
# hypertension flag and diabetes_risk the recorded 0/1 label.
CKD_INTERCEPT = -5.0
CKD_WEIGHTS = {
    "age": 0.04,
    "bmi": 0.08,
    "weekly_km": -0.008,
    "sleep_hrs": -0.06,
    "stress_score": 0.04,
    "sodium_mg": 0.0003,
    "htn": 0.9,
    "diabetes_risk": 1.1,
}
CKD_CUTOFF = 0.30

# Expected systolic pressure: intercept, weights and the clip of the sbp range.
SBP_BASELINE_INTERCEPT = 118.0
SBP_BASELINE_WEIGHTS = {"age": 0.25, "bmi": 0.4, "run_days_wk": -0.8, "stress_score": 0.5}

# The 29 model features in vector order.
MODEL_FEATURES = (
    "log_weekly_km", "run_days_wk", "pace_min_km", "run_years", "race_level",
    "sleep_hrs", "sleep_quality", "stress_score", "mental_score",
    "flag_short_sleep", "flag_high_stress",
    "log_calories", "protein_g", "sugar_g", "fiber_g", "log_sodium",
    "flag_high_sugar", "flag_low_fiber",
    "bmi", "waist_cm", "sbp", "dbp", "age", "sex", "pir",
    "lifestyle_score",
    "obese", "htn", "diabetes_risk",
)
LABEL = "ckd_risk"
# Blocks of model features; the others are lifestyle.
DEMOGRAPHIC_FEATURES = ("age", "sex", "pir")
CLINICAL_FEATURES = ("bmi", "waist_cm", "sbp", "dbp", "obese", "htn", "diabetes_risk")

# Lifestyle factors whose odds ratios are reported, and what is held fixed for each outcome.
LIFESTYLE_FACTORS = ("weekly_km", "sleep_hrs", "stress_score", "calories", "protein_g", "sugar_g", "fiber_g", "sodium_mg")
OUTCOME_COVARIATES = {
    "ckd_risk": ("age", "sex", "pir", "bmi", "htn", "diabetes_risk"),
    "obese": ("age", "sex", "pir"),
}

# Logistic regression: at most 100 iterations, penalty 0.01, L1 share 0.1.
LOGISTIC_PARAMS = {"maxIter": 100, "regParam": 0.01, "elasticNetParam": 0.1}
# Random forest: 50 trees of depth 6 at most, Gini, 32 bins, square-root subsets, bootstrap.
FOREST_PARAMS = {
    "numTrees": 50,
    "maxDepth": 6,
    "impurity": "gini",
    "maxBins": 32,
    "featureSubsetStrategy": "sqrt",
    "bootstrap": True,
    "subsamplingRate": 1.0,
    "seed": STUDY_SEED,
}

# Share of persons in the test split, as hundredths of the keyed hash.
TEST_PERCENT = 20

# Weekly-distance exposure bands: quintiles, fitted approximately at this relative error.
KM_BUCKETS = 5
KM_QUANTILE_ERROR = 0.001

# Subgroups: high-mileage runners run at least 40 km a week, sedentary persons none.
HIGH_RUNNER_KM = 40.0

# Columns of the scored export, in order.
EXPORT_COLUMNS = (
    "age", "sex", "bmi", "bmi_cat", "runner_cat", "weekly_km", "sleep_hrs", "stress_score",
    "mental_score", "lifestyle_score", "obese", "htn", "diabetes_risk", "ckd_risk", "ckd_pred_prob",
)
