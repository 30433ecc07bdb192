"""The study's derived measures as columns, with the preset cutoffs and coefficients."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions import columns as C


def runner_cat(km: C.ColumnOrName = "weekly_km") -> Column:
    return C.activity_category(
        km, P.ACTIVITY_EDGES, P.SEDENTARY, (P.LOW_ACTIVITY, P.MODERATE_ACTIVITY, P.HIGH_ACTIVITY)
    )


def bmi_cat(bmi: C.ColumnOrName = "bmi") -> Column:
    return C.band(bmi, P.BMI_EDGES, P.BMI_LABELS)


def risk_tier(prob: C.ColumnOrName) -> Column:
    return C.band(prob, P.RISK_TIER_EDGES, P.RISK_TIER_LABELS)


def obese(bmi: C.ColumnOrName = "bmi") -> Column:
    return C.at_least(bmi, P.OBESITY_BMI)


def htn(sbp: C.ColumnOrName = "sbp", dbp: C.ColumnOrName = "dbp") -> Column:
    return C.either_at_least(sbp, P.HYPERTENSION_SBP, dbp, P.HYPERTENSION_DBP)


def threshold_flags() -> dict[str, Column]:
    return {
        "flag_short_sleep": C.below("sleep_hrs", P.SHORT_SLEEP_HRS),
        "flag_high_stress": C.at_least("stress_score", P.HIGH_STRESS_SCORE),
        "flag_high_sugar": C.above("sugar_g", P.HIGH_SUGAR_G),
        "flag_low_fiber": C.below("fiber_g", P.LOW_FIBER_G),
    }


def lifestyle_score() -> Column:
    return C.lifestyle_score("weekly_km", "sleep_hrs", "fiber_g", "stress_score")


def log_features() -> dict[str, Column]:
    return {
        "log_weekly_km": C.ln1p("weekly_km"),
        "log_calories": C.ln("calories"),
        "log_sodium": C.ln("sodium_mg"),
    }


def _guarded(score: Column, inputs) -> Column:
    missing = None
    for name in inputs:
        m = C.is_missing(name)
        missing = m if missing is None else (missing | m)
    return F.when(~missing, score)


def diabetes_prob() -> Column:
    z = C.linear_score(P.DIABETES_WEIGHTS, P.DIABETES_INTERCEPT)
    return _guarded(C.logistic(z), P.DIABETES_WEIGHTS)


def ckd_prob(htn_col: C.ColumnOrName = "htn") -> Column:
    """Kidney-risk probability; ``htn`` must be present (see :func:`htn`)."""
    weights = dict(P.CKD_WEIGHTS)
    w_htn = weights.pop("htn")
    z = C.linear_score(weights, P.CKD_INTERCEPT) + F.lit(w_htn) * C.col(htn_col)
    return _guarded(C.logistic(z), [*weights, htn_col])


def label_above(prob: C.ColumnOrName, cutoff: float) -> Column:
    return (C.col(prob) > F.lit(float(cutoff))).cast("int")


def sbp_baseline() -> Column:
    z = C.linear_score(P.SBP_BASELINE_WEIGHTS, P.SBP_BASELINE_INTERCEPT)
    low, high = P.MEASURE_RANGES["sbp"]
    return C.clamp(_guarded(z, P.SBP_BASELINE_WEIGHTS), low, high)


def clamp_bounds(measure: str) -> tuple[float, float]:
    """Clip range of a measure: '0, or low-high' columns clip to 0 through high."""
    low, high = P.MEASURE_RANGES[measure]
    return (0.0, high) if measure in P.ZERO_OR_RANGE else (low, high)


def out_of_range(measure: str) -> Column:
    """True when a measure is NaN or outside its declared range; null is accepted."""
    c = F.col(measure)
    low, high = P.MEASURE_RANGES[measure]
    inside = c.between(F.lit(low), F.lit(high))
    if measure in P.ZERO_OR_RANGE:
        inside = inside | (c == 0)
    return c.isNotNull() & (F.isnan(c) | ~inside)


def bad_code(code: str) -> Column:
    c = F.col(code)
    return c.isNotNull() & ~c.isin(0, 1)
