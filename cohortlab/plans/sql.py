"""Reference SQL of the cohort and its features, for checking the Spark jobs with DuckDB.

The statements read the raw tables as views named after them and state what each job
returns in plain SQL, without regard to scale. They are built from the same preset values
as the jobs.
"""

from __future__ import annotations

from cohortlab import presets as P
from cohortlab.sources.schemas import COHORT_COLUMNS


def _measure_ok(m: str, alias: str = "f") -> str:
    lo, hi = P.MEASURE_RANGES[m]
    c = f"{alias}.{m}"
    inside = f"{c} BETWEEN {lo} AND {hi}"
    if m in P.ZERO_OR_RANGE:
        inside = f"({c} = 0 OR {inside})"
    return f"({c} IS NULL OR (NOT isnan({c}) AND {inside}))"


def _code_ok(c: str, alias: str = "f") -> str:
    return f"({alias}.{c} IS NULL OR {alias}.{c} IN (0, 1))"


# Code points of Unicode white space: ASCII controls and space, next line, non-breaking space,
# ogham space, the en quad to hair space row, line and paragraph separators, narrow
# non-breaking, mathematical and ideographic space.
_SPACES = (*range(9, 14), *range(28, 33), 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)
CANONICAL_SITE = "nullif(upper(trim({c}, " + " || ".join(f"chr({c})" for c in _SPACES) + ")), '')"


def accepted_forms_sql(table: str = "survey_submissions", codes=P.CODE_COLUMNS, where: str = "TRUE") -> str:
    """Forms breaking no rule, with the canonical site code as ``site``."""
    rules = " AND ".join([_code_ok(c) for c in codes] + [_measure_ok(m) for m in P.MEASURES])
    canon = CANONICAL_SITE.format(c="f.site_code")
    return (
        f"SELECT f.*, s.site_code AS site FROM {table} f "
        f"JOIN collection_sites s ON s.site_code = {canon} "
        f"WHERE f.person_id IS NOT NULL AND {rules} AND ({where})"
    )


def cohort_sql(where: str = "TRUE") -> str:
    """Each person's latest accepted form, ties to the greater submission id."""
    cols = ", ".join("site AS site_code" if c == "site_code" else c for c in COHORT_COLUMNS)
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY person_id "
        f"ORDER BY received_at DESC, submission_id DESC) AS _rn FROM ({accepted_forms_sql(where=where)})) "
        f"WHERE _rn = 1"
    )


def _flag(cond: str, *inputs: str) -> str:
    guard = " OR ".join(f"{c} IS NULL OR isnan({c})" for c in inputs)
    return f"CASE WHEN {guard} THEN NULL WHEN {cond} THEN 1 ELSE 0 END"


FEATURE_SELECT = (
    "*, "
    + _flag(f"bmi >= {P.OBESITY_BMI}", "bmi") + " AS obese, "
    + f"CAST((sbp >= {P.HYPERTENSION_SBP}) OR (dbp >= {P.HYPERTENSION_DBP}) AS INTEGER) AS htn, "
    + "CASE WHEN weekly_km IS NULL OR isnan(weekly_km) THEN NULL WHEN weekly_km = 0 THEN 'Sedentary' "
    + "WHEN weekly_km < 20 THEN 'Low (<20km/wk)' WHEN weekly_km < 40 THEN 'Moderate (20-40km/wk)' "
    + "ELSE 'High (40+km/wk)' END AS runner_cat, "
    + "CASE WHEN bmi IS NULL OR isnan(bmi) THEN NULL WHEN bmi < 18.5 THEN 'Underweight' WHEN bmi < 25 THEN 'Normal' "
    + "WHEN bmi < 30 THEN 'Overweight' ELSE 'Obese' END AS bmi_cat, "
    + _flag(f"sleep_hrs < {P.SHORT_SLEEP_HRS}", "sleep_hrs") + " AS flag_short_sleep, "
    + _flag(f"stress_score >= {P.HIGH_STRESS_SCORE}", "stress_score") + " AS flag_high_stress, "
    + _flag(f"sugar_g > {P.HIGH_SUGAR_G}", "sugar_g") + " AS flag_high_sugar, "
    + _flag(f"fiber_g < {P.LOW_FIBER_G}", "fiber_g") + " AS flag_low_fiber, "
    + "CASE WHEN weekly_km IS NULL OR sleep_hrs IS NULL OR fiber_g IS NULL OR stress_score IS NULL THEN NULL ELSE "
    + "least(10.0, greatest(0.0, weekly_km / 20.0 + (sleep_hrs - 5.0) + fiber_g / 10.0 - stress_score / 5.0)) END AS lifestyle_score, "
    + "ln(1 + weekly_km) AS log_weekly_km, ln(calories) AS log_calories, ln(sodium_mg) AS log_sodium"
)


def featured_sql(where: str = "TRUE") -> str:
    return f"SELECT {FEATURE_SELECT} FROM ({cohort_sql(where)})"


def _logit(weights: dict, intercept: float) -> str:
    return f"{intercept} + " + " + ".join(f"({w}) * {c}" for c, w in weights.items())


DM_PROB = f"1.0 / (1.0 + exp(-({_logit(P.DIABETES_WEIGHTS, P.DIABETES_INTERCEPT)})))"
CKD_PROB = f"1.0 / (1.0 + exp(-({_logit(P.CKD_WEIGHTS, P.CKD_INTERCEPT)})))"


def scored_sql() -> str:
    """The featured cohort with the fixed-formula kidney probability ``ckd_prob``."""
    return f"SELECT *, {CKD_PROB} AS ckd_prob FROM ({featured_sql()})"


COHORT = cohort_sql()
FEATURED = featured_sql()
