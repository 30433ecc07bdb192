"""Per-person derived measures of the cohort: one narrow table per rule or score.

Each job is a projection of the cohort table, so it reads only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions import columns as C
from cohortlab.functions import study as S
from cohortlab.operators import features as feats
from cohortlab.operators import quantiles as Q
from cohortlab.plans import sql
from cohortlab.plans.cohort import CohortJobs, approx_distinct_persons_by_site as _approx_sites, clamp_forms
from cohortlab.plans.study import study_for


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_for(spark, data_dir).cohort


def ingest_cohort(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current cohort: each person's latest accepted survey form.

    With ``out_dir`` it becomes the named table ``out_dir/cohort``, beside the rejected forms in
    ``out_dir/quarantine``. A later call replaces both; one that fails leaves them as they were.
    `cohort.current_cohort` reads the table.
    """
    if out_dir is None:
        return _cohort(spark, data_dir)
    return CohortJobs(spark, data_dir, out_dir).ingest(quarantine="quarantine").cohort


def quarantined_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected form once, with the sorted reasons it failed validation."""
    return study_for(spark, data_dir).ingested.quarantine


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rejected forms per broken rule and column."""
    from cohortlab.operators.validation import rule_counts

    return rule_counts(quarantined_forms(spark, data_dir), "submission_id")


def cohort_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort as it stood at the default as-of time."""
    return CohortJobs(spark, data_dir, study_for(spark, data_dir).work_dir).as_of()


def merge_late_submissions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cohort built from forms before the cutoff, then upserted with the later forms.

    With ``out_dir`` the merged cohort is the named table ``out_dir/cohort``.
    """
    return CohortJobs(spark, data_dir, study_for(spark, data_dir).work_dir).merge_late(out_dir=out_dir)


def approx_distinct_persons_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx_sites(study_for(spark, data_dir).jobs.forms())


def clamp_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return clamp_forms(study_for(spark, data_dir).jobs.forms())


def featurize_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_for(spark, data_dir).featured


def gate_running_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    gated = feats.gate_columns(_cohort(spark, data_dir), "is_runner", P.RUNNING_COLUMNS)
    return gated.select("person_id", "is_runner", *P.RUNNING_COLUMNS)


def activity_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohort(spark, data_dir).select(
        "person_id", "weekly_km", C.product("run_days_wk", "run_km_session").alias("weekly_km_calc")
    )


def cap_race_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohort(spark, data_dir).select(
        "person_id", "race_level", "run_years",
        C.cap_by_steps("race_level", "run_years", P.YEARS_PER_RACE_LEVEL).alias("race_level_capped"),
    )


def systolic_baseline_score(spark: SparkSession, data_dir: str) -> DataFrame:
    base = S.sbp_baseline()
    return _cohort(spark, data_dir).select(
        "person_id", base.alias("sbp_baseline"), (C.missing_to_null("sbp") - base).alias("sbp_excess")
    )


def obesity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohort(spark, data_dir).select("person_id", "bmi", S.obese().alias("obese"))


def hypertension_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohort(spark, data_dir).select("person_id", "sbp", "dbp", S.htn().alias("htn"))


def diabetes_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    prob = S.diabetes_prob()
    return _cohort(spark, data_dir).select(
        "person_id", prob.alias("dm_prob"), S.label_above(prob, P.DIABETES_CUTOFF).alias("dm_label")
    )


def ckd_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = feats.with_risk_scores(_cohort(spark, data_dir))
    return scored.select("person_id", "ckd_prob", "ckd_label")


def activity_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohort(spark, data_dir).select("person_id", "weekly_km", S.runner_cat().alias("runner_cat"))


def bmi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohort(spark, data_dir).select("person_id", "bmi", S.bmi_cat().alias("bmi_cat"))


def threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = S.threshold_flags()
    return _cohort(spark, data_dir).select("person_id", *[c.alias(n) for n, c in flags.items()])


def lifestyle_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohort(spark, data_dir).select("person_id", S.lifestyle_score().alias("lifestyle_score"))


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = S.log_features()
    return _cohort(spark, data_dir).select("person_id", *[c.alias(n) for n, c in logs.items()])


def risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = feats.with_risk_scores(_cohort(spark, data_dir))
    return scored.select("person_id", "ckd_prob", S.risk_tier("ckd_prob").alias("risk_tier"))


def runner_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person and study subgroup they belong to."""
    groups = F.array(
        F.when(F.col("weekly_km") >= P.HIGH_RUNNER_KM, F.lit("high_runners")),
        F.when(F.col("weekly_km") == 0, F.lit("sedentary")),
        F.when(F.col("is_runner") == 1, F.lit("runners")),
    )
    return (
        _cohort(spark, data_dir)
        .select("person_id", F.explode(F.array_compact(groups)).alias("subgroup"))
    )


def km_edges(featured: DataFrame, exact: bool) -> list[float | None]:
    probs = Q.quantile_probs(P.KM_BUCKETS)
    if exact:
        return Q.exact_quantiles(featured, "weekly_km", probs)
    return Q.approx_quantiles(featured, "weekly_km", probs, P.KM_QUANTILE_ERROR)


def km_bucketed(featured: DataFrame, exact: bool) -> DataFrame:
    """Featured rows with non-missing weekly_km and their quintile ``km_bucket``."""
    return Q.with_buckets(featured, "weekly_km", km_edges(featured, exact), "km_bucket")


def weekly_km_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return km_bucketed(study_for(spark, data_dir).featured, exact=True).select("person_id", "weekly_km", "km_bucket")


def weekly_km_quintiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return km_bucketed(study_for(spark, data_dir).featured, exact=False).select("person_id", "weekly_km", "km_bucket")


# Reference SQL, over the raw tables registered as views.
_C = f"({sql.COHORT})"
FEATURIZE_COHORT_SQL = sql.FEATURED
GATE_RUNNING_COLUMNS_SQL = "SELECT person_id, is_runner, " + ", ".join(
    f"CASE WHEN is_runner = 1 THEN {c} ELSE 0.0 END AS {c}" for c in P.RUNNING_COLUMNS
) + f" FROM {_C}"
ACTIVITY_VOLUME_SQL = f"SELECT person_id, weekly_km, run_days_wk * run_km_session AS weekly_km_calc FROM {_C}"
CAP_RACE_LEVEL_SQL = (
    "SELECT person_id, race_level, run_years, CASE WHEN race_level IS NULL OR run_years IS NULL THEN NULL "
    f"ELSE least(race_level, CAST(floor(run_years / 4.0) AS DOUBLE)) END AS race_level_capped FROM {_C}"
)
SYSTOLIC_BASELINE_SCORE_SQL = (
    "SELECT person_id, b AS sbp_baseline, sbp - b AS sbp_excess FROM (SELECT person_id, sbp, "
    "CASE WHEN age IS NULL OR bmi IS NULL OR run_days_wk IS NULL OR stress_score IS NULL THEN NULL ELSE "
    "least(200.0, greatest(80.0, 118 + 0.25 * age + 0.4 * bmi + (-0.8) * run_days_wk + 0.5 * stress_score)) END AS b "
    f"FROM {_C})"
)
_F = f"({sql.FEATURED})"
OBESITY_FLAG_SQL = f"SELECT person_id, bmi, obese FROM {_F}"
HYPERTENSION_FLAG_SQL = f"SELECT person_id, sbp, dbp, htn FROM {_F}"
ACTIVITY_CATEGORY_SQL = f"SELECT person_id, weekly_km, runner_cat FROM {_F}"
BMI_CATEGORY_SQL = f"SELECT person_id, bmi, bmi_cat FROM {_F}"
THRESHOLD_FLAGS_SQL = f"SELECT person_id, flag_short_sleep, flag_high_stress, flag_high_sugar, flag_low_fiber FROM {_F}"
LIFESTYLE_SCORE_SQL = f"SELECT person_id, lifestyle_score FROM {_F}"
LOG_FEATURES_SQL = f"SELECT person_id, log_weekly_km, log_calories, log_sodium FROM {_F}"
DIABETES_RISK_SCORE_SQL = (
    f"SELECT person_id, p AS dm_prob, CAST(p > {P.DIABETES_CUTOFF} AS INTEGER) AS dm_label "
    f"FROM (SELECT person_id, {sql.DM_PROB} AS p FROM {_C})"
)
CKD_RISK_SCORE_SQL = (
    f"SELECT person_id, p AS ckd_prob, CAST(p > {P.CKD_CUTOFF} AS INTEGER) AS ckd_label "
    f"FROM (SELECT person_id, {sql.CKD_PROB} AS p FROM {_F})"
)
RISK_TIER_SQL = (
    "SELECT person_id, p AS ckd_prob, CASE WHEN p IS NULL THEN NULL WHEN p < 0.2 THEN 'Low' "
    f"WHEN p < 0.45 THEN 'Moderate' ELSE 'High' END AS risk_tier FROM (SELECT person_id, {sql.CKD_PROB} AS p FROM {_F})"
)
RUNNER_SUBGROUPS_SQL = (
    f"SELECT person_id, 'high_runners' AS subgroup FROM {_C} WHERE weekly_km >= 40 "
    f"UNION ALL SELECT person_id, 'sedentary' FROM {_C} WHERE weekly_km = 0 "
    f"UNION ALL SELECT person_id, 'runners' FROM {_C} WHERE is_runner = 1"
)


def _quintile_sql() -> str:
    ranked = (
        f"SELECT weekly_km, row_number() OVER (ORDER BY weekly_km) AS pos, count(*) OVER () AS m "
        f"FROM {_F} WHERE weekly_km IS NOT NULL AND NOT isnan(weekly_km)"
    )
    edges = (
        f"SELECT DISTINCT weekly_km AS e FROM ({ranked}) "
        "WHERE pos IN ((m + 4) // 5, (2 * m + 4) // 5, (3 * m + 4) // 5, (4 * m + 4) // 5)"
    )
    return (
        f"SELECT person_id, weekly_km, CAST((SELECT count(*) FROM ({edges}) WHERE e <= c.weekly_km) AS DOUBLE) AS km_bucket "
        f"FROM {_F} c WHERE weekly_km IS NOT NULL AND NOT isnan(weekly_km)"
    )


WEEKLY_KM_QUINTILES_SQL = _quintile_sql()
