"""The study's descriptive reports over the featured cohort.

Every report is a single aggregate over the cohort table (or over one conditional scan), so
it costs one scan of the needed columns and one small shuffle of partial aggregates.
``suite_table`` gives them all as one long table, from as few scans as their groups allow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions import columns as C
from cohortlab.functions import study as S
from cohortlab.operators import metrics
from cohortlab.operators.features import model_row_ok
from cohortlab.operators.modeling import keyed_split
from cohortlab.operators import reports as R
from cohortlab.plans import sql
from cohortlab.plans.person_features import km_bucketed
from cohortlab.plans.study import study_for

def high_runner():
    return F.col("weekly_km") >= P.HIGH_RUNNER_KM


def sedentary():
    return F.col("weekly_km") == 0


OVERVIEW_MEASURES = [
    ("n", "count", ""), ("mean_age", "mean", "age"), ("mean_bmi", "mean", "bmi"),
    ("mean_weekly_km", "mean", "weekly_km"), ("mean_sleep", "mean", "sleep_hrs"),
    ("mean_stress", "mean", "stress_score"),
]


def overview(featured: DataFrame) -> DataFrame:
    return R.summarize(featured, OVERVIEW_MEASURES)


def category_share(featured: DataFrame) -> DataFrame:
    return R.share(featured, "runner_cat")


PREVALENCE_MEASURES = [
    ("obesity_pct", "pct", "obese"), ("hypertension_pct", "pct", "htn"),
    ("diabetes_risk_pct", "pct", "diabetes_risk"), ("ckd_risk_pct", "pct", "ckd_risk"),
]


def prevalence(featured: DataFrame) -> DataFrame:
    return R.summarize(featured, PREVALENCE_MEASURES)


OUTCOME_MEASURES = [
    ("n", "count", ""), ("mean_bmi", "mean", "bmi"), ("mean_sbp", "mean", "sbp"),
    ("mean_sleep_hrs", "mean", "sleep_hrs"), ("mean_stress", "mean", "stress_score"),
    ("obesity_pct", "pct", "obese"), ("ckd_risk_pct", "pct", "ckd_risk"), ("diabetes_pct", "pct", "diabetes_risk"),
]


def outcomes_by_activity_report(featured: DataFrame) -> DataFrame:
    return R.summarize(featured, OUTCOME_MEASURES, by=["runner_cat"], order=[F.asc_nulls_first("runner_cat")])


def sleep_stress(featured: DataFrame) -> DataFrame:
    return R.summarize(featured, [
        ("n", "count", ""), ("ckd_risk_pct", "pct", "ckd_risk"), ("diabetes_pct", "pct", "diabetes_risk"),
        ("obesity_pct", "pct", "obese"),
    ], by=["flag_short_sleep", "flag_high_stress"], order=[F.col("flag_short_sleep"), F.col("flag_high_stress")])


DIET_MEASURES = [
    ("mean_calories", "mean", "calories"), ("mean_protein_g", "mean", "protein_g"),
    ("mean_sugar_g", "mean", "sugar_g"), ("mean_fiber_g", "mean", "fiber_g"),
    ("mean_sodium_mg", "mean", "sodium_mg"),
]


def diet_profile(featured: DataFrame) -> DataFrame:
    return R.summarize(featured, DIET_MEASURES, by=["runner_cat"], order=[F.asc_nulls_first("runner_cat")])


DOSE_MEASURES = [
    ("avg_km_wk", "mean", "weekly_km"), ("mean_bmi", "mean", "bmi"), ("mean_sbp", "mean", "sbp"),
    ("ckd_pct", "pct", "ckd_risk"), ("sleep_hrs", "mean", "sleep_hrs"), ("stress", "mean", "stress_score"),
    ("n", "count", ""),
]


def dose_response_report(featured: DataFrame, exact: bool = True) -> DataFrame:
    return R.summarize(km_bucketed(featured, exact), DOSE_MEASURES, by=["km_bucket"], order=[F.col("km_bucket")])


SUBGROUP_MEASURES = [
    ("n", "count", ""), ("bmi", "mean", "bmi"), ("sleep", "mean", "sleep_hrs"), ("stress", "mean", "stress_score"),
    ("ckd_pct", "pct", "ckd_risk"), ("obese_pct", "pct", "obese"), ("diabetes_pct", "pct", "diabetes_risk"),
]
GAP_OUTCOMES = ["ckd_risk", "diabetes_risk", "obese"]


def subgroups(featured: DataFrame) -> DataFrame:
    return R.compare_groups(featured, [("High Runners", high_runner()), ("Sedentary", sedentary())], SUBGROUP_MEASURES)


def share_aggregates() -> list[Column]:
    n = F.count(F.lit(1))
    return [n.alias("n"), F.when(n > 0, F.count_if(F.col("is_runner") == 1) * F.lit(100.0) / n).alias("runner_pct")]


def runner_share_report(featured: DataFrame) -> DataFrame:
    return featured.agg(*share_aggregates())


def difference(featured: DataFrame) -> DataFrame:
    return R.rate_difference(featured, high_runner(), sedentary(), GAP_OUTCOMES)


def size_aggregates() -> dict[str, Column]:
    """Counts over rows with their ``split`` and whether they are ``_usable`` for models."""
    return {
        "n_cohort": F.count(F.lit(1)),
        "n_train": F.count_if(F.col("_usable") & (F.col("split") == "train")),
        "n_test": F.count_if(F.col("_usable") & (F.col("split") == "test")),
        "n_high_runners": F.count_if(high_runner()),
        "n_sedentary": F.count_if(sedentary()),
    }


def sizes(featured: DataFrame) -> DataFrame:
    """Cohort, split and subgroup counts in one scan: split membership is a function of the row."""
    split = keyed_split(featured).withColumn("_usable", model_row_ok())
    return split.agg(*[agg.alias(name) for name, agg in size_aggregates().items()])


def monthly(featured: DataFrame) -> DataFrame:
    return R.summarize(
        featured.withColumn("month", C.utc_month("measured_at")),
        [("n", "count", ""), ("ckd_pct", "pct", "ckd_risk"), ("diabetes_pct", "pct", "diabetes_risk"),
         ("obesity_pct", "pct", "obese"), ("hypertension_pct", "pct", "htn")],
        by=["month"], order=[F.col("month")],
    )


def by_site(featured: DataFrame, sites: DataFrame) -> DataFrame:
    """Per canonical site: region and name from the site table, size and rates."""

    per_site = R.summarize(featured, [
        ("n", "count", ""), ("mean_weekly_km", "mean", "weekly_km"), ("ckd_pct", "pct", "ckd_risk"),
        ("diabetes_pct", "pct", "diabetes_risk"), ("obesity_pct", "pct", "obese"),
    ], by=["site_code"])
    info = sites.select(C.canonical_code("site_code").alias("site_code"), "region", "site_name")
    return per_site.join(info, "site_code", "left").select(
        "site_code", "region", "site_name", "n", "mean_weekly_km", "ckd_pct", "diabetes_pct", "obesity_pct"
    )


def percentiles(featured: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5 and 0.9 quantiles of bmi and sbp per activity category."""
    q = F.array(F.lit(0.5), F.lit(0.9))
    bmi = F.percentile_approx(C.missing_to_null("bmi"), q, accuracy)
    sbp = F.percentile_approx(C.missing_to_null("sbp"), q, accuracy)
    return featured.groupBy("runner_cat").agg(bmi.alias("_bmi"), sbp.alias("_sbp")).select(
        "runner_cat",
        F.col("_bmi").getItem(0).alias("bmi_p50"), F.col("_bmi").getItem(1).alias("bmi_p90"),
        F.col("_sbp").getItem(0).alias("sbp_p50"), F.col("_sbp").getItem(1).alias("sbp_p90"),
    )


def tier_measures(prob: str) -> list[R.Measure]:
    return [
    ("n", "count", ""), ("actual_ckd_pct", "pct", "ckd_risk"), ("mean_pred_prob_pct", "pct", prob),
    ("avg_weekly_km", "mean", "weekly_km"), ("avg_bmi", "mean", "bmi"), ("avg_sleep", "mean", "sleep_hrs"),
    ("avg_stress", "mean", "stress_score"),
    ]


def tier_table(scored: DataFrame, prob: str) -> DataFrame:
    """Per risk tier of ``prob``: rows, observed and predicted rates and a profile."""
    tiered = scored.where(F.col(prob).isNotNull()).withColumn("risk_tier", S.risk_tier(prob))
    return R.summarize(tiered, tier_measures(prob), by=["risk_tier"], order=[F.col("risk_tier")])


# Jobs over a data folder.

def _featured(spark, data_dir):
    return study_for(spark, data_dir).featured


def cohort_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview(_featured(spark, data_dir))


def activity_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_share(_featured(spark, data_dir))


def disease_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return prevalence(_featured(spark, data_dir))


def outcomes_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes_by_activity_report(_featured(spark, data_dir))


def sleep_stress_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return sleep_stress(_featured(spark, data_dir))


def diet_profile_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return diet_profile(_featured(spark, data_dir))


def dose_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return dose_response_report(_featured(spark, data_dir), exact=True)


def dose_response_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return dose_response_report(_featured(spark, data_dir), exact=False)


def compare_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    return subgroups(_featured(spark, data_dir))


def runner_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return runner_share_report(_featured(spark, data_dir))


def prevalence_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    return difference(_featured(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sizes(_featured(spark, data_dir))


def monthly_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly(_featured(spark, data_dir))


def outcomes_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    study = study_for(spark, data_dir)
    return by_site(study.featured, study.jobs.sites())


def measure_percentiles_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return percentiles(_featured(spark, data_dir))


def formula_tier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_table(study_for(spark, data_dir).scored_formula, "ckd_prob")


def _formula_scores(spark, data_dir) -> DataFrame:
    return study_for(spark, data_dir).scored_formula.select("person_id", "ckd_risk", "ckd_prob")


def roc_auc_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.auc_table(spark, _formula_scores(spark, data_dir), "ckd_risk", "ckd_prob", bins=0)


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    t = metrics.auc_table(spark, _formula_scores(spark, data_dir), "ckd_risk", "ckd_prob", bins=1000)
    return t.select("n", F.col("auc").alias("auc_approx"))


def accuracy_at_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return metrics.accuracy_table(_formula_scores(spark, data_dir), "ckd_risk", "ckd_prob", threshold)


def confusion_counts(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return metrics.confusion_table(_formula_scores(spark, data_dir), "ckd_risk", "ckd_prob", threshold)


def calibration_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.calibration_bands(_formula_scores(spark, data_dir), "ckd_risk", "ckd_prob")


def _gap_rows() -> list[tuple]:
    rows = []
    for outcome in GAP_OUTCOMES:
        exposed, baseline = (R.aggregate("pct", outcome, F.coalesce(g, F.lit(False))) for g in (high_runner(), sedentary()))
        rows += [(outcome, "exposed_pct", exposed), (outcome, "baseline_pct", baseline), (outcome, "difference_pp", exposed - baseline)]
    return rows


# Reports on the whole cohort: each gives (group label, measure, aggregate) rows.
WHOLE_REPORTS: dict[str, Callable[[], list[tuple]]] = {
    "cohort_sizes": lambda: [(None, name, agg) for name, agg in size_aggregates().items()],
    "cohort_overview": lambda: [(None, m, R.aggregate(kind, c)) for m, kind, c in OVERVIEW_MEASURES],
    "disease_prevalence": lambda: [(None, m, R.aggregate(kind, c)) for m, kind, c in PREVALENCE_MEASURES],
    "runner_share": lambda: list(zip((None, None), ("n", "runner_pct"), share_aggregates())),
    "compare_subgroups": lambda: [
        (label, m, R.aggregate(kind, c, F.coalesce(group, F.lit(False))))
        for label, group in (("High Runners", high_runner()), ("Sedentary", sedentary())) for m, kind, c in SUBGROUP_MEASURES
    ],
    "prevalence_difference": _gap_rows,
}


#: Every report of the suite.
SUITE = (*WHOLE_REPORTS, "activity_category_share", "outcomes_by_activity", "diet_profile_by_activity", "sleep_stress_interaction", "dose_response")


def _listed(aggregated: DataFrame, rows: list[tuple]) -> DataFrame:
    """Columns of an aggregate as (report, group_label, measure, value) rows."""
    return aggregated.select(F.inline(F.array(*[
        F.struct(F.lit(report).alias("report"), label.cast("string").alias("group_label"), F.lit(measure).alias("measure"), F.col(column).cast("double").alias("value"))
        for report, label, measure, column in rows
    ])))


def suite_table(featured: DataFrame) -> DataFrame:
    """Every descriptive report as (report, group_label, measure, value) rows.

    The reports on the whole cohort and on its subgroups share one aggregate, those per
    activity category another; the two others have groups of their own.
    """
    whole_aggs, whole = [], []
    for name, report in WHOLE_REPORTS.items():
        for label, measure, agg in report():
            whole_aggs.append(agg.alias(f"m{len(whole)}"))
            whole.append((name, F.lit(label), measure, f"m{len(whole)}"))
    split = keyed_split(featured).withColumn("_usable", model_row_ok())
    by_activity = featured.groupBy("runner_cat").agg(
        *R.aggregates(OUTCOME_MEASURES), *R.aggregates(DIET_MEASURES)
    ).withColumn("pct", F.col("n") * F.lit(100.0) / F.sum("n").over(Window.partitionBy(F.lit(1))))
    label = F.coalesce("runner_cat", F.lit("null"))
    activity = [("activity_category_share", label, m, m) for m in ("n", "pct")]
    activity += [("outcomes_by_activity", label, m, m) for m, _, _ in OUTCOME_MEASURES]
    activity += [("diet_profile_by_activity", label, m, m) for m, _, _ in DIET_MEASURES]
    return (
        _listed(split.agg(*whole_aggs), whole)
        .unionByName(_listed(by_activity, activity))
        .unionByName(R.to_long(sleep_stress(featured), "sleep_stress_interaction", ("flag_short_sleep", "flag_high_stress")))
        .unionByName(R.to_long(dose_response_report(featured), "dose_response", ("km_bucket",)))
    )


def study_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return suite_table(_featured(spark, data_dir))


# Reference SQL, over the raw tables registered as views.
_F = f"({sql.FEATURED})"


def _pct(c: str) -> str:
    return f"100.0 * avg(CAST({c} AS DOUBLE))"


COHORT_OVERVIEW_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS n, avg(age) AS mean_age, avg(bmi) AS mean_bmi, avg(weekly_km) AS mean_weekly_km, "
    f"avg(sleep_hrs) AS mean_sleep, avg(stress_score) AS mean_stress FROM {_F}"
)
ACTIVITY_CATEGORY_SHARE_SQL = (
    "SELECT runner_cat, CAST(count(*) AS BIGINT) AS n, count(*) * 100.0 / sum(count(*)) OVER () AS pct "
    f"FROM {_F} GROUP BY runner_cat"
)
DISEASE_PREVALENCE_SQL = (
    f"SELECT {_pct('obese')} AS obesity_pct, {_pct('htn')} AS hypertension_pct, "
    f"{_pct('diabetes_risk')} AS diabetes_risk_pct, {_pct('ckd_risk')} AS ckd_risk_pct FROM {_F}"
)
OUTCOMES_BY_ACTIVITY_SQL = (
    "SELECT runner_cat, CAST(count(*) AS BIGINT) AS n, avg(bmi) AS mean_bmi, avg(sbp) AS mean_sbp, "
    "avg(sleep_hrs) AS mean_sleep_hrs, avg(stress_score) AS mean_stress, "
    f"{_pct('obese')} AS obesity_pct, {_pct('ckd_risk')} AS ckd_risk_pct, {_pct('diabetes_risk')} AS diabetes_pct "
    f"FROM {_F} GROUP BY runner_cat"
)
SLEEP_STRESS_INTERACTION_SQL = (
    "SELECT flag_short_sleep, flag_high_stress, CAST(count(*) AS BIGINT) AS n, "
    f"{_pct('ckd_risk')} AS ckd_risk_pct, {_pct('diabetes_risk')} AS diabetes_pct, {_pct('obese')} AS obesity_pct "
    f"FROM {_F} GROUP BY flag_short_sleep, flag_high_stress"
)
DIET_PROFILE_BY_ACTIVITY_SQL = (
    "SELECT runner_cat, avg(calories) AS mean_calories, avg(protein_g) AS mean_protein_g, avg(sugar_g) AS mean_sugar_g, "
    f"avg(fiber_g) AS mean_fiber_g, avg(sodium_mg) AS mean_sodium_mg FROM {_F} GROUP BY runner_cat"
)


def _subgroup_sql(label: str, cond: str) -> str:
    return (
        f"SELECT '{label}' AS subgroup, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS n, "
        f"avg(bmi) FILTER (WHERE {cond}) AS bmi, avg(sleep_hrs) FILTER (WHERE {cond}) AS sleep, "
        f"avg(stress_score) FILTER (WHERE {cond}) AS stress, "
        f"100.0 * avg(CAST(ckd_risk AS DOUBLE)) FILTER (WHERE {cond}) AS ckd_pct, "
        f"100.0 * avg(CAST(obese AS DOUBLE)) FILTER (WHERE {cond}) AS obese_pct, "
        f"100.0 * avg(CAST(diabetes_risk AS DOUBLE)) FILTER (WHERE {cond}) AS diabetes_pct FROM {_F}"
    )


COMPARE_SUBGROUPS_SQL = _subgroup_sql("High Runners", "weekly_km >= 40") + " UNION ALL " + _subgroup_sql("Sedentary", "weekly_km = 0")
RUNNER_SHARE_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS n, CASE WHEN count(*) > 0 THEN "
    f"count(*) FILTER (WHERE is_runner = 1) * 100.0 / count(*) END AS runner_pct FROM {_F}"
)


def _diff_sql(outcome: str) -> str:
    e = f"100.0 * avg(CAST({outcome} AS DOUBLE)) FILTER (WHERE weekly_km >= 40)"
    b = f"100.0 * avg(CAST({outcome} AS DOUBLE)) FILTER (WHERE weekly_km = 0)"
    return f"SELECT '{outcome}' AS outcome, {e} AS exposed_pct, {b} AS baseline_pct, {e} - {b} AS difference_pp FROM {_F}"


PREVALENCE_DIFFERENCE_SQL = " UNION ALL ".join(_diff_sql(o) for o in ("ckd_risk", "diabetes_risk", "obese"))
MONTHLY_PREVALENCE_SQL = (
    "SELECT CAST(date_trunc('month', measured_at AT TIME ZONE 'UTC') AS DATE) AS month, CAST(count(*) AS BIGINT) AS n, "
    f"{_pct('ckd_risk')} AS ckd_pct, {_pct('diabetes_risk')} AS diabetes_pct, {_pct('obese')} AS obesity_pct, "
    f"{_pct('htn')} AS hypertension_pct FROM {_F} GROUP BY 1"
)
OUTCOMES_BY_SITE_SQL = (
    "SELECT c.site_code, s.region, s.site_name, CAST(count(*) AS BIGINT) AS n, avg(weekly_km) AS mean_weekly_km, "
    f"{_pct('ckd_risk')} AS ckd_pct, {_pct('diabetes_risk')} AS diabetes_pct, {_pct('obese')} AS obesity_pct "
    f"FROM {_F} c LEFT JOIN collection_sites s ON s.site_code = c.site_code GROUP BY 1, 2, 3"
)
_S = f"({sql.scored_sql()})"
FORMULA_TIER_CALIBRATION_SQL = (
    "SELECT risk_tier, CAST(count(*) AS BIGINT) AS n, 100.0 * avg(CAST(ckd_risk AS DOUBLE)) AS actual_ckd_pct, "
    "100.0 * avg(ckd_prob) AS mean_pred_prob_pct, avg(weekly_km) AS avg_weekly_km, avg(bmi) AS avg_bmi, "
    "avg(sleep_hrs) AS avg_sleep, avg(stress_score) AS avg_stress FROM (SELECT *, CASE WHEN ckd_prob < 0.2 THEN 'Low' "
    f"WHEN ckd_prob < 0.45 THEN 'Moderate' ELSE 'High' END AS risk_tier FROM {_S} WHERE ckd_prob IS NOT NULL) GROUP BY 1"
)
_U = f"(SELECT ckd_risk, ckd_prob FROM {_S} WHERE ckd_risk IS NOT NULL AND ckd_prob IS NOT NULL)"
ACCURACY_AT_THRESHOLD_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS n, avg(CASE WHEN CAST(ckd_prob > 0.5 AS INTEGER) = ckd_risk THEN 1.0 ELSE 0.0 END) "
    f"AS accuracy FROM {_U}"
)
CONFUSION_COUNTS_SQL = (
    "SELECT ckd_risk, CAST(ckd_prob > 0.5 AS INTEGER) AS prediction, CAST(count(*) AS BIGINT) AS n "
    f"FROM {_U} GROUP BY 1, 2"
)
CALIBRATION_BY_BAND_SQL = (
    "SELECT least(floor(ckd_prob * 10.0), 9) / 10.0 AS band_low, CAST(count(*) AS BIGINT) AS n, avg(ckd_prob) AS mean_pred, "
    f"avg(CAST(ckd_risk AS DOUBLE)) AS observed_rate FROM {_U} GROUP BY 1"
)
ROC_AUC_FORMULA_SQL = (
    "WITH u AS " + _U + ", r AS (SELECT ckd_risk, rank() OVER (ORDER BY ckd_prob) AS lo, "
    "count(*) OVER (PARTITION BY ckd_prob) AS ties FROM u), "
    "s AS (SELECT count(*) AS n, count(*) FILTER (WHERE ckd_risk = 1) AS np, "
    "sum(CASE WHEN ckd_risk = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rs FROM r) "
    "SELECT CAST(n AS BIGINT) AS n, CAST(np AS BIGINT) AS n_pos, CASE WHEN np > 0 AND np < n THEN "
    "(rs - np * (np + 1) / 2.0) / (np * (n - np)) END AS auc FROM s"
)


def _dose_response_sql() -> str:
    from cohortlab.plans.person_features import WEEKLY_KM_QUINTILES_SQL

    return (
        "SELECT q.km_bucket, avg(c.weekly_km) AS avg_km_wk, avg(c.bmi) AS mean_bmi, avg(c.sbp) AS mean_sbp, "
        "100.0 * avg(CAST(c.ckd_risk AS DOUBLE)) AS ckd_pct, avg(c.sleep_hrs) AS sleep_hrs, avg(c.stress_score) AS stress, "
        f"CAST(count(*) AS BIGINT) AS n FROM ({WEEKLY_KM_QUINTILES_SQL}) q JOIN {_F} c ON c.person_id = q.person_id "
        "GROUP BY q.km_bucket"
    )


DOSE_RESPONSE_SQL = _dose_response_sql()
