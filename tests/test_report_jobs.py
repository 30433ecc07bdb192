"""Report jobs without reference SQL, checked against brute-force results on the same data."""

import math

import pytest
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.plans import models, person_features, reports
from cohortlab.plans.study import study_for


@pytest.fixture(scope="module")
def featured_rows(spark, sf001):
    return study_for(spark, sf001).featured.collect()


def test_model_input_rows_are_the_complete_rows(spark, sf001, featured_rows):
    got = models.model_input_rows(spark, sf001)
    assert got.columns == ["person_id", *P.MODEL_FEATURES, "ckd_risk"]
    ok = [
        r["person_id"] for r in featured_rows
        if r["ckd_risk"] is not None and all(r[f] is not None and not (isinstance(r[f], float) and math.isnan(r[f])) for f in P.MODEL_FEATURES)
    ]
    assert sorted(r[0] for r in got.select("person_id").collect()) == sorted(ok)


def test_cohort_sizes_by_counting(spark, sf001, featured_rows):
    row = reports.cohort_sizes(spark, sf001).first()
    split = {r["person_id"]: r["split"] for r in models.train_test_split(spark, sf001).collect()}
    assert row["n_cohort"] == len(featured_rows)
    assert row["n_train"] == sum(1 for s in split.values() if s == "train")
    assert row["n_test"] == sum(1 for s in split.values() if s == "test")
    assert row["n_high_runners"] == sum(1 for r in featured_rows if r["weekly_km"] is not None and r["weekly_km"] >= 40)
    assert row["n_sedentary"] == sum(1 for r in featured_rows if r["weekly_km"] == 0)


def test_dose_response_approx_within_error(spark, sf001):
    exact = {r["km_bucket"]: r for r in reports.dose_response(spark, sf001).collect()}
    approx = {r["km_bucket"]: r for r in reports.dose_response_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    exact_rows = person_features.weekly_km_quintiles(spark, sf001).collect()
    m = len(exact_rows)
    edges = sorted({min(r["weekly_km"] for r in exact_rows if r["km_bucket"] == b) for b in exact if b > 0})
    for b, e in exact.items():
        a = approx[b]
        boundary = sum(1 for r in exact_rows if r["weekly_km"] in edges)
        assert abs(a["n"] - e["n"]) <= 0.002 * m + boundary
        if e["n"] >= 1000:
            assert a["avg_km_wk"] == pytest.approx(e["avg_km_wk"], rel=0.05)


def test_binned_auc_close_to_exact_on_cohort(spark, sf001):
    exact = reports.roc_auc_formula(spark, sf001).first()
    binned = reports.roc_auc_binned(spark, sf001).first()
    assert binned["n"] == exact["n"]
    assert abs(binned["auc_approx"] - exact["auc"]) < 0.002


def test_report_suite_repeats_each_report(spark, sf001):
    suite = reports.study_report_suite(spark, sf001)
    got = {(r["report"], r["group_label"], r["measure"]): r["value"] for r in suite.collect()}
    assert suite.count() == len(got)
    by_activity = reports.outcomes_by_activity(spark, sf001).collect()
    for r in by_activity:
        label = r["runner_cat"] if r["runner_cat"] is not None else "null"
        for measure in ("n", "mean_bmi", "ckd_risk_pct"):
            v = got[("outcomes_by_activity", label, measure)]
            assert (v is None and r[measure] is None) or v == pytest.approx(float(r[measure]))
    sizes = reports.cohort_sizes(spark, sf001).first()
    assert got[("cohort_sizes", None, "n_cohort")] == float(sizes["n_cohort"])
    cells = reports.sleep_stress_interaction(spark, sf001).collect()
    for r in cells:
        label = "|".join("null" if r[c] is None else str(r[c]) for c in ("flag_short_sleep", "flag_high_stress"))
        assert got[("sleep_stress_interaction", label, "n")] == float(r["n"])
    assert {k[0] for k in got} == set(reports.SUITE)


def test_runner_subgroups_and_compare_agree(spark, sf001):
    members = person_features.runner_subgroups(spark, sf001).groupBy("subgroup").count().collect()
    counts = {r["subgroup"]: r["count"] for r in members}
    compared = {r["subgroup"]: r["n"] for r in reports.compare_subgroups(spark, sf001).collect()}
    assert counts["high_runners"] == compared["High Runners"]
    assert counts["sedentary"] == compared["Sedentary"]
    featured = study_for(spark, sf001).featured
    assert counts["runners"] == featured.where(F.col("is_runner") == 1).count()
