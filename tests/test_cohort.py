"""Validation, latest-form selection, merges and schema checks on small built tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.operators import latest, validation
from cohortlab.plans import cohort as plan
from cohortlab.sources import schemas, tables

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

# A valid, made-up form; tests change single fields.
BASE = {
    "submission_id": 1, "person_id": 100, "site_code": "AB123", "form_version": "v3",
    "measured_at": T0, "received_at": T0 + dt.timedelta(days=1),
    "age": 40.0, "sex": 1, "pir": 2.0, "is_runner": 1, "run_days_wk": 3.0, "run_km_session": 8.0,
    "weekly_km": 24.0, "pace_min_km": 6.0, "run_years": 5.0, "race_level": 1.0, "sleep_hrs": 7.0,
    "sleep_quality": 6.0, "stress_score": 5.0, "mental_score": 6.0, "calories": 2200.0, "protein_g": 80.0,
    "sugar_g": 85.0, "fiber_g": 17.0, "sodium_mg": 3200.0, "bmi": 25.0, "waist_cm": 80.0, "sbp": 120.0,
    "dbp": 75.0, "diabetes_risk": 0, "ckd_risk": 1, "notes": None,
}


def forms(spark, *changes):
    rows = [{**BASE, **c} for c in changes]
    return spark.createDataFrame([Row(**r) for r in rows], schemas.SURVEY_SUBMISSIONS)


def sites(spark):
    # Made-up sites for the test.
    return spark.createDataFrame(
        [("AB123", "North Clinic", "North", dt.date(2020, 1, 1), True, 100), ("CD456", "South Clinic", "South", dt.date(2019, 1, 1), False, None)],
        schemas.COLLECTION_SITES,
    )


def reasons_of(spark, *changes):
    checked = validation.validate(forms(spark, *changes), sites(spark))
    got = {r["submission_id"]: [] for r in validation.accepted(checked).collect()}
    got.update({r["submission_id"]: list(r["reasons"]) for r in validation.rejected(checked, "submission_id", "received_at").collect()})
    return got


def test_valid_form_has_no_reasons(spark):
    assert reasons_of(spark, {}) == {1: []}


def test_every_rule_is_reported_sorted(spark):
    got = reasons_of(
        spark,
        {"submission_id": 1, "person_id": None, "site_code": "zz999", "sex": 2, "bmi": float("nan"), "age": 150.0},
        {"submission_id": 2, "site_code": " \tab123 ", "ckd_risk": None, "sbp": None},
        {"submission_id": 3, "site_code": None, "is_runner": -1, "weekly_km": -0.5},
        {"submission_id": 4, "run_days_wk": 0.0, "run_km_session": 0.5, "pace_min_km": 12.0},
    )
    assert got[1] == sorted(["missing_person:person_id", "unknown_site:site_code", "bad_code:sex", "out_of_range:bmi", "out_of_range:age"])
    assert got[2] == []
    assert got[3] == ["bad_code:is_runner", "out_of_range:weekly_km", "unknown_site:site_code"]
    assert got[4] == ["out_of_range:pace_min_km", "out_of_range:run_km_session"]


def test_declared_range_ends_are_accepted(spark):
    changes = []
    for i, (m, (lo, hi)) in enumerate(P.MEASURE_RANGES.items()):
        changes.append({"submission_id": 10 + 2 * i, m: lo})
        changes.append({"submission_id": 11 + 2 * i, m: hi})
    assert all(r == [] for r in reasons_of(spark, *changes).values())


def test_latest_form_wins_with_ties_to_greater_id(spark):
    t = BASE["received_at"]
    df = forms(
        spark,
        {"submission_id": 1, "person_id": 7, "bmi": 20.0},
        {"submission_id": 1, "person_id": 7, "bmi": 20.0},  # re-sent copy
        {"submission_id": 3, "person_id": 7, "bmi": 22.0, "received_at": t},
        {"submission_id": 2, "person_id": 7, "bmi": 21.0, "received_at": t},
        {"submission_id": 4, "person_id": 8, "received_at": t - dt.timedelta(days=2)},
        {"submission_id": 5, "person_id": 8, "received_at": t + dt.timedelta(days=30), "bmi": 99.0},  # rejected later form
        {"submission_id": 6, "person_id": 9, "sex": 7},  # only rejected forms
        {"submission_id": 7, "person_id": None},
    )
    cohort = plan.latest_accepted(validation.validate(df, sites(spark)))
    got = {r["person_id"]: (r["submission_id"], r["bmi"]) for r in cohort.collect()}
    assert got == {7: (3, 22.0), 8: (4, 25.0)}
    assert cohort.columns == list(schemas.COHORT_COLUMNS)


def test_site_code_is_canonical_in_cohort(spark):
    df = forms(spark, {"site_code": "  ab123\t"})
    cohort = plan.latest_accepted(validation.validate(df, sites(spark)))
    assert cohort.first()["site_code"] == "AB123"


def test_merge_equals_full_ingest_for_any_split_and_order(spark, scratch):
    t = BASE["received_at"]
    rows = [
        {"submission_id": i, "person_id": i % 4, "received_at": t + dt.timedelta(days=i % 5), "bmi": 20.0 + i}
        for i in range(1, 25)
    ] + [{"submission_id": 99, "person_id": 1, "received_at": t + dt.timedelta(days=40), "age": 5.0}]
    all_forms = forms(spark, *rows)
    full = plan.latest_accepted(validation.validate(all_forms, sites(spark)))
    expected = sorted(map(tuple, full.collect()))

    cohort_path = os.path.join(scratch, "cohort")
    early = all_forms.where(F.col("submission_id") <= 8)
    plan.ingest(early, sites(spark), cohort_path, os.path.join(scratch, "q0"))
    late_a = all_forms.where(F.col("submission_id").between(9, 16))
    late_b = all_forms.where(F.col("submission_id") > 16)
    for i, batch in enumerate([late_b, late_a, late_b]):  # out of order, one batch twice
        merged = plan.merge_batch(spark, cohort_path, batch, sites(spark), os.path.join(scratch, "q"), f"b{i}")
    assert sorted(map(tuple, merged.collect())) == expected
    elsewhere = plan.merge_batch(spark, cohort_path, late_a, sites(spark), os.path.join(scratch, "q"), "again", os.path.join(scratch, "next"))
    assert sorted(map(tuple, elsewhere.collect())) == sorted(map(tuple, merged.collect())) == expected


def test_missing_or_mistyped_column_fails(spark):
    df = forms(spark, {})
    with pytest.raises(tables.SchemaMismatch, match="missing column bmi"):
        tables.conform(df.drop("bmi"), schemas.SURVEY_SUBMISSIONS)
    with pytest.raises(tables.SchemaMismatch, match="column age is string"):
        tables.conform(df.withColumn("age", F.col("age").cast("string")), schemas.SURVEY_SUBMISSIONS)


def test_quarantine_and_cohort_partition_all_forms(spark, odd, scratch):
    jobs = plan.CohortJobs(spark, odd, scratch)
    got = jobs.ingest()
    quarantined = {r[0] for r in got.quarantine.select("submission_id").collect()}
    all_ids = {r[0] for r in jobs.forms().select("submission_id").distinct().collect()}
    checked = validation.validate(jobs.forms(), jobs.sites())
    accepted = {r[0] for r in validation.accepted(checked).select("submission_id").distinct().collect()}
    assert quarantined.isdisjoint(accepted) and quarantined | accepted == all_ids
    assert got.quarantine.count() == len(quarantined)
    assert got.cohort.count() == got.cohort.select("person_id").distinct().count()


def test_latest_per_key_keeps_hot_key_whole(spark):
    rows = [(1, i, float(i)) for i in range(3000)] + [(2, 5, 1.0)]
    df = spark.createDataFrame(rows, "k long, t long, v double").repartition(8)
    got = {r["k"]: r["v"] for r in latest.latest_per_key(df, "k", ["t"]).collect()}
    assert got == {1: 2999.0, 2: 1.0}
