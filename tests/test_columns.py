"""Boundary cases of the study's bands, flags and scores, with null and NaN inputs."""

import math

import pytest
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions import columns as C
from cohortlab.functions import study as S
from cohortlab.operators import features as feats

NAN = float("nan")


def one_col(spark, name, values):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_activity_category_bounds(spark):
    df = one_col(spark, "weekly_km", [0.0, 0.5, 20.0, 40.0, -3.0, None, NAN])
    got = [r[0] for r in df.select(S.runner_cat()).collect()]
    assert got == [P.SEDENTARY, P.LOW_ACTIVITY, P.MODERATE_ACTIVITY, P.HIGH_ACTIVITY, P.LOW_ACTIVITY, None, None]


def test_bmi_category_bounds(spark):
    df = one_col(spark, "bmi", [18.4, 18.5, 25.0, 30.0, None, NAN])
    got = [r[0] for r in df.select(S.bmi_cat()).collect()]
    assert got == ["Underweight", "Normal", "Overweight", "Obese", None, None]


def test_risk_tier_bounds(spark):
    df = one_col(spark, "p", [0.19, 0.20, 0.45, 1.0, None])
    assert [r[0] for r in df.select(S.risk_tier("p")).collect()] == ["Low", "Moderate", "High", "High", None]


def test_threshold_flags_at_cutoffs(spark):
    df = spark.createDataFrame(
        [(7.0, 7.0, 100.0, 15.0), (6.9, 6.9, 100.5, 14.9), (None, NAN, None, None)],
        "sleep_hrs double, stress_score double, sugar_g double, fiber_g double",
    )
    flags = S.threshold_flags()
    rows = [tuple(r) for r in df.select(*flags.values()).collect()]
    assert rows == [(0, 1, 0, 0), (1, 0, 1, 1), (None, None, None, None)]


def test_obesity_and_hypertension(spark):
    df = spark.createDataFrame(
        [(29.9, 129.0, 79.0), (30.0, 130.0, 79.0), (None, 129.0, 80.0), (None, None, 85.0), (None, None, 70.0), (None, NAN, 70.0)],
        "bmi double, sbp double, dbp double",
    )
    rows = [tuple(r) for r in df.select(S.obese(), S.htn()).collect()]
    assert rows == [(0, 0), (1, 1), (None, 1), (None, 1), (None, None), (None, None)]


def test_lifestyle_score_examples(spark):
    df = spark.createDataFrame(
        [(20.0, 7.0, 15.0, 5.0), (0.0, 4.0, 2.0, 10.0), (120.0, 10.0, 30.0, 1.0), (None, 7.0, 15.0, 5.0), (NAN, 7.0, 15.0, 5.0)],
        "weekly_km double, sleep_hrs double, fiber_g double, stress_score double",
    )
    assert [r[0] for r in df.select(S.lifestyle_score()).collect()] == [3.5, 0.0, 10.0, None, None]


def test_risk_formulas_example_person(spark):
    df = spark.createDataFrame(
        [(40.0, 25.0, 20.0, 7.0, 5.0, 85.0, 17.0, 3200.0, 0.0, 80.0, 0)],
        "age double, bmi double, weekly_km double, sleep_hrs double, stress_score double, sugar_g double, "
        "fiber_g double, sodium_mg double, sbp double, dbp double, diabetes_risk int",
    ).withColumn("sbp", F.lit(120.0)).withColumn("dbp", F.lit(70.0))
    r = feats.with_risk_scores(df).first()
    assert r["htn"] == 0
    assert r["dm_prob"] == pytest.approx(1 / (1 + math.exp(0.85)), abs=1e-12)
    assert round(r["dm_prob"], 6) == 0.299433 and r["dm_label"] == 0
    assert round(r["ckd_prob"], 6) == 0.305764 and r["ckd_label"] == 1


def test_risk_formula_null_input_gives_null(spark):
    df = spark.createDataFrame(
        [(None, 25.0, 20.0, 7.0, 5.0, 85.0, 17.0, 3200.0, 120.0, 70.0, 0)],
        "age double, bmi double, weekly_km double, sleep_hrs double, stress_score double, sugar_g double, "
        "fiber_g double, sodium_mg double, sbp double, dbp double, diabetes_risk int",
    )
    r = feats.with_risk_scores(df).first()
    assert r["dm_prob"] is None and r["dm_label"] is None and r["ckd_prob"] is None and r["ckd_label"] is None


def test_cap_by_steps_examples(spark):
    df = spark.createDataFrame([(4.0, 3.0), (4.0, 4.0), (4.0, 15.0), (4.0, 16.0), (None, 8.0), (2.0, None)], "lvl double, yrs double")
    got = [r[0] for r in df.select(C.cap_by_steps("lvl", "yrs", 4)).collect()]
    assert got == [0.0, 1.0, 3.0, 4.0, None, None]


def test_clamp_is_idempotent_and_keeps_in_range(spark):
    df = one_col(spark, "age", [150.0, 0.0, 40.0, 18.0, 80.0, None, NAN])
    once = df.select(C.clamp("age", 18, 80).alias("age"))
    twice = once.select(C.clamp("age", 18, 80).alias("age"))
    assert [r[0] for r in once.collect()] == [80.0, 18.0, 40.0, 18.0, 80.0, None, None]
    assert once.collect() == twice.collect()


def test_clamp_bounds_of_running_columns():
    assert S.clamp_bounds("weekly_km") == (0.0, 252.0)
    assert S.clamp_bounds("pace_min_km") == (0.0, 11.95)
    assert S.clamp_bounds("bmi") == (15.0, 50.0)


def test_gate_sets_non_runners_to_zero(spark):
    df = spark.createDataFrame([(1, 5.0), (0, 5.0), (None, 5.0), (2, 5.0), (1, None)], "is_runner int, weekly_km double")
    gated = feats.gate_columns(df, "is_runner", ["weekly_km"])
    assert [r[0] for r in gated.select("weekly_km").collect()] == [5.0, 0.0, 0.0, 0.0, None]
    assert gated.collect() == feats.gate_columns(gated, "is_runner", ["weekly_km"]).collect()


def test_canonical_code(spark):
    df = spark.createDataFrame([("  ab123\t",), ("AB123",), (" \t ",), (None,)], "c string")
    assert [r[0] for r in df.select(C.canonical_code("c")).collect()] == ["AB123", "AB123", None, None]


def test_utc_month_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1706745599_000_000,)], "us long").select(F.timestamp_micros("us").alias("ts"))
        got = df.select(C.utc_month("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(got) == "2024-01-01"  # 2024-01-31 23:59:59 UTC


def test_long_report_labels(spark):
    from cohortlab.operators.reports import to_long

    report = spark.createDataFrame(
        [(1.0, 0, 5, 2.5), (None, 1, 7, None), (4.0, None, 1, 1.0)], "km_bucket double, flag int, n bigint, mean double"
    )
    rows = {(r["group_label"], r["measure"]): r["value"] for r in to_long(report, "r", ["km_bucket", "flag"]).collect()}
    assert rows == {
        ("1|0", "n"): 5.0, ("1|0", "mean"): 2.5,
        ("null|1", "n"): 7.0, ("null|1", "mean"): None,
        ("4|null", "n"): 1.0, ("4|null", "mean"): 1.0,
    }
    one = to_long(report.limit(1).select("n"), "one", []).collect()
    assert [(r["report"], r["group_label"], r["measure"]) for r in one] == [("one", None, "n")]
