"""Exact and approximate quantile buckets and evaluation metrics, checked by brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F
from cohortlab.operators import quantiles as Q


def brute_quantile(values, q):
    s = sorted(values)
    return s[max(1, math.ceil(q * len(s))) - 1]


def test_quintile_example_with_empty_first_bucket(spark):
    values = [0.0] * 300 + [float(i) for i in range(1, 701)]
    df = spark.createDataFrame([(v,) for v in values], "km double").repartition(5)
    edges = Q.exact_quantiles(df, "km", Q.quantile_probs(5))
    assert edges == [0.0, 100.0, 300.0, 500.0]
    counts = {r[0]: r[1] for r in Q.with_buckets(df, "km", edges, "b").groupBy("b").count().collect()}
    assert counts == {1.0: 399, 2.0: 200, 3.0: 200, 4.0: 201}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    # A hot value holds a third of the rows; nulls and NaN are ignored.
    values = [7.5] * 700 + [round(rnd.uniform(-50, 300), 1) for _ in range(1400)]
    rows = [(v,) for v in values] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double").repartition(7)
    probs = [0.2, 0.4, 0.5, 0.6, 0.8, 0.9, 1.0]
    got = Q.exact_quantiles(df, "x", probs, ranges=16)
    assert got == [brute_quantile(values, q) for q in probs]


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(9)
    vals = sorted({rnd.randint(0, 10_000) for _ in range(3000)})
    rows = [(v, rnd.randint(1, 5)) for v in vals]
    df = spark.createDataFrame(rows, "v long, w long")
    got = {r["v"]: r["before_w"] for r in Q.running_totals(df, "v", ["w"], ranges=10).collect()}
    acc, expected = 0, {}
    for v, w in rows:
        expected[v] = acc
        acc += w
    assert got == expected


def test_approx_buckets_are_monotone_and_close(spark):
    rnd = random.Random(4)
    values = [0.0] * 3000 + [round(rnd.uniform(1, 200), 1) for _ in range(7000)]
    df = spark.createDataFrame([(v,) for v in values], "km double")
    probs = Q.quantile_probs(5)
    edges = Q.approx_quantiles(df, "km", probs, 0.001)
    s = sorted(values)
    m = len(s)
    for q, e in zip(probs, edges):
        pos = math.ceil(q * m)
        lo, hi = s.index(e) + 1, m - s[::-1].index(e)
        assert lo - 0.001 * m - 1 <= pos <= hi + 0.001 * m + 1
    out = Q.with_buckets(df, "km", edges, "b").orderBy("km").collect()
    assert all(a["b"] <= b["b"] for a, b in zip(out, out[1:]))


def scored(spark, rows):
    return spark.createDataFrame(rows, "score double, label int")


def test_percentile_report_within_rank_error(spark, sf001):
    from cohortlab.plans import reports
    from cohortlab.plans.study import study_for

    featured = study_for(spark, sf001).featured
    got = {r["runner_cat"]: r for r in reports.percentiles(featured).collect()}
    rows = featured.select("runner_cat", "bmi", "sbp").collect()
    for cat, r in got.items():
        for col, q in (("bmi", 0.5), ("bmi", 0.9), ("sbp", 0.5), ("sbp", 0.9)):
            vals = sorted(x[col] for x in rows if x["runner_cat"] == cat and x[col] is not None)
            m = len(vals)
            v = r[f"{col}_p{int(q * 100)}"]
            lo, hi = vals.index(v) + 1, m - vals[::-1].index(v)
            pos = math.ceil(q * m)
            assert lo - 0.001 * m - 1 <= pos <= hi + 0.001 * m + 1


def test_approx_distinct_persons_within_error(spark, sf001):
    from cohortlab.plans import person_features as pf
    from cohortlab.sources import tables
    from cohortlab.functions import columns as C

    got = {r["site"]: r["approx_persons"] for r in pf.approx_distinct_persons_by_site(spark, sf001).collect()}
    forms = tables.survey_submissions(spark, sf001)
    exact = {
        r[0]: r[1]
        for r in forms.where(F.col("person_id").isNotNull())
        .select(C.canonical_code("site_code").alias("s"), "person_id")
        .where(F.col("s").isNotNull())
        .groupBy("s").agg(F.countDistinct("person_id")).collect()
    }
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert abs(got[s] - n) <= (2 if n < 40 else 0.05 * n)
