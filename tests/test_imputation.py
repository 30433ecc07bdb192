"""Filled gaps: what stays, where draws lie, how close they come to values blanked for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.operators import imputation
from cohortlab.operators.imputation import Measure
from cohortlab.plans import imputed
from cohortlab.plans.study import study_for

FILLED = (*P.MEASURES, *P.CODE_COLUMNS)


def test_copies_keep_values_and_fill_gaps_within_range(spark, sf0001):
    cohort = study_for(spark, sf0001).cohort
    before = cohort.toPandas().set_index("person_id").sort_index()
    got = imputed.impute_cohort(spark, sf0001)
    assert [c for c in got.columns if c != "copy"] == ["person_id", *[c for c in cohort.columns if c != "person_id"]]
    assert dict(got.dtypes)["sex"] == "int" and dict(got.dtypes)["copy"] == "int"
    copies = got.toPandas()
    assert len(copies) == 5 * len(before) and not copies[list(FILLED)].isna().any().any()
    for _, one in copies.groupby("copy"):
        one = one.set_index("person_id").sort_index()
        for c in (*FILLED, "submission_id", "site_code", "received_at"):
            had = before[c].notna()
            assert (one[c][had] == before[c][had]).all()
            if c in P.CODE_COLUMNS:
                assert one[c].isin([0, 1]).all()
            elif c in P.RUNNING_COLUMNS:
                assert (one[c][~had & (one.is_runner == 0)] == 0).all()
                assert one[c][~had & (one.is_runner == 1)].between(*P.MEASURE_RANGES[c]).all()
            elif c in P.MEASURES:
                assert one[c].between(*P.MEASURE_RANGES[c]).all()
    gap = before.index[before.pir.isna()]
    assert copies[copies.person_id.isin(gap)].groupby("person_id").pir.nunique().max() > 1


@pytest.mark.parametrize("column", ["bmi", "weekly_km", "ckd_risk", "is_runner", "pace_min_km", "sodium_mg"])
def test_draws_resemble_blanked_values(spark, sf001, column):
    cohort = study_for(spark, sf001).cohort
    blanked = F.col(column).isNotNull() & (F.pmod(F.xxhash64("person_id"), F.lit(8)) == 0)
    holed = cohort.withColumn(column, F.when(~blanked, F.col(column)))
    drawn = imputed.imputed_cohort(holed, copies=1).select("person_id", F.col(column).alias("drawn"))
    both = cohort.where(blanked).join(drawn, "person_id").select("drawn", *FILLED).toPandas().astype(float)
    assert len(both) > 1000
    assert abs(both.drawn.mean() - both[column].mean()) < 0.2 * both[column].std()
    others = [c for c in FILLED if c != column]
    assert (both[others].corrwith(both.drawn) - both[others].corrwith(both[column])).abs().max() < 0.2


def test_order_and_partitions_do_not_matter(spark, sf0001):
    cohort = study_for(spark, sf0001).cohort
    rows = lambda df: sorted(map(repr, imputed.imputed_cohort(df, copies=2).collect()))
    assert rows(cohort) == rows(cohort.repartition(7, "bmi").sortWithinPartitions(F.desc("person_id")))


def test_odd_tables(spark):
    measures = [Measure("a", 0, 10, 1), Measure("b", 0, 10, 1), Measure("c", binary=True)]
    schema = "id string, a double, b double, c int, note string"
    assert imputation.impute(spark.createDataFrame([], schema), measures, "id").count() == 0
    rows = [("x", 1.0, None, None, "n"), ("y", None, None, 1, None), ("z", float("nan"), None, 1, None)]
    got = imputation.impute(spark.createDataFrame(rows, schema), measures, "id", copies=3).collect()
    assert len(got) == 9
    for r in got:
        assert r.b is None and 0 <= r.a <= 10 and r.c in (0, 1)
        assert r.id != "x" or (r.a, r.note) == (1.0, "n")


def test_pooled_by_hand(spark):
    rows = [("g", 1.0, 0.5), ("g", 2.0, 0.5), ("g", 3.0, 0.5), ("h", 4.0, 0.25)]
    got = {r.k: r for r in imputation.pooled(spark.createDataFrame(rows, "k string, estimate double, variance double"), ["k"]).collect()}
    # Between copies 1, within 0.5: total 0.5 + (1 + 1/3) * 1.
    assert (got["g"].estimate, got["g"].std_error, got["g"].missing_share) == pytest.approx((2.0, np.sqrt(11 / 6), (4 / 3) / (11 / 6)))
    assert (got["h"].estimate, got["h"].std_error, got["h"].missing_share) == (4.0, 0.5, 0.0)
