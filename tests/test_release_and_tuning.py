"""The anonymized release by its promises, and tuning against a plain loop over the folds."""

import os

import pytest
from pyspark.sql import functions as F
from cohortlab.operators.anonymity import anonymized
from cohortlab.plans import release
from cohortlab.plans.study import study_for


def check_groups(persons, released, same, ranged, k):
    """Every row once, k to a group, bounds taken from its rows, and no group that could be cut."""
    bounds = [f"{c}_{s}" for c in ranged for s in ("low", "high")]
    cells = persons.groupby([persons[c].fillna(-1) for c in same] + [persons[c].isna().rename(f"no_{c}") for c in ranged]).id.transform("size")
    assert sorted(released.id) == sorted(persons.id[cells >= k])
    both = released.merge(persons[["id", *ranged]], on="id")
    for _, group in both.groupby([*same, *bounds], dropna=False):
        assert len(group) >= k
        for c in ranged:
            if group[c].isna().all():
                assert group[f"{c}_low"].isna().all() and group[f"{c}_high"].isna().all()
                continue
            assert (group[c].min(), group[c].max()) == (group[f"{c}_low"].iloc[0], group[f"{c}_high"].iloc[0])
            assert not any(k <= (group[c] < v).sum() <= len(group) - k for v in group[c].unique())


@pytest.mark.parametrize("most", [1, 100_000])
def test_groups_are_as_small_as_allowed(spark, most):
    value = lambda salt, n: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n))
    rows = spark.range(1500).select(
        "id", F.when(value(1, 20) > 0, value(2, 3)).alias("sex"),
        F.when(value(3, 30) > 0, F.least(value(4, 60), F.lit(25)).cast("double")).alias("age"),
        F.when(value(5, 12) > 0, value(6, 400) / 100).alias("pir"),
    )
    rows = rows.unionByName(spark.createDataFrame([(9000 + i, 7, 1.0, 1.0) for i in range(4)], rows.schema))
    got = anonymized(rows, ["sex"], ["age", "pir"], k=5, most=most)
    assert got.columns == ["sex", "age_low", "age_high", "pir_low", "pir_high", "id"]
    check_groups(rows.toPandas(), got.toPandas(), ["sex"], ["age", "pir"], 5)
    assert anonymized(rows.limit(0), ["sex"], ["age", "pir"], k=5).count() == 0


def test_release_tells_how_many_were_withheld(spark, sf0001, scratch):
    got = release.anonymized_release(spark, sf0001, scratch)
    assert not {"person_id", "submission_id", "site_code", "measured_at", "received_at", "age", "pir"} & set(got.columns)
    counts = spark.read.parquet(os.path.join(scratch, "withheld")).first()
    assert counts.persons == study_for(spark, sf0001).cohort.count() == counts.withheld + got.count()
    assert got.groupBy("region", "sex", "age_low", "age_high", "pir_low", "pir_high").count().agg(F.min("count")).first()[0] >= 10
