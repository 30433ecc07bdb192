import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.operators.imputation import uniforms
from cohortlab.operators.permutation import UNCHANGED, with_shuffled_features
from cohortlab.operators.resampling import poisson_weights, resampled_measures
from cohortlab.operators.roc_test import compare_areas
from cohortlab.plans import certainty
from cohortlab.plans.models import compare_fitted
from cohortlab.plans.study import study_for


def plain_auc(score, label, weight) -> float:
    """All pairs of a positive and a negative row, ties half."""
    right = (score[:, None] > score) + (score[:, None] == score) / 2
    pairs = np.outer(weight * label, weight * (1 - label))
    return (right * pairs).sum() / pairs.sum()


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    n = 900
    label = rng.integers(0, 2, n)
    fine = rng.normal(label, 1.2).round(2)
    hot = np.where(rng.random(n) < 0.5, 0.25, fine.clip(-1, 1).round(1))
    parts = [pd.DataFrame({"name": name, "key": np.arange(n) - 400, "label": label, "score": s}) for name, s in (("fine", fine), ("hot", hot), ("same", 0.0 * fine))]
    return pd.concat(parts, ignore_index=True)


def test_weights_take_a_byte_each_and_follow_the_distribution():
    keys = np.random.default_rng(2).integers(0, 2**63, 200_000).astype(np.uint64)
    weights = poisson_weights(keys, copies=2, seed=3)
    assert weights.nbytes == weights.size == 3 * len(keys)
    upto = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
    for copy in (1, 2):
        assert (weights[:, copy] == np.searchsorted(upto, uniforms(keys, 3, copy))).all()


@pytest.mark.parametrize("partitions", [1, 7])
def test_resampled_measures_equal_all_pairs(spark, rows, partitions):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = resampled_measures(spark.createDataFrame(rows.sample(frac=1, random_state=partitions)), copies=5, seed=3).toPandas()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(got) == 3 * 6
    for name, part in rows.groupby("name"):
        weights = poisson_weights(part.key.to_numpy().view(np.uint64), 5, 3)
        for copy in range(6):
            found = got[(got.name == name) & (got["copy"] == copy)].iloc[0]
            w, label, score = weights[:, copy], part.label.to_numpy(), part.score.to_numpy()
            assert found.n == w.sum()
            assert found.auc == pytest.approx(plain_auc(score, label, w), abs=1e-12)
            assert found.accuracy == pytest.approx((w * ((score > 0.5) == label)).sum() / w.sum(), abs=1e-12)


def test_measures_without_rows_or_classes(spark):
    schema = "name string, key long, label int, score double, n int"
    odd = [("one", 1, 1, 0.7, 0), ("one", 1, 1, 0.7, 0), ("one", None, 0, 0.1, 0), ("one", 2, None, 0.1, 0), ("one", 3, 0, None, 0), ("one", 4, 0, math.nan, 0)]
    assert [(r.n, r.auc, r.accuracy) for r in resampled_measures(spark.createDataFrame(odd, schema)).collect()] == [(2, None, 1.0)]
    assert resampled_measures(spark.createDataFrame([], schema), copies=3).count() == 0


def test_intervals_cover_the_true_area(spark):
    rng = np.random.default_rng(11)
    studies, n = 150, 160
    label = np.tile([0, 1], studies * n // 2)
    made = pd.DataFrame({"name": np.repeat(np.arange(studies), n).astype(str), "key": np.arange(studies * n), "label": label, "score": rng.normal(label, 1)})
    found = resampled_measures(spark.createDataFrame(made), copies=200).groupBy("name").agg(*certainty.interval("auc")).toPandas()
    true = (1 + math.erf(0.5)) / 2  # of two normal distributions one deviation apart
    assert 0.88 <= ((found.ci_low <= true) & (true <= found.ci_high)).mean() <= 0.99


def test_area_test_equals_the_quadratic_formula(spark, rows):
    wide = rows.pivot(index="key", columns="name", values="score").join(rows[rows.name == "fine"].set_index("key").label)
    got = compare_areas(spark.createDataFrame(wide), "label", "fine", "hot").first()
    label = wide.label.to_numpy() == 1
    kernel = {c: (wide[c].to_numpy()[label][:, None] > wide[c].to_numpy()[~label]) + (wide[c].to_numpy()[label][:, None] == wide[c].to_numpy()[~label]) / 2 for c in ("fine", "hot")}
    gap = kernel["fine"] - kernel["hot"]
    error = math.sqrt(gap.mean(axis=1).var(ddof=1) / label.sum() + gap.mean(axis=0).var(ddof=1) / (~label).sum())
    assert (got.auc_first, got.auc_second) == pytest.approx((kernel["fine"].mean(), kernel["hot"].mean()))
    assert (got.difference, got.standard_error, got.z) == pytest.approx((gap.mean(), error, gap.mean() / error))
    assert got.p_value == pytest.approx(math.erfc(abs(gap.mean() / error) / math.sqrt(2)))


def test_area_test_of_few_rows(spark):
    schema = "label int, a double, b double"
    test = lambda data: compare_areas(spark.createDataFrame(data, schema), "label", "a", "b").first()
    assert tuple(test([])) == (0, 0, *[None] * 8)
    assert tuple(test([(1, 0.5, 0.5), (None, 0.1, 0.1), (0, None, 0.2), (0, math.nan, 0.2)])) == (1, 0, *[None] * 8)
    assert tuple(test([(1, 0.5, 0.1), (0, 0.2, 0.2)])) == (1, 1, 1.0, 0.0, 1.0, *[None] * 5)
    same = test([(i % 2, i / 9, i / 9) for i in range(9)])
    assert (same.difference, same.standard_error, same.z, same.p_value) == (0, 0, None, None)


def test_shuffled_features_keep_all_values_and_move_each(spark):
    people = spark.range(500).select("id", (F.col("id") % 2).alias("y"), F.col("id").cast("double").alias("told"), F.rand(3).alias("useless"), F.lit(1).alias("key"))
    mixed = with_shuffled_features(people, ["told", "useless"], "id", "y", block=100)
    got, again = mixed.toPandas(), with_shuffled_features(people.repartition(5), ["told", "useless"], "id", "y", block=100).toPandas()
    order = ["name", "key"]
    pd.testing.assert_frame_equal(got.sort_values(order, ignore_index=True), again.sort_values(order, ignore_index=True))
    assert got.groupby("name").size().to_dict() == {UNCHANGED: 500, "told": 500, "useless": 500}
    assert (got[got.name != "told"].told == got[got.name != "told"].key).all()
    told = got[got.name == "told"]
    assert (told.told != told.key).all() and sorted(told.told) == list(range(500))


def test_rows_leave_their_block_once_for_all_features(spark):
    people = spark.range(60).select("id", (F.col("id") % 2).alias("y"), F.rand(3).alias("a"), F.rand(4).alias("b"), F.when(F.col("id") > 9, F.rand(5)).alias("c"))
    blocks = with_shuffled_features(people, ["a", "b", "c"], "id", "y")
    plan = blocks._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("FlatMapGroupsInArrow")
    assert blocks.count() == 4 * 60 and blocks.where("c IS NULL").count() == 4 * 10


def test_a_useless_feature_loses_nothing(spark):
    people = spark.range(4000).select("id", F.rand(1).alias("told"), F.rand(2).alias("useless")).withColumn("y", (F.col("told") + F.rand(4) > 1).cast("int"))
    mixed = with_shuffled_features(people, ["told", "useless"], "id", "y")
    scored = mixed.withColumn("score", F.col("told") + F.col("useless") / 1000)
    told, useless = certainty.losses(resampled_measures(scored, copies=50)).collect()
    assert told.feature == "told" and told.ci_low > 0.25
    assert abs(useless.auc_loss) < 0.001


def test_study_models(spark, sf001):
    study = study_for(spark, sf001)
    compared = {r.model: r for r in compare_fitted(spark, study.models, study.test).collect()}
    found = {(r.model, r.measure): r for r in certainty.model_measure_intervals(spark, sf001).collect()}
    assert len(found) == 6
    for model, row in compared.items():
        assert found[model, "auc"].value == pytest.approx(row.auc) and found[model, "accuracy"].value == pytest.approx(row.accuracy)
    assert all(r.ci_low <= r.value <= r.ci_high for r in found.values())
    test, gap = certainty.model_auc_test(spark, sf001).first(), found["difference", "auc"]
    assert test.difference == pytest.approx(gap.value)
    assert test.ci_high - test.ci_low == pytest.approx(gap.ci_high - gap.ci_low, rel=0.25)
    ranked = certainty.permutation_importance(spark, sf001, copies=10).collect()
    assert len(ranked) == 29 and ranked[0].auc_loss > 0.01
