"""Invariants of the split, scaling, both classifiers, scoring and the scored export."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.operators import modeling
from cohortlab.plans import intake, models, reports
from cohortlab.plans.full_run import run_study
from cohortlab.plans.study import study_for


@pytest.fixture(scope="module")
def study(spark, sf001):
    return study_for(spark, sf001)


def test_split_is_keyed_md5_and_complete(spark, study):
    split = {r["person_id"]: r["split"] for r in study.split.select("person_id", "split").collect()}
    assert len(split) == study.model_input.count()
    for pid, s in list(split.items())[:500]:
        h = int(hashlib.md5(f"{P.STUDY_SEED}:{pid}".encode()).hexdigest()[:8], 16)
        assert s == ("test" if h % 100 >= 80 else "train")
    share = sum(1 for s in split.values() if s == "test") / len(split)
    assert 0.15 < share < 0.25


def test_standardized_train_columns_have_unit_scale(spark, study):
    z = models.standardized_features(spark, study.data_dir)
    train = z.where(F.col("split") == "train")
    stats = train.agg(*[F.avg(f"z_{f}").alias(f"m_{f}") for f in P.MODEL_FEATURES],
                      *[F.stddev_samp(f"z_{f}").alias(f"s_{f}") for f in P.MODEL_FEATURES]).first()
    for f in P.MODEL_FEATURES:
        assert abs(stats[f"m_{f}"]) < 1e-9
        assert stats[f"s_{f}"] == pytest.approx(1.0, abs=1e-9) or stats[f"s_{f}"] == 0.0


def test_scaler_uses_train_rows_only(spark, study):
    stats = study.train.agg(*[F.avg(f) for f in P.MODEL_FEATURES], *[F.stddev_samp(f) for f in P.MODEL_FEATURES]).first()
    n = len(P.MODEL_FEATURES)
    assert study.scaler.mean.toArray().tolist() == pytest.approx(list(stats[:n]), rel=1e-9, abs=1e-12)
    assert study.scaler.std.toArray().tolist() == pytest.approx(list(stats[n:]), rel=1e-9, abs=1e-12)


def test_logistic_fit_is_at_the_penalized_optimum(spark, study):
    """The preset fit agrees with a much longer, tighter fit of the same objective."""
    fitted = {r["term"]: r["coefficient"] for r in models.fit_logistic_ckd(spark, study.data_dir).collect()}
    tight = modeling.fit_models(
        study.train, scaler=study.scaler,
        logistic_params={**P.LOGISTIC_PARAMS, "maxIter": 2000, "tol": 1e-12},
        forest_params={**P.FOREST_PARAMS, "numTrees": 1, "maxDepth": 1},
    )
    ref = dict(zip(P.MODEL_FEATURES, tight.logistic.coefficients.toArray().tolist()))
    ref["intercept"] = tight.logistic.intercept
    for term, v in ref.items():
        assert abs(fitted[term] - v) <= max(1e-4, 0.01 * abs(v)), term


def test_classifiers_beat_chance_and_majority(spark, study):
    comparison = {r["model"]: r for r in models.train_ckd_models(spark, study.data_dir).collect()}
    n_test = study.test.count()
    majority = study.test.agg(F.avg("ckd_risk")).first()[0]
    majority = max(majority, 1 - majority)
    for r in comparison.values():
        assert r["n_test"] == n_test
        assert r["auc"] > 0.5
        assert r["accuracy"] >= majority - 0.01
    lr = models.logistic_test_scores(spark, study.data_dir)
    acc = lr.agg(F.avg((F.col("prediction") == F.col("ckd_risk")).cast("double"))).first()[0]
    assert acc == pytest.approx(comparison["logistic_regression"]["accuracy"])


def test_forest_scores_and_tiers(spark, study):
    s = models.forest_test_scores(spark, study.data_dir)
    rows = s.collect()
    assert len(rows) == study.test.count()
    for r in rows:
        assert 0.0 <= r["ckd_pred_prob"] <= 1.0
        assert r["prediction"] == int(r["ckd_pred_prob"] > 0.5)
        p = r["ckd_pred_prob"]
        assert r["risk_tier"] == ("Low" if p < 0.2 else "Moderate" if p < 0.45 else "High")
    tiers = models.tier_calibration(spark, study.data_dir).collect()
    assert sum(t["n"] for t in tiers) == len(rows)
    bands = {"Low": (0, 20), "Moderate": (20, 45), "High": (45, 100.0000001)}
    for t in tiers:
        lo, hi = bands[t["risk_tier"]]
        assert lo <= t["mean_pred_prob_pct"] < hi


def test_importances_sum_to_one_and_top_ten_ordered(spark, study):
    imp = models.forest_feature_importance(spark, study.data_dir).collect()
    assert len(imp) == 29 and all(0 <= r["importance"] <= 1 for r in imp)
    assert math.isclose(sum(r["importance"] for r in imp), 1.0, abs_tol=1e-9)
    top = models.top_feature_importances(spark, study.data_dir).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    values = [r["importance"] for r in top]
    assert values == sorted(values, reverse=True)
    assert values[-1] >= sorted((r["importance"] for r in imp), reverse=True)[9]


def test_single_class_train_set_is_rejected(spark, study):
    one_class = study.train.where(F.col("ckd_risk") == 1)
    with pytest.raises(modeling.SingleClassTrainSet):
        modeling.fit_models(one_class)


def test_train_rows_are_dealt_into_bounded_partitions(spark):
    rows = spark.range(0, 1000, 1, 2)
    dealt = modeling.dealt(rows, 100)
    sizes = [r[0] for r in dealt.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 110
    assert modeling.dealt(rows, 600).rdd.getNumPartitions() == 2 == modeling.dealt(rows.limit(0).repartition(2), 5).rdd.getNumPartitions()


def test_forest_keeps_no_node_ids_and_grows_the_same_trees(study):
    train = study.train.where("person_id % 4 = 0").persist()
    params = {**P.FOREST_PARAMS, "numTrees": 5}
    plain, cached = (modeling.fit_models(train, scaler=study.scaler, forest_params=p).forest for p in (params, {**params, "cacheNodeIds": True}))
    train.unpersist()
    assert not plain.getCacheNodeIds()
    assert [t.toDebugString.split("\n", 1)[1] for t in plain.trees] == [t.toDebugString.split("\n", 1)[1] for t in cached.trees]


def test_export_reads_back_equal(spark, study):
    exported = models.score_tier_export(spark, study.data_dir)
    assert exported.columns == list(P.EXPORT_COLUMNS)
    assert exported.count() == study.test.count()
    fourteen = list(P.EXPORT_COLUMNS[:-1])
    expected = sorted(map(tuple, study.featured_test.select(*fourteen).collect()), key=repr)
    assert sorted(map(tuple, exported.select(*fourteen).collect()), key=repr) == expected


def test_intake_scores_follow_forest(spark, study):
    scores = intake.score_intake_batch(spark, study.data_dir)
    rows = scores.collect()
    assert len(rows) == len({r["request_id"] for r in rows})
    assert all(0 <= r["ckd_pred_prob"] <= 1 for r in rows)
    cal = intake.followup_calibration(spark, study.data_dir).collect()
    auc = intake.followup_auc(spark, study.data_dir).first()
    assert sum(r["n_persons"] for r in cal) == auc["n_persons"]


def test_full_study_summary(spark, sf0001, scratch):
    row = run_study(spark, sf0001, scratch).first()
    featured = study_for(spark, sf0001).featured
    assert row["total_records"] == featured.count()
    assert row["best_model"] in ("logistic_regression", "random_forest")
    assert row["top_predictor"] in P.MODEL_FEATURES
    share = reports.runner_share_report(featured).first()["runner_pct"]
    assert row["runner_pct"] == pytest.approx(share)
    written = spark.read.parquet(f"{scratch}/reports")
    assert written.select("report").distinct().count() == len(reports.SUITE)
    exported = spark.read.parquet(f"{scratch}/scored_export")
    assert exported.columns == list(P.EXPORT_COLUMNS)
    assert exported.count() == study_for(spark, sf0001).test.count()
    tiers = spark.read.parquet(f"{scratch}/tier_calibration").collect()
    assert sum(t["n"] for t in tiers) == exported.count()
    compared = {r["model"]: r for r in models.train_ckd_models(spark, sf0001).collect()}
    assert row["best_auc"] == pytest.approx(compared[row["best_model"]]["auc"])
