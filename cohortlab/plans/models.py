"""Model jobs: model rows, keyed split, standardized features, the two classifiers, their
test scores, importances, tiers and the scored export.

Both classifiers are fitted once per study and shared. Test rows are scored by applying the
fitted pipelines as projections; the scored test table used by several metrics is persisted
while they run and released after.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions import study as S
from cohortlab.operators import metrics, modeling
from cohortlab.plans.reports import tier_table
from cohortlab.plans.study import Study, study_for
from cohortlab.sources import tables
from cohortlab.sources.storage import new_run_folder


def model_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows usable for modelling, with the 29 features in order and the label."""
    return study_for(spark, data_dir).model_input


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_for(spark, data_dir).split.select("person_id", "split")


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model row's features centred and scaled by train-row statistics."""
    study = study_for(spark, data_dir)
    return modeling.standardized_columns(study.split, study.scaler, keep=("person_id", "split"))


def fit_logistic_ckd(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.coefficients(spark, study_for(spark, data_dir).models)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.importances(spark, study_for(spark, data_dir).models).select("feature", "importance")


def top_importances(spark: SparkSession, models: modeling.FittedModels, k: int = 10) -> DataFrame:
    """The k most important features, ties in feature order."""
    ranked = modeling.importances(spark, models).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature_order")))
    )
    return ranked.where(F.col("rank") <= k).select(F.col("rank").cast("int"), "feature", "importance").orderBy("rank")


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_importances(spark, study_for(spark, data_dir).models)


def logistic_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    study = study_for(spark, data_dir)
    scored = study.logistic_scores(study.test)
    return scored.select("person_id", "ckd_risk", "lr_prob", metrics.predict_above("lr_prob", 0.5).alias("prediction"))


def forest_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    study = study_for(spark, data_dir)
    scored = study.forest_scores(study.test)
    return scored.select(
        "person_id", "ckd_risk", "ckd_pred_prob",
        metrics.predict_above("ckd_pred_prob", 0.5).alias("prediction"),
        S.risk_tier("ckd_pred_prob").alias("risk_tier"),
    )


def _hit_rate(prob: str):
    return F.avg((metrics.predict_above(prob, 0.5) == F.col("ckd_risk")).cast("double"))


PROBS = (("logistic_regression", "lr_prob"), ("random_forest", "ckd_pred_prob"))


def comparison_table(spark: SparkSession, both: DataFrame) -> DataFrame:
    """AUC (exact, ties half) and accuracy per model from rows holding ckd_risk and both
    probabilities; ``both`` should be persisted by the caller, as it is read three times."""
    agg = both.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("ckd_risk") == 1).alias("n_pos"),
        *[_hit_rate(p).alias(name) for name, p in PROBS],
    ).first()
    two_classes = 0 < agg["n_pos"] < agg["n"]
    rows = [
        (name, int(agg["n"]), metrics.roc_auc(both, "ckd_risk", p, bins=0, checked=True) if two_classes else None, agg[name])
        for name, p in PROBS
    ]
    return spark.createDataFrame(rows, "model string, n_test bigint, auc double, accuracy double")


def compare_fitted(spark: SparkSession, fitted: modeling.FittedModels, test: DataFrame) -> DataFrame:
    """AUC (exact, ties half) and accuracy of both classifiers on the same test rows.

    Both models score the test rows in one projection, which is persisted while one
    aggregate gives the counts and both accuracies and the evaluator gives each AUC.
    """
    both = modeling.score(fitted.forest_pipeline, modeling.score(fitted.logistic_pipeline, test, "lr_prob"), "ckd_pred_prob")
    both = both.select("ckd_risk", *[p for _, p in PROBS])
    both = both.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return comparison_table(spark, both)
    finally:
        both.unpersist()


def train_ckd_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and compare both classifiers; save them below ``out_dir`` or a fresh folder."""
    study = study_for(spark, data_dir)
    study.models.save(out_dir or new_run_folder(spark, "models"))
    return compare_fitted(spark, study.models, study.test)


def tier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forest risk tier of the test persons: observed and predicted rates and a profile."""
    study = study_for(spark, data_dir)
    return tier_table(study.forest_scores(study.featured_test), "ckd_pred_prob")


def export_scored(study: Study, path: str) -> DataFrame:
    """Write the 15-column scored test set as Parquet, replacing ``path``, and read it back."""
    scored = study.forest_scores(study.featured_test).select(*P.EXPORT_COLUMNS)
    tables.write_table(scored, path)
    return study.spark.read.parquet(path)


def score_tier_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scored test set, written to ``out_dir`` (replacing what was there) or a fresh folder."""
    return export_scored(study_for(spark, data_dir), out_dir or new_run_folder(spark, "scored_export"))
