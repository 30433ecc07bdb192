"""The whole study in one call: raw forms to cohort, reports, models, tiers and export.

Every artifact is written below one run folder: the quarantine and cohort tables, the long
report table, both fitted pipelines, the tier table and the scored export. Test persons are
scored once by both models, and that narrow table feeds the comparison, export and tiers. The returned row
summarizes the run. Unlike a fixed choice, the best model is the one with the higher test
AUC (ties to the forest), and the export and tiers use the forest, as the study does.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cohortlab import presets as P
from cohortlab.plans.models import comparison_table, top_importances
from cohortlab.plans.reports import runner_share_report, suite_table, tier_table
from cohortlab.plans.study import Study
from cohortlab.sources import tables

SUMMARY_SCHEMA = (
    "total_records bigint, runner_pct double, best_model string, best_auc double, "
    "best_accuracy double, top_predictor string"
)


def run_study(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run every step of the study once and return its one-row summary."""
    study = Study(spark, data_dir, work_dir, save_models=True)
    out = study.work_dir
    featured = study.featured  # validates, quarantines and writes the cohort table

    tables.write_table(suite_table(featured), os.path.join(out, "reports"))

    # Test persons are scored once by both models; the narrow scored table serves the model
    # comparison, the export and the tier table, and is released afterwards.
    scored = study.forest_scores(study.logistic_scores(study.featured_test))
    scored = scored.select(*P.EXPORT_COLUMNS, "lr_prob").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        comparison = {r["model"]: r for r in comparison_table(spark, scored).collect()}
        tables.write_table(scored.select(*P.EXPORT_COLUMNS), os.path.join(out, "scored_export"))
        tables.write_table(tier_table(scored, "ckd_pred_prob"), os.path.join(out, "tier_calibration"))
    finally:
        scored.unpersist()

    share = runner_share_report(featured).first()
    top = top_importances(spark, study.models, k=1).first()
    forest, logistic = comparison["random_forest"], comparison["logistic_regression"]
    best = logistic if (logistic["auc"] or 0.0) > (forest["auc"] or 0.0) else forest
    row = (int(share["n"]), share["runner_pct"], best["model"], best["auc"], best["accuracy"], top["feature"])
    return spark.createDataFrame([row], SUMMARY_SCHEMA)


def full_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_study(spark, data_dir)
