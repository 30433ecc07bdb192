"""How sure the study can be of its models: intervals of their measures, the test of the gap
between them, and what each feature adds, all on the test persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.operators import modeling
from cohortlab.operators.permutation import UNCHANGED, with_shuffled_features
from cohortlab.operators.resampling import resampled_measures
from cohortlab.operators.roc_test import compare_areas
from cohortlab.plans.models import PROBS
from cohortlab.plans.study import study_for
from cohortlab.sources.storage import cut_lineage

COPIES = 400


def both_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """person_id, label and both models' probabilities of every test person, stored once."""
    study = study_for(spark, data_dir)
    return cut_lineage(study.forest_scores(study.logistic_scores(study.test)).select("person_id", P.LABEL, *[p for _, p in PROBS]))


def interval(value: str) -> list:
    """The value of copy 0 and the middle 95% of the other copies."""
    ends = F.percentile(F.when(F.col("copy") > 0, F.col(value)), F.array(F.lit(0.025), F.lit(0.975)))
    return [F.max(F.when(F.col("copy") == 0, F.col(value))).alias("value"), ends[0].alias("ci_low"), ends[1].alias("ci_high")]


def model_intervals(scores: DataFrame, copies: int = COPIES) -> DataFrame:
    """Per model, and for the first less the second: AUC and accuracy with 95% intervals."""
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(p).alias("score")) for name, p in PROBS])).alias("s")
    measured = resampled_measures(scores.select(F.col("person_id").alias("key"), F.col(P.LABEL).alias("label"), each).select("key", "label", "s.*"), copies)
    long = measured.select("name", "copy", F.explode(F.create_map(F.lit("auc"), "auc", F.lit("accuracy"), "accuracy")).alias("measure", "v"))
    (first, _), (second, _) = PROBS
    one = lambda name: F.max(F.when(F.col("name") == name, F.col("v")))
    gap = long.groupBy("copy", "measure").agg((one(first) - one(second)).alias("v")).select(F.lit("difference").alias("name"), "copy", "measure", "v")
    return long.unionByName(gap).groupBy(F.col("name").alias("model"), "measure").agg(*interval("v"))


def model_measure_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the classifiers' AUC and accuracy, and the gaps between them, may be due to chance."""
    return model_intervals(both_scores(spark, data_dir))


def model_auc_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one classifier ranks the test persons better than the other by more than chance."""
    return compare_areas(both_scores(spark, data_dir), P.LABEL, *[p for _, p in PROBS])


def losses(measured: DataFrame) -> DataFrame:
    """Per feature: the AUC lost without it, with a 95% interval, largest loss first."""
    base = measured.where(F.col("name") == UNCHANGED).select("copy", F.col("auc").alias("base"))
    lost = measured.where(F.col("name") != UNCHANGED).join(base, "copy").withColumn("lost", F.col("base") - F.col("auc"))
    return lost.groupBy(F.col("name").alias("feature")).agg(*interval("lost")).withColumnRenamed("value", "auc_loss").orderBy(F.desc("auc_loss"), "feature")


def permutation_importance(spark: SparkSession, data_dir: str, copies: int = 100) -> DataFrame:
    """What the forest's AUC loses on test persons when a feature's values are mixed up.

    Unlike the forest's own importances, this tells what a feature adds on persons it wasn't
    trained on, and isn't larger for features with many values.
    """
    study = study_for(spark, data_dir)
    shuffled = with_shuffled_features(study.test, P.MODEL_FEATURES, "person_id", P.LABEL)
    scored = study.forest_scores(shuffled).select("name", "key", "label", F.col("ckd_pred_prob").alias("score"))
    return losses(resampled_measures(cut_lineage(scored), copies))
