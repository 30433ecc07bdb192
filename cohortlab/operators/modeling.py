"""Keyed split, train-only standardization and the two MLlib classifiers.

The split hashes each person's id, so membership does not depend on partitioning or row
order. The scaler is fitted once, on train rows only, and shared by both classifiers. Train
rows are persisted for the iterative fits and released afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import presets as P

RAW = "features_raw"
FEATURES = "features"
ROWS_PER_TASK = 200_000


class SingleClassTrainSet(ValueError):
    """A classifier cannot be fitted on rows of one class."""


def split_hash(key: str, seed: int) -> Column:
    """Integer value of the first 8 hex digits of md5('<seed>:<key>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def keyed_split(df: DataFrame, key: str = "person_id", seed: int = P.STUDY_SEED, test_percent: int = P.TEST_PERCENT) -> DataFrame:
    """Add ``split``: 'test' when the key's hash modulo 100 is at least 100 - test_percent."""
    test = (split_hash(key, seed) % 100) >= (100 - test_percent)
    return df.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train")))


def assembler(features: Sequence[str] = P.MODEL_FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=RAW, handleInvalid="skip")


def fit_scaler(train: DataFrame, features: Sequence[str] = P.MODEL_FEATURES) -> StandardScalerModel:
    """Means and sample standard deviations of the train rows; a constant feature scales to 0."""
    scaler = StandardScaler(inputCol=RAW, outputCol=FEATURES, withMean=True, withStd=True)
    return scaler.fit(assembler(features).transform(train))


def standardized_columns(df: DataFrame, scaler: StandardScalerModel, features: Sequence[str] = P.MODEL_FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns and one ``z_<feature>`` column per feature."""
    scaled = scaler.transform(assembler(features).transform(df))
    arr = vector_to_array(F.col(FEATURES))
    return scaled.select(*keep, *[arr.getItem(i).alias(f"z_{f}") for i, f in enumerate(features)])


def check_two_classes(train: DataFrame, label: str) -> None:
    classes = [r[0] for r in train.select(label).distinct().limit(3).collect()]
    if len(classes) < 2:
        raise SingleClassTrainSet(f"train rows hold only class {classes} of {label}")


def dealt(rows: DataFrame, size: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` in partitions of about ``size`` rows, unless there are enough of them already.

    A few compressed table files unfold into many times their size while a forest grows, so
    the files alone don't bound what one task holds.
    """
    parts = -(-rows.count() // size)
    return rows.repartition(parts) if parts > rows.rdd.getNumPartitions() else rows


@dataclass
class FittedModels:
    """The shared scaler and both classifiers, with pipelines that score raw feature columns."""

    features: tuple[str, ...]
    label: str
    scaler: StandardScalerModel
    logistic: LogisticRegressionModel
    forest: RandomForestClassificationModel

    def pipeline(self, model) -> PipelineModel:
        return PipelineModel(stages=[assembler(self.features), self.scaler, model])

    @property
    def logistic_pipeline(self) -> PipelineModel:
        return self.pipeline(self.logistic)

    @property
    def forest_pipeline(self) -> PipelineModel:
        return self.pipeline(self.forest)

    def save(self, path: str) -> None:
        self.logistic_pipeline.write().overwrite().save(f"{path}/logistic")
        self.forest_pipeline.write().overwrite().save(f"{path}/forest")


def fit_models(
    train: DataFrame,
    features: Sequence[str] = P.MODEL_FEATURES,
    label: str = P.LABEL,
    logistic_params: dict | None = None,
    forest_params: dict | None = None,
    min_partitions: int | None = None,
    scaler: StandardScalerModel | None = None,
) -> FittedModels:
    """Fit the scaler on train rows (unless given), then both classifiers on the scaled train rows.

    The assembled train rows are persisted once, in partitions of a bounded size, and serve the
    class check, the scaler and both fits; they are released before returning. Scaled rows
    aren't kept beside them, as each classifier keeps its own form of them. Nor is each row's node
    in every tree: that takes more memory than the row, and shallow trees are quickly walked again.
    """
    features = tuple(features)
    rows = dealt(train.select(*features, F.col(label).cast("double").alias(label)))
    if min_partitions:
        rows = rows.repartition(min_partitions)
    rows = assembler(features).transform(rows).select(RAW, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_two_classes(rows, label)
        if scaler is None:
            scaler = StandardScaler(inputCol=RAW, outputCol=FEATURES, withMean=True, withStd=True).fit(rows)
        scaled = scaler.transform(rows).select(FEATURES, label)
        lr = LogisticRegression(featuresCol=FEATURES, labelCol=label, **(logistic_params or P.LOGISTIC_PARAMS)).fit(scaled)
        rf = RandomForestClassifier(featuresCol=FEATURES, labelCol=label, **(forest_params or P.FOREST_PARAMS)).fit(scaled)
    finally:
        rows.unpersist()
    return FittedModels(features, label, scaler, lr, rf)


def fit_logistic(train: DataFrame, features: Sequence[str] = P.MODEL_FEATURES, label: str = P.LABEL) -> PipelineModel:
    """The study's penalized logistic regression alone, as a pipeline that scales by train rows."""
    check_two_classes(train, label)
    scaler = StandardScaler(inputCol=RAW, outputCol=FEATURES, withMean=True, withStd=True)
    return Pipeline(stages=[assembler(features), scaler, LogisticRegression(featuresCol=FEATURES, labelCol=label, **P.LOGISTIC_PARAMS)]).fit(train)


def coefficients(spark: SparkSession, models: FittedModels) -> DataFrame:
    """One row per term: 'intercept' and each feature, with the logistic coefficient."""
    coef = models.logistic.coefficients.toArray().tolist()
    rows = [("intercept", float(models.logistic.intercept))] + [(f, float(c)) for f, c in zip(models.features, coef)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def importances(spark: SparkSession, models: FittedModels) -> DataFrame:
    """One row per feature with the forest's normalized impurity importance."""
    imp = models.forest.featureImportances.toArray().tolist()
    rows = [(i, f, float(v)) for i, (f, v) in enumerate(zip(models.features, imp))]
    return spark.createDataFrame(rows, "feature_order int, feature string, importance double")


def class1_probability(scored: DataFrame, out: str) -> DataFrame:
    """Add ``out``: element 1 of the probability vector."""
    return scored.withColumn(out, vector_to_array(F.col("probability")).getItem(1))


def score(pipeline: PipelineModel, df: DataFrame, prob_col: str) -> DataFrame:
    """Apply a fitted pipeline; keeps input columns and adds the class-1 probability."""
    out = class1_probability(pipeline.transform(df), prob_col)
    return out.drop(RAW, FEATURES, "rawPrediction", "probability", "prediction")
