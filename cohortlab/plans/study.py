"""One run of the study over a data folder, owning what it materializes.

The cohort is written once as a table and read back, which cuts lineage to the raw forms:
every later report scans that table with column pruning. Models are fitted once (and saved
to the run folder when asked) and shared by every scoring job. ``study_for`` keeps one run per data folder
and Spark application, so jobs of the same session reuse what earlier jobs built.
"""

from __future__ import annotations

import os
import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import features as feats
from cohortlab.operators import modeling
from cohortlab.plans.cohort import CohortJobs, Ingested
from cohortlab.sources import tables
from cohortlab.sources.storage import new_run_folder, table_state


class Study:
    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None, save_models: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.work_dir = work_dir or new_run_folder(spark, "study")
        self.save_models = save_models
        self.jobs = CohortJobs(spark, data_dir, self.work_dir)
        self.intake_scores: tuple[tuple, DataFrame] | None = None
        self._lock = threading.RLock()

    @cached_property
    def ingested(self) -> Ingested:
        with self._lock:
            if "_ingested" not in self.__dict__:
                self._ingested = self.jobs.ingest()
            return self._ingested

    @property
    def cohort(self) -> DataFrame:
        return self.ingested.cohort

    @property
    def featured(self) -> DataFrame:
        return feats.featurize(self.cohort)

    @property
    def scored_formula(self) -> DataFrame:
        """Featured cohort with the fixed-formula risk probabilities and labels."""
        return feats.with_risk_scores(self.featured)

    @property
    def model_input(self) -> DataFrame:
        return feats.model_rows(self.featured)

    @property
    def split(self) -> DataFrame:
        return modeling.keyed_split(self.model_input)

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train").drop("split")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test").drop("split")

    @cached_property
    def scaler(self):
        """Means and sample deviations of the 29 features over train rows only."""
        if "models" in self.__dict__:
            return self.models.scaler
        return modeling.fit_scaler(self.train)

    @cached_property
    def models(self) -> modeling.FittedModels:
        with self._lock:
            if "_models" not in self.__dict__:
                fitted = modeling.fit_models(self.train, scaler=self.__dict__.get("scaler"))
                if self.save_models:
                    fitted.save(self.models_path)
                self._models = fitted
            return self._models

    @property
    def models_path(self) -> str:
        return os.path.join(self.work_dir, "models")

    @property
    def featured_test(self) -> DataFrame:
        """Featured cohort rows of test persons that are usable for modelling."""
        rows = modeling.keyed_split(self.featured.where(feats.model_row_ok()))
        return rows.where(F.col("split") == "test").drop("split")

    def forest_scores(self, rows: DataFrame) -> DataFrame:
        return modeling.score(self.models.forest_pipeline, rows, "ckd_pred_prob")

    def logistic_scores(self, rows: DataFrame) -> DataFrame:
        return modeling.score(self.models.logistic_pipeline, rows, "lr_prob")


COHORT_TABLES = ("survey_submissions", "collection_sites")

_STUDIES: dict[tuple[str, str], tuple[tuple, Study]] = {}
_STUDIES_LOCK = threading.Lock()


def study_for(spark: SparkSession, data_dir: str) -> Study:
    """The session's study of ``data_dir``, built anew when the files of its cohort tables
    change; safe to call from threads."""
    key = (spark.sparkContext.applicationId, data_dir)
    state = tuple(table_state(spark, tables.table_path(data_dir, name)) for name in COHORT_TABLES)
    with _STUDIES_LOCK:
        kept = _STUDIES.get(key)
        if kept is None or kept[0] != state:
            _STUDIES[key] = kept = (state, Study(spark, data_dir))
        return kept[1]


def forget_studies() -> None:
    """Drop every kept study, so the next job starts from the raw tables."""
    with _STUDIES_LOCK:
        _STUDIES.clear()
