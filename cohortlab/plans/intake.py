"""Scoring new screening requests with the study's forest, and checking the scores against
kidney disease confirmed at follow-up.

Requests are validated by the cohort rules (only the diabetes label is coded on a request),
featurized like the cohort and scored by the fitted forest pipeline as a projection. The
follow-up check pairs each person's latest score with their latest follow-up: both sides are
per-person aggregates, so the pairing is a join of two tables already partitioned by person.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions import study as S
from cohortlab.operators import features as feats
from cohortlab.operators import latest, metrics, modeling, validation
from cohortlab.operators import reports as R
from cohortlab.plans.study import study_for
from cohortlab.sources import tables
from cohortlab.sources.storage import new_run_folder, table_state

SCORE_COLUMNS = ("request_id", "person_id", "requested_at", "site_code", "ckd_pred_prob", "risk_tier")


def validate_requests(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``site`` and ``reasons`` under the cohort rules, with the diabetes code only."""
    return validation.validate(requests, sites, codes=P.INTAKE_CODE_COLUMNS)


def accepted_requests(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Requests breaking no rule, once per ``request_id``."""
    return validation.accepted(validate_requests(requests, sites)).dropDuplicates(["request_id"])


def score_requests(accepted: DataFrame, forest: PipelineModel) -> DataFrame:
    """Forest probability and risk tier of accepted requests whose 29 features are present."""
    usable = feats.featurize(accepted).where(feats.model_row_ok(label=None))
    scored = modeling.score(forest, usable, "ckd_pred_prob")
    return scored.select(*SCORE_COLUMNS[:-1], S.risk_tier("ckd_pred_prob").alias("risk_tier"))


def score_batch(requests: DataFrame, sites: DataFrame, forest: PipelineModel, scores_path: str, quarantine_path: str) -> DataFrame:
    """Validate, deduplicate and score a batch of requests; write scores and quarantine.

    Copies of a request share its id, so deduplication keeps one row per ``request_id``.
    """
    spark = requests.sparkSession
    checked = validate_requests(requests, sites)
    tables.write_table(validation.rejected(checked, "request_id", "requested_at", codes=P.INTAKE_CODE_COLUMNS), quarantine_path)
    tables.write_table(score_requests(accepted_requests(requests, sites), forest), scores_path)
    return spark.read.parquet(scores_path)


def score_intake_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the folder's requests, writing scores and quarantine to ``out_dir`` or a fresh folder."""
    study = study_for(spark, data_dir)
    out_dir = out_dir or new_run_folder(spark, "intake")
    requests = tables.intake_requests(spark, data_dir)
    return score_batch(
        requests, study.jobs.sites(), study.models.forest_pipeline,
        os.path.join(out_dir, "scores"), os.path.join(out_dir, "quarantine"),
    )


def paired_outcomes(scores: DataFrame, followups: DataFrame) -> DataFrame:
    """Each person with a score and a follow-up: latest score and latest confirmed outcome."""
    last_score = latest.latest_per_key(
        scores, "person_id", ("requested_at", "request_id"), ("requested_at", "request_id", "ckd_pred_prob", "risk_tier")
    )
    last_check = latest.latest_per_key(
        followups, "person_id", ("observed_at", "followup_id"), ("observed_at", "followup_id", "ckd_confirmed")
    )
    # Both sides grow with the number of persons and are already hash-partitioned by person
    # from their aggregates, so a sort-merge join pairs them without another shuffle and
    # without gathering either side on the driver.
    return last_score.join(last_check.hint("merge"), "person_id")


def _paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-ups paired with scores, which are written anew only when the requests change."""
    study = study_for(spark, data_dir)
    state = table_state(spark, tables.table_path(data_dir, "intake_requests"))
    if study.intake_scores is None or study.intake_scores[0] != state:
        study.intake_scores = (state, score_intake_batch(spark, data_dir))
    return paired_outcomes(study.intake_scores[1], tables.followup_outcomes(spark, data_dir))


def followup_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per risk tier of the latest intake score: persons, confirmed and predicted percent."""
    return R.summarize(
        _paired(spark, data_dir),
        [("n_persons", "count", ""), ("confirmed_pct", "pct", "ckd_confirmed"), ("mean_pred_pct", "pct", "ckd_pred_prob")],
        by=["risk_tier"], order=[F.col("risk_tier")],
    )


def followup_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well intake scores rank persons by kidney disease confirmed at follow-up."""
    t = metrics.auc_table(spark, _paired(spark, data_dir), "ckd_confirmed", "ckd_pred_prob", bins=0)
    return t.select(F.col("n").alias("n_persons"), F.col("n_pos").alias("n_confirmed"), "auc")
