"""Scoring screening requests continuously with a fixed, already fitted forest.

Requests are validated and featurized as in batch scoring, deduplicated by request id in the
state store (no watermark, so late requests are scored like any other), scored by the forest
pipeline as a projection and appended to a Parquet file sink, whose commit log keeps every
request exactly once across stops and restarts. Rejected requests go to a quarantine sink.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cohortlab import presets as P
from cohortlab.operators import validation
from cohortlab.plans.intake import score_requests, validate_requests
from cohortlab.sources import schemas
from cohortlab.sources.storage import new_run_folder
from cohortlab.streaming.common import file_stream, parquet_sink, run_to_end, stream_folders, table_glob


def intake_scoring_stream(
    spark: SparkSession,
    requests_path: str,
    sites: DataFrame,
    forest: PipelineModel,
    out_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score every request file now at ``requests_path`` into ``out_root/scores``; return the sink."""
    requests = file_stream(spark, requests_path, schemas.INTAKE_REQUESTS, max_files_per_trigger)
    checked = validate_requests(requests, sites)
    scores_path, scores_ckpt = stream_folders(out_root, "scores")
    quarantine_path, quarantine_ckpt = stream_folders(out_root, "quarantine")
    accepted = validation.accepted(checked).dropDuplicates(["request_id"])
    tag = os.path.basename(out_root)
    run_to_end(
        parquet_sink(score_requests(accepted, forest), scores_path, scores_ckpt, f"intake-scores-{tag}"),
        parquet_sink(validation.rejected(checked, "request_id", "requested_at", codes=P.INTAKE_CODE_COLUMNS), quarantine_path, quarantine_ckpt, f"intake-quarantine-{tag}"),
    )
    return spark.read.parquet(scores_path)


def streaming_intake_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream over the table now in ``data_dir``; the same ``out_dir`` resumes it."""
    from cohortlab.plans.study import study_for

    study = study_for(spark, data_dir)
    return intake_scoring_stream(
        spark, table_glob(data_dir, "intake_requests"), study.jobs.sites(), study.models.forest_pipeline,
        out_dir or new_run_folder(spark, "stream_intake"),
    )
