"""Keeping the cohort current from a stream of survey forms.

Every batch of forms adds its own persons' latest accepted forms to the named cohort table
(`cohortlab.sources.named`), whose changes are folded into a new version from time to time. A
batch therefore costs what it holds, reading the cohort never meets more than a set number of
them, and the stream keeps no state that grows with it. The rule is idempotent
and order-free: repeated forms apply once, a late form never replaces a later-received one, and
no form is dropped for lateness. A batch replayed after a failure replaces its own changes.
Rejected forms go, once each, to a quarantine file sink.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortlab.operators import validation
from cohortlab.plans.cohort import apply_changes, current_cohort, latest_accepted
from cohortlab.sources import schemas
from cohortlab.sources.storage import new_run_folder
from cohortlab.streaming.common import batch_sink, file_stream, parquet_sink, run_to_end, stream_folders, table_glob


def start_cohort_stream(
    forms: DataFrame,
    sites: DataFrame,
    out_root: str,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the cohort and quarantine queries over a stream of raw forms."""
    checked = validation.validate(forms, sites)
    cohort_path, cohort_ckpt = stream_folders(out_root, "cohort")
    quarantine_path, quarantine_ckpt = stream_folders(out_root, "quarantine")

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_changes(batch.sparkSession, cohort_path, latest_accepted(batch), batch_id)

    cohort_q = batch_sink(checked, apply, cohort_ckpt, f"cohort-{os.path.basename(out_root)}", available_now)
    rejects = validation.rejected(checked, "submission_id", "received_at")
    quarantine_q = parquet_sink(rejects, quarantine_path, quarantine_ckpt, f"quarantine-{os.path.basename(out_root)}", available_now)
    return cohort_q, quarantine_q


def ingest_stream(
    spark: SparkSession,
    forms_path: str,
    sites: DataFrame,
    out_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply every form file now at ``forms_path`` to the cohort at ``out_root``; return it.

    Calling it again with the same ``out_root`` resumes from the checkpoint: only files not
    seen before are read.
    """
    forms = file_stream(spark, forms_path, schemas.SURVEY_SUBMISSIONS, max_files_per_trigger)
    run_to_end(*start_cohort_stream(forms, sites, out_root))
    return current_cohort(spark, stream_folders(out_root, "cohort")[0])


def streaming_ingest_cohort(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream over the table now in ``data_dir``; the same ``out_dir`` resumes it."""
    from cohortlab.plans.study import study_for

    study = study_for(spark, data_dir)
    return ingest_stream(
        spark, table_glob(data_dir, "survey_submissions"), study.jobs.sites(), out_dir or new_run_folder(spark, "stream_cohort"),
    )
