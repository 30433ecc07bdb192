"""Per-site monthly counts and label rates of accepted forms, kept from the form stream.

Each distinct submission counts once (streaming deduplication by id, without a watermark so
late forms still count); the per-site, per-month aggregate is small and is rewritten whole
after each batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortlab.functions import columns as C
from cohortlab.operators import reports as R
from cohortlab.operators import validation
from cohortlab.sources import schemas
from cohortlab.sources.storage import new_run_folder
from cohortlab.streaming.common import complete_sink, file_stream, run_to_end, stream_folders, table_glob


def site_month_rates(accepted: DataFrame) -> DataFrame:
    """Per canonical site and UTC month of measurement: forms and kidney and diabetes rates."""
    distinct = accepted.dropDuplicates(["submission_id"])
    return R.summarize(
        distinct.withColumn("month", C.utc_month("measured_at")),
        [("n_forms", "count", ""), ("ckd_pct", "pct", "ckd_risk"), ("diabetes_pct", "pct", "diabetes_risk")],
        by=["site_code", "month"],
    )


def site_prevalence_stream(
    spark: SparkSession, forms_path: str, sites: DataFrame, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    forms = file_stream(spark, forms_path, schemas.SURVEY_SUBMISSIONS, max_files_per_trigger)
    accepted = validation.accepted(validation.validate(forms, sites))
    path, ckpt = stream_folders(out_root, "site_prevalence")
    run_to_end(complete_sink(site_month_rates(accepted), path, ckpt, f"site-prevalence-{os.path.basename(out_root)}"))
    return spark.read.parquet(path).select("site_code", "month", "n_forms", "ckd_pct", "diabetes_pct")


def streaming_site_prevalence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream over the table now in ``data_dir``; the same ``out_dir`` resumes it."""
    from cohortlab.plans.study import study_for

    study = study_for(spark, data_dir)
    return site_prevalence_stream(
        spark, table_glob(data_dir, "survey_submissions"), study.jobs.sites(), out_dir or new_run_folder(spark, "stream_sites"),
    )


# Reference SQL over the raw tables registered as views.
def _sql() -> str:
    from cohortlab.plans import sql

    return (
        "SELECT site AS site_code, CAST(date_trunc('month', measured_at AT TIME ZONE 'UTC') AS DATE) AS month, "
        "CAST(count(*) AS BIGINT) AS n_forms, 100.0 * avg(CAST(ckd_risk AS DOUBLE)) AS ckd_pct, "
        "100.0 * avg(CAST(diabetes_risk AS DOUBLE)) AS diabetes_pct "
        f"FROM (SELECT DISTINCT ON (submission_id) * FROM ({sql.accepted_forms_sql()})) GROUP BY 1, 2"
    )


STREAMING_SITE_PREVALENCE_SQL = _sql()
