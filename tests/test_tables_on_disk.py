"""How jobs treat the tables they read and write: padded codes, folders of part files, new
forms between two calls, and results that outlive later jobs."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cohortlab.functions import columns as C
from cohortlab.plans import intake, person_features
from cohortlab.plans.study import study_for
from cohortlab.sources import tables
from cohortlab.streaming import cohort_stream, common, site_stream


@pytest.fixture
def copied(sf0001, scratch):
    """A private copy of the small tables, so a test may add files to it."""
    folder = os.path.join(scratch, "data")
    os.makedirs(folder)
    for name in ("survey_submissions", "collection_sites", "intake_requests", "followup_outcomes"):
        shutil.copy(f"{sf0001}/{name}.parquet", f"{folder}/{name}.parquet")
        os.chmod(f"{folder}/{name}.parquet", 0o644)
    return folder


@pytest.fixture
def foldered(spark, sf0001, scratch):
    """The same tables, each stored as a folder of part files."""
    folder = os.path.join(scratch, "parts")
    for name in ("survey_submissions", "collection_sites", "intake_requests", "followup_outcomes"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_codes_are_trimmed_of_all_white_space(spark):
    padded = [" ab123 ", "　AB123\t", "  AB123\n", "AB123", " \t", ""]
    got = spark.createDataFrame([(i, v) for i, v in enumerate(padded)], "i int, v string").select("i", C.canonical_code("v").alias("c"))
    assert [r.c for r in got.orderBy("i").collect()] == [v.strip().upper() or None for v in padded]


def test_no_site_is_counted_twice_for_its_padding(spark, sf0001):
    sites = [r.site for r in person_features.approx_distinct_persons_by_site(spark, sf0001).collect()]
    assert len(sites) == len({s.strip().upper() for s in sites})


def test_streams_read_single_files_and_folders_alike(spark, sf0001, foldered):
    for job in (cohort_stream.streaming_ingest_cohort, site_stream.streaming_site_prevalence):
        one, many = job(spark, sf0001).collect(), job(spark, foldered).collect()
        assert one and sorted(map(repr, one)) == sorted(map(repr, many))


def test_streams_refuse_files_without_a_declared_column(spark, sf0001, scratch):
    forms = tables.survey_submissions(spark, sf0001)
    forms.drop("bmi").write.parquet(f"{scratch}/survey_submissions.parquet")
    with pytest.raises(tables.SchemaMismatch, match="bmi"):
        common.file_stream(spark, common.table_glob(scratch, "survey_submissions"), forms.schema)


def test_new_forms_are_seen_by_the_next_call(spark, foldered):
    before = person_features.ingest_cohort(spark, foldered)
    n = before.count()
    shifted = spark.read.parquet(f"{foldered}/survey_submissions.parquet").withColumns(
        {"person_id": F.col("person_id") + 10_000_000, "submission_id": F.col("submission_id") + 10_000_000}
    )
    shifted.repartition(1).write.mode("append").parquet(f"{foldered}/survey_submissions.parquet")
    assert person_features.ingest_cohort(spark, foldered).count() == 2 * n
    assert before.count() == n


def test_results_outlive_later_jobs(spark, copied):
    as_of = person_features.cohort_as_of(spark, copied)
    merged = person_features.merge_late_submissions(spark, copied)
    scores = intake.score_intake_batch(spark, copied)
    counts = as_of.count(), merged.count(), scores.count()
    person_features.cohort_as_of(spark, copied)
    person_features.merge_late_submissions(spark, copied)
    intake.followup_calibration(spark, copied)
    assert (as_of.count(), merged.count(), scores.count()) == counts
    assert study_for(spark, copied) is study_for(spark, copied)
