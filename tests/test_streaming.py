"""Streaming jobs fed in shuffled chunks, stopped and resumed, against their batch results."""

import os

from pyspark.sql import functions as F

from cohortlab.plans import intake
from cohortlab.plans.cohort import CohortJobs
from cohortlab.plans.study import study_for
from cohortlab.sources import tables
from cohortlab.streaming import cohort_stream, intake_stream, site_stream

from conftest import duck_for, same_rows


def write_chunks(df, folder, n, start=0):
    """Write ``df`` as ``n`` Parquet files in random row order, named for their order."""
    parts = df.withColumn("_part", (F.rand(7) * n).cast("int"))
    for i in range(n):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"tmp{start + i}"))
        for f in os.listdir(os.path.join(folder, f"tmp{start + i}")):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f"tmp{start + i}", f), os.path.join(folder, "in", f"chunk{start + i:03d}.parquet"))


def test_cohort_stream_equals_batch_after_restart(spark, sf001, scratch):
    forms = tables.survey_submissions(spark, sf001)
    os.makedirs(os.path.join(scratch, "in"))
    # Later-received forms first, then the earlier ones: arrival order must not matter.
    late = forms.where(F.col("received_at") >= F.lit("2025-01-01").cast("timestamp"))
    early = forms.where(F.col("received_at") < F.lit("2025-01-01").cast("timestamp"))
    write_chunks(late, scratch, 3)
    sites = tables.collection_sites(spark, sf001)
    out = os.path.join(scratch, "out")
    first = cohort_stream.ingest_stream(spark, os.path.join(scratch, "in"), sites, out, max_files_per_trigger=1)
    assert first.count() > 0
    write_chunks(early, scratch, 3, start=3)
    write_chunks(late.limit(200), scratch, 1, start=6)  # re-sent copies
    resumed = cohort_stream.ingest_stream(spark, os.path.join(scratch, "in"), sites, out, max_files_per_trigger=2)
    batch = CohortJobs(spark, sf001, os.path.join(scratch, "batch")).ingest()
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, batch.cohort.collect()))
    resent = spark.read.parquet(os.path.join(out, "cohort", "changes", "after=0")).groupBy("batch").count().orderBy("batch").collect()
    assert len(resent) == 5 and all(r["count"] < resumed.count() for r in resent)  # a batch writes its own persons only
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.count() == quarantine.select("submission_id").distinct().count() == batch.quarantine.count()


def test_site_prevalence_stream_counts_each_form_once(spark, sf001, scratch):
    forms = tables.survey_submissions(spark, sf001)
    os.makedirs(os.path.join(scratch, "in"))
    write_chunks(forms, scratch, 4)
    write_chunks(forms.limit(300), scratch, 1, start=4)
    got = site_stream.site_prevalence_stream(
        spark, os.path.join(scratch, "in"), tables.collection_sites(spark, sf001), os.path.join(scratch, "out"), max_files_per_trigger=2
    )
    expected = duck_for(sf001).execute(site_stream.STREAMING_SITE_PREVALENCE_SQL).fetchall()
    assert same_rows(got.collect(), expected)


def test_intake_stream_equals_batch_scoring(spark, sf001, scratch):
    study = study_for(spark, sf001)
    requests = tables.intake_requests(spark, sf001)
    os.makedirs(os.path.join(scratch, "in"))
    write_chunks(requests, scratch, 3)
    out = os.path.join(scratch, "out")
    forest = study.models.forest_pipeline
    sites = tables.collection_sites(spark, sf001)
    intake_stream.intake_scoring_stream(spark, os.path.join(scratch, "in"), sites, forest, out, max_files_per_trigger=1)
    write_chunks(requests.limit(150), scratch, 1, start=3)  # retried requests arrive again
    streamed = intake_stream.intake_scoring_stream(spark, os.path.join(scratch, "in"), sites, forest, out)
    batch = intake.score_batch(requests, sites, forest, os.path.join(scratch, "b"), os.path.join(scratch, "bq"))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
