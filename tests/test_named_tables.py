"""The cohort's named table: replaced as a whole, updated by batches, readable throughout."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlab.plans import cohort, person_features
from cohortlab.sources import tables
from cohortlab.sources.named import NamedTable


def persons(df):
    return sorted(map(tuple, df.collect()))


def test_a_second_ingest_replaces_the_first(spark, sf0001, odd, scratch):
    first = person_features.ingest_cohort(spark, odd, scratch)
    before = persons(first)
    second = person_features.ingest_cohort(spark, sf0001, scratch)
    current = cohort.current_cohort(spark, os.path.join(scratch, "cohort"))
    assert persons(current) == persons(second) == persons(person_features.ingest_cohort(spark, sf0001))
    assert persons(first) == before != persons(second)


def test_a_failed_write_leaves_the_table_readable(spark, scratch):
    table = NamedTable(spark, os.path.join(scratch, "t"))
    table.replace(spark.range(5).toDF("v"))
    broken = spark.range(8).select(F.when(F.col("id") == 7, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).cast("long").alias("v"))
    with pytest.raises(Exception, match="lost"):
        table.replace(broken)
    assert table.version() == 1 and table.parts(("v",))[0].count() == 5
    table.replace(spark.range(3).toDF("v"))
    assert table.parts(("v",))[0].count() == 3


def test_batches_fold_into_a_version_and_replays_change_nothing(spark, sf0001, scratch):
    forms, sites = tables.survey_submissions(spark, sf0001), tables.collection_sites(spark, sf0001)
    path = os.path.join(scratch, "cohort")
    parts = forms.withColumn("part", F.pmod(F.xxhash64("submission_id"), F.lit(4)))
    changes = [cohort.latest_accepted(cohort.validation.validate(parts.where(F.col("part") == i).drop("part"), sites)) for i in range(4)]
    for i, batch in enumerate([*changes, changes[2]]):
        cohort.apply_changes(spark, path, batch, min(i, 3) if i < 4 else 2, most_batches=3)
    assert NamedTable(spark, path).version() == 1 and NamedTable(spark, path).batches() == 2
    assert persons(cohort.current_cohort(spark, path)) == persons(person_features.ingest_cohort(spark, sf0001))


def test_reading_a_table_that_was_never_written_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        cohort.current_cohort(spark, scratch)
