"""The cohort's measures for outside researchers, without anybody who can be singled out."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions import columns as C
from cohortlab.operators.anonymity import anonymized
from cohortlab.plans.study import study_for
from cohortlab.sources import tables
from cohortlab.sources.storage import new_run_folder

LEAST_ALIKE = 10


def anonymized_release(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = LEAST_ALIKE) -> DataFrame:
    """Measures of all persons who share region, sex and ranges of age and income with others.

    Writes ``out_dir/release``, without ids, site codes or times, and ``out_dir/withheld``: how many
    persons the cohort has and how many were withheld for being among fewer than ``k``.
    """
    study, out_dir = study_for(spark, data_dir), out_dir or new_run_folder(spark, "release")
    sites = study.jobs.sites().select(C.canonical_code("site_code").alias("site_code"), "region")
    regions = sites.groupBy("site_code").agg(F.min("region").alias("region"))
    measures = [*P.MEASURES, *P.CODE_COLUMNS]
    persons = study.cohort.join(regions, "site_code", "left").select("region", *measures)
    released = anonymized(persons, ("region", "sex"), ("age", "pir"), k)
    bounds = ["age_low", "age_high", "pir_low", "pir_high"]
    own = [c for c in study.cohort.columns if c in measures and c not in ("sex", "age", "pir")]
    # Sorted by value, so that the order of rows tells nothing about ids.
    tables.write_table(released.select("region", "sex", *bounds, *own).sortWithinPartitions("region", "sex", *bounds, *own), os.path.join(out_dir, "release"))
    release = spark.read.parquet(os.path.join(out_dir, "release"))
    n, kept = study.cohort.count(), release.count()
    tables.write_table(spark.createDataFrame([(n, n - kept)], "persons long, withheld long"), os.path.join(out_dir, "withheld"))
    return release
