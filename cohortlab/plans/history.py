"""Past versions of cohort records, and the data quality of sending sites over time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions import columns as C
from cohortlab.operators import validation
from cohortlab.sources import schemas, tables
from cohortlab.sources.storage import new_run_folder

RULES = ("missing_person", "unknown_site", "bad_code", "out_of_range")


def versions(accepted: DataFrame) -> DataFrame:
    """Each person's cohort records with the time each was replaced and what it changed.

    Of forms received at one time, the one with the greatest submission_id counts. A row is
    valid from ``received_at`` until ``valid_to``, null for the last; ``changed`` names the
    record's columns that differ from the version before.
    """
    names = [c for c in schemas.COHORT_COLUMNS if c not in ("person_id", "received_at")]
    packed = F.struct("submission_id", *[c for c in names if c != "submission_id"])
    one = accepted.where("person_id IS NOT NULL").groupBy("person_id", "received_at").agg(F.max(packed).alias("form"))
    rows = one.select("person_id", "received_at", *[F.col(f"form.{c}").alias(c) for c in names])
    order = Window.partitionBy("person_id").orderBy("received_at")
    watched = sorted(c for c in names if c not in ("submission_id", "site_code", "measured_at"))
    before = rows.withColumn("valid_to", F.lead("received_at").over(order)).withColumn("_before", F.lag(F.struct(*watched)).over(order))
    differs = [F.when(F.col("_before").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in watched]
    return before.select(*schemas.COHORT_COLUMNS, "valid_to", F.array_compact(F.array(*differs)).alias("changed"))


def rejection_rates(validated: DataFrame) -> DataFrame:
    """Per canonical site and month of receipt: forms, and those breaking each rule and any.

    Repeated rows count once. All forms without a known site share a null site_code.
    """
    checks = validation.checks()
    broken = {rule: F.lit(False) for rule in RULES}
    for reason, condition in checks:
        rule = reason.split(":")[0]
        broken[rule] = broken[rule] | condition
    month = F.trunc(C.utc_date("received_at"), "month")
    flagged = validated.select("submission_id", F.col(validation.SITE).alias("site_code"), month.alias("month"), *[c.alias(r) for r, c in broken.items()])
    flagged = flagged.dropDuplicates(["submission_id"]).withColumn("any", F.greatest(*[F.col(r) for r in RULES]))
    counted = flagged.groupBy("site_code", "month").agg(F.count("*").alias("n_forms"), *[F.count_if(F.col(r)).alias(r) for r in (*RULES, "any")])
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("n_rejected")) for r in (*RULES, "any")])
    return counted.select("site_code", "month", "n_forms", F.inline(rows)).select(
        "site_code", "month", "rule", "n_forms", "n_rejected", (100.0 * F.col("n_rejected") / F.col("n_forms")).alias("rejected_pct")
    )


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate(tables.survey_submissions(spark, data_dir), tables.collection_sites(spark, data_dir))


def cohort_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each person's record, written to ``out_dir`` or a fresh folder."""
    path = out_dir or os.path.join(new_run_folder(spark, "history"), "versions")
    tables.write_table(versions(validation.accepted(_validated(spark, data_dir))), path)
    return spark.read.parquet(path)


def quarantine_rate_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of received forms that each site's rows break a rule in, by month."""
    return rejection_rates(_validated(spark, data_dir))
