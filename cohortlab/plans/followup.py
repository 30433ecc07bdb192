"""Screened persons followed to confirmed kidney disease: incidence over time, hazard ratios, and
a model trained on confirmed outcomes beside the deployed one.

A person enters at one request; only follow-ups observed later count. Entries hold one row per
person, so joining them with follow-ups never multiplies rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions import study as S
from cohortlab.operators import features as feats
from cohortlab.operators import metrics, modeling, survival
from cohortlab.plans.intake import accepted_requests
from cohortlab.plans.study import study_for
from cohortlab.sources import tables
from cohortlab.sources.storage import new_run_folder

MICROS_PER_DAY = 24 * 3600 * 1_000_000


def earliest_requests(requests: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Each person's first request: person_id, requested_at and ``columns``; ties go to the smaller id."""
    first = F.min(F.struct("requested_at", "request_id", *columns)).alias("first")
    return requests.groupBy("person_id").agg(first).select("person_id", "first.requested_at", *[f"first.{c}" for c in columns])


def checks_after_entry(entries: DataFrame, followups: DataFrame) -> DataFrame:
    """Follow-ups observed after their person's entry, with the entry's columns."""
    return entries.join(followups, "person_id").where(F.col("observed_at") > F.col("requested_at"))


def leaving_days(entries: DataFrame, followups: DataFrame) -> DataFrame:
    """Each followed person's columns, the whole ``day`` they leave and whether with an ``event``."""
    ends = checks_after_entry(entries.select("person_id", "requested_at"), followups).groupBy("person_id").agg(
        F.min(F.when(F.col("ckd_confirmed") == 1, F.col("observed_at"))).alias("event_at"), F.max("observed_at").alias("last_at")
    )
    stay = F.unix_micros(F.coalesce("event_at", "last_at")) - F.unix_micros("requested_at")
    left = entries.join(ends, "person_id").withColumns({"day": F.floor(stay / MICROS_PER_DAY).cast("int"), "event": F.col("event_at").isNotNull().cast("int")})
    return left.drop("event_at", "last_at")


def incidence(entries: DataFrame, followups: DataFrame) -> DataFrame:
    """Kaplan-Meier cumulative incidence of confirmed disease per ``runner_cat`` and day.

    A person leaves on the day of their first confirming follow-up after entry or, without one,
    of their last follow-up. Persons are counted per day first; the running totals then go
    over one row per category and day.
    """
    days = leaving_days(entries.where("runner_cat IS NOT NULL"), followups).groupBy("runner_cat", "day").agg(
        F.count("*").alias("leaving"), F.sum("event").alias("events")
    )
    by_day = Window.partitionBy("runner_cat")
    days = days.withColumn("at_risk", F.sum("leaving").over(by_day.orderBy(F.desc("day"))))
    free = F.product(1 - F.col("events") / F.col("at_risk")).over(by_day.orderBy("day"))
    return days.withColumn("incidence_pct", 100 * (1 - free)).where("events > 0").select("runner_cat", "day", "at_risk", "events", "incidence_pct")


def confirmed_ckd_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative incidence of confirmed kidney disease by activity category at screening."""
    requests = accepted_requests(tables.intake_requests(spark, data_dir), tables.collection_sites(spark, data_dir))
    entries = earliest_requests(requests.withColumn("runner_cat", S.runner_cat()), ("runner_cat",))
    return incidence(entries, tables.followup_outcomes(spark, data_dir))


HAZARD_PREDICTORS = (
    "weekly_km", "sleep_hrs", "stress_score", "calories", "protein_g", "sugar_g", "fiber_g", "sodium_mg",
    "age", "sex", "pir", "bmi", "htn", "diabetes_risk",
)


def ckd_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which measures at screening go with kidney disease confirmed sooner, all else being equal."""
    requests = accepted_requests(tables.intake_requests(spark, data_dir), tables.collection_sites(spark, data_dir))
    measured = requests.withColumns({"htn": S.htn(), "runner_cat": S.runner_cat()})
    entries = earliest_requests(measured, (*HAZARD_PREDICTORS, "runner_cat")).where("runner_cat IS NOT NULL")
    return survival.hazard_ratios(leaving_days(entries, tables.followup_outcomes(spark, data_dir)), HAZARD_PREDICTORS)


def confirmed_rows(requests: DataFrame, followups: DataFrame) -> DataFrame:
    """Model rows of persons' first scorable requests, labelled by their latest later follow-up."""
    entries = earliest_requests(feats.featurize(requests).where(feats.model_row_ok(label=None)), P.MODEL_FEATURES)
    checks = checks_after_entry(entries.select("person_id", "requested_at"), followups)
    latest = checks.groupBy("person_id").agg(F.max(F.struct("observed_at", "followup_id", "ckd_confirmed")).alias("latest"))
    labels = latest.select("person_id", F.col("latest.ckd_confirmed").alias("ckd_confirmed"))
    return feats.model_rows(entries.join(labels, "person_id"), label="ckd_confirmed")


def evaluation(scored: DataFrame, model: str, label: str, prob: str) -> DataFrame:
    """One row on a scored test set: size, observed and predicted percent, AUC and accuracy."""
    auc = metrics.roc_auc(scored, label, prob)
    hit = (metrics.predict_above(prob, 0.5) == F.col(label)).cast("double")
    return scored.agg(
        F.count("*").alias("n_test"), (100 * F.avg(label)).alias("confirmed_pct"), (100 * F.avg(prob)).alias("mean_pred_pct"),
        F.lit(auc).cast("double").alias("auc"), F.avg(hit).alias("accuracy"),
    ).select(F.lit(model).alias("model"), "*")


def retrain_on_confirmed_ckd(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a logistic regression to confirmed outcomes and compare it with the deployed forest.

    The fitted pipeline, scaling included, is saved to ``out_dir`` or a fresh folder. Both
    models score the same held-out persons, whose scores are written once and read back.
    """
    study = study_for(spark, data_dir)
    folder = new_run_folder(spark, "retrained")
    requests = accepted_requests(tables.intake_requests(spark, data_dir), study.jobs.sites())
    rows = modeling.keyed_split(confirmed_rows(requests, tables.followup_outcomes(spark, data_dir))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        retrained = modeling.fit_logistic(rows.where("split = 'train'"), label="ckd_confirmed")
        retrained.write().overwrite().save(out_dir or f"{folder}/model")
        test = rows.where("split = 'test'")
        both = modeling.score(study.models.forest_pipeline, modeling.score(retrained, test, "retrained"), "deployed")
        tables.write_table(both.select("person_id", "ckd_confirmed", "retrained", "deployed"), f"{folder}/test_scores")
    finally:
        rows.unpersist()
    scored = spark.read.parquet(f"{folder}/test_scores")
    return reduce(DataFrame.union, [evaluation(scored, m, "ckd_confirmed", m) for m in ("retrained", "deployed")])
