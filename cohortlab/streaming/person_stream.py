"""Results per person that late rows may still correct: kidney alerts and the score monitor.

Everything received about a person is gathered in Spark's checkpointed state store, as sets, so
repeated rows count once and order doesn't matter. A batch gives the persons it touches their
result anew and writes it as a change; a person's latest change is their result. An alert is thus
raised in the batch that completes it, and withdrawn or corrected in the batch that disproves it.
A replayed batch replaces its own changes. State grows with the rows per person and in total, as
rows may be late without a limit.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import is_missing, utc_month
from cohortlab.operators.latest import latest_per_key
from cohortlab.plans.intake import accepted_requests, score_requests
from cohortlab.plans.study import study_for
from cohortlab.sources import schemas, tables
from cohortlab.sources.storage import new_run_folder
from cohortlab.streaming.common import batch_sink, file_stream, run_to_end, stream_folders, table_glob

LOW_EGFR, CHRONIC_DAYS = 60.0, 90
EPISODE = "struct<started_at: timestamp, chronic_at: timestamp, egfr: double>"


def chronic_episodes(checks: Column, low: float = LOW_EGFR, days: int = CHRONIC_DAYS) -> Column:
    """Chronic episodes in an array of checks (observed_at, followup_id, egfr), in any order.

    An episode is an unbroken run of checks below ``low``. It is chronic from its first check on
    that comes at least ``days`` days after its first one.
    """
    lasting = F.lit(days * 24 * 3600 * 1_000_000)
    none = F.lit(None).cast("timestamp")
    start = F.struct(none.alias("since"), F.lit(False).alias("told"), F.array().cast(f"array<{EPISODE}>").alias("found"))

    def step(state: Column, check: Column) -> Column:
        is_low = check["egfr"] < low
        since = F.when(is_low, F.coalesce(state["since"], check["observed_at"]))
        chronic = is_low & ~state["told"] & (F.unix_micros(check["observed_at"]) - F.unix_micros(since) >= lasting)
        episode = F.struct(since.alias("started_at"), check["observed_at"].alias("chronic_at"), check["egfr"].alias("egfr"))
        return F.struct(
            since.alias("since"), (is_low & (state["told"] | chronic)).alias("told"),
            F.when(chronic, F.concat(state["found"], F.array(episode))).otherwise(state["found"]).alias("found"),
        )

    return F.aggregate(F.array_sort(checks), start, step, lambda state: state["found"])


def judged_checks(scores: Column, checks: Column) -> Column:
    """(month, probability, confirmed) of each check that a score came before.

    ``scores`` are (requested_at, request_id, ckd_pred_prob); the latest one requested before a
    check was observed judges it. ``checks`` are (observed_at, followup_id, ckd_confirmed).
    """
    def judge(check: Column) -> Column:
        before = F.array_max(F.filter(scores, lambda s: s["requested_at"] < check["observed_at"]))
        return F.struct(utc_month(check["observed_at"]).alias("month"), before["ckd_pred_prob"].alias("prob"), check["ckd_confirmed"].alias("confirmed"))

    return F.filter(F.transform(checks, judge), lambda j: j["prob"].isNotNull())


def person_changes(persons: DataFrame, path: str, checkpoint: str, name: str):
    """Start a stream that writes each batch's (person_id, found) of an updating aggregation."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("version", F.lit(batch_id)).write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    return batch_sink(persons, write, checkpoint, name, mode="update")


def current_results(spark: SparkSession, path: str) -> DataFrame:
    """Every person's latest result below ``path``, one row per entry of it."""
    changes = spark.read.parquet(path)
    return latest_per_key(changes, "person_id", ("version",), ("version", "found")).select("person_id", F.inline("found"))


def alert_stream(spark: SparkSession, checks_path: str, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply every check now at ``checks_path`` to the alerts at ``out_root``; return all that stand.

    Calling it again with the same ``out_root`` reads only files not seen before.
    """
    checks = file_stream(spark, checks_path, schemas.FOLLOWUP_OUTCOMES, max_files_per_trigger).where(~is_missing("egfr"))
    persons = checks.where("person_id IS NOT NULL").groupBy("person_id").agg(F.collect_set(F.struct("observed_at", "followup_id", "egfr")).alias("checks"))
    path, checkpoint = stream_folders(out_root, "alerts")
    run_to_end(person_changes(persons.select("person_id", chronic_episodes(F.col("checks")).alias("found")), path, checkpoint, f"alerts-{os.path.basename(out_root)}"))
    return current_results(spark, path)


def streaming_kidney_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Episodes of low kidney filtration that lasted three months; the same ``out_dir`` resumes."""
    return alert_stream(spark, table_glob(data_dir, "followup_outcomes"), out_dir or new_run_folder(spark, "stream_alerts"))


def monitor_stream(
    spark: SparkSession, requests_path: str, checks_path: str, sites: DataFrame, forest, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """How well scores held up, per month of the checks now received; resumes like `alert_stream`."""
    requests = file_stream(spark, requests_path, schemas.INTAKE_REQUESTS, max_files_per_trigger)
    scores = score_requests(accepted_requests(requests, sites), forest)
    checks = file_stream(spark, checks_path, schemas.FOLLOWUP_OUTCOMES, max_files_per_trigger)
    score, check = F.struct("requested_at", "request_id", "ckd_pred_prob"), F.struct("observed_at", "followup_id", "ckd_confirmed")
    both = scores.select("person_id", score.alias("score")).unionByName(checks.select("person_id", check.alias("check")), allowMissingColumns=True)
    persons = both.where("person_id IS NOT NULL").groupBy("person_id").agg(F.collect_set("score").alias("scores"), F.collect_set("check").alias("checks"))
    path, checkpoint = stream_folders(out_root, "judged")
    run_to_end(person_changes(persons.select("person_id", judged_checks(F.col("scores"), F.col("checks")).alias("found")), path, checkpoint, f"monitor-{os.path.basename(out_root)}"))
    return current_results(spark, path).groupBy("month").agg(
        F.count("*").alias("n_checks"), (100 * F.avg("confirmed")).alias("confirmed_pct"), (100 * F.avg("prob")).alias("mean_pred_pct"),
        F.avg(F.pow(F.col("prob") - F.col("confirmed"), 2)).alias("brier"),
    )


def streaming_score_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly calibration of the deployed forest against outcomes; the same ``out_dir`` resumes."""
    study = study_for(spark, data_dir)
    return monitor_stream(
        spark, table_glob(data_dir, "intake_requests"), table_glob(data_dir, "followup_outcomes"), study.jobs.sites(),
        study.models.forest_pipeline, out_dir or new_run_folder(spark, "stream_monitor"),
    )
