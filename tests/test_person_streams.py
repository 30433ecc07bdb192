"""Kidney alerts and the score monitor, fed in pieces and out of order."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlab.plans import intake
from cohortlab.plans.study import study_for
from cohortlab.sources import schemas, tables
from cohortlab.streaming import person_stream

DAY = dt.datetime(2025, 1, 1)


def add_checks(spark, folder, checks):
    """``checks`` are (followup_id, person_id, day, egfr)."""
    rows = [(i, p, DAY + dt.timedelta(days=d), "lab", e, 0) for i, p, d, e in checks]
    spark.createDataFrame(rows, schemas.FOLLOWUP_OUTCOMES).coalesce(1).write.mode("append").parquet(folder)


def test_alerts_are_raised_corrected_and_withdrawn(spark, scratch):
    folder, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    run = lambda: sorted((r.person_id, (r.started_at - DAY).days, (r.chronic_at - DAY).days, r.egfr) for r in person_stream.alert_stream(spark, folder, out).collect())
    add_checks(spark, folder, [(1, 1, 0, 55.0), (2, 1, 60, 50.0), (3, 1, 120, 48.0), (4, 2, 0, 59.0), (5, 2, 89, 40.0), (6, 3, 0, None), (7, 3, 9, float("nan"))])
    assert run() == [(1, 0, 120, 48.0)]
    add_checks(spark, folder, [(8, 1, 90, 70.0), (9, 2, 90, 41.0), (9, 2, 90, 41.0)])  # a good check between, and a late one twice
    assert run() == [(2, 0, 90, 41.0)]
    add_checks(spark, folder, [(10, 2, 200, 80.0), (11, 2, 210, 30.0), (12, 2, 330, 31.0), (13, 2, 400, 32.0)])
    assert run() == run() == [(2, 0, 90, 41.0), (2, 210, 330, 31.0)]


def plain_episodes(rows):
    out, by = [], {}
    for r in rows:
        if r.egfr is not None and r.egfr == r.egfr:
            by.setdefault(r.person_id, set()).add((r.observed_at, r.followup_id, r.egfr))
    for person, checks in by.items():
        since, told = None, False
        for at, _, egfr in sorted(checks):
            if egfr >= 60:
                since, told = None, False
                continue
            since = since or at
            if not told and at - since >= dt.timedelta(days=90):
                told = True
                out.append((person, since, at, egfr))
    return sorted(out)


def test_alerts_of_a_whole_table(spark, sf001):
    rows = tables.followup_outcomes(spark, sf001).collect()
    assert sorted(map(tuple, person_stream.streaming_kidney_alerts(spark, sf001).collect())) == plain_episodes(rows)


def test_monitor_equals_a_plain_join_whatever_the_batches(spark, sf0001, scratch):
    study = study_for(spark, sf0001)
    for name in ("intake_requests", "followup_outcomes"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    got = person_stream.monitor_stream(
        spark, f"{scratch}/intake_requests.parquet", f"{scratch}/followup_outcomes.parquet", study.jobs.sites(),
        study.models.forest_pipeline, f"{scratch}/out", max_files_per_trigger=1,
    ).collect()
    scores, months = {}, {}
    for r in intake.score_intake_batch(spark, sf0001).collect():
        scores.setdefault(r.person_id, []).append((r.requested_at, r.request_id, r.ckd_pred_prob))
    for c in tables.followup_outcomes(spark, sf0001).collect():
        if before := [s for s in scores.get(c.person_id, []) if s[0] < c.observed_at]:
            months.setdefault(c.observed_at.date().replace(day=1), []).append((max(before)[2], c.ckd_confirmed))
    assert {r.month: r.n_checks for r in got} == {m: len(v) for m, v in months.items()}
    for r in got:
        found = months[r.month]
        expected = [100 * sum(c for _, c in found), 100 * sum(p for p, _ in found), sum((p - c) ** 2 for p, c in found)]
        assert [r.confirmed_pct, r.mean_pred_pct, r.brier] == pytest.approx([v / len(found) for v in expected])
