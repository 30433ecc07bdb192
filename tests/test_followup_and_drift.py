"""Follow-up, drift and odds ratios on small made-up persons, against hand-worked results and
plain recomputation."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from cohortlab import presets as P
from cohortlab.operators.modeling import SingleClassTrainSet
from cohortlab.plans import drift, followup, models
from cohortlab.plans.study import study_for

START = dt.datetime(2024, 3, 30, 12)


def after(days, hours=0):
    return START + dt.timedelta(days=days, hours=hours)


def test_first_request_breaks_ties_by_id(spark):
    made = [(1, 9, after(1), "b"), (1, 7, after(1), "a"), (1, 5, after(2), "c"), (2, 1, after(0), None)]
    requests = spark.createDataFrame(made, "person_id long, request_id long, requested_at timestamp, x string")
    got = {tuple(r) for r in followup.earliest_requests(requests, ("x",)).collect()}
    assert got == {(1, after(1), "a"), (2, after(0), None)}


def test_incidence_by_hand(spark):
    """Five of one category leave on days 1 (event), 2 (censored), 2 (event), 3 (event), 3 (censored)."""
    entries = spark.createDataFrame([(p, START, "High") for p in range(1, 7)] + [(7, START, None), (8, START, "Low")], "person_id long, requested_at timestamp, runner_cat string")
    checks = [
        (1, after(1, 23), 1), (1, after(9), 0), (2, after(2), 0), (3, after(2, 5), 1), (3, after(8), 1), (4, after(1), 0), (4, after(3), 1),
        (5, after(3, 1), 0), (5, after(-1), 1), (6, START, 1), (7, after(1), 1), (8, after(4), 0),
    ]
    followups = spark.createDataFrame([(i, *c) for i, c in enumerate(checks)], "followup_id long, person_id long, observed_at timestamp, ckd_confirmed int")
    got = sorted(tuple(r) for r in followup.incidence(entries, followups).collect())
    assert [g[:4] for g in got] == [("High", 1, 5, 1), ("High", 2, 4, 1), ("High", 3, 2, 1)]
    assert [g[4] for g in got] == pytest.approx([20.0, 40.0, 70.0])


def test_drift_equals_plain_recomputation(spark):
    draw = random.Random(5)
    months = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    base = [(draw.choice([0.0, 0.0, draw.gauss(5, 2)]), draw.randint(0, 1), 3.0) for _ in range(400)]
    rows = [(m, draw.choice([0.0, draw.gauss(5 + i, 2), None]), draw.randint(0, 1), None) for i, m in enumerate(months[:2]) for _ in range(150)]
    rows += [(months[2], *b) for b in base]
    got = drift.drift(spark.createDataFrame(base, "a double, b int, c double"), spark.createDataFrame(rows, "month date, a double, b int, c double"), ("a", "b", "c"))
    got = {(r.month, r.feature): r for r in got.collect()}
    assert len(got) == 9
    for i, name in enumerate(("a", "b", "c")):
        reference = np.array([b[i] for b in base])
        for month in months:
            every = [r[i + 1] for r in rows if r[0] == month]
            values = np.array([v for v in every if v is not None], dtype=float)
            r = got[month, name]
            assert r.n_requests == len(every) and r.missing_pct == pytest.approx(100 * (1 - len(values) / len(every)), abs=1e-9)
            if not len(values):
                assert r.ks is None and r.mean_shift is None
                continue
            gap = max(abs((values <= x).mean() - (reference <= x).mean()) for x in np.concatenate([values, reference]))
            assert r.ks == pytest.approx(gap, abs=1e-12)
            sd = reference.std(ddof=1)
            assert r.mean_shift is None if sd == 0 else r.mean_shift == pytest.approx((values.mean() - reference.mean()) / sd, abs=1e-9)


def test_retrained_model_is_saved_with_its_scaling(spark, sf001, scratch):
    got = {r.model: r for r in followup.retrain_on_confirmed_ckd(spark, sf001, f"{scratch}/model").collect()}
    assert got["retrained"].n_test == got["deployed"].n_test > 0
    assert got["retrained"].confirmed_pct == got["deployed"].confirmed_pct
    saved = PipelineModel.load(f"{scratch}/model")
    assert saved.transform(study_for(spark, sf001).test.select(*P.MODEL_FEATURES)).where("probability IS NULL").isEmpty()
