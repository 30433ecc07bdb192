"""Hazard ratios against a plain Cox fit, and matching against a plain greedy one."""

import itertools
import os

import numpy as np
import pytest

from cohortlab.operators import matching, survival
from cohortlab.plans import followup, matched


def plain_cox(x, day, event):
    """Newton steps on Efron's partial likelihood, one event at a time."""
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        gradient, information = np.zeros(len(beta)), np.zeros((len(beta), len(beta)))
        for t in np.unique(day[event == 1]):
            tied = np.flatnonzero((day == t) & (event == 1))
            for k in range(len(tied)):
                w = np.exp(x @ beta) * (day >= t)
                w[tied] *= 1 - k / len(tied)
                mean = w @ x / w.sum()
                gradient += x[tied[k]] - mean
                information += (x * w[:, None]).T @ x / w.sum() - np.outer(mean, mean)
        beta += np.linalg.solve(information, gradient)
    return beta, np.sqrt(np.diag(np.linalg.inv(information)))


def test_hazard_ratios_equal_a_plain_fit_with_ties(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(250, 2)) * [1.0, 30.0] + [0.0, 100.0]
    day = np.ceil(draw.exponential(np.exp(-0.6 * x[:, 0]) * 8)).astype(int)
    event = (draw.random(250) < 0.7).astype(int)
    rows = [(int(d), int(e), *map(float, v)) for d, e, v in zip(day, event, x)] + [(3, 1, None, 1.0), (4, 1, float("nan"), 1.0)]
    got = survival.hazard_ratios(spark.createDataFrame(rows, "day int, event int, a double, b double").repartition(3), ("a", "b")).collect()
    beta, error = plain_cox((x - x.mean(axis=0)) / x.std(axis=0, ddof=1), day, event)
    for r, b, e in zip(got, beta, error):
        assert (r.n, r.n_events) == (250, event.sum())
        assert [r.hazard_ratio, r.ci_low, r.ci_high] == pytest.approx([np.exp(b + k * 1.959964 * e) for k in (0, -1, 1)], rel=1e-6)


def test_hazard_ratios_refuse_what_has_none(spark):
    rows = spark.createDataFrame([(i, i % 2, float(i % 3), 1.0) for i in range(12)], "day int, event int, a double, b double")
    with pytest.raises(survival.NothingToFit, match="b"):
        survival.hazard_ratios(rows, ("a", "b"))
    with pytest.raises(survival.NothingToFit, match="event"):
        survival.hazard_ratios(rows.where("event = 0"), ("a",))


def test_hazards_of_screened_persons(spark, sf001):
    got = followup.ckd_hazard_ratios(spark, sf001).collect()
    assert [r.predictor for r in got] == list(followup.HAZARD_PREDICTORS)
    assert all(0 < r.ci_low < r.hazard_ratio < r.ci_high for r in got)


def greedy(people, caliper):
    """The closest pair of all, again and again."""
    pairs, left = set(), dict((i, (e, s)) for i, e, s in people)
    every = [(abs(left[a][1] - left[b][1]), a, b) for a, b in itertools.product(left, left) if left[a][0] and not left[b][0]]
    for gap, a, b in sorted(every):
        if gap <= caliper and a in left and b in left:
            pairs.add((a, b))
            del left[a], left[b]
    return pairs


def test_matching_equals_a_plain_greedy_one(spark):
    draw = np.random.default_rng(8)
    people = [(i, bool(draw.random() < 0.4), float(draw.normal())) for i in range(300)]
    rows = spark.createDataFrame(people + [(900, None, 1.0), (901, True, None)], "person_id long, exposed boolean, score double")
    for caliper in (0.001, 0.05, 5.0):
        assert {tuple(r) for r in matching.matched_pairs(rows, "exposed", "score", caliper).collect()} == greedy(people, caliper)
    in_ranges = matching.matched_pairs(rows, "exposed", "score", 0.05, most=60).collect()
    used = [i for r in in_ranges for i in r]
    assert len(set(used)) == len(used) and len(in_ranges) > 0.9 * len(greedy(people, 0.05))


def test_one_score_for_all_is_dealt_into_parts(spark):
    rows = spark.range(1000).selectExpr("id person_id", "id % 2 = 0 exposed", "1.0d score")
    pairs = matching.matched_pairs(rows, "exposed", "score", 0.1, most=50).collect()
    used = [i for r in pairs for i in r]
    assert len(set(used)) == len(used) and len(pairs) > 400


def test_matched_groups_are_more_alike(spark, sf001, scratch):
    got = {r.outcome: r for r in matched.matched_runner_comparison(spark, sf001, scratch).collect()}
    assert set(got) == set(matched.OUTCOMES) and all(r.n_pairs > 50 for r in got.values())
    gaps = {}
    for r in spark.read.parquet(os.path.join(scratch, "balance")).collect():
        gaps.setdefault(r.stage, []).append(abs(r.gap_sd))
    assert len(gaps["before"]) == len(gaps["after"]) == 8 and max(gaps["after"]) < 0.2
    assert sum(gaps["after"]) < sum(gaps["before"])
