import math

import numpy as np
import pandas as pd
import pytest

from cohortlab.operators.splines import chi_square_tail, dose_curve
from cohortlab.plans.dose_curves import ckd_dose_curve


def fitted(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Coefficients, their covariance and the log-likelihood of a logistic regression."""
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        information = (x * (p * (1 - p))[:, None]).T @ x
        beta = beta + np.linalg.solve(information, x.T @ (y - p))
    return beta, np.linalg.inv(information), float((y * np.log(p) + (1 - y) * np.log(1 - p)).sum())


def basis(x: np.ndarray, k: list[float]) -> np.ndarray:
    up = lambda t: np.maximum(x - t, 0) ** 3
    curved = [(up(t) - up(k[-2]) * (k[-1] - t) / (k[-1] - k[-2]) + up(k[-1]) * (k[-2] - t) / (k[-1] - k[-2])) / (k[-1] - k[0]) ** 2 for t in k[:-2]]
    return np.column_stack([x, *curved])


@pytest.mark.parametrize("adjusted", [True, False])
def test_curve_and_tests_equal_a_plain_fit(spark, adjusted):
    rng = np.random.default_rng(8)
    n = 3000
    x, age = rng.gamma(2, 10, n).round(1), rng.normal(50, 10, n)
    y = (rng.random(n) < 1 / (1 + np.exp(-(1 - 3 * np.minimum(x, 20) / 20 + (age - 50) / 20)))).astype(int)
    got = dose_curve(spark.createDataFrame(pd.DataFrame({"x": x, "y": y, "age": age})), "x", "y", ["age"] if adjusted else []).toPandas()
    knots = [float(np.sort(x)[math.ceil(round(q * n, 6)) - 1]) for q in (0.05, 0.35, 0.65, 0.95)]
    rest = np.column_stack([np.ones(n), age] if adjusted else [np.ones(n)])
    beta, spread, best = fitted(np.column_stack([basis(x, knots), rest]), y)
    doses = np.linspace(knots[0], knots[-1], 21)
    beyond = basis(doses, knots) - basis(doses[:1], knots)
    error = 1.959964 * np.sqrt(np.diag(beyond @ spread[:3, :3] @ beyond.T))
    assert got.dose.to_numpy() == pytest.approx(doses)
    assert np.log(got.odds_ratio).to_numpy() == pytest.approx(beyond @ beta[:3], abs=1e-5)
    assert np.log(got.ci_high).to_numpy() == pytest.approx(beyond @ beta[:3] + error, abs=1e-5)
    straight = fitted(np.column_stack([x, rest]), y)[2]
    assert got.p_curved[0] == pytest.approx(math.exp(straight - best), rel=1e-3)
    assert got.p_effect[0] == pytest.approx(chi_square_tail(2 * (best - fitted(rest, y)[2]), 3), rel=1e-3)
    assert got.p_curved[0] < 1e-6


def test_chi_square_tail():
    # Upper five percent points from printed tables.
    for freedom, x in ((1, 3.841), (2, 5.991), (3, 7.815), (4, 9.488), (5, 11.070)):
        assert chi_square_tail(x, freedom) == pytest.approx(0.05, abs=2e-5)


def test_no_curve_without_doses_or_outcomes(spark):
    curve = lambda data: dose_curve(spark.createDataFrame(data, "x double, y int"), "x", "y").count()
    assert curve([]) == curve([(1.0, 0), (1.0, 1), (None, 1), (math.nan, 0)]) == curve([(float(i), 1) for i in range(20)]) == 0


def test_runners_curve(spark, sf001):
    got = ckd_dose_curve(spark, sf001).toPandas()
    assert len(got) == 21 and got.odds_ratio[0] == 1 and got.weekly_km.is_monotonic_increasing
    assert ((got.ci_low <= got.odds_ratio) & (got.odds_ratio <= got.ci_high)).all()
    assert got.odds_ratio.iloc[-1] < 1
