"""A smooth dose-response curve: logistic regression on a restricted cubic spline of one measure.

The curve is cubic between its knots and straight beyond them, so neither bands nor a straight line
are forced on the data. Likelihood-ratio tests tell whether the measure matters at all, and whether
its curve bends. All passes over the rows are Spark's regression and one aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.quantiles import exact_quantiles

CURVE = "dose double, odds_ratio double, ci_low double, ci_high double, n long, p_effect double, p_curved double"


def spline_terms(x: Column, knots: Sequence[float]) -> list[Column]:
    """The curved terms of a restricted cubic spline, two fewer than knots, in the unit of ``x``."""
    *_, before, last = knots
    cube = lambda knot: F.pow(F.greatest(x - F.lit(knot), F.lit(0.0)), F.lit(3.0))
    return [
        (cube(t) - cube(before) * (last - t) / (last - before) + cube(last) * (before - t) / (last - before)) / (last - knots[0]) ** 2
        for t in knots[:-2]
    ]


def chi_square_tail(x: float, freedom: int) -> float:
    """P(X > x) of a chi-square variable with a whole number of degrees of freedom."""
    half = max(x, 0.0) / 2
    at, tail = (1, math.erfc(math.sqrt(half))) if freedom % 2 else (2, math.exp(-half))
    while at < freedom:
        tail += half ** (at / 2) * math.exp(-half) / math.gamma(at / 2 + 1)
        at += 2
    return tail


def dose_curve(
    rows: DataFrame, dose: str, outcome: str, adjust: Sequence[str] = (), knots_at: Sequence[float] = (0.05, 0.35, 0.65, 0.95), points: int = 21
) -> DataFrame:
    """Odds of ``outcome`` (0 or 1) at ``points`` doses, against those at the lowest of them.

    Doses run from the first to the last knot; knots are quantiles of ``dose``. ``adjust`` names
    measures held equal. Every row of the result repeats ``n`` and the p-values of the two tests.
    Rows that lack a value are left out. With fewer than three different knots, or one outcome
    only, there is no curve and the result is empty.
    """
    spark = rows.sparkSession
    values = [F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(name) for c, name in [(outcome, "y"), (dose, "x"), *[(c, f"a{i}") for i, c in enumerate(adjust)]]]
    whole = rows.select(*values).dropna().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, events = whole.agg(F.count("*"), F.sum("y")).first()
        knots = sorted({k for k in exact_quantiles(whole, "x", knots_at) if k is not None})
        if len(knots) < 3 or events in (0, n):
            return spark.createDataFrame([], CURVE)
        curved = [f"s{i}" for i in range(len(knots) - 2)]
        terms = whole.select("*", *[t.alias(name) for name, t in zip(curved, spline_terms(F.col("x"), knots))])
        others = [f"a{i}" for i in range(len(adjust))]

        def fit(names: list[str]) -> tuple[GeneralizedLinearRegressionModel, float]:
            data = VectorAssembler(inputCols=names, outputCol="features").transform(terms)
            model = GeneralizedLinearRegression(family="binomial", labelCol="y", tol=1e-10, maxIter=50).fit(data)
            return model, model.summary.deviance

        names = ["x", *curved, *others]
        model, deviance = fit(names)
        straight = fit(["x", *others])[1]
        share = events / n
        without = fit(others)[1] if others else -2 * n * (share * math.log(share) + (1 - share) * math.log(1 - share))

        scored = model.transform(VectorAssembler(inputCols=names, outputCol="features").transform(terms))
        columns = [F.lit(1.0), *map(F.col, names)]
        weight = F.col("prediction") * (1 - F.col("prediction"))
        upper = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
        information = np.zeros((len(columns),) * 2)
        for (i, j), total in zip(upper, scored.agg(*[F.sum(weight * columns[i] * columns[j]) for i, j in upper]).first()):
            information[i, j] = information[j, i] = total
    finally:
        whole.unpersist()

    own = slice(1, 2 + len(curved))
    spread = np.linalg.inv(information)[own, own]
    slopes = model.coefficients.toArray()[: 1 + len(curved)]
    doses = spark.createDataFrame([(float(x),) for x in np.linspace(knots[0], knots[-1], points)], "x double")
    at = np.array(doses.select("x", *spline_terms(F.col("x"), knots)).orderBy("x").collect())
    beyond = at - at[0]
    log_odds, error = beyond @ slopes, 1.959964 * np.sqrt(np.einsum("ij,jk,ik->i", beyond, spread, beyond))
    tests = chi_square_tail(without - deviance, 1 + len(curved)), chi_square_tail(straight - deviance, len(curved))
    return spark.createDataFrame([(*map(float, r), n, *tests) for r in zip(at[:, 0], *np.exp([log_odds, log_odds - error, log_odds + error]))], CURVE)
