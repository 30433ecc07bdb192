"""Cox proportional-hazards regression over persons of any number.

Each Newton step is one pass: tasks add up, per day, the risk weights of those who leave on it
and their products with the predictors. What reaches the caller is one row per day of the study,
from which the risk sets follow as running totals. Events on the same day count by Efron's form.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class NothingToFit(ValueError):
    """A hazard model needs events and predictors that vary."""


def _day_sums(beta: np.ndarray, center: np.ndarray, scale: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per day: sums of (w, w x, w x x') over all persons and over those with an event, and of
    (1, x) over the latter, w being a person's risk weight."""
    held: dict[int, np.ndarray] = {}
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            day, event = part.column(0).to_numpy(), part.column(1).to_numpy().astype(float)
            x = (part.column(2).flatten().to_numpy().reshape(len(day), -1) - center) / scale
            w = np.exp(x @ beta)[:, None]
            one = np.column_stack([np.ones(len(day)), x])
            weighted = np.column_stack([w, w * x, ((w * x)[:, :, None] * x[:, None, :]).reshape(len(day), -1)])
            sums = np.column_stack([weighted, weighted * event[:, None], one * event[:, None]])
            order = np.argsort(day, kind="stable")
            first = np.flatnonzero(np.r_[True, np.diff(day[order]) > 0])
            for d, total in zip(day[order][first].tolist(), np.add.reduceat(sums[order], first)):
                held[d] = held[d] + total if d in held else total
    days = sorted(held)
    yield pa.RecordBatch.from_arrays([pa.array(days, pa.int32()), pa.array([held[d].tobytes() for d in days], pa.binary())], ["day", "sums"])


def _added(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(s, float) for s in rows.column("sums").to_pylist())
    return pa.table({"day": pa.array([rows.column("day")[0].as_py()], pa.int32()), "sums": pa.array([total.tobytes()], pa.binary())})


def likelihood(sums: np.ndarray, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood, its gradient and the observed information from the sums per day."""
    p = len(beta)
    size = 1 + p + p * p
    at_risk, events = sums[::-1, :size].cumsum(axis=0)[::-1], sums[:, size : 2 * size]
    count, x = sums[:, 2 * size], sums[:, 2 * size + 1 :]
    value, gradient, information = float((x @ beta).sum()), x.sum(axis=0), np.zeros((p, p))
    for risk, tied, d in zip(at_risk, events, np.rint(count).astype(int)):
        if d:
            left = np.arange(d) / d  # the share of the day's events that has left the risk set
            weight = risk[0] - left * tied[0]
            s1, t1 = risk[1 : 1 + p], tied[1 : 1 + p]
            value -= np.log(weight).sum()
            gradient = gradient - s1 * (1 / weight).sum() + t1 * (left / weight).sum()
            information += (risk[1 + p :] * (1 / weight).sum() - tied[1 + p :] * (left / weight).sum()).reshape(p, p)
            cross = np.outer(s1, t1) * (left / weight**2).sum()
            information -= np.outer(s1, s1) * (1 / weight**2).sum() - cross - cross.T + np.outer(t1, t1) * (left**2 / weight**2).sum()
    return value, gradient, information


def hazard_ratios(rows: DataFrame, predictors: Sequence[str], day: str = "day", event: str = "event", steps: int = 50) -> DataFrame:
    """Hazard ratio of each predictor for one standard deviation more, with a 95% interval.

    ``rows`` holds one row per person: the ``day`` they leave, whether with an ``event`` (0 or 1),
    and the predictors; rows that lack one are left out. Persons who leave on a day are still at
    risk on it. Fails with `NothingToFit` without an event, or if a predictor is constant.
    """
    spark = rows.sparkSession
    values = [F.col(p).cast("double").alias(p) for p in predictors]
    whole = rows.select(F.col(day).cast("int").alias("day"), F.col(event).cast("int").alias("event"), *values).dropna()
    whole = whole.where(" AND ".join(f"NOT isnan(`{p}`)" for p in predictors)).persist()
    try:
        moments = whole.agg(F.count("*"), F.sum("event"), *[F.avg(p) for p in predictors], *[F.stddev_samp(p) for p in predictors]).first()
        n, n_events = moments[0], int(moments[1] or 0)
        if not n_events:
            raise NothingToFit("no event")
        center, scale = np.array(moments[2:], float).reshape(2, -1)
        constant = [p for p, s, c in zip(predictors, scale, center) if not s > 1e-12 * max(1.0, abs(c))]
        if constant:
            raise NothingToFit(f"constant predictors: {', '.join(constant)}")
        packed = whole.select("day", "event", F.array(*predictors).alias("x"))

        def fitted(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            per_day = packed.mapInArrow(partial(_day_sums, beta, center, scale), "day int, sums binary")
            days = per_day.groupBy("day").applyInArrow(lambda rows: _added(rows), "day int, sums binary").collect()
            return likelihood(np.array([np.frombuffer(r.sums, float) for r in sorted(days)]), beta)

        beta = np.zeros(len(predictors))
        value, gradient, information = fitted(beta)
        for _ in range(steps):
            step = np.linalg.solve(information, gradient)
            if np.abs(step).max() < 1e-9:
                break
            found = fitted(beta + step)
            while not found[0] >= value - 1e-9 * abs(value):  # too long a step: halve it
                step = step / 2
                found = fitted(beta + step)
            beta, (value, gradient, information) = beta + step, found
    finally:
        whole.unpersist()
    error = 1.959964 * np.sqrt(np.diag(np.linalg.inv(information)))
    ratios = [np.exp(beta), np.exp(beta - error), np.exp(beta + error)]
    table = [(p, n, n_events, *map(float, r)) for p, *r in zip(predictors, *ratios)]
    return spark.createDataFrame(table, "predictor string, n long, n_events long, hazard_ratio double, ci_low double, ci_high double")
