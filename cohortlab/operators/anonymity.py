"""k-anonymity: persons who agree in what others may know of them form groups of at least k.

Some columns are kept as they are (region, sex); persons who agree in them form a cell. Others
(age, income) are widened to ranges: each cell is cut in two again and again, at a value of one of
these columns, for as long as both sides keep k persons.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.sources.storage import cut_lineage


def best_cut(values: np.ndarray, n: np.ndarray, k: int) -> float | None:
    """The value that cuts most evenly into those below it and the rest, each of ``k`` or more."""
    distinct, place = np.unique(values, return_inverse=True)
    below = np.cumsum(np.bincount(place, weights=n))[:-1]
    smaller = np.minimum(below, n.sum() - below)
    if not len(smaller) or smaller.max() < k:
        return None
    return distinct[smaller.argmax() + 1]


def _boxes(points: pd.DataFrame, ranged: Sequence[str], k: int) -> pd.DataFrame:
    """Add the bounds of each point's group; the widest column with a cut is cut first."""
    values, n = points[list(ranged)].to_numpy(float), points["n"].to_numpy(float)
    known = [i for i in range(len(ranged)) if not np.isnan(values[:, i]).any()]
    width = {i: np.ptp(values[:, i]) or 1.0 for i in known}
    bounds = np.full((len(points), len(ranged), 2), np.nan)
    waiting = [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        for i in sorted(known, key=lambda i: -np.ptp(values[rows, i]) / width[i]):
            cut = best_cut(values[rows, i], n[rows], k)
            if cut is not None:
                low = values[rows, i] < cut
                waiting += [rows[low], rows[~low]]
                break
        else:
            bounds[rows] = np.stack([values[rows].min(axis=0), values[rows].max(axis=0)], axis=1)
    found = {f"{c}_{side}": bounds[:, i, s] for i, c in enumerate(ranged) for s, side in enumerate(("low", "high"))}
    return points[["cell", *ranged]].assign(**found)


def _halved(points: DataFrame, ranged: Sequence[str], most: int) -> DataFrame | None:
    """Cut every part of more than ``most`` points near its middle; None if there is none."""
    middle = [F.percentile_approx(c, 0.5).alias(f"_mid_{c}") for c in ranged]
    large = points.groupBy("cell", "part").agg(F.count(F.lit(1)).alias("_points"), *middle).where(F.col("_points") > most).drop("_points")
    large = cut_lineage(large)
    if large.isEmpty():
        return None
    # At most one row per ``most`` points.
    inside = points.join(F.broadcast(large), ["cell", "part"])
    sides = {(c, up): (F.col(c) <= F.col(f"_mid_{c}")) if up else (F.col(c) < F.col(f"_mid_{c}")) for c in ranged for up in (False, True)}
    options = []
    for number, side in enumerate(sides.values()):
        low = F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0))
        options.append(F.struct(F.least(low, F.sum("n") - low).alias("smaller"), F.lit(number).alias("number")))
    chosen = inside.groupBy("cell", "part").agg(F.greatest(*options)["number"].alias("_option"))
    plan = F.broadcast(large.join(chosen, ["cell", "part"]))
    low = F.lit(False)
    for number, side in enumerate(sides.values()):
        low = F.when(F.col("_option") == number, side).otherwise(low)
    part = F.when(F.col("_option").isNull(), F.col("part")).when(low, 2 * F.col("part")).otherwise(2 * F.col("part") + 1)
    return cut_lineage(points.join(plan, ["cell", "part"], "left").withColumn("part", part).select(*points.columns))


def anonymized(df: DataFrame, same: Sequence[str], ranged: Sequence[str], k: int, most: int = 100_000) -> DataFrame:
    """``df`` with ``<column>_low`` and ``<column>_high`` in place of each column in ``ranged``.

    At least ``k`` rows share each combination of ``same`` and all bounds, and no such group could
    be cut in two. Null is a value of its own in ``same``; rows that lack a ranged column form cells
    of their own, with null bounds. Cells of fewer than ``k`` rows are left out.

    Rows are first counted per combination of values. Cells of more than ``most`` combinations are
    halved by Spark until no task has more to divide.
    """
    most = max(most, 8 * k)
    keyed = df.withColumn("cell", F.to_json(F.struct(*same, *[F.col(c).isNull().alias(f"no_{c}") for c in ranged])))
    points = keyed.groupBy("cell", *ranged).agg(F.count(F.lit(1)).alias("n"))
    large = points.groupBy("cell").agg(F.sum("n").alias("_rows")).where(F.col("_rows") >= k).select("cell")
    points = cut_lineage(points.join(large, "cell").withColumn("part", F.lit(1).cast("long")))
    while (halved := _halved(points, ranged, most)) is not None:
        points = halved
    bounds = [f"{c}_{side}" for c in ranged for side in ("low", "high")]
    schema = ", ".join(["cell string", *[f"{c} double" for c in (*ranged, *bounds)]])
    boxes = points.groupBy("cell", "part").applyInPandas(partial(_boxes, ranged=ranged, k=k), schema)
    boxes = boxes.select(F.col("cell").alias("_cell"), *[F.col(c).alias(f"_{c}") for c in ranged], *bounds)
    match = F.col("cell") == F.col("_cell")
    for c in ranged:
        match = match & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return keyed.join(boxes, match).select(*same, *bounds, *[c for c in df.columns if c not in (*same, *ranged)])
