"""Quantile edges and buckets, exact or approximate.

Exact edges never sort the whole table in one task. Rows are first counted per distinct
value (a hash aggregate, so a value held by a third of all rows becomes one row). The
distinct values are then cut into value ranges at approximate quantiles; a running count is
taken inside each range by a window partitioned by range, and the totals of earlier ranges
are added from a small table of per-range sums. The value whose running count first reaches
position ceil(q * m) is the exact q-quantile.

Approximate edges use Spark's Greenwald-Khanna sketch (``approxQuantile``), as the study
fits them at scale. Buckets follow Spark's ``QuantileDiscretizer``: repeated edges merge, and
a row's bucket is the number of distinct edges at or below its value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions import columns as C


def running_totals(df: DataFrame, order_col: str, sum_cols: Sequence[str], ranges: int = 64) -> DataFrame:
    """Add ``before_<c>``: the sum of ``c`` over rows whose ``order_col`` is strictly smaller.

    ``df`` must hold distinct, non-null values of ``order_col``. Work is split into at most
    ``ranges`` value ranges of similar size; only the per-range sums meet in one place.
    """
    probs = [i / ranges for i in range(1, ranges)]
    edges = sorted(set(df.approxQuantile(order_col, probs, 1.0 / (4 * ranges)))) if ranges > 1 else []
    ranged = df.withColumn("_range", _range_index(F.col(order_col), edges))
    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", *[F.coalesce(F.sum(f"_tot_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}") for c in sum_cols]
    )
    within = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.withColumns({f"_in_{c}": F.coalesce(F.sum(c).over(within), F.lit(0)) for c in sum_cols})
    # One row per value range, at most ``ranges`` rows: a size bound fixed by the parameter.
    out = out.join(F.broadcast(offsets), "_range")
    return out.select(
        *df.columns, *[(F.col(f"_off_{c}") + F.col(f"_in_{c}")).alias(f"before_{c}") for c in sum_cols]
    )


def _range_index(v: Column, edges: Sequence[float]) -> Column:
    """Number of ``edges`` (sorted, distinct) at or below ``v``, by binary search over literals."""
    if not edges:
        return F.lit(0)
    mid = len(edges) // 2
    left, right = edges[:mid], edges[mid + 1:]
    return F.when(v >= F.lit(edges[mid]), F.lit(mid + 1) + _range_index(v, right)).otherwise(_range_index(v, left))


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float], ranges: int = 64) -> list[float | None]:
    """Exact q-quantiles: the value at position ceil(q * m) of the m ascending non-missing values."""
    values = (
        df.where(~C.is_missing(column))
        .groupBy(F.col(column).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # Three jobs read the distinct values: keep them rather than rescan the input.
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        m = values.agg(F.sum("_n")).first()[0] or 0
        if m == 0:
            return [None for _ in probs]
        positions = [max(1, math.ceil(Fraction(str(q)) * m)) for q in probs]
        ranked = running_totals(values, "_v", ["_n"], ranges)
        hit = None
        for p in set(positions):
            cond = (F.col("before__n") < p) & (F.col("before__n") + F.col("_n") >= p)
            hit = cond if hit is None else (hit | cond)
        rows = ranked.where(hit).select("_v", "before__n", "_n").collect()
    finally:
        values.unpersist()
    found = {}
    for r in rows:
        for p in positions:
            if r["before__n"] < p <= r["before__n"] + r["_n"]:
                found[p] = float(r["_v"])
    return [found[p] for p in positions]


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float], relative_error: float) -> list[float | None]:
    """Approximate quantiles from Spark's sketch; null and NaN are ignored."""
    values = df.approxQuantile(column, list(probs), relative_error)
    return values if values else [None for _ in probs]


def quantile_probs(n_buckets: int) -> list[float]:
    return [i / n_buckets for i in range(1, n_buckets)]


def bucket_index(v: Column, edges: Sequence[float | None]) -> Column:
    """Number of distinct edges at or below ``v``, as a double; null for a missing value."""
    distinct = sorted({e for e in edges if e is not None})
    return F.when(~C.is_missing(v), _range_index(v, distinct).cast("double"))


def with_buckets(df: DataFrame, column: str, edges: Sequence[float | None], out: str) -> DataFrame:
    """Add the bucket of ``column`` and drop rows whose value is missing."""
    return df.where(~C.is_missing(column)).withColumn(out, bucket_index(F.col(column), edges))
