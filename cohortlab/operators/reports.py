"""Grouped summaries: counts, means and prevalences (100 x the mean of a 0/1 column).

Reports are hash aggregates with map-side partial aggregation, so a hot group costs one
partial row per task. Subgroup comparisons are conditional aggregates over a single scan;
an empty subgroup keeps its row with a zero count and null measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Measure = tuple[str, str, str]  # (output name, kind: "count" | "mean" | "pct", input column)


def aggregate(kind: str, column: str, where: Column | None = None) -> Column:
    """A measure as an aggregate, over the rows where ``where`` holds if given."""
    if kind == "count":
        return F.count(F.lit(1)) if where is None else F.count_if(where)
    value = F.col(column).cast("double")
    if where is not None:
        value = F.when(where, value)
    mean = F.avg(value)
    if kind == "mean":
        return mean
    if kind == "pct":
        return mean * F.lit(100.0)
    raise ValueError(f"unknown measure kind {kind}")


def aggregates(measures: Sequence[Measure]) -> list[Column]:
    return [aggregate(kind, column).alias(name) for name, kind, column in measures]


def summarize(df: DataFrame, measures: Sequence[Measure], by: Sequence[str] = (), order: Sequence[Column] | None = None) -> DataFrame:
    """One row per group of ``by`` (one row overall when empty) with the named measures."""
    aggs = aggregates(measures)
    out = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    if order is not None:
        out = out.orderBy(*order)
    return out


def share(df: DataFrame, by: str) -> DataFrame:
    """Rows and percent of all rows per value of ``by``, largest first.

    The total is a window sum over the grouped rows, which are few.
    """
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("pct", F.col("n") * F.lit(100.0) / total).orderBy(F.desc("n"), F.asc_nulls_last(by))


def compare_groups(df: DataFrame, groups: Sequence[tuple[str, Column]], measures: Sequence[Measure], label: str = "subgroup") -> DataFrame:
    """One row per named group predicate, from one scan of conditional aggregates."""
    aggs = []
    for gi, (_, cond) in enumerate(groups):
        cond = F.coalesce(cond, F.lit(False))
        aggs += [aggregate(kind, col, cond).alias(f"g{gi}_{name}") for name, kind, col in measures]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(gname).alias(label), *[F.col(f"g{gi}_{name}").alias(name) for name, _, _ in measures])
        for gi, (gname, _) in enumerate(groups)
    ]
    return wide.select(F.inline(F.array(*rows)))


def rate_difference(
    df: DataFrame,
    exposed: Column,
    baseline: Column,
    outcomes: Sequence[str],
) -> DataFrame:
    """Per outcome: percent among exposed rows, among baseline rows, and their difference in points."""
    exposed = F.coalesce(exposed, F.lit(False))
    baseline = F.coalesce(baseline, F.lit(False))
    aggs = []
    for i, o in enumerate(outcomes):
        aggs += [aggregate("pct", o, exposed).alias(f"e{i}"), aggregate("pct", o, baseline).alias(f"b{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(o).alias("outcome"),
            F.col(f"e{i}").alias("exposed_pct"),
            F.col(f"b{i}").alias("baseline_pct"),
            (F.col(f"e{i}") - F.col(f"b{i}")).alias("difference_pp"),
        )
        for i, o in enumerate(outcomes)
    ]
    return wide.select(F.inline(F.array(*rows)))


def to_long(report: DataFrame, name: str, group_cols: Sequence[str]) -> DataFrame:
    """Reshape a report to (report, group_label, measure, value) rows.

    ``group_label`` joins the group values as text with '|', numbers without a decimal point
    and null as 'null'; it is null for a one-row report.
    """
    measures = [c for c in report.columns if c not in group_cols]
    if group_cols:
        parts = []
        for g in group_cols:
            dtype = report.schema[g].dataType.typeName()
            v = F.col(g)
            if dtype in ("double", "float"):
                text = F.when(v == F.floor(v), F.floor(v).cast("string")).otherwise(v.cast("string"))
            else:
                text = v.cast("string")
            parts.append(F.coalesce(text, F.lit("null")))
        label = F.concat_ws("|", *parts)
    else:
        label = F.lit(None).cast("string")
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return report.select(F.lit(name).alias("report"), label.alias("group_label"), F.inline(pairs))
