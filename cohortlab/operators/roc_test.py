"""DeLong's test of the gap between two scores' areas under the ROC curve, on the same rows.

A row's placement is the share of the other class that its score puts on the right side, ties
counting half. The mean placement is the area, and the areas' variance follows from how placements
vary. Placements come from running counts over distinct scores, so no pairs of rows are formed.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.quantiles import running_totals

RESULT = (
    "n_pos long, n_neg long, auc_first double, auc_second double, difference double, standard_error double, "
    "ci_low double, ci_high double, z double, p_value double"
)


def _placements(rows: DataFrame, score: str, n_pos: int, n_neg: int) -> DataFrame:
    """Per distinct score: the placement of a positive and of a negative row that has it."""
    counts = rows.groupBy(score).agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg"))
    ranked = running_totals(counts, score, ["pos", "neg"])
    return ranked.select(
        score,
        ((F.col("before_neg") + F.col("neg") / 2) / n_neg).alias(f"{score}_pos"),
        (1 - (F.col("before_pos") + F.col("pos") / 2) / n_pos).alias(f"{score}_neg"),
    )


def compare_areas(rows: DataFrame, label: str, first: str, second: str) -> DataFrame:
    """One row: both areas, their difference (first less second), its 95% interval and p-value.

    Rows that lack the label or a score are left out. Areas are null without both classes, and
    the test without two rows of each; ``z`` and ``p_value`` are null where the difference can't vary.
    """
    spark = rows.sparkSession
    score = lambda c, name: (F.nanvl(F.col(c).cast("double"), F.lit(None)) + F.lit(0.0)).alias(name)
    whole = rows.select(F.col(label).cast("int").alias("label"), score(first, "a"), score(second, "b")).dropna().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, n_pos = whole.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
        n_neg = n - n_pos
        if not n_pos or not n_neg:
            return spark.createDataFrame([(n_pos, n_neg, *[None] * 8)], RESULT)
        placed = whole
        for name in ("a", "b"):
            placed = placed.join(_placements(whole, name, n_pos, n_neg), name)
        own = {name: F.when(F.col("label") == 1, F.col(f"{name}_pos")).otherwise(F.col(f"{name}_neg")) for name in ("a", "b")}
        by_class = placed.select("label", own["a"].alias("a"), own["b"].alias("b")).groupBy("label")
        found = {r.label: r for r in by_class.agg(F.avg("a").alias("a"), F.avg("b").alias("b"), F.var_samp(F.col("a") - F.col("b")).alias("varies")).collect()}
    finally:
        whole.unpersist()
    a, b = found[1].a, found[1].b
    difference = a - b
    if min(n_pos, n_neg) < 2:
        return spark.createDataFrame([(n_pos, n_neg, a, b, difference, *[None] * 5)], RESULT)
    error = math.sqrt(found[1].varies / n_pos + found[0].varies / n_neg)
    z = difference / error if error else None
    p = math.erfc(abs(z) / math.sqrt(2)) if error else None
    return spark.createDataFrame([(n_pos, n_neg, a, b, difference, error, difference - 1.959964 * error, difference + 1.959964 * error, z, p)], RESULT)
