"""How sure the study's headline gaps are, and whether running changes what diet does.

Both reports are one scan of the featured cohort: counts and sums per outcome, from which the
percentages, intervals and differences follow by arithmetic on a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.plans.reports import GAP_OUTCOMES, high_runner, sedentary
from cohortlab.plans.study import study_for

Z95 = 1.959964
DIET_FLAGS = ("flag_high_sugar", "flag_low_fiber")
DIET_OUTCOMES = ("obese", "htn", "diabetes_risk", "ckd_risk")
CATEGORIES = ("Sedentary", "Low (<20km/wk)", "Moderate (20-40km/wk)", "High (40+km/wk)")


def wilson(positive: Column, n: Column, side: int) -> Column:
    """Lower (side -1) or upper (side 1) end of a percentage's 95% Wilson interval; null for n 0."""
    z2 = Z95 * Z95
    p = positive / n
    spread = F.lit(Z95) * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))
    return F.when(n > 0, 100 * (p + z2 / (2 * n) + side * spread) / (1 + z2 / n))


def prevalence_gaps(featured: DataFrame) -> DataFrame:
    """Per outcome: prevalence among high-mileage runners and sedentary persons and their gap,
    each with its 95% interval (Wilson's for a percentage, Newcombe's for the gap)."""
    sides = (("exposed", high_runner()), ("baseline", sedentary()))
    aggs = [
        agg.alias(f"{side}_{what}_{o}")
        for side, inside in sides for o in GAP_OUTCOMES
        for what, agg in (("n", F.count(F.when(inside, F.col(o)))), ("sum", F.coalesce(F.sum(F.when(inside, F.col(o))), F.lit(0))))
    ]
    rows = [F.struct(F.lit(o).alias("outcome"), *[F.col(f"{side}_{w}_{o}").alias(f"{side}_{w}") for side, _ in sides for w in ("n", "sum")]) for o in GAP_OUTCOMES]
    out = featured.agg(*aggs).select(F.inline(F.array(*rows)))
    for side, _ in sides:
        n, positive = F.col(f"{side}_n"), F.col(f"{side}_sum")
        out = out.withColumns({
            f"{side}_pct": F.when(n > 0, 100.0 * positive / n), f"{side}_low": wilson(positive, n, -1), f"{side}_high": wilson(positive, n, 1),
        })
    e, b = F.col("exposed_pct"), F.col("baseline_pct")
    gap = e - b
    return out.select(
        "outcome", "exposed_n", "exposed_pct", "exposed_low", "exposed_high", "baseline_n", "baseline_pct", "baseline_low", "baseline_high",
        gap.alias("difference_pp"),
        (gap - F.sqrt(F.pow(e - F.col("exposed_low"), 2) + F.pow(F.col("baseline_high") - b, 2))).alias("difference_low"),
        (gap + F.sqrt(F.pow(F.col("exposed_high") - e, 2) + F.pow(b - F.col("baseline_low"), 2))).alias("difference_high"),
    )


def diet_effects(featured: DataFrame) -> DataFrame:
    """Per activity category, diet flag and outcome: how much more common the outcome is with
    the flag, and how that difference changes against sedentary persons. Always every row."""
    aggs = {
        f"{what}_{flag}_{o}_{value}": agg
        for flag in DIET_FLAGS for o in DIET_OUTCOMES for value in (0, 1)
        for what, agg in (("n", F.count(F.when(F.col(flag) == value, F.col(o)))), ("pct", 100.0 * F.avg(F.when(F.col(flag) == value, F.col(o)))))
    }
    counted = featured.groupBy("runner_cat").agg(*[agg.alias(name) for name, agg in aggs.items()])
    every = featured.sparkSession.createDataFrame([(c,) for c in CATEGORIES], "runner_cat string")
    rows = [
        F.struct(
            F.lit(flag).alias("diet_flag"), F.lit(o).alias("outcome"),
            *[F.coalesce(F.col(f"n_{flag}_{o}_{v}"), F.lit(0)).alias(name) for name, v in (("n_poor", 1), ("n_good", 0))],
            *[F.col(f"pct_{flag}_{o}_{v}").alias(name) for name, v in (("poor_pct", 1), ("good_pct", 0))],
        )
        for flag in DIET_FLAGS for o in DIET_OUTCOMES
    ]
    out = every.join(counted, "runner_cat", "left").select("runner_cat", F.inline(F.array(*rows)))
    out = out.withColumn("difference_pp", F.col("poor_pct") - F.col("good_pct"))
    of_sedentary = F.max(F.when(F.col("runner_cat") == CATEGORIES[0], F.col("difference_pp"))).over(Window.partitionBy("diet_flag", "outcome"))
    return out.withColumn("change_pp", F.col("difference_pp") - of_sedentary)


def subgroup_prevalence_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's headline gaps with 95% confidence intervals."""
    return prevalence_gaps(study_for(spark, data_dir).featured)


def diet_effect_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """How running changes the link between diet and disease."""
    return diet_effects(study_for(spark, data_dir).featured)
