"""How far each month's screening requests have moved from the rows the forest was trained on.

The distance between two distributions is the Kolmogorov-Smirnov statistic, computed exactly:
rows are counted per feature, value and month before any shuffle, each feature's values are cut
into ranges, and running counts are taken per range with the totals of earlier ranges added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions import columns as C
from cohortlab.operators import features as feats
from cohortlab.operators.quantiles import bucket_index, quantile_probs
from cohortlab.plans.intake import accepted_requests
from cohortlab.plans.study import study_for
from cohortlab.sources import tables


def distribution_distance(baseline: DataFrame, rows: DataFrame, features: Sequence[str], ranges: int = 16) -> DataFrame:
    """``ks`` per month and feature: the largest gap between the month's and the baseline's share
    of values at or below any point. Months without a value of a feature have no row.

    The gap is largest at a value of the month or just below one, so only those are compared.
    """
    edges = dict(zip(features, baseline.approxQuantile(list(features), quantile_probs(ranges), 0.01)))
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), bucket_index(F.col(f), edges[f]).alias("range"), F.col(f).alias("value")) for f in features])
    columns = [F.col(f).cast("double").alias(f) for f in features]
    both = baseline.select(F.lit(None).cast("date").alias("month"), *columns).unionByName(rows.select("month", *columns))
    counted = both.select("month", F.inline(cells)).where("value IS NOT NULL").groupBy("feature", "range", "value", "month").agg(F.count("*").alias("n"))
    counted = counted.withColumn("n_base", F.when(F.col("month").isNull(), F.col("n")).otherwise(0))

    in_range = Window.partitionBy("feature", "range")
    running = counted.withColumns({
        "base_upto": F.sum("n_base").over(in_range.orderBy("value")),
        "base_here": F.sum("n_base").over(Window.partitionBy("feature", "range", "value")),
        "upto": F.sum("n").over(Window.partitionBy("feature", "range", "month").orderBy("value")),
    }).where("month IS NOT NULL")

    # One row per feature, range and month: their number does not follow the rows'.
    totals = counted.groupBy("feature", "range", "month").agg(F.sum("n").alias("n"), F.sum("n_base").alias("n_base"))
    ordered = Window.partitionBy("feature").orderBy("range")
    base = totals.groupBy("feature", "range").agg(F.sum("n_base").alias("n_base")).select(
        "feature", "range", (F.sum("n_base").over(ordered) - F.col("n_base")).alias("base_before"),
        F.sum("n_base").over(Window.partitionBy("feature")).alias("base_all"),
    )
    monthly = Window.partitionBy("feature", "month")
    months = totals.where("month IS NOT NULL").select(
        "feature", "range", "month", (F.sum("n").over(monthly.orderBy("range")) - F.col("n")).alias("before"), F.sum("n").over(monthly).alias("all")
    )
    placed = running.join(months.join(base, ["feature", "range"]), ["feature", "range", "month"])
    upto, base_upto = F.col("before") + F.col("upto"), F.col("base_before") + F.col("base_upto")
    at = F.abs(upto / F.col("all") - base_upto / F.nullif("base_all", F.lit(0)))
    below = F.abs((upto - F.col("n")) / F.col("all") - (base_upto - F.col("base_here")) / F.nullif("base_all", F.lit(0)))
    return placed.groupBy("month", "feature").agg(F.max(F.greatest(at, below)).alias("ks"))


def drift(baseline: DataFrame, rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per month of ``rows`` and feature: rows, percent missing, shift of the mean in baseline
    standard deviations, and distance between the distributions. Always every feature."""
    stats = baseline.agg(*[F.avg(f).alias(f"mean_{f}") for f in features], *[F.stddev_samp(f).alias(f"sd_{f}") for f in features]).first()
    months = rows.groupBy("month").agg(
        F.count("*").alias("n_requests"), *[F.count(f).alias(f"n_{f}") for f in features], *[F.avg(f).alias(f"mean_{f}") for f in features]
    )
    shifts = {f: (F.col(f"mean_{f}") - F.lit(stats[f"mean_{f}"])) / F.nullif(F.lit(stats[f"sd_{f}"]).cast("double"), F.lit(0.0)) for f in features}
    cells = F.array(*[
        F.struct(F.lit(f).alias("feature"), (100 * (1 - F.col(f"n_{f}") / F.col("n_requests"))).alias("missing_pct"), shifts[f].alias("mean_shift"))
        for f in features
    ])
    wide = months.select("month", "n_requests", F.inline(cells))
    return wide.join(distribution_distance(baseline, rows, features), ["month", "feature"], "left").select(
        "month", "feature", "n_requests", "missing_pct", "mean_shift", "ks"
    )


def intake_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's accepted screening requests against the forest's training rows."""
    study = study_for(spark, data_dir)
    requests = feats.featurize(accepted_requests(tables.intake_requests(spark, data_dir), study.jobs.sites()))
    month = F.trunc(C.utc_date("requested_at"), "month").alias("month")
    return drift(study.train, requests.select(month, *P.MODEL_FEATURES), P.MODEL_FEATURES)
