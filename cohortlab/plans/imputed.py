"""The cohort without gaps: missing measures filled several times, and reports that use every person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.operators import features as feats
from cohortlab.operators import imputation
from cohortlab.operators.imputation import Measure
from cohortlab.plans.study import study_for

COPIES = 5


def study_measures() -> list[Measure]:
    """The cohort's measures and codes; running measures are 0 for anyone who doesn't run."""
    codes = [Measure(c, binary=True) for c in P.CODE_COLUMNS]
    gate = lambda m: "is_runner" if m in P.RUNNING_COLUMNS else None
    return codes + [Measure(m, *P.MEASURE_RANGES[m], P.MEASURE_DECIMALS.get(m, 1), gate=gate(m)) for m in P.MEASURES]


def imputed_cohort(cohort: DataFrame, copies: int = COPIES) -> DataFrame:
    """The cohort once per copy, with every gap from age to ckd_risk drawn anew for each.

    Whoever reports running days, distance or pace is a runner, so a missing ``is_runner`` is only
    drawn where all three are missing too.
    """
    runs = (F.greatest(*P.ZERO_OR_RANGE) > 0).cast("int")
    known = cohort.withColumn("is_runner", F.coalesce("is_runner", runs))
    return imputation.impute(known, study_measures(), "person_id", copies, seed=P.STUDY_SEED)


def impute_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five filled copies of the cohort; what differs between them is what the gaps leave open."""
    cohort = study_for(spark, data_dir).cohort
    return imputed_cohort(cohort).select("person_id", "copy", *[c for c in cohort.columns if c != "person_id"])


def imputed_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disease prevalence per activity category over all persons, gaps included.

    Each rate is pooled over the filled copies; its standard error covers what the gaps add, and
    ``missing_share`` says how much of the variance they cause.
    """
    people = feats.featurize(imputed_cohort(study_for(spark, data_dir).cohort))
    rate = lambda o: F.avg(F.col(o).cast("double"))
    rates = people.groupBy("runner_cat", "copy").agg(
        F.count(F.lit(1)).alias("n"), *[rate(o).alias(o) for o in ("ckd_risk", "diabetes_risk", "obese", "htn")]
    )
    long = rates.unpivot(["runner_cat", "copy", "n"], ["ckd_risk", "diabetes_risk", "obese", "htn"], "outcome", "estimate")
    return imputation.pooled(long.withColumn("variance", F.col("estimate") * (1 - F.col("estimate")) / F.col("n")), ["runner_cat", "outcome"])
