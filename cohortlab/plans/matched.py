"""High-mileage runners beside sedentary persons who are otherwise alike.

The plain gap between both groups also reflects that runners differ in age, income, sleep, stress
and diet. Here each runner is compared with one sedentary person who was as likely to be one.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.operators import features as feats
from cohortlab.operators import matching, modeling
from cohortlab.plans.study import study_for
from cohortlab.sources import tables
from cohortlab.sources.storage import new_run_folder

ALIKE_IN = ("age", "sex", "pir", "sleep_hrs", "stress_score", "sugar_g", "fiber_g", "sodium_mg")
OUTCOMES = ("ckd_risk", "diabetes_risk", "obese")
CALIPER = 0.2


def with_log_odds(persons: DataFrame, exposed: str, measures: tuple[str, ...] = ALIKE_IN) -> DataFrame:
    """Add ``log_odds`` of being exposed, by an unpenalized logistic regression on ``measures``."""
    rows = modeling.assembler(measures).transform(persons.withColumn("label", F.col(exposed).cast("double")))
    modeling.check_two_classes(rows, "label")
    scaled = StandardScaler(inputCol=modeling.RAW, outputCol=modeling.FEATURES, withMean=True, withStd=True).fit(rows).transform(rows)
    model = LogisticRegression(featuresCol=modeling.FEATURES, regParam=0.0, tol=1e-10, maxIter=200).fit(scaled)
    odds = vector_to_array(F.col("rawPrediction")).getItem(1)
    return model.transform(scaled).select(*persons.columns, odds.alias("log_odds"))


def balance(groups: DataFrame, measures: tuple[str, ...] = ALIKE_IN) -> DataFrame:
    """Per ``stage`` and measure: both groups' means and their gap in standard deviations."""
    def one(m: str) -> DataFrame:
        of = lambda f, side: f(F.when(F.col("exposed") == F.lit(side), F.col(m)))
        spread = F.sqrt((of(F.var_samp, True) + of(F.var_samp, False)) / 2)
        gap = (of(F.avg, True) - of(F.avg, False)) / F.nullif(spread, F.lit(0.0))
        return F.struct(F.lit(m).alias("measure"), of(F.avg, True).alias("exposed_mean"), of(F.avg, False).alias("control_mean"), gap.alias("gap_sd"))

    return groups.groupBy("stage").agg(F.array(*map(one, measures)).alias("rows")).select("stage", F.inline("rows"))


def compare_matched(persons: DataFrame, out_dir: str, outcomes: tuple[str, ...] = OUTCOMES, caliper: float = CALIPER) -> DataFrame:
    """Outcomes of matched pairs among ``persons`` (person_id, exposed, the measures, outcomes).

    Writes ``out_dir/pairs`` and ``out_dir/balance``, how alike both groups are in each measure
    before and after matching. The caliper is in sample standard deviations of the log-odds.
    """
    spark = persons.sparkSession
    tables.write_table(with_log_odds(persons, "exposed"), os.path.join(out_dir, "persons"))
    scored = spark.read.parquet(os.path.join(out_dir, "persons"))
    spread = scored.agg(F.stddev_samp("log_odds")).first()[0]
    tables.write_table(matching.matched_pairs(scored, "exposed", "log_odds", caliper * spread), os.path.join(out_dir, "pairs"))
    pairs = spark.read.parquet(os.path.join(out_dir, "pairs"))

    members = pairs.select(F.explode(F.array("exposed_id", "control_id")).alias("person_id"))
    stages = scored.withColumn("stage", F.lit("before")).unionByName(scored.join(members, "person_id").withColumn("stage", F.lit("after")))
    tables.write_table(balance(stages), os.path.join(out_dir, "balance"))

    side = lambda name: scored.select(F.col("person_id").alias(f"{name}_id"), F.struct(*outcomes).alias(name))
    both = pairs.join(side("exposed"), "exposed_id").join(side("control"), "control_id")

    def summary(outcome: str) -> DataFrame:
        case, control = F.col(f"exposed.{outcome}"), F.col(f"control.{outcome}")
        known = case.isNotNull() & control.isNotNull()
        pct = lambda v: 100 * F.avg(F.when(known, v))
        return both.agg(
            F.count(F.when(known, 1)).alias("n_pairs"), pct(case).alias("exposed_pct"), pct(control).alias("control_pct"),
            (pct(case) - pct(control)).alias("difference_pp"),
        ).select(F.lit(outcome).alias("outcome"), "*")

    return reduce(DataFrame.union, map(summary, outcomes))


def matched_runner_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Disease in high-mileage runners and in sedentary persons matched one to one."""
    groups = study_for(spark, data_dir).featured.where((F.col("weekly_km") >= P.HIGH_RUNNER_KM) | (F.col("weekly_km") == 0))
    whole = groups.where(feats.model_row_ok(ALIKE_IN, label=None))
    persons = whole.select("person_id", (F.col("weekly_km") > 0).alias("exposed"), *ALIKE_IN, *OUTCOMES)
    return compare_matched(persons, out_dir or new_run_folder(spark, "matched"))
