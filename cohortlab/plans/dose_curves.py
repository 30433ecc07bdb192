"""Disease along the weekly distance of runners, as a smooth curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators.splines import dose_curve
from cohortlab.plans.study import study_for


def ckd_dose_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds of kidney-disease risk by weekly distance among runners of equal age, sex and income.

    Distance bands hide where the benefit levels off; the curve and its test of bending show it.
    """
    runners = study_for(spark, data_dir).cohort.where("weekly_km > 0")
    return dose_curve(runners, "weekly_km", "ckd_risk", ("age", "sex", "pir")).withColumnRenamed("dose", "weekly_km")
