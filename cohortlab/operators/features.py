"""Derived columns of the study, added in single projections.

``featurize`` adds all of the study's categories, flags, the lifestyle score and log
measures in one ``withColumns``, so Catalyst collapses them into the scan's projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions import columns as C
from cohortlab.functions import study as S

FEATURE_COLUMNS = (
    "obese", "htn", "runner_cat", "bmi_cat",
    "flag_short_sleep", "flag_high_stress", "flag_high_sugar", "flag_low_fiber",
    "lifestyle_score", "log_weekly_km", "log_calories", "log_sodium",
)


def featurize(cohort: DataFrame) -> DataFrame:
    """Add obese, htn, runner_cat, bmi_cat, four lifestyle flags, lifestyle_score and three logs."""
    return cohort.withColumns(
        {
            "obese": S.obese(),
            "htn": S.htn(),
            "runner_cat": S.runner_cat(),
            "bmi_cat": S.bmi_cat(),
            **S.threshold_flags(),
            "lifestyle_score": S.lifestyle_score(),
            **S.log_features(),
        }
    )


def gate_columns(df: DataFrame, flag: str, cols: Sequence[str], fill: float = 0.0) -> DataFrame:
    """Keep ``cols`` where ``flag`` is 1 and set them to ``fill`` elsewhere."""
    return df.withColumns({c: C.gate(c, flag, fill) for c in cols})


def with_risk_scores(df: DataFrame) -> DataFrame:
    """Add the fixed-formula diabetes and kidney-risk probabilities and labels.

    The kidney formula uses the hypertension flag, which is derived when absent.
    """
    if "htn" not in df.columns:
        df = df.withColumn("htn", S.htn())
    df = df.withColumn("dm_prob", S.diabetes_prob()).withColumn("ckd_prob", S.ckd_prob())
    return df.withColumns(
        {
            "dm_label": S.label_above("dm_prob", P.DIABETES_CUTOFF),
            "ckd_label": S.label_above("ckd_prob", P.CKD_CUTOFF),
        }
    )


def model_row_ok(features: Sequence[str] = P.MODEL_FEATURES, label: str | None = P.LABEL):
    """True when every feature, and the label if named, is present and not NaN."""
    ok = F.lit(True) if label is None else F.col(label).isNotNull()
    for f in features:
        ok = ok & ~C.is_missing(f)
    return ok


def model_rows(featured: DataFrame, features: Sequence[str] = P.MODEL_FEATURES, label: str = P.LABEL, key: str = "person_id") -> DataFrame:
    """Rows whose label and features are all present and not NaN; features as double."""
    cols = [F.col(f).cast("double").alias(f) for f in features]
    return featured.where(model_row_ok(features, label)).select(F.col(key), *cols, F.col(label))
