"""Declared schemas of the raw tables. Inputs are bound to these by name and type."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cohortlab import presets as P


def _f(name, dtype):
    return StructField(name, dtype, True)


def _measures(with_ckd: bool) -> list[StructField]:
    fields = [_f("age", DoubleType()), _f("sex", IntegerType()), _f("pir", DoubleType()), _f("is_runner", IntegerType())]
    fields += [_f(m, DoubleType()) for m in P.MEASURES if m not in ("age", "pir")]
    fields.append(_f("diabetes_risk", IntegerType()))
    if with_ckd:
        fields.append(_f("ckd_risk", IntegerType()))
    return fields


SURVEY_SUBMISSIONS = StructType(
    [
        _f("submission_id", LongType()),
        _f("person_id", LongType()),
        _f("site_code", StringType()),
        _f("form_version", StringType()),
        _f("measured_at", TimestampType()),
        _f("received_at", TimestampType()),
        *_measures(with_ckd=True),
        _f("notes", StringType()),
    ]
)

COLLECTION_SITES = StructType(
    [
        _f("site_code", StringType()),
        _f("site_name", StringType()),
        _f("region", StringType()),
        _f("opened_on", DateType()),
        _f("active", BooleanType()),
        _f("capacity", IntegerType()),
    ]
)

INTAKE_REQUESTS = StructType(
    [
        _f("request_id", LongType()),
        _f("person_id", LongType()),
        _f("site_code", StringType()),
        _f("channel", StringType()),
        _f("measured_at", TimestampType()),
        _f("requested_at", TimestampType()),
        *_measures(with_ckd=False),
    ]
)

FOLLOWUP_OUTCOMES = StructType(
    [
        _f("followup_id", LongType()),
        _f("person_id", LongType()),
        _f("observed_at", TimestampType()),
        _f("source", StringType()),
        _f("egfr", DoubleType()),
        _f("ckd_confirmed", IntegerType()),
    ]
)

# Columns of the cohort table: a person's latest accepted form, in order.
COHORT_COLUMNS = (
    "person_id", "submission_id", "site_code", "measured_at", "received_at",
    "age", "sex", "pir", "is_runner", *[m for m in P.MEASURES if m not in ("age", "pir")],
    "diabetes_risk", "ckd_risk",
)

TABLES = {
    "survey_submissions": SURVEY_SUBMISSIONS,
    "collection_sites": COLLECTION_SITES,
    "intake_requests": INTAKE_REQUESTS,
    "followup_outcomes": FOLLOWUP_OUTCOMES,
}
