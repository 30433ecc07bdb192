"""Validation of raw forms: every rule a form breaks, as sorted ``rule:column`` reasons.

All rules are evaluated in one projection of built-in expressions, so validation adds no
shuffle. The site check joins a small, size-checked table of known site codes by broadcast;
a hot site therefore costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions import columns as C
from cohortlab.functions import study as S

REASONS = "reasons"
ACCEPTED = "accepted"
SITE = "site"  # canonical, known site code; null when unknown


def known_sites(sites: DataFrame) -> DataFrame:
    """Distinct canonical codes of the site table, as ``site``."""
    return sites.select(C.canonical_code("site_code").alias(SITE)).where(F.col(SITE).isNotNull()).distinct()


def with_site(df: DataFrame, sites: DataFrame, code_col: str = "site_code") -> DataFrame:
    """Add ``site``: the canonical code when it names a known site, else null."""
    lookup = known_sites(sites)
    keyed = df.withColumn("_site_key", C.canonical_code(code_col))
    return keyed.join(lookup, keyed["_site_key"] == lookup[SITE], "left").drop("_site_key")


def checks(
    measures: Sequence[str] = P.MEASURES,
    codes: Sequence[str] = P.CODE_COLUMNS,
    key: str = "person_id",
) -> list[tuple[str, Column]]:
    """Every rule as (``rule:column`` reason, condition that breaks it), sorted by reason.

    Rules: ``missing_person`` (null key), ``unknown_site`` (no known canonical site),
    ``bad_code`` (a 0/1 code that is neither null, 0 nor 1) and ``out_of_range`` (a measure
    that is NaN or outside its declared range; null is accepted).
    """
    found: list[tuple[str, Column]] = [
        (f"missing_person:{key}", F.col(key).isNull()),
        ("unknown_site:site_code", F.col(SITE).isNull()),
    ]
    found += [(f"bad_code:{c}", S.bad_code(c)) for c in codes]
    found += [(f"out_of_range:{m}", S.out_of_range(m)) for m in measures]
    return sorted(found, key=lambda item: item[0])


def is_accepted(rules: Sequence[tuple[str, Column]]) -> Column:
    """True when no rule is broken: one code-generated conjunction, no arrays."""
    broken = None
    for _, cond in rules:
        broken = cond if broken is None else (broken | cond)
    return ~broken


def reasons(rules: Sequence[tuple[str, Column]]) -> Column:
    """Sorted ``rule:column`` strings of every broken rule; empty when none is.

    The rules come sorted, and ``concat_ws`` skips the nulls of unbroken rules, so the
    array is built in order without sorting or filtering per row.
    """
    joined = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))


def validate(
    df: DataFrame,
    sites: DataFrame,
    codes: Sequence[str] = P.CODE_COLUMNS,
) -> DataFrame:
    """Add ``site`` and ``accepted``; rejected rows get their ``reasons`` from :func:`rejected`."""
    return with_site(df, sites).withColumn(ACCEPTED, is_accepted(checks(codes=codes)))


def accepted(validated: DataFrame) -> DataFrame:
    """Rows breaking no rule, with ``site_code`` replaced by its canonical form."""
    return (
        validated.where(F.col(ACCEPTED))
        .withColumn("site_code", F.col(SITE))
        .drop(SITE, ACCEPTED)
    )


def rejected(validated: DataFrame, id_col: str, time_col: str, codes: Sequence[str] = P.CODE_COLUMNS) -> DataFrame:
    """Each rejected row once per id: id, person, site as received, arrival time and reasons.

    Reasons are derived for rejected rows only, and rows with the same id are copies, so
    only the small rejected share is shuffled.
    """
    return (
        validated.where(~F.col(ACCEPTED))
        .select(id_col, "person_id", "site_code", time_col, reasons(checks(codes=codes)).alias(REASONS))
        .dropDuplicates([id_col])
    )


def rule_counts(quarantine: DataFrame, id_col: str) -> DataFrame:
    """Per rule and column, the number of distinct rejected ids breaking it.

    ``quarantine`` holds one row per id, so a plain count is a distinct count.
    """
    return (
        quarantine.select(F.col(id_col), F.explode(REASONS).alias("_reason"))
        .select(
            F.split("_reason", ":", 2).getItem(0).alias("rule"),
            F.split("_reason", ":", 2).getItem(1).alias("column_name"),
        )
        .groupBy("rule", "column_name")
        .agg(F.count(F.lit(1)).alias("n_forms"))
    )
