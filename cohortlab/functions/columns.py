"""Column expressions of the study: bands, flags, clamps and linear or logistic scores.

Each function returns a ``Column`` built from Spark's own functions, so it stays inside
whole-stage code generation. Missing values propagate: a null or NaN input gives null,
rather than falling through to the last label of a ``when`` chain.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: ColumnOrName) -> Column:
    """True for null or NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def missing_to_null(c: ColumnOrName) -> Column:
    """The value, with NaN turned into null."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def band(c: ColumnOrName, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by ascending upper bounds: below ``edges[i]`` gives ``labels[i]``, else the last label.

    Null or NaN gives null.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs one more label than edges")
    c = col(c)
    expr = F.when(is_missing(c), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(c < F.lit(float(edge)), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def activity_category(
    km: ColumnOrName, edges: Sequence[float], zero_label: str, labels: Sequence[str]
) -> Column:
    """Exactly 0 gives ``zero_label``; otherwise band by ``edges``. A negative value takes the first band."""
    km = col(km)
    expr = F.when(is_missing(km), F.lit(None).cast("string")).when(km == 0, F.lit(zero_label))
    for edge, label in zip(edges, labels):
        expr = expr.when(km < F.lit(float(edge)), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def flag(condition: Column, *inputs: ColumnOrName) -> Column:
    """0/1 integer of a condition; null when any input is null or NaN."""
    missing = None
    for c in inputs:
        m = is_missing(c)
        missing = m if missing is None else (missing | m)
    out = condition.cast("int")
    return out if missing is None else F.when(~missing, out)


def at_least(c: ColumnOrName, cutoff: float) -> Column:
    return flag(col(c) >= F.lit(float(cutoff)), c)


def below(c: ColumnOrName, cutoff: float) -> Column:
    return flag(col(c) < F.lit(float(cutoff)), c)


def above(c: ColumnOrName, cutoff: float) -> Column:
    return flag(col(c) > F.lit(float(cutoff)), c)


def either_at_least(a: ColumnOrName, a_cut: float, b: ColumnOrName, b_cut: float) -> Column:
    """1 when either value reaches its cutoff, even if the other is missing; 0 when both are
    known and below; null otherwise (SQL three-valued OR)."""
    left = missing_to_null(a) >= F.lit(float(a_cut))
    right = missing_to_null(b) >= F.lit(float(b_cut))
    return (left | right).cast("int")


def clamp(c: ColumnOrName, low: float | None, high: float | None) -> Column:
    """Clip to a closed range; null or NaN gives null."""
    c = col(c)
    out = c
    if low is not None:
        out = F.greatest(F.lit(float(low)), out)
    if high is not None:
        out = F.least(F.lit(float(high)), out)
    return F.when(~is_missing(c), out)


def gate(c: ColumnOrName, flag_col: ColumnOrName, fill: float = 0.0) -> Column:
    """Keep the value where the flag is 1; ``fill`` elsewhere, a null flag included."""
    return F.when(col(flag_col) == 1, col(c)).otherwise(F.lit(float(fill)))


def product(a: ColumnOrName, b: ColumnOrName) -> Column:
    return col(a) * col(b)


def cap_by_steps(level: ColumnOrName, years: ColumnOrName, step: float) -> Column:
    """The lesser of level and floor(years / step); null when either is null."""
    level, years = col(level), col(years)
    cap = F.floor(years / F.lit(float(step))).cast("double")
    return F.when(level.isNotNull() & years.isNotNull(), F.least(level, cap))


def linear_score(weights: Mapping[str, float], intercept: float = 0.0) -> Column:
    """intercept + sum of weight * column; any null input gives null."""
    expr = F.lit(float(intercept))
    for name, w in weights.items():
        expr = expr + F.lit(float(w)) * F.col(name)
    return expr


def logistic(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def lifestyle_score(km: ColumnOrName, sleep: ColumnOrName, fiber: ColumnOrName, stress: ColumnOrName) -> Column:
    """km/20 + (sleep - 5) + fiber/10 - stress/5, clipped to 0-10; null when any input is missing."""
    raw = col(km) / 20.0 + (col(sleep) - 5.0) + col(fiber) / 10.0 - col(stress) / 5.0
    missing = is_missing(km) | is_missing(sleep) | is_missing(fiber) | is_missing(stress)
    return F.when(~missing, F.least(F.lit(10.0), F.greatest(F.lit(0.0), raw)))


def ln(c: ColumnOrName) -> Column:
    """Natural log; null for a non-positive argument."""
    return F.log(col(c))


def ln1p(c: ColumnOrName) -> Column:
    """ln(1 + x); null at or below -1."""
    return F.log1p(col(c))


# White space trimmed from codes: every character Unicode counts as white space, the
# non-breaking and the ideographic space included. None lies beyond U+3000.
WHITE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def canonical_code(c: ColumnOrName) -> Column:
    """Trim white space (tabs and non-breaking spaces included) and upper-case; empty becomes null.

    Full Unicode upper-casing is costly per row, and most codes arrive upper-case already,
    so it runs only on codes holding something other than capitals and digits.
    """
    trimmed = F.btrim(col(c), F.lit(WHITE_SPACE))
    upper = F.when(trimmed.rlike("^[A-Z0-9]*$"), trimmed).otherwise(F.upper(trimmed))
    return F.when(F.length(trimmed) > 0, upper)


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(micros_per_day)).cast("int"))


def utc_month(ts: ColumnOrName) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
