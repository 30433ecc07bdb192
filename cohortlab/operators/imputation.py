"""Multiple imputation: missing measures filled several times with plausible values.

Chained equations: every column with gaps is regressed on all other columns, and each gap is drawn
around its prediction; the next round fits anew on the filled table. Coefficients are drawn too,
so copies differ by all that the table leaves open.

A round is one scan. Tasks fill their rows and return sums of products, from which all regressions
of the round follow; nothing else leaves them. Rows aren't stored between rounds: draws are keyed
by row, copy, round and column, so a task repeats earlier rounds from their coefficients. Measures
are counted in whole units while they are summed, so that sums are exact and the same table gives
the same draws however it is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

UNITS = 1 << 16
_KEY = "_draw_key"


@dataclass(frozen=True)
class Measure:
    """A column to fill: draws lie between ``low`` and ``high``, rounded to ``decimals``.

    A ``binary`` column is 0 or 1. A column with a ``gate`` is 0 wherever that binary column is 0,
    and ``low`` to ``high`` elsewhere. Gates come before the columns they gate.
    """

    name: str
    low: float = 0.0
    high: float = 1.0
    decimals: int = 0
    binary: bool = False
    gate: str | None = None

    def units(self, values: np.ndarray) -> np.ndarray:
        return np.rint((values - self.low) / (self.high - self.low) * UNITS)

    def values(self, units: np.ndarray) -> np.ndarray:
        return np.round(self.low + units / UNITS * (self.high - self.low), self.decimals)


@dataclass(frozen=True)
class Equation:
    """How gaps of one column are drawn in one round: coefficients (constant first) and spread."""

    column: int
    weights: np.ndarray
    spread: float


def mixed(keys: np.ndarray, *salt: int) -> np.ndarray:
    """64 even bits that depend on key and salt alone (splitmix64); salts may be given one after another."""
    x = keys.copy()
    for s in salt:
        x += np.uint64(0x9E3779B97F4A7C15 * (s + 1) % 2**64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x ^= x >> np.uint64(shift)
            x *= np.uint64(factor)
        x ^= x >> np.uint64(31)
    return x


def unit(bits: np.ndarray) -> np.ndarray:
    """Numbers above 0 and below 1 from even bits."""
    return ((bits >> np.uint64(12)).astype(float) + 0.5) / 2.0**52


def uniforms(keys: np.ndarray, *salt: int) -> np.ndarray:
    """Numbers above 0 and below 1 that depend on key and salt alone."""
    return unit(mixed(keys, *salt))


def fill(table: np.ndarray, gaps: np.ndarray, keys: np.ndarray, measures: Sequence[Measure], copy: int, rounds: Sequence[Sequence[Equation]]) -> np.ndarray:
    """One copy of ``table`` (a constant column, then the measures in units) after ``rounds``."""
    table, place = table.copy(), {m.name: i for i, m in enumerate(measures, 1)}
    for number, equations in enumerate(rounds):
        for e in equations:
            rows = np.flatnonzero(gaps[:, e.column])
            if not len(rows):
                continue
            m, first = measures[e.column - 1], uniforms(keys[rows], copy, number, e.column, 0)
            guess = (table[rows] * e.weights).sum(axis=1)
            if m.binary:
                drawn = np.where(first * UNITS < guess, UNITS, 0)
            else:
                turn = np.cos(2 * np.pi * uniforms(keys[rows], copy, number, e.column, 1))
                drawn = m.units(m.values(np.clip(guess + e.spread * np.sqrt(-2 * np.log(first)) * turn, 0, UNITS)))
            if m.gate:
                drawn = np.where(table[rows, place[m.gate]] == 0, m.units(np.zeros(1)), drawn)
            table[rows, e.column] = drawn
    return table


def in_units(batch: pa.RecordBatch, measures: Sequence[Measure]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A batch as (table in units with gaps at 0, where the gaps are, row keys)."""
    table = np.full((batch.num_rows, len(measures) + 1), float(UNITS))
    for i, m in enumerate(measures, 1):
        table[:, i] = m.units(batch.column(m.name).cast(pa.float64()).to_numpy(zero_copy_only=False))
    gaps = np.isnan(table)
    return np.where(gaps, 0.0, table), gaps, batch.column(_KEY).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _products(batches: Iterator[pa.RecordBatch], measures: Sequence[Measure], targets: Sequence[int], chains: Sequence[Sequence]) -> Iterator[pa.RecordBatch]:
    """Per copy and target: sums of products over the rows that the target is fitted on."""
    width, place = len(measures) + 1, {m.name: i for i, m in enumerate(measures, 1)}
    sums = np.zeros((len(chains), len(targets), width, width), dtype=np.int64)
    for batch in batches:
        # Products of values in range stay below 2^33: sums over this many rows are exact as floats.
        for start in range(0, batch.num_rows, 1 << 14):
            table, gaps, keys = in_units(batch.slice(start, 1 << 14), measures)
            for copy, rounds in enumerate(chains):
                filled, whole = fill(table, gaps, keys, measures, copy, rounds), {}
                for t, column in enumerate(targets):
                    gate = measures[column - 1].gate
                    open_ = filled[:, place[gate]] != 0 if gate else np.ones(len(filled), dtype=bool)
                    if gate not in whole:
                        whole[gate] = filled[open_].T @ filled[open_]
                    left_out = filled[open_ & gaps[:, column]]
                    sums[copy, t] += (whole[gate] - left_out.T @ left_out).astype(np.int64)
    if sums.any():
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "total"])


def _equation(products: np.ndarray, column: int, measures: Sequence[Measure], alone: bool, draw: np.random.Generator) -> Equation:
    """The regression of one column with coefficients and spread drawn from their posterior.

    ``alone``, or with fewer values than predictors, the column's own mean and spread.
    """
    n, name = products[0, 0] / UNITS**2, measures[column - 1].name
    weights = np.zeros(len(products))
    if n == 0:
        return Equation(column, weights, 0.0)
    # A gate isn't predicted from what it gates: filled values of those follow from it.
    others = [0] + [i for i, m in enumerate(measures, 1) if i != column and m.gate != name]
    if alone or n <= len(others) + 1:
        others = [0]
    inner, outer = products[np.ix_(others, others)], products[others, column]
    size = np.sqrt(np.maximum(np.diag(inner), 1.0))
    values, vectors = np.linalg.eigh(inner / np.outer(size, size))
    kept = values > 1e-9 * values[-1]
    vectors = vectors[:, kept] / np.sqrt(values[kept]) / size[:, None]
    fitted = vectors @ (vectors.T @ outer)
    left = max(products[column, column] - fitted @ outer, 0.0)
    spread = np.sqrt(left / draw.chisquare(max(n - kept.sum(), 1)))
    weights[others] = fitted + spread * vectors @ draw.standard_normal(kept.sum())
    return Equation(column, weights, float(spread))


def _copies(batches: Iterator[pa.RecordBatch], measures: Sequence[Measure], chains: Sequence[Sequence]) -> Iterator[pa.RecordBatch]:
    """Every row once per copy, with its gaps filled."""
    for batch in batches:
        table, gaps, keys = in_units(batch, measures)
        kept = [n for n in batch.schema.names if n != _KEY]
        filled_columns = {e.column for rounds in chains for equations in rounds for e in equations}
        for copy, rounds in enumerate(chains):
            filled = fill(table, gaps, keys, measures, copy, rounds)
            columns = {n: batch.column(n) for n in kept}
            for i in filled_columns:
                m = measures[i - 1]
                old = columns[m.name]
                new = pa.array(m.values(filled[:, i])).cast(old.type)
                columns[m.name] = pc.if_else(pa.array(gaps[:, i]), new, old)
            columns["copy"] = pa.array(np.full(batch.num_rows, copy + 1, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def impute(df: DataFrame, measures: Sequence[Measure], key: str, copies: int = 5, rounds: int = 5, seed: int = 0) -> DataFrame:
    """``copies`` rows per row of ``df``, numbered from 1 in ``copy``, with the measures' gaps filled.

    Null and NaN are gaps. Values that are present, and other columns, are the same in every copy.
    A column without any value stays null. ``key`` must be unique: rows that share one get the same
    draws where their values agree. ``df`` is scanned once per round, so it should be a stored table.
    """
    present = df.agg(F.count(F.lit(1)), *[F.count(F.nanvl(F.col(m.name).cast("double"), F.lit(None))) for m in measures]).first()
    targets = [i for i in range(1, len(measures) + 1) if 0 < present[i] < present[0]]
    keyed = df.withColumn(_KEY, F.xxhash64(key))
    narrow = keyed.select(_KEY, *[m.name for m in measures])
    width = len(measures) + 1
    chains: list[list[list[Equation]]] = [[] for _ in range(copies)]
    for number in range(rounds + 1 if targets else 0):
        parts = narrow.mapInArrow(partial(_products, measures=measures, targets=targets, chains=chains), "cell long, total long")
        sums = np.zeros(copies * len(targets) * width * width)
        # As many sums as copies x columns^3, whatever the number of rows.
        for cell, total in parts.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(20,0)"))).collect():
            sums[cell] = float(total)
        for copy, products in enumerate(sums.reshape(copies, len(targets), width, width)):
            draws = [np.random.default_rng([seed, copy, number, t]) for t in targets]
            chains[copy].append([_equation(p, t, measures, number == 0, d) for p, t, d in zip(products, targets, draws)])
    schema = StructType([*df.schema.fields, StructField("copy", IntegerType())])
    return keyed.mapInArrow(partial(_copies, measures=measures, chains=chains), schema)


def pooled(estimates: DataFrame, by: Sequence[str], estimate: str = "estimate", variance: str = "variance") -> DataFrame:
    """One estimate per group from those of each copy, by Rubin's rules.

    ``std_error`` covers the spread within and between copies; ``missing_share`` is the part of
    the variance that is due to missing values.
    """
    m, between = F.count(estimate), F.coalesce(F.var_samp(estimate), F.lit(0.0))
    extra = (1 + 1 / m) * between
    total = F.avg(variance) + extra
    return estimates.groupBy(*by).agg(
        F.avg(estimate).alias("estimate"), F.sqrt(total).alias("std_error"),
        F.coalesce(extra / F.nullif(total, F.lit(0.0)), F.lit(0.0)).alias("missing_share"),
    )
