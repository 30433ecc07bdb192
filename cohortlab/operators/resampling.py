"""ROC areas and accuracies of many scores at once, with bootstrap copies, from one sort.

A bootstrap copy weighs every row by a Poisson draw keyed by the row's key, so all copies come
from the same pass and scores of the same persons are resampled alike: differences between models
can be read copy by copy. Rows are cut into ranges in the order of their scores. Within a range the
area is added up as rows go by; what leaves it is its first and last score, which may go on in the
neighbouring ranges, and the sum of what lies between. A score that many rows share is spread over
ranges like any other rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.imputation import mixed, unit

CHUNK = 10_000
#: P(X <= k) of a Poisson variable with mean 1.
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
#: The draw that a number's first 16 bits decide, or _OPEN where the later bits matter.
_OPEN = 255
_ENDS = np.searchsorted(_POISSON, np.arange(2**16 + 1) / 2**16)
_DRAWS = np.where(_ENDS[:-1] == _ENDS[1:], _ENDS[:-1], _OPEN).astype(np.uint8)
_SEGMENT = "name string, low double, inner boolean, sums binary"
_AREAS = "name string, copy int, n long, auc double, accuracy double"


def poisson_weights(keys: np.ndarray, copies: int, seed: int) -> np.ndarray:
    """How often each row counts (rows by copies); copy 0 counts every row once."""
    weights = np.ones((copies + 1, len(keys)), np.uint8)
    seeded = mixed(keys, seed)
    for copy in range(1, copies + 1):
        bits = mixed(seeded, copy)
        drawn = _DRAWS.take((bits >> np.uint64(48)).view(np.int64), out=weights[copy], mode="clip")
        still = np.flatnonzero(drawn == _OPEN)
        drawn[still] = np.searchsorted(_POISSON, unit(bits[still]))
    return weights.T


def area(scores: np.ndarray, positive: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighed pairs of a positive and a lower negative row in each copy, ties half; ``scores`` rise."""
    ups, downs = np.flatnonzero(positive), np.flatnonzero(~positive)
    below = np.zeros((weights.shape[1], len(downs) + 1))
    np.cumsum(weights.T.take(downs, axis=1), axis=1, out=below[:, 1:])
    lower, upto = (np.searchsorted(scores[downs], scores[ups], side) for side in ("left", "right"))
    return np.array([w @ (b[lower] + b[upto]) for w, b in zip(weights.T.take(ups, axis=1).astype(float), below)]) / 2


def append(total: np.ndarray, sums: np.ndarray) -> None:
    """Add the sums of higher scores to ``total``: positives, negatives, hits and area of each copy."""
    total[3] += sums[3] + sums[0] * total[1]
    total[:3] += sums[:3]


def with_own_area(sums: np.ndarray) -> np.ndarray:
    """The sums of a single score, whose rows are all tied."""
    return np.vstack([sums, sums[0] * sums[1] / 2])


class Stretch:
    """Consecutive scores of one ROC curve. Sums hold positives, negatives and hits of each copy."""

    def __init__(self, name: str):
        self.name = name
        self.first: tuple[float, np.ndarray] | None = None
        self.last: tuple[float, np.ndarray] | None = None
        self.inner: tuple[float, np.ndarray] | None = None

    def add(self, scores: np.ndarray, positive: np.ndarray, hit: np.ndarray, weights: np.ndarray) -> None:
        """Go on with rows in the order of their scores, none below those added before."""
        marks = np.stack([positive, ~positive, hit]).astype(np.float32)
        sums = lambda rows: (marks[:, rows] @ weights[rows].astype(np.float32)).astype(float)
        start, end = np.searchsorted(scores, scores[0], "right"), np.searchsorted(scores, scores[-1], "left")
        self._add_score(scores[0], sums(slice(0, start)))
        if start < end:
            self._close_last()
            rows = slice(start, end)
            self._add_inner(scores[start], np.vstack([sums(rows), area(scores[rows], positive[rows], weights[rows])]))
        if start <= end:
            self._add_score(scores[-1], sums(slice(end, None)))

    def _add_score(self, score: float, sums: np.ndarray) -> None:
        if self.last and self.last[0] == score:
            sums += self.last[1]
        else:
            self._close_last()
        self.last = score, sums

    def _close_last(self) -> None:
        if self.last and not self.first:
            self.first = self.last
        elif self.last:
            self._add_inner(self.last[0], with_own_area(self.last[1]))
        self.last = None

    def _add_inner(self, low: float, sums: np.ndarray) -> None:
        if not self.inner:
            self.inner = low, np.zeros_like(sums)
        append(self.inner[1], sums)

    def segments(self) -> pa.RecordBatch:
        found = [(s, s is self.inner) for s in (self.first, self.inner, self.last) if s]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([self.name] * len(found)), pa.array([float(s[0]) for s, _ in found]), pa.array([inner for _, inner in found]),
                pa.array([s[1].tobytes() for s, _ in found], pa.binary()),
            ],
            ["name", "low", "inner", "sums"],
        )


def _stretches(copies: int, seed: int, threshold: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current: Stretch | None = None
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK):
            part = batch.slice(start, CHUNK)
            names = part.column(0).to_pylist()
            scores, keys, labels = (part.column(i).to_numpy() for i in (1, 2, 3))
            at = 0
            for name, same in groupby(names):
                rows = slice(at, at := at + len(list(same)))
                if current is None or current.name != name:
                    if current:
                        yield current.segments()
                    current = Stretch(name)
                score, positive = scores[rows], labels[rows] == 1
                current.add(score, positive, positive == (score > threshold), poisson_weights(keys[rows].view(np.uint64), copies, seed))
    if current:
        yield current.segments()


def _joined(copies: int) -> Callable[[pa.Table], pa.Table]:
    """Measures of one curve from its segments."""

    def join(segments: pa.Table) -> pa.Table:
        total = np.zeros((4, copies + 1))
        rows = sorted(segments.select(["low", "inner", "sums"]).to_pylist(), key=lambda r: r["low"])
        for _, same in groupby(rows, key=lambda r: (r["low"], r["inner"])):
            same = list(same)
            sums = sum(np.frombuffer(r["sums"]).reshape(-1, copies + 1) for r in same)
            append(total, sums if same[0]["inner"] else with_own_area(sums))
        positives, negatives, hits, area = total
        n, pairs = positives + negatives, positives * negatives
        return pa.table({
            "name": pa.array([segments.column("name")[0].as_py()] * (copies + 1)),
            "copy": pa.array(range(copies + 1), pa.int32()),
            "n": pa.array(n.astype(np.int64)),
            "auc": pa.array(area / np.where(pairs, pairs, 1), mask=pairs == 0),
            "accuracy": pa.array(hits / np.where(n, n, 1), mask=n == 0),
        })

    return join


def resampled_measures(rows: DataFrame, copies: int = 0, seed: int = 1, threshold: float = 0.5) -> DataFrame:
    """(name, copy, n, auc, accuracy) of each score; copy 0 is the data as they are.

    ``rows`` has ``name`` (which score), ``key`` (whose; an integer), ``label`` (0 or 1) and ``score``;
    rows that lack one are left out. Ties count half. A copy without both classes has a null
    ``auc``. The result doesn't depend on how ``rows`` is partitioned. What a range passes on is
    three rows of ``copies`` sums, however many rows it holds.
    """
    whole = rows.select(
        F.col("name").cast("string"), (F.col("score").cast("double") + F.lit(0.0)).alias("score"), F.col("key").cast("long"), F.col("label").cast("int")
    ).dropna()
    ordered = whole.repartitionByRange("name", "score", "key").sortWithinPartitions("name", "score")
    return ordered.mapInArrow(partial(_stretches, copies, seed, threshold), _SEGMENT).groupBy("name").applyInArrow(_joined(copies), _AREAS)
