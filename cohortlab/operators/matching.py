"""Matching exposed persons with controls of nearly the same score, each person used once.

The closest pair is taken first, then the closest of those left, as long as they differ by no
more than a caliper. Only neighbours on the line of scores can be the closest pair, so a task
keeps a queue of neighbours. The line is cut into ranges of a bounded number of persons, which
are matched side by side; persons at a cut may lose a partner beyond it. A range that holds more,
because many share its scores, is dealt into parts by person.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def closest_pairs(ids: np.ndarray, exposed: np.ndarray, scores: np.ndarray, caliper: float) -> list[tuple[int, int]]:
    """(exposed id, control id) of each pair. Persons of equal scores are met in order of id."""
    order = np.lexsort((ids, scores))
    ids, exposed, scores = ids[order].tolist(), exposed[order].tolist(), scores[order].tolist()
    after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    queue: list[tuple] = []

    def meet(i: int, j: int) -> None:
        if 0 <= i and j < len(ids) and exposed[i] != exposed[j] and scores[j] - scores[i] <= caliper:
            case, control = (i, j) if exposed[i] else (j, i)
            heapq.heappush(queue, (scores[j] - scores[i], ids[case], ids[control], i, j))

    for i in range(len(ids) - 1):
        meet(i, i + 1)
    pairs, gone = [], [False] * len(ids)
    while queue:
        _, case, control, i, j = heapq.heappop(queue)
        if gone[i] or gone[j]:
            continue
        gone[i] = gone[j] = True
        pairs.append((case, control))
        left, right = before[i], after[j]
        if left >= 0:
            after[left] = right
        if right < len(ids):
            before[right] = left
        meet(left, right)
    return pairs


def matched_pairs(persons: DataFrame, exposed: str, score: str, caliper: float, most: int = 50_000, key: str = "person_id") -> DataFrame:
    """(exposed_id, control_id) of matched persons; nobody is in two pairs.

    ``persons`` has one row per ``key``, whether they are ``exposed`` (boolean) and a ``score``;
    rows that lack one are left out. A range has about ``most`` persons.
    """
    rows = persons.select(F.col(key).cast("long").alias("id"), F.col(exposed).alias("exposed"), F.col(score).cast("double").alias("score")).dropna()
    ranges = -(-rows.count() // most)
    cuts = rows.approxQuantile("score", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    placed = rows.withColumn("range", F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda c: c < F.col("score"))) if cuts else F.lit(0))
    parts = placed.groupBy("range").agg(F.ceil(F.count("*") / (2 * most)).cast("int").alias("parts"))
    dealt = placed.join(parts, "range").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))

    def match(group: pa.Table) -> pa.Table:
        pairs = closest_pairs(*(group.column(c).to_numpy() for c in ("id", "exposed", "score")), caliper)
        cases, controls = zip(*pairs) if pairs else ((), ())
        return pa.table({"exposed_id": pa.array(cases, pa.int64()), "control_id": pa.array(controls, pa.int64())})

    return dealt.groupBy("range", "part").applyInArrow(match, "exposed_id long, control_id long")
