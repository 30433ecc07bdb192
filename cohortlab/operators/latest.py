"""Latest row per key, as an aggregate.

The latest row is the maximum of a struct whose leading fields are the ordering columns, so
it is computed with partial aggregation: each map task keeps one row per key before the
shuffle. A key holding a large share of all rows therefore never reaches a single task in
full, unlike a window sorted by key. The operation is idempotent and order-free, which makes
it a merge: the latest of (table union updates) is the upsert of updates into table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null ``key``: the row greatest by ``order_by`` (later fields break ties).

    Returns ``key`` then ``columns`` (by default all columns of ``df`` but the key), in order.
    """
    columns = [c for c in (columns or df.columns) if c != key]
    rest = [c for c in columns if c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])
    agg = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("_latest"))
    return agg.select(F.col(key), *[F.col(f"_latest.{c}").alias(c) for c in columns])


def merge_latest(table: DataFrame, updates: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``table`` by ``key``: a row is replaced only by a later one."""
    return latest_per_key(table.unionByName(updates.select(*table.columns)), key, order_by, table.columns)
