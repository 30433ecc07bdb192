"""Exact nearest vectors by inner product, with vector-approximation files.

Vectors are dealt into pages. A page keeps, beside its exact vectors, a small approximation:
each component's cell, a few bits wide. Queries scan the cells first: a cell's lower edges give
an inner product that the true one can exceed only by a margin known for each query. The exact
vectors are then read in the order of their bounds, until no unread vector can enter the best
``k``. Each page answers with its own best ``k`` per query, and the best of those are the result.

Queries meet the pages in blocks, so a task holds one page and one block of queries, however
many of either there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Settings:
    """``k`` results a query; components are rounded down in steps of 1 / ``scale``. A page has
    about ``page`` vectors, each component in one of ``cells`` cells, and meets about
    ``block`` queries at once."""

    k: int = 5
    scale: int = 256
    page: int = 8192
    cells: int = 64
    block: int = 8192


def distinct_vectors(rows: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer vectors of the rows; of rows that share an id, the smallest vector stays."""
    ids = rows.column("id").to_numpy()
    values = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = np.floor(scale * values.astype(np.float64)).astype(np.int64).reshape(len(ids), len(values) // max(1, len(ids)))
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        ids, vectors = ids[order], vectors[order]
        first = np.r_[True, ids[1:] != ids[:-1]]
        ids, vectors = ids[first], vectors[first]
    return ids, vectors


class Page:
    """Vectors of one page and the cells that approximate them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, cells: int):
        self.ids, self.vectors = ids, vectors
        self.low = vectors.min(initial=0)
        self.width = max(1, -(-int(vectors.max(initial=0) - self.low + 1) // cells))
        self.cells = ((vectors - self.low) // self.width).astype(np.min_scalar_type(cells))

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inner products with the lower edges of the cells, and how far the true ones may lie
        below and above them."""
        edges = self.cells * float(self.width) + self.low
        positive, negative = np.maximum(queries, 0).sum(axis=1), np.minimum(queries, 0).sum(axis=1)
        rounding = np.abs(queries).sum(axis=1) * float(np.abs(edges).max(initial=0)) * 2.0**-50
        return (
            queries.astype(np.float64) @ edges.T,
            (1 - self.width) * negative + rounding, (self.width - 1) * positive + rounding,
        )

    def nearest(self, query: np.ndarray, product: np.ndarray, below: float, above: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best vectors, ties to the smaller id.

        ``product`` is -inf for vectors that take no part.
        """
        least = np.partition(product, -k)[-k] if len(product) > k else -np.inf
        open_ = np.flatnonzero((product > -np.inf) & (product + above >= least - below))
        open_ = open_[np.argsort(-product[open_], kind="stable")]
        best, scores = open_[:0], np.zeros(0, np.int64)
        start, step = 0, 4 * k
        while start < len(open_) and (len(best) < k or product[open_[start]] + above >= scores[-1]):
            read = open_[start : start + step]
            best, scores = np.r_[best, read], np.r_[scores, self.vectors[read] @ query]
            order = np.lexsort((self.ids[best], -scores))[:k]
            best, scores = best[order], scores[order]
            start, step = start + step, 2 * step
        return best, scores


def search_page(rows: pa.Table, queries: pa.Table, settings: Settings) -> pa.Table:
    """Each query's best vectors of one page, its own id left out."""
    page = Page(*distinct_vectors(rows, settings.scale), settings.cells)
    ids, wanted = distinct_vectors(queries, settings.scale)
    found = []
    for start in range(0, len(ids) if len(page.ids) else 0, 256):
        part = slice(start, start + 256)
        products, below, above = page.bounds(wanted[part])
        products[ids[part, None] == page.ids] = -np.inf
        for i, query in enumerate(wanted[part]):
            best, scores = page.nearest(query, products[i], below[i], above[i], settings.k)
            found.append((np.full(len(best), ids[start + i]), page.ids[best], scores))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(c, pa.int64()) for c in columns))))


def complete_vectors(rows: DataFrame, id: str, vector: str) -> DataFrame:
    """(id, vector, size) of the rows that have an id and only finite components."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(id).isNotNull() & value.isNotNull() & finite).select(
        F.col(id).cast("long").alias("id"), value.alias("vector"), F.size(value).alias("size")
    )


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, settings: Settings = Settings(), id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the greatest inner products.

    Both tables hold an id and an array of numbers. A query is compared with every vector of
    its length under another id; ties go to the smaller vec_id, and a query with fewer vectors
    to compare with has fewer results. Rows without an id, without a vector or with a null or
    non-finite component take no part. Rows that repeat an id count once, as the smallest of
    their vectors. Scores must fit into 64 bits. An empty table gives an empty result.
    """
    pages = max(1, -(-vectors.count() // settings.page))
    blocks = max(1, -(-queries.count() // settings.block))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    paged = complete_vectors(vectors, id, vector).withColumn("page", part(pages)).withColumn("block", each(blocks))
    asked = complete_vectors(queries, id, vector).withColumn("block", part(blocks)).withColumn("page", each(pages))

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        return search_page(rows, wanted, settings)

    keys = ("size", "page", "block")
    found = paged.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= settings.k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest of all embeddings for each embedding whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
