"""Near-duplicate documents by min-max hashing.

Each document is the set of its distinct word shingles. One hash evaluation per permutation
gives two signature values, the smallest and the largest hashed shingle; bands of the
signature propose candidates. Documents with equal sets are one class from the start, so a
group of copies, however large, costs one signature row. Within each band bucket the smallest
id leads; documents sharing a leader are compared exactly, on full sets, in blocks of bounded
size that all hold the leader. Documents linked to the leader, if only through others, belong
together already, so just those left apart meet the other blocks. Connected components of the
links are the groups of near duplicates.

Two documents with the required similarity miss every common bucket with a probability below
``(1 - similarity ** rows) ** bands``: 3e-6 at 0.8 and 3e-8 at 0.85 with the default
settings.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.graph import connected_components
from cohortlab.llm.joins import possibly_in
from cohortlab.llm.text import WordHashes, documents, map_chunks, shingles, space_words, stored


@dataclass(frozen=True)
class Settings:
    """``similarity`` in percent of the union; ``permutations`` give twice as many values,
    read in bands of ``rows``. Up to about ``block`` documents are compared at once, fewer if they
    have more than ``block_shingles`` shingles."""

    shingle: int = 5
    similarity: int = 80
    permutations: int = 48
    rows: int = 4
    block: int = 256
    block_shingles: int = 4_000_000
    seed: int = 20240229


def permutations(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    draw = rng.integers(1, 2**63, (2, count), dtype=np.uint64)
    return draw[0] | np.uint64(1), draw[1]


def min_max_signature(items: np.ndarray, multiply: np.ndarray, add: np.ndarray) -> np.ndarray:
    """Smallest and largest value of the items under each permutation, side by side."""
    low = np.full(len(multiply), 2**32 - 1, np.uint32)
    high = np.zeros(len(multiply), np.uint32)
    for start in range(0, len(items), 2048):
        hashed = ((items[start : start + 2048, None] * multiply + add) >> np.uint64(32)).astype(np.uint32)
        np.minimum(low, hashed.min(axis=0), out=low)
        np.maximum(high, hashed.max(axis=0), out=high)
    return np.concatenate([low, high])


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` signature values, different for each band."""
    bands = signature.reshape(-1, rows).astype(np.uint64)
    key = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for k in range(rows):
        key = (key ^ (key >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + bands[:, k]
    return (key ^ (key >> np.uint64(32))).view(np.int64)


def _signatures(s: Settings):
    multiply, add = permutations(s.permutations, s.seed)
    hashes = WordHashes()

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        sizes, digests, bands = [], [], []
        for text in rows.column(1).to_pylist():
            items = shingles(hashes.of(space_words(text)), s.shingle)
            sizes.append(len(items))
            digests.append(xxhash.xxh3_128_digest(items.tobytes()) if len(items) else None)
            bands.append(band_keys(min_max_signature(items, multiply, add), s.rows) if len(items) else None)
        return pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "digest", "bands"],
        )

    return work


def _spanning_links(task: pa.Table, s: Settings) -> pa.Table:
    """(member, low): the smallest id that each document of one block is connected with."""
    ids = task.column("member").to_numpy()
    hashes = WordHashes()
    sets = [shingles(hashes.of(space_words(t.as_py())), s.shingle) for t in task.column("text")]
    sizes = np.array([len(x) for x in sets], np.int64)
    if len(sets) == 2:
        common = np.array([[0, 1], [1, 0]]) * len(np.intersect1d(*sets, assume_unique=True))
    else:
        common = np.zeros((len(sets), len(sets)), np.int64)
        if len(sets):
            _, column = np.unique(np.concatenate(sets), return_inverse=True)
            order = np.argsort(column, kind="stable")
            row, column = np.repeat(np.arange(len(sets)), sizes)[order], column[order]
            width = max(1, 4_000_000 // len(sets))
            for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
                part = slice(*np.searchsorted(column, (first, first + width)))
                held = np.zeros((len(sets), width), np.float32)
                held[row[part], column[part] - first] = 1
                common += np.rint(held @ held.T).astype(np.int64)
    linked = (100 * common >= s.similarity * (sizes[:, None] + sizes - common)) & (sizes > 0) & (sizes[:, None] > 0)
    linked |= (ids[:, None] == ids)  # rows that repeat an id are one document
    group = np.full(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    for start in order:
        if group[start] < 0:
            reached, front = linked[start].copy(), linked[start]
            while front.any():
                front = linked[front].any(axis=0) & ~reached
                reached |= front
            group[reached] = start
            group[start] = start
    return pa.table({"member": pa.array(ids, pa.int64()), "low": pa.array(ids[group] if len(ids) else ids, pa.int64())})


def led_members(classes: DataFrame, s: Settings) -> DataFrame:
    """(leader, member, blocks) of each class representative that shares a band bucket.

    Representatives sharing a bucket share its leader, so every candidate pair has a leader in
    common. ``blocks`` tells how many blocks hold the leader's members.
    """
    entries = classes.select("rep", "size", F.explode("bands").alias("key"))
    buckets = entries.groupBy("key").agg(F.min("rep").alias("leader"), F.count("*").alias("n")).where("n > 1")
    led = entries.join(buckets, "key").where("rep != leader").select("leader", F.col("rep").alias("member"), "size").distinct()
    blocks = F.greatest(F.ceil((F.count("*") + 1) / s.block), F.ceil(F.sum("size") / s.block_shingles)).cast("int")
    return led.join(led.groupBy("leader").agg(blocks.alias("blocks")), "leader").select("leader", "member", "blocks")


def _dealt(key: str, parts: str) -> F.Column:
    return F.pmod(F.xxhash64(key), F.col(parts)).cast("int")


def _all(parts: str) -> F.Column:
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))


def compared_links(docs: DataFrame, led: DataFrame, s: Settings) -> DataFrame:
    """Links (a, b) that connect all documents of ``docs`` (doc_id, text) alike under one leader."""
    texts = docs.withColumnRenamed("doc_id", "member")
    keys = ("leader", "i", "j")

    def compare(task: pa.Table) -> pa.Table:
        found = _spanning_links(task, s)
        return found.append_column("leader", pa.array([task.column("leader")[0].as_py()] * len(found), pa.int64()))

    def met(tasks: DataFrame, label: str) -> DataFrame:
        return stored(possibly_in(texts, tasks, "member").join(tasks, "member").groupBy(*keys).applyInArrow(compare, "member long, low long, leader long"), label)

    zero = F.lit(0).alias("i")
    own = led.select("leader", "member", zero, _dealt("member", "blocks").alias("j"))
    leaders = led.select("leader", "blocks").distinct()
    first = met(own.union(leaders.select("leader", "leader", zero, _all("blocks").alias("j"))), "links")

    # Whoever isn't connected with the leader in its own block may still be with someone in another.
    apart = first.where("low != leader").join(leaders.where("blocks > 1"), "leader").select("leader", "member", "blocks").distinct()
    fronts = apart.groupBy("leader").agg(F.ceil(F.count("*") / s.block).cast("int").alias("fronts"))
    left = apart.join(fronts, "leader").select("leader", "member", _dealt("member", "fronts").alias("i"), _all("blocks").alias("j"))
    right = led.join(fronts, "leader").select("leader", "member", _all("fronts").alias("i"), _dealt("member", "blocks").alias("j"))
    second = met(left.union(right).distinct(), "further_links")
    return first.union(second).where("low != member").select(F.col("low").alias("a"), F.col("member").alias("b"))


def near_duplicate_groups(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id reachable over links of the required similarity;
    ``kept`` marks the document of that id. A text that is null, empty or without words has
    no shingles and is linked with nothing. Repeated rows get the same result; rows with one
    doc_id and different texts count as one document. A row without doc_id cannot join a group:
    its component is null and it is kept. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(
        map_chunks(docs, partial(_signatures, settings), "doc_id long, n_shingles long, digest binary, bands array<long>"), "signatures"
    )
    classes = signed.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("rep"), F.any_value("bands").alias("bands"), F.any_value("n_shingles").alias("size"))
    led = stored(led_members(classes, settings), "candidates")
    found = connected_components(compared_links(docs, led, settings))
    named = classes.select("digest", "rep").join(found, F.col("rep") == F.col("node"), "left")
    named = named.select("digest", F.coalesce("component", "rep").alias("found"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return signed.join(named, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id").isNull() | (F.col("doc_id") == component)).alias("kept")
    )


def keyed_by_text(docs: DataFrame) -> DataFrame:
    """(key, row) of each row with a doc_id: one key for each doc_id and text, in doc_id order.

    Where no two texts share an id, the key is the doc_id.
    """
    doc_id, mark = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark")
    named = docs.where("doc_id IS NOT NULL").select(F.struct("*").alias("row"), doc_id, mark)
    if named.groupBy("doc_id").agg(F.min("mark").alias("low"), F.max("mark").alias("high")).where("low != high").isEmpty():
        return named.select(F.col("doc_id").alias("key"), "row")
    # Ids that grow along the sorted partitions; stored, so that every later read sees the same.
    keys = named.select("doc_id", "mark").distinct().orderBy("doc_id", "mark").withColumn("key", F.monotonically_increasing_id())
    return named.join(stored(keys, "text_keys"), ["doc_id", "mark"]).select("key", "row")


def without_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One document of each group of near duplicates, with all columns of ``docs``.

    The document with the smallest doc_id stays; of rows that repeat its id and text, one stays.
    Rows that share an id but differ in text are separate documents. Rows without doc_id and
    documents without words all stay.
    """
    keyed = keyed_by_text(docs)
    judged = near_duplicate_groups(keyed.select(F.col("key").alias("doc_id"), "row.text"), settings)
    gone = judged.groupBy(F.col("doc_id").alias("key")).agg(F.max("kept").alias("stays")).where("NOT stays")
    named = keyed.join(gone, "key", "left_anti").dropDuplicates(["key"])
    return named.select("row.*").unionByName(docs.where("doc_id IS NULL"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: 3-word shingles, 85 percent alike."""
    return near_duplicate_groups(documents(spark, data_dir, "doc_id", "text"), Settings(shingle=3, similarity=85))
