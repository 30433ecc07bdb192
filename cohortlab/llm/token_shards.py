"""Token sequences stored in training order.

Sequences of a fixed length get dense numbers, and a keyed permutation, a Feistel network
whose out-of-range values are encrypted again until they fall in range (cycle-walking), turns
each number into the sequence's slot. Slots are cut into shards of a fixed number of
sequences; within a shard every sequence takes the same number of bytes. So the place of any
slot is arithmetic, a reader goes through shards in sequence, and training resumes at a slot
without reading what comes before it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.byte_pairs import PATTERN, RANK_FILE, read_ranks
from cohortlab.llm.text import documents, map_chunks, stored
from cohortlab.sources.storage import new_run_folder


@dataclass(frozen=True)
class Layout:
    """``length`` tokens a sequence, ``per_shard`` sequences a shard, two bytes a token (little
    endian). ``end`` closes every text and fills its last sequence."""

    length: int = 512
    per_shard: int = 256
    end: int = 50256
    key: int = 20240229

    @property
    def stride(self) -> int:
        return 2 * self.length

    def place(self, slot: int) -> tuple[int, int]:
        """(shard, first byte) of a slot."""
        return slot // self.per_shard, slot % self.per_shard * self.stride


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    x = (x + np.uint64(key & 2**64 - 1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def slots(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Slot of each number 0 ... size - 1, by the permutation of that range that ``key`` picks."""
    half = np.uint64(max(1, (max(1, size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for i in range(1, 5):
            left, right = right, left ^ (_mixed(right, key * i) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _cut(ranks, layout: Layout) -> Callable:
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
    task, row = TaskContext.get().partitionId(), 0

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        nonlocal row
        docs, parts, tokens = [], [], []
        for doc, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
            if not text:
                continue
            raw = np.append(encoding.encode_to_numpy(text, disallowed_special=()), layout.end).astype("<u2").tobytes()
            pieces = [raw[i : i + layout.stride] for i in range(0, len(raw), layout.stride)]
            docs += [doc] * len(pieces)
            parts += range(len(pieces))
            tokens += pieces
        first, row = row, row + len(docs)
        return pa.RecordBatch.from_arrays(
            [pa.array(docs, pa.int64()), pa.array(parts, pa.int32()), pa.array([task] * len(docs), pa.int32()), pa.array(range(first, row), pa.int64()), pa.array(tokens, pa.binary())],
            ["doc_id", "part", "task", "row", "tokens"],
        )

    return work


def token_sequences(docs: DataFrame, ranks: dict[bytes, int], layout: Layout = Layout()) -> DataFrame:
    """(doc_id, part, number, tokens) of each text of ``docs`` (doc_id, text), stored once.

    ``number`` is dense from 0. Null and empty texts have no sequence.
    """
    if max(layout.end, *ranks.values()) >= 1 << 16:
        raise ValueError("token ids need to fit two bytes")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    cut = map_chunks(docs.select(F.col("doc_id").cast("long"), "text"), partial(_cut, shared, layout), "doc_id long, part int, task int, row long, tokens binary")
    cut = stored(cut, "sequences")
    # One row per task of the step before; their running sum makes the numbers dense.
    tasks = cut.groupBy("task").agg(F.count("*").alias("n"))
    offsets = tasks.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("offset"))
    return cut.join(F.broadcast(offsets), "task").select("doc_id", "part", (F.col("offset") + F.col("row")).alias("number"), "tokens")


def _packed(layout: Layout) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    filler = np.uint16(layout.end).astype("<u2").tobytes()

    def shard(number: int, rows: list[tuple]) -> pa.RecordBatch:
        payload = b"".join(tokens + filler * ((layout.stride - len(tokens)) // 2) for *_, tokens in rows)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([number], pa.int64()), pa.array([number * layout.per_shard], pa.int64()), pa.array([len(rows)], pa.int32()),
                pa.array([[doc for doc, _, _ in rows]], pa.list_(pa.int64())), pa.array([[part for _, part, _ in rows]], pa.list_(pa.int32())),
                pa.array([payload], pa.binary()),
            ],
            ["shard", "first_slot", "n_sequences", "doc_ids", "parts", "tokens"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for slot, *row in zip(*(batch.column(c).to_pylist() for c in ("slot", "doc_id", "part", "tokens"))):
                if slot // layout.per_shard != current:
                    if rows:
                        yield shard(current, rows)
                    current, rows = slot // layout.per_shard, []
                rows.append(tuple(row))
        if rows:
            yield shard(current, rows)

    return run


def training_shards(sequences: DataFrame, layout: Layout = Layout(), path: str | None = None) -> DataFrame:
    """Write one row per shard, its sequences in the order of their slots, and read the table back.

    The table goes to ``path``, which must not exist yet, or to a fresh folder below the shared
    checkpoint folder, so reading from a slot on never shuffles or packs again.
    ``tokens`` holds ``n_sequences`` sequences of ``layout.stride`` bytes; ``doc_ids`` and
    ``parts`` tell where each comes from. Slots are spread evenly by the permutation, so the
    range of shards that a partition writes is known without sampling. Only the last shard
    may be short. No sequence gives no shard.
    """
    spark = sequences.sparkSession
    size = sequences.count()
    shards = -(-size // layout.per_shard)
    partitions = max(1, min(shards, int(spark.conf.get("spark.sql.shuffle.partitions"))))

    @F.pandas_udf("long")
    def slot_of(number: pd.Series) -> pd.Series:
        return pd.Series(slots(number.to_numpy(), size, layout.key))

    placed = sequences.withColumn("slot", slot_of("number")).select("slot", "doc_id", "part", "tokens")
    span = -(-max(1, shards) // partitions) * layout.per_shard
    dealt = placed.repartitionById(partitions, F.floor(F.col("slot") / span).cast("int")).sortWithinPartitions("slot")
    packed = dealt.mapInArrow(_packed(layout), "shard long, first_slot long, n_sequences int, doc_ids array<long>, parts array<int>, tokens binary")
    path = path or new_run_folder(spark, "shards")
    packed.write.parquet(path, compression="zstd")
    return spark.read.schema(packed.schema).parquet(path)


def tokens_from(shards: DataFrame, slot: int, layout: Layout = Layout()) -> DataFrame:
    """The shards to read from ``slot`` on, in order; the first is cut to start at the slot."""
    shard, offset = layout.place(slot)
    cut = F.when(F.col("shard") == shard, F.expr(f"substring(tokens, {offset + 1})")).otherwise(F.col("tokens"))
    return shards.where(F.col("shard") >= shard).select("shard", cut.alias("tokens")).orderBy("shard")


def document_training_shards(spark: SparkSession, data_dir: str, ranks_path: str | None = None, path: str | None = None) -> DataFrame:
    """All documents as token sequences in training order, written to ``path`` or a fresh folder.

    ``ranks_path`` defaults to the rank file in the folder TOKENIZER_DIR names.
    """
    ranks = read_ranks(spark, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return training_shards(token_sequences(documents(spark, data_dir, "doc_id", "text"), ranks), path=path)
