"""Shared pieces of the text operators: words, bounded Arrow work and stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortlab.sources.storage import new_run_folder

#: Bytes of the widest column handled at once inside a task. It bounds a Python worker's
#: memory; a longer single text is handled alone and whole.
CHUNK_BYTES = 4 << 20


def space_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, as UTF-8 bytes; null has none."""
    return text.encode().lower().split() if text else []


# Every ASCII character but letters and digits becomes a space, and A-Z become a-z. Bytes of
# other characters stay, so they are parts of words.
_ALNUM = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def alnum_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and of any non-ASCII characters."""
    return text.encode().translate(_ALNUM).split() if text else []


class WordHashes(dict):
    """64-bit hash of each word, remembered for up to ``limit`` distinct words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words; fewer words make one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[k : len(words) - size + 1 + k]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * np.uint64(0xD6E8FEB86659FD93))


def row_chunks(batch: pa.RecordBatch, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of about ``limit`` bytes or one row."""
    if not batch.num_rows:
        return
    rows = max(1, int(limit * batch.num_rows / max(1, batch.nbytes)))
    sizes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
            offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
            sizes += np.diff(offsets)
    total, start = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and (total + size > limit or i - start >= max(rows, 4096)):
            yield batch.slice(start, i - start)
            total, start = 0, i
        total += size
    yield batch.slice(start)


def map_chunks(df: DataFrame, make_work: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """Run ``make_work()``, called once per task, over bounded chunks of the rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make_work()
        for batch in batches:
            for rows in row_chunks(batch):
                yield work(rows)

    return df.mapInArrow(run, schema)


def add_columns(df: DataFrame, make_work: Callable[[], Callable[[pa.RecordBatch], list]], added: str) -> DataFrame:
    """Append columns computed from chunks of rows; input columns of the same name are replaced.

    ``make_work()`` gives a function from a chunk to the values of each added column.
    """
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in taken]
    places = [i for i, f in enumerate(df.schema) if f.name.lower() not in taken]
    schema = StructType(kept + list(new))

    def make() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        work, kinds = make_work(), [to_arrow_type(f.dataType) for f in new]

        def one(rows: pa.RecordBatch) -> pa.RecordBatch:
            values = [pa.array(v, k) for v, k in zip(work(rows), kinds, strict=True)]
            return pa.RecordBatch.from_arrays([rows.column(i) for i in places] + values, schema.names)

        return one

    return map_chunks(df, make, schema)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table that several steps read below the shared checkpoint folder and read it back."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark, data_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table of a data folder, with only the named columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(*columns)
