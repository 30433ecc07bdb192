"""Document fingerprints that survive edits: context-triggered piecewise hashing.

A rolling hash over seven bytes decides where a text is cut, so an edit moves only the cuts
near it. Each piece gives one character of a signature. The block size, the mean length of a
piece, is the smallest of 3, 6, 12, ... at which a text has at most 64 pieces; signatures at
twice and four times that size come with it, so texts whose lengths differ a few times still
have a size in common. Likeness is one less the share of characters to insert or delete
between two signatures of one block size.
"""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.llm.text import add_columns

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
WINDOW = 7
MOST_PIECES = 64
#: Unrelated signatures have short runs in common by chance; without a longer one they score 0.
COMMON_RUN = 4


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """32-bit hash of the seven bytes that end at each place (fewer at the start)."""
    mixed = data.astype(np.uint32) * np.uint32(2654435761)
    out = mixed.copy()
    for back in range(1, WINDOW):
        out[back:] += mixed[:-back] * np.uint32(pow(69069, back, 1 << 32))
    return (out ^ (out >> np.uint32(15))) * np.uint32(2246822519)


def fingerprint(text: str | None) -> str:
    """``block:signature:signature at twice the block:at four times``.

    Equal texts have equal fingerprints. A null or empty text has ``3:::``.
    """
    raw = (text or "").encode()
    hashed = rolling_hash(np.frombuffer(raw, np.uint8)) if raw else np.zeros(0, np.uint32)
    scaled = (hashed >> np.uint32(8)).astype(np.float32)  # a piece ends where this is below 2**24 / block
    block = 3
    cuts = np.flatnonzero(scaled < 2**24 / block)
    while len(cuts) >= MOST_PIECES:
        block *= 2
        cuts = cuts[scaled[cuts] < 2**24 / block]
    signatures = []
    for size in (block, 2 * block, 4 * block):
        ends = (cuts[scaled[cuts] < 2**24 / size] + 1).tolist()
        if raw and (not ends or ends[-1] < len(raw)):
            ends.append(len(raw))
        signatures.append("".join([_LETTERS[crc32(raw[a:b]) & 63] for a, b in zip([0, *ends], ends)]))
    return ":".join([str(block), *signatures])


def _common_letters(a: str, b: str) -> int:
    """Length of the longest common subsequence, by bit-parallel rows."""
    where: dict[str, int] = {}
    for i, letter in enumerate(a):
        where[letter] = where.get(letter, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for letter in b:
        hit = row & where.get(letter, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def likeness(a: str | None, b: str | None) -> float | None:
    """0 to 1 for two fingerprints; 0 when no block size is common, null for a null one."""
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    (block_a, *signed_a), (block_b, *signed_b) = a.split(":"), b.split(":")
    at_b = {int(block_b) << k: s for k, s in enumerate(signed_b)}
    best = 0.0
    for k, x in enumerate(signed_a):
        y = at_b.get(int(block_a) << k)
        if not x or not y:
            continue
        run = min(COMMON_RUN, len(x), len(y))
        runs = {x[i : i + run] for i in range(len(x) - run + 1)}
        if any(y[i : i + run] in runs for i in range(len(y) - run + 1)):
            best = max(best, 2 * _common_letters(x, y) / (len(x) + len(y)))
        break  # the finest common size tells most
    return best


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Append fingerprints: ``columns`` maps each new column to the text column it is made of."""
    places = [docs.columns.index(c) for c in columns.values()]

    def make() -> Callable:
        def work(rows: pa.RecordBatch) -> list:
            return [[fingerprint(t) for t in rows.column(i).to_pylist()] for i in places]

        return work

    return add_columns(docs, make, ", ".join(f"`{c}` string" for c in columns))


def with_likeness(rows: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Append likenesses: ``columns`` maps each new column to two fingerprint columns."""
    places = [(rows.columns.index(a), rows.columns.index(b)) for a, b in columns.values()]

    def make() -> Callable:
        def work(chunk: pa.RecordBatch) -> list:
            return [[likeness(a, b) for a, b in zip(chunk.column(i).to_pylist(), chunk.column(j).to_pylist())] for i, j in places]

        return work

    return add_columns(rows, make, ", ".join(f"`{c}` double" for c in columns))
