"""Phrases whose words stand together far more often than apart, per language.

Phrases are counted in suffix trees cut off below their third word, split vertically: every
place of the corpus is a suffix, suffixes are dealt into groups by the words they start with so
that each group fits a memory budget, and each group builds its part of the tree by itself.
Leaf totals are the counts of three words, their sums those of two. A first word that would
overfill its group is extended by the second. Tasks merge equal suffixes before they are dealt
out, so a phrase that stands everywhere costs one entry per task.

Words are 64-bit hashes while they are counted; a hash that two words share is noticed and all
words are hashed anew.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.text import documents, row_chunks, stored

#: Stands for the end of a piece; no UTF-8 text holds this byte.
END = b"\xff"
_PIECES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", END * 10)


@dataclass(frozen=True)
class Settings:
    """A phrase needs ``least`` places. It is dropped if a longer one around it holds ``share``
    percent of them. ``top`` phrases are reported per language. ``suffixes`` is the memory
    budget of a group, and of the words a task gathers before it merges them."""

    least: int = 10
    share: int = 50
    top: int = 2000
    suffixes: int = 1_000_000


def words(text: str | None, section: int = 1 << 20) -> Iterator[list[bytes]]:
    """Words between spaces and tabs, A-Z lower-cased, with `END` after every piece.

    A long text comes in sections of about ``section`` bytes, each of whole pieces.
    """
    letters = (text or "").encode().lower().translate(_PIECES)
    start = 0
    while start < len(letters):
        end = letters.find(END, start + section)
        end = len(letters) if end < 0 else end
        yield (letters[start:end].replace(END, b" \xff ") + b" \xff").split()
        start = end


class Hashes(dict):
    """64-bit hashes of one language's words, above 0; 0 is the end of a piece."""

    def __init__(self, lang: str, seed: int, limit: int = 100_000):
        super().__init__({END: 0})
        self.seed, self.limit = xxhash.xxh3_64_intdigest(lang.encode(), seed), limit

    def of(self, word: bytes) -> int:
        return xxhash.xxh3_64_intdigest(word, self.seed) or 1

    def __missing__(self, word: bytes) -> int:
        if len(self) > self.limit:
            self.clear()
            self[END] = 0
        value = self[word] = self.of(word)
        return value


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    for batch in batches:
        for rows in row_chunks(batch):
            for lang, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                for held in words(text):
                    yield lang, held


def _count_words(seed: int, limit: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, lang, word, n) of the words of a task, in parts of about ``limit`` distinct words."""

    def counted() -> pa.RecordBatch:
        rows = [(lang, w, n, hashes[lang].of(w)) for lang, held in found.items() for w, n in held.items() if w != END]
        lang, word, n, ids = zip(*rows) if rows else ((), (), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(lang, pa.string()), pa.array(word, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())],
            ["id", "lang", "word", "n"],
        )

    found: dict[str, Counter[bytes]] = {}
    hashes: dict[str, Hashes] = {}
    for lang, held in _texts(batches):
        hashes.setdefault(lang, Hashes(lang, seed))
        found.setdefault(lang, Counter()).update(held)
        if sum(map(len, found.values())) > limit:
            yield counted()
            found = {}
    yield counted()


def word_counts(texts: DataFrame, settings: Settings) -> tuple[DataFrame, int]:
    """Every word's hash, language and count, and the seed of the hashes."""
    for seed in count():
        partial_counts = texts.mapInArrow(partial(_count_words, seed, settings.suffixes // 5), "id long, lang string, word string, n long")
        found = stored(partial_counts.groupBy("id", "lang", "word").agg(F.sum("n").alias("n")), "word_counts")
        if found.groupBy("id").count().where("count > 1").isEmpty():
            return found, seed


def suffix_groups(first: np.ndarray, second: np.ndarray, frequent: np.ndarray, groups: int) -> np.ndarray:
    """The group of each suffix by its first word, or by two if the first is ``frequent``."""
    known = np.isin(first, frequent)
    mixed = (first ^ np.where(known, second, np.uint64(0)) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)


def _suffixes(held: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct suffixes of at least two words, cut off after the third, and their places."""
    known, at = np.unique(np.r_[held, np.zeros(3, np.uint64)], return_inverse=True)
    first, second, third = at[:-2], at[1:-1], at[2:]
    inside = (first > 0) & (second > 0)
    size = len(known)
    if size < 1 << 21:
        packed, n = np.unique((first[inside] * size + second[inside]) * size + third[inside], return_counts=True)
        first, second, third = packed // (size * size), packed // size % size, packed % size
    else:
        (first, second, third), n = np.unique(np.stack([first[inside], second[inside], third[inside]]), axis=1, return_counts=True)
    return known[first], known[second], known[third], n


def _deal_suffixes(seed: int, frequent: np.ndarray, groups: int, limit: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's merged suffixes, one row of packed columns per group."""

    def dealt() -> pa.RecordBatch:
        *held, n = _suffixes(np.concatenate(gathered) if gathered else np.zeros(0, np.uint64))
        group = suffix_groups(held[0], held[1], frequent, groups)
        order = np.argsort(group, kind="stable")
        cuts = np.flatnonzero(np.r_[True, np.diff(group[order]) > 0, True]) if len(order) else np.zeros(1, np.int64)
        columns = [c[order] for c in (*held, n)]
        parts = [[c[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for c in columns]
        return pa.RecordBatch.from_arrays([pa.array(group[order][cuts[:-1]]), *(pa.array(p, pa.binary()) for p in parts)], ["suffixes", "a", "b", "c", "n"])

    hashes: dict[str, Hashes] = {}
    gathered: list[np.ndarray] = []
    size = 0
    for lang, held in _texts(batches):
        if lang not in hashes:
            hashes[lang] = Hashes(lang, seed)
        gathered.append(np.fromiter(map(hashes[lang].__getitem__, held), np.uint64, len(held)))
        size += len(held)
        if size > limit:
            yield dealt()
            gathered, size = [], 0
    yield dealt()


def _grow(least: int, group: pa.Table) -> pa.Table:
    """Build one group's part of the tree: phrases (a, b) and (a, b, c) with enough places."""
    a, b, c, n = (np.frombuffer(b"".join(group.column(name).to_pylist()), np.uint64) for name in "abcn")
    order = np.lexsort((c, b, a))
    a, b, c, n = a[order], b[order], c[order], n[order].astype(np.int64)
    new_pair = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]
    new_leaf = np.r_[True, new_pair[1:] | (c[1:] != c[:-1])]
    leaves, pairs = np.flatnonzero(new_leaf), np.flatnonzero(new_pair)
    leaf_total, pair_total = np.add.reduceat(n, leaves), np.add.reduceat(n, pairs)
    leaves_kept = (leaf_total >= least) & (c[leaves] > 0)
    leaves, pairs = leaves[leaves_kept], pairs[pair_total >= least]
    places = np.r_[leaves, pairs]
    third = pa.array(c[places].view(np.int64), mask=np.arange(len(places)) >= len(leaves))
    total = np.r_[leaf_total[leaves_kept], pair_total[pair_total >= least]]
    return pa.table([pa.array(a[places].view(np.int64)), pa.array(b[places].view(np.int64)), third, pa.array(total)], ["w1", "w2", "w3", "a"])


def phrase_counts(texts: DataFrame, found: DataFrame, seed: int, settings: Settings) -> DataFrame:
    """(w1, w2, w3, a): hashes and places of each phrase of two words (w3 null) or three."""
    total = found.agg(F.sum("n")).first()[0] or 0
    groups = max(1, -(-2 * total // settings.suffixes))
    # At most eight such words per group, so their number is bounded by that of the groups.
    often = found.where(F.col("n") > settings.suffixes // 16).select("id").toArrow().column(0).to_numpy()
    deal = partial(_deal_suffixes, seed, np.sort(often.view(np.uint64)), groups, settings.suffixes)
    dealt = texts.mapInArrow(deal, "suffixes long, a binary, b binary, c binary, n binary")

    def grow(group: pa.Table) -> pa.Table:
        return _grow(settings.least, group)

    return stored(dealt.groupBy("suffixes").applyInArrow(grow, "w1 long, w2 long, w3 long, a long"), "phrases")


def association(a: str, l: str, r: str) -> Column:
    """floor(1000000 * a * a / (l * r)) in whole numbers of 38 digits."""
    return F.expr(f"cast(1000000 * cast({a} as decimal(15)) * cast({a} as decimal(15)) div (cast({l} as decimal(19)) * cast({r} as decimal(19))) as long)")


def collocations(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """The strongest phrases of two and three words of each language.

    ``docs`` has text and lang; other columns are left out. Texts are split into pieces at
    punctuation and line ends, and those into words at spaces and tabs, A-Z lower-cased. Per
    phrase: lang, rank (from 1), phrase, a (its places, overlaps included), l and r (places of
    its two parts), n (all words of the language) and score, a * a over l * r in millionths.
    A phrase of three words is cut where it scores lowest. Ties go to the phrase with more
    places, then to the smaller one in byte order. A null lang counts as ``und``; null and
    empty texts hold no words; repeated rows count each time. Without any frequent phrase the
    result is empty.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    found, seed = word_counts(texts, settings)
    phrases = phrase_counts(texts, found, seed, settings)
    often = found.where(F.col("n") >= settings.least)
    word = lambda i: often.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"n{i}"), *(["lang"] if i == 1 else []))
    pairs = phrases.where("w3 IS NULL").select("w1", "w2", "a")
    triples = phrases.where("w3 IS NOT NULL")

    around = triples.select("w1", "w2", "a").union(triples.select("w2", "w3", "a")).groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    alone = pairs.join(around, ["w1", "w2"], "left").where(F.coalesce(100 * F.col("longer") < settings.share * F.col("a"), F.lit(True)))
    two = alone.join(word(1), "w1").join(word(2), "w2").select(
        "lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.struct(association("a", "n1", "n2").alias("score"), F.lit(1).alias("k"), F.col("n1").alias("l"), F.col("n2").alias("r")).alias("cut")
    )
    head = pairs.select("w1", "w2", F.col("a").alias("head"))
    tail = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("tail"))
    cut = lambda k, l, r: F.struct(association("a", l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
    three = reduce(lambda t, i: t.join(word(i), f"w{i}"), (1, 2, 3), triples.join(head, ["w1", "w2"]).join(tail, ["w2", "w3"])).select(
        "lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", F.least(cut(1, "n1", "tail"), cut(2, "head", "n3")).alias("cut")
    )
    best = two.union(three).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for group in (("lang", "part"), ("lang",)):  # the best of each part first, so no task meets a whole language
        order = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= settings.top)
    return best.join(found.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents table."""
    return collocations(documents(spark, data_dir, "text", "lang"))
