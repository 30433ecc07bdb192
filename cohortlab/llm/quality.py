"""Quality rules applied as a cascade that stops at the first rejection.

Each rule rejects a text by one measure. On a bounded sample every rule is timed and its
rejections counted; rules then run in falling order of rejections per second, so most bad
texts leave after the cheapest telling rule. The order never changes which texts are kept,
only what it costs to tell.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortlab.llm.text import add_columns, documents, map_chunks

_SYMBOLS = b"#*$%&|<>"
_WHITE = b" \t\n\r\f\v"
_CAPITALS = bytes(range(65, 91))


class Measured:
    """Measures of one text, each computed when first asked for. Null counts as empty."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def raw(self) -> bytes:
        return self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        """Words between ASCII white space, as written."""
        return self.raw.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words: all but the ASCII white space."""
        return len(self.text) - (len(self.raw) - len(self.raw.translate(None, _WHITE)))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, _SYMBOLS))

    @cached_property
    def n_capitals(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, _CAPITALS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines that hold a word and equal an earlier line."""
        lines = self.raw.split(b"\n")
        if len(lines) < 2:
            return 0
        lines = [line for line in lines if line.strip()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in 3-word windows found twice or more in the text, the first time included."""
        w = self.words
        windows = list(zip(w, w[1:], w[2:]))
        if len(set(windows)) == len(windows):
            return 0
        times = Counter(windows)
        n = end = 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                n += i + 3 - max(i, end)
                end = i + 3
        return n


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measured], bool]


def too_few_words(least: int) -> Rule:
    return Rule("too_few_words", lambda m: m.n_words < least)


def repeated_words(most_percent: int) -> Rule:
    return Rule("repeated_words", lambda m: 100 * m.n_repeat_words > most_percent * m.n_words)


#: A tenth as many symbols as words, mostly capitals, or words longer than any prose has on
#: average (in mostly ASCII text: some scripts put no spaces between words).
SHAPE_RULES = (
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("capitals", lambda m: 2 * m.n_capitals > m.word_chars),
    Rule("long_words", lambda m: m.word_chars > 20 * m.n_words and 2 * len(m.raw) < 3 * len(m.text)),
)
BASE_RULES = (too_few_words(50), repeated_words(50))
#: For filtering a corpus: short clean texts and refrains stay. One symbol or one long word says
#: little about a short text, and a text without spaces counts a word for every 20 characters.
CORPUS_RULES = (
    too_few_words(1),
    repeated_words(90),
    Rule("symbols", lambda m: m.n_symbols > 1 and 10 * m.n_symbols > max(m.n_words, m.word_chars / 20)),
    Rule("capitals", lambda m: 2 * m.n_capitals > m.word_chars),
    Rule("long_words", lambda m: m.word_chars > 20 * m.n_words + 40 and 2 * len(m.raw) < 3 * len(m.text)),
)


def by_rejections_per_cost(docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = 1000) -> list[Rule]:
    """Rules in falling order of sample rejections per second; ties keep the given order.

    The sample is the first ``sample_rows`` rows Spark reads, from as few partitions as hold
    them; it comes to the driver, where each rule is timed by itself. With no rows the given
    order stands.
    """
    texts = [r[0] for r in docs.select(text).take(sample_rows)]

    def worth(rule: Rule) -> float:
        fresh = [Measured(t) for t in texts]
        start = time.perf_counter()
        rejected = sum(map(rule.rejects, fresh))
        return rejected / max(time.perf_counter() - start, 1e-9)

    return sorted(rules, key=worth, reverse=True)


def first_rejection(measured: Measured, rules: Sequence[Rule]) -> str | None:
    return next((rule.name for rule in rules if rule.rejects(measured)), None)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = CORPUS_RULES, text: str = "text") -> DataFrame:
    """Rows whose text no rule rejects, with all their columns.

    Null and empty texts have no words and go with the texts that have too few.
    """
    place, rules = docs.columns.index(text), by_rejections_per_cost(docs, rules, text)

    def make() -> Callable:
        return lambda rows: rows.filter(pa.array([first_rejection(Measured(t), rules) is None for t in rows.column(place).to_pylist()], pa.bool_()))

    return map_chunks(docs, make, docs.schema)


def _report(base: Sequence[Rule], rules: Sequence[Rule]) -> Callable:
    names = {r.name for r in base}

    def work(rows: pa.RecordBatch) -> list:
        out = []
        for text in rows.column(1).to_pylist():
            m = Measured(text)
            rejected = first_rejection(m, rules)
            failed = rejected in names or any(r.rejects(m) for r in base)
            out.append((m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, failed, rejected is None))
        return list(zip(*out))

    return work


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` marks fewer than 50 words or more than half of them in repeated windows;
    ``kept`` is the cascade's verdict over those and the shape rules.
    """
    docs = documents(spark, data_dir, "doc_id", "text")
    rules = by_rejections_per_cost(docs, BASE_RULES + SHAPE_RULES)
    measures = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
    return add_columns(docs, partial(_report, BASE_RULES, rules), measures).drop("text")
