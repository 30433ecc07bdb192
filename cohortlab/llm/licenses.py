"""License notices in texts: exact phrases, and short notices with a few letters changed.

A notice may be met with up to ``errors`` edits. Cut into one piece more than that, at least
one piece must stand in the text unchanged (the pigeonhole principle), so an Aho-Corasick
search for all pieces finds every candidate place in one pass. There the regex library's
bounded-error matching verifies the notice and reports its span. Edits may fall in the wording
only: the words that tell licenses apart, such as version numbers, must stand as they are.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cohortlab.llm.text import add_columns, alnum_words, documents

#: Exact phrases and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Short notices, as lower-cased words, with the license each of them states.
NOTICES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("licensed under the apache license version 2 0", "apache-2"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("creative commons attribution noncommercial", "cc-by-nc"),
    ("licensed under the gnu general public license version 3", "gpl-3"),
    ("licensed under the gnu general public license version 2", "gpl-2"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("subject to the terms of the mozilla public license", "mpl"),
    ("redistribution and use in source and binary forms", "bsd"),
    ("licensed under the creative commons attribution sharealike", "cc-by-sa"),
    ("all rights reserved no part of this publication may be reproduced", "all-rights-reserved"),
    ("all rights reserved", "all-rights-reserved"),
)

#: Words of a notice that tell its license from others; runs of them are never edited.
TELLING = regex.compile(r"((?:(?<![^ ])(?:mit|nc|nd|sa|[0-9]+)(?: |$))+)")


def notice_pattern(notice: str, errors: int) -> regex.Pattern:
    """Matches the notice as whole words, each part of its wording with up to ``errors`` edits."""
    parts = TELLING.split(notice)
    wording = [f"(?:{regex.escape(p, literal_spaces=True)}){{e<={errors}}}" if p else "" for p in parts[::2]]
    telling = [f"(?<![^ ]){regex.escape(p, literal_spaces=True)}" for p in parts[1::2]] + [""]
    return regex.compile("(?be)(?<![^ ])" + "".join(a + b for a, b in zip(wording, telling)) + "(?![^ ])")


@dataclass(frozen=True)
class Span:
    """A notice met in a text: word positions, edits and likeness (1 is exact)."""

    label: str
    first_word: int
    last_word: int
    edits: int
    likeness: float


class Scanner:
    """Searches of one task. ``letters_per_error`` letters of a notice allow one edit.

    Of spans that overlap, the one with the fewest edits stays.
    """

    def __init__(self, phrases: dict[str, str] = PHRASES, notices=NOTICES, letters_per_error: int = 12):
        self.phrases = [(f" {p} ".encode(), label) for p, label in phrases.items()]
        self.notices = []
        self.seeds = ahocorasick.Automaton()
        held: dict[str, list] = {}
        for notice, label in notices:
            errors = max(1, len(notice) // letters_per_error)
            cuts = [round(i * len(notice) / (errors + 1)) for i in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                held.setdefault(notice[a:b], []).append((len(self.notices), a))
            self.notices.append((notice, label, errors, notice_pattern(notice, errors)))
        for piece, places in held.items():
            self.seeds.add_word(piece, (len(piece), places))
        self.seeds.make_automaton()

    def exact(self, joined: bytes) -> list[tuple[int, str]]:
        """(first word, label) of every place where a phrase's words stand consecutively."""
        found = []
        for phrase, label in self.phrases:
            word, counted, start = 0, 0, joined.find(phrase)
            while start >= 0:
                word, counted = word + joined.count(b" ", counted, start), start
                found.append((word, label))
                start = joined.find(phrase, start + 1)
        return found

    def fuzzy(self, text: str) -> list[Span]:
        """Notices met within their edits in words joined by single spaces."""
        places = set()
        for end, (length, held) in self.seeds.iter(text):
            for notice, offset in held:
                places.add((notice, (end + 1 - length - offset) // 16))
        spans: dict[tuple, tuple] = {}
        for notice, near in places:
            words, label, errors, match = self.notices[notice]
            low = max(0, near * 16 - errors)
            low = text.rfind(" ", 0, low + 1) + 1
            hit = match.search(text, low, min(len(text), near * 16 + 16 + len(words) + 2 * errors))
            if hit and sum(hit.fuzzy_counts) <= errors:
                spans[hit.span() + (label,)] = (sum(hit.fuzzy_counts), -len(words), hit.start(), hit.end(), label, len(words))
        starts: list[int] = []  # of the spans kept, which don't overlap
        kept: dict[int, tuple] = {}
        for span in sorted(spans.values()):
            at = bisect(starts, span[2])
            if (not at or kept[starts[at - 1]][3] <= span[2]) and (at == len(starts) or span[3] <= starts[at]):
                starts.insert(at, span[2])
                kept[span[2]] = span
        out, word, counted = [], 0, 0
        for edits, _, start, end, label, size in map(kept.__getitem__, starts):
            word += text.count(" ", counted, start)
            last, counted = word + text.count(" ", start, end), start
            out.append(Span(label, word, last, edits, 1 - edits / size))
        return out


def _scan() -> Callable:
    scanner = Scanner()

    def work(rows: pa.RecordBatch) -> list:
        out = []
        for text in rows.column(1).to_pylist():
            words = alnum_words(text)
            joined = b" ".join(words)
            exact = scanner.exact(b" " + joined + b" ")
            spans = scanner.fuzzy(joined.decode())
            base = {label for _, label in exact}
            out.append((
                len(words), len(exact), min((i for i, _ in exact), default=None), max((i for i, _ in exact), default=None),
                ",".join(sorted(base)), ",".join(sorted(base | {s.label for s in spans})),
                1.0 if exact else max((s.likeness for s in spans), default=0.0),
                [(s.label, s.first_word, s.last_word, s.edits) for s in spans],
            ))
        return list(zip(*out))

    return work


def with_license_notices(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its words, exact phrases, labels and notice spans.

    ``first_word`` and ``last_word`` are the smallest and largest word at which an exact
    phrase starts, null without one; ``labels`` adds those of notices met with edits;
    ``score`` is the likeness of the best notice. Null and empty texts have no words.
    """
    return add_columns(
        docs.select("doc_id", "text"), _scan,
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
        "notices array<struct<label: string, first_word: long, last_word: long, edits: int>>",
    ).drop("text")


def document_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return with_license_notices(documents(spark, data_dir, "doc_id", "text"))
