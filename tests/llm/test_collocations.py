"""Phrases against a plain count of every phrase."""

import random
import re
from collections import Counter

from cohortlab.llm.collocations import Settings, association, collocations, words


def counted_plainly(rows, least=10, share=50, top=2000):
    counts = {}
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower()):
            held = re.findall(rb"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                found.update(tuple(held[i : i + size]) for i in range(len(held) - size + 1))
    out = []
    for lang, found in counts.items():
        n = sum(v for k, v in found.items() if len(k) == 1)
        inside = {part for k, v in found.items() if len(k) == 3 and v >= least for part in (k[:2], k[1:]) if 100 * v >= share * found[part]}
        ranked = []
        for k, a in found.items():
            if len(k) > 1 and a >= least and k not in inside:
                score, cut = min((1_000_000 * a * a // (found[k[:i]] * found[k[i:]]), i) for i in range(1, len(k)))
                ranked.append((-score, -a, b" ".join(k).decode(), found[k[:cut]], found[k[cut:]]))
        ranked.sort(key=lambda r: (r[0], r[1], r[2].encode()))
        out += [(lang, i, p, -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(ranked[:top], 1)]
    return sorted(out)


def made_up_texts(seed=5, count=300):
    """Texts from few invented words, with one phrase that stands in every third of them."""
    draw = random.Random(seed)
    vocabulary = ["ka", "Ké", "lo", "mi", "nu", "po", "=", "re-ti"] + [f"w{i}" for i in range(40)]
    rows = []
    for i in range(count):
        held = draw.choices(vocabulary, weights=[20] * 8 + [1] * 40, k=draw.randrange(60))
        text = "".join(w + draw.choice([" ", " ", " ", "\t", ". ", ",", "\n", "  "]) for w in held)
        rows.append((text + " in any case " * (i % 3 == 0), draw.choice(["aa", "bb", None])))
    return rows


def test_equals_a_plain_count(spark):
    rows = made_up_texts() + [(None, "aa"), ("", None), ("...", "cc")] + [("as it were " * 40, "aa")] * 3
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    assert sorted(map(tuple, collocations(docs).collect())) == counted_plainly(rows)


def test_small_groups_and_rank_limit_change_nothing(spark):
    rows = made_up_texts(9, 200)
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = collocations(docs, Settings(least=5, share=80, top=7, suffixes=300))
    assert sorted(map(tuple, found.collect())) == counted_plainly(rows, 5, 80, 7)


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert collocations(empty).count() == 0
    rows = made_up_texts(2, 60)
    docs = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], "text string, lang string, n int, a int, word string")
    assert sorted(map(tuple, collocations(docs).collect())) == counted_plainly(rows)


def test_long_texts_come_in_sections_of_whole_pieces():
    text = "one two. three\tfour, " * 50
    whole = [w for part in words(text, 10**6) for w in part if w != b"\xff"]
    parts = list(words(text, 64))
    assert len(parts) > 5 and [w for part in parts for w in part if w != b"\xff"] == whole
    assert all(part[-1] == b"\xff" for part in parts)


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3_000_000_000_007, 4_000_000_000_037, 9_000_000_000_011
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(association("a", "l", "r")).first()
    assert row[0] == 1_000_000 * a * a // (l * r)
