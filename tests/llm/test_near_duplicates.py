"""Near-duplicate groups against all pairs compared by brute force."""

import random

import pytest

from cohortlab.llm.graph import connected_components
from cohortlab.llm.near_duplicates import Settings, near_duplicate_groups, without_near_duplicates

from made_up_text import prose


def brute_force(rows, size, percent):
    sets = {}
    for doc, text in rows:
        w = (text or "").encode().lower().split()
        sets[doc] = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {d: (len(sets[d]), root(d)) for d in ids}


@pytest.fixture(scope="module")
def rows():
    """Copies, a group edited more and more, a shared passage, and odd texts."""
    draw = random.Random(5)
    rows = [(i, prose(i, 120)) for i in range(40)]
    rows += [(100 + i, rows[3][1]) for i in range(30)]
    for i in range(120):
        words = rows[7][1].split()
        for _ in range(draw.randint(1, 9)):
            words[draw.randrange(len(words))] = f"edit{draw.randrange(10**6)}"
        rows.append((200 + i, " ".join(words)))
    rows += [(400 + i, prose(1, 60) + " " + prose(400 + i, 60)) for i in range(10)]
    rows += [(500, None), (501, ""), (502, " \n"), (503, "one"), (504, "ONE"), (505, "one two"), (506, "é É"), (507, "É é")]
    return rows


@pytest.mark.parametrize("size,percent,block", [(3, 85, 256), (5, 80, 8)])
def test_groups_equal_brute_force(spark, rows, size, percent, block):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = near_duplicate_groups(docs, Settings(shingle=size, similarity=percent, block=block)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_filter_keeps_one_of_each_group_and_all_columns(spark):
    text = prose(1, 50)
    rows = [(1, text, "x", 5), (1, text, "x", 5), (2, text, "y", 6), (None, text, "z", 7), (3, None, None, None), (4, "", "w", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, kept int")
    got = without_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, [rows[0], *rows[3:]]))
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_filter_judges_texts_that_share_an_id_separately(spark):
    one, two, three = (prose(i, 50) for i in range(3))
    rows = [(5, one), (5, two), (5, two), (7, two), (9, three), (9, one), (3, three), (8, None)]
    got = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(5, one), (5, two), (3, three), (8, None)], key=repr)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 50)] + [(2, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {1000 + i: 1000 for i in range(50)}
