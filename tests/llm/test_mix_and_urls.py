"""Source mixing and dated URL lists on small tables."""

import datetime as dt

import pytest

from cohortlab.llm import mixing, url_filters


def test_mix_meets_target_weights_and_repeats_itself(spark):
    rows = [(i, "big" if i % 10 else "small", "x") for i in range(20_000)] + [(-1, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, steps string")
    rates = mixing.repetition_rates(docs, {"big": 1.0, "small": 1.0})
    mixed = mixing.mix(docs, rates)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small"} and all(abs(n - 10_000) < 400 for n in counts.values())
    copies = {(r.doc_id, r.mix_copy) for r in mixed.collect()}
    assert copies == {(r.doc_id, r.mix_copy) for r in mixing.mix(docs.repartition(7), rates).collect()} and len(copies) == sum(counts.values())


def test_mix_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "a")], "doc_id long, source string")
    assert set(mixing.mix(docs, mixing.repetition_rates(docs, epochs=50)).columns) == {"doc_id", "source", "mix_copy", "mix_key"}
    assert mixing.mix(docs, mixing.repetition_rates(docs, epochs=50)).count() > 50
    assert mixing.mix(docs.limit(0), mixing.repetition_rates(docs.limit(0))).count() == 0


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(None, "a", f"text {i}") for i in range(3_000)], "doc_id long, source string, text string")
    mixed = mixing.mix(docs, mixing.repetition_rates(docs))
    assert abs(mixed.count() - 3_000) < 300
    assert mixed.select("mix_key").distinct().count() == mixed.count()


URLS = {
    "https://User:pw@WWW.Example.com:8080/a?b#c": "www.example.com", "http://example.com.": "example.com", "//cdn.example.org/x": "cdn.example.org",
    "no url": None, "": None, None: None, "http:///x": None,
}


def test_hosts(spark):
    from pyspark.sql import functions as F

    got = spark.createDataFrame([(u,) for u in URLS], "url string").select("url", url_filters.url_host(F.col("url")).alias("h")).collect()
    assert {r.url: r.h for r in got} == URLS


def test_a_deep_host_is_covered_by_its_own_entry(spark):
    deep = ".".join("abcdefghijklmnopq") + ".org"
    captures = spark.createDataFrame([(1, f"http://{deep}/", dt.datetime(2024, 1, 2))], "page_id long, url string, fetched_at timestamp")
    changes = spark.createDataFrame([(deep, "spam", dt.datetime(2024, 1, 1), True)], "entry string, category string, changed_at timestamp, listed boolean")
    assert url_filters.blocked_captures(captures, changes).first().categories == ["spam"]


def test_captures_are_judged_by_entries_active_at_fetch_time(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    changes = [
        ("bad.org", "spam", day(5), True), ("bad.org", "spam", day(10), False), ("bad.org", "spam", day(20), True), ("BAD.org ", "adult", day(8), True),
        ("x.good.org", "spam", day(1), True), ("never.org", "spam", day(1), False), (None, "spam", day(1), True), ("bad.org", None, day(1), True),
    ]
    asked = [(1, 4, []), (2, 5, ["spam"]), (3, 9, ["adult", "spam"]), (4, 10, ["adult"]), (5, 25, ["adult", "spam"])]
    captures = [(i, "http://www.bad.org/p", day(d)) for i, d, _ in asked] + [(6, "http://good.org", day(9)), (7, None, day(9)), (8, "http://bad.org", None), (9, "http://never.org", day(9))]
    got = url_filters.blocked_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "entry string, category string, changed_at timestamp, listed boolean"),
    )
    found = {r.page_id: r.categories for r in got.collect()}
    assert found == {i: c for i, _, c in asked} | {6: [], 7: [], 8: [], 9: []}


@pytest.mark.parametrize("mean", [0.01, 1.0, 3.7, 900.0])
def test_poisson_steps(mean):
    import numpy as np
    import pandas as pd

    steps = np.array(mixing._poisson_steps(pd.Series([mean]))[0])
    copies = np.searchsorted(steps, np.random.default_rng(1).random(200_000), side="right")
    assert copies.mean() == pytest.approx(mean, rel=0.05) and copies.var() == pytest.approx(mean, rel=0.05)
