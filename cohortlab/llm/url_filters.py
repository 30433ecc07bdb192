"""Filtering page captures by dated URL lists.

A list changes over time: entries are added and removed on dates. Each entry's changes become
intervals in which it was active, and every capture is judged by the entries active when it
was fetched, so adding a site today doesn't change what was right to fetch last year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.joins import possibly_in

#: A host name has at most 253 characters, so at most 127 labels.
MOST_LABELS = 127


def url_host(url: Column) -> Column:
    """Lower-case host of a URL without credentials, port and final dot; null without one."""
    authority = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#\\]*)", 1)
    host = F.lower(F.regexp_replace(authority, r"^.*@|:\d*$|\.(?=:\d*$|$)", ""))
    return F.when(F.length(host) > 0, F.regexp_replace(host, r":\d*$|\.$", ""))


def host_suffixes(host: Column) -> Column:
    """The host and each domain above it, the longest first. A listed entry covers all hosts below it."""
    labels = F.split(host, r"\.")
    last = F.size(labels)
    return F.transform(F.sequence(F.lit(1), F.least(last, F.lit(MOST_LABELS))), lambda k: F.array_join(F.slice(labels, last - k + 1, k), "."))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals (entry, category, valid_from, valid_to) from dated changes of a list.

    ``changes`` has entry (a domain), category, changed_at and listed (true: added). A change
    holds until the entry's next one in that category; the last holds for good (valid_to
    null). Of changes at one time, an addition wins. Rows with a null in any of them are left out.
    """
    known = changes.where("entry IS NOT NULL AND category IS NOT NULL AND changed_at IS NOT NULL AND listed IS NOT NULL")
    known = known.withColumn("entry", F.lower(F.trim("entry"))).groupBy("entry", "category", "changed_at").agg(F.max("listed").alias("listed"))
    following = F.lead("changed_at").over(Window.partitionBy("entry", "category").orderBy("changed_at"))
    return known.withColumn("valid_to", following).where("listed").select("entry", "category", F.col("changed_at").alias("valid_from"), "valid_to")


def blocked_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Per row of ``captures`` (page_id, url, fetched_at): host, categories and blocked.

    ``categories`` lists, sorted, those of the entries active at ``fetched_at`` that cover the
    host. A capture without host or time matches nothing and isn't blocked. Distinct hosts and
    times are judged once, and only by domains that a list may name, so the many captures below
    ``com`` don't meet. Nor is a host with a third of all captures gathered by its name: the join's keys are joined by a part of the capture's hash while the few intervals of an
    entry are repeated for every part.
    """
    parts = 16
    named = captures.select("page_id", "url", "fetched_at", url_host(F.col("url")).alias("host"))
    asked = named.select("host", "fetched_at").where("host IS NOT NULL AND fetched_at IS NOT NULL").distinct()
    intervals = validity_intervals(changes)
    keys = possibly_in(asked.withColumn("entry", F.explode(host_suffixes(F.col("host")))), intervals, "entry")
    keys = keys.withColumn("part", F.pmod(F.xxhash64("host", "fetched_at"), F.lit(parts)))
    active = intervals.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    met = keys.join(active, ["entry", "part"]).where("fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)")
    found = met.groupBy("host", "fetched_at").agg(F.sort_array(F.collect_set("category")).alias("categories"))
    return named.join(found, ["host", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", "host", F.coalesce("categories", F.array().cast("array<string>")).alias("categories"), F.col("categories").isNotNull().alias("blocked")
    )
