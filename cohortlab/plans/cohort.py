"""Building and keeping the cohort table: one row per person, their latest accepted form.

``ingest`` validates raw forms, writes rejected ones with their reasons to a quarantine
table, keeps each person's latest accepted form and writes the cohort table, replacing the
previous one. ``merge_batch`` upserts a batch of newly received forms into an existing
cohort table by person; the latest-form rule makes the merge idempotent and independent of
batch order, so re-running a batch changes nothing. Both tables keep their former state until
the new one is complete (`cohortlab.sources.named`).
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions import columns as C
from cohortlab.operators import latest, validation
from cohortlab.plans import sql
from cohortlab.sources import schemas, tables
from cohortlab.sources.named import NamedTable
from cohortlab.sources.storage import new_run_folder

ORDER = ("received_at", "submission_id")


@dataclass
class Ingested:
    cohort: DataFrame
    quarantine: DataFrame
    cohort_path: str
    quarantine_path: str


def latest_accepted(validated: DataFrame) -> DataFrame:
    """Each person's latest accepted form, in cohort column order."""
    return latest.latest_per_key(validation.accepted(validated), "person_id", ORDER, schemas.COHORT_COLUMNS)


def ingest(forms: DataFrame, sites: DataFrame, cohort_path: str, quarantine_path: str) -> Ingested:
    """Validate forms, replace the named quarantine and cohort tables, and return both read back."""
    spark = forms.sparkSession
    checked = validation.validate(forms, sites)
    quarantine = NamedTable(spark, quarantine_path).replace(validation.rejected(checked, "submission_id", "received_at"))
    cohort = NamedTable(spark, cohort_path).replace(latest_accepted(checked))
    return Ingested(cohort, quarantine, cohort_path, quarantine_path)


def current_cohort(spark: SparkSession, cohort_path: str) -> DataFrame:
    """The named cohort table: each person's latest form in its version and the changes since."""
    parts = NamedTable(spark, cohort_path).parts(schemas.COHORT_COLUMNS)
    if not parts:
        raise FileNotFoundError(f"no cohort at {cohort_path}")
    if len(parts) == 1 and NamedTable(spark, cohort_path).batches() == 0:
        return parts[0]
    return latest.latest_per_key(reduce(DataFrame.unionByName, parts), "person_id", ORDER, schemas.COHORT_COLUMNS)


def apply_changes(spark: SparkSession, cohort_path: str, changes: DataFrame, batch_id: str | int, most_batches: int = 50) -> None:
    """Add a batch's latest accepted forms to the named cohort table.

    A batch costs what it holds. Once ``most_batches`` have gathered, the whole cohort is written
    as a new version, so that reading it never meets more of them. A form counts the same in the
    version and in a batch, so a batch that is replayed after that changes nothing.
    """
    table = NamedTable(spark, cohort_path)
    table.add_changes(changes, batch_id)
    if table.batches() >= most_batches:
        table.replace(current_cohort(spark, cohort_path))


def merge_batch(
    spark: SparkSession,
    cohort_path: str,
    batch: DataFrame,
    sites: DataFrame,
    quarantine_root: str,
    batch_id: str,
    out_path: str | None = None,
) -> DataFrame:
    """Upsert a batch of raw forms into the named cohort table at ``cohort_path``.

    A new person is inserted; an existing person's row is replaced only by an accepted form
    later by (received_at, submission_id). Rejected forms of the batch are written to
    ``quarantine_root/batch_id=<batch_id>``, replacing an earlier run of the same batch.
    The batch's changes are added to the table, which stays readable throughout. With
    ``out_path`` the merged cohort becomes the table there and the old one stays as it is.
    """
    checked = validation.validate(batch, sites)
    tables.write_table(
        validation.rejected(checked, "submission_id", "received_at"),
        os.path.join(quarantine_root, f"batch_id={batch_id}"),
    )
    if out_path:
        merged = latest.merge_latest(current_cohort(spark, cohort_path), latest_accepted(checked), "person_id", ORDER)
        return NamedTable(spark, out_path).replace(merged)
    apply_changes(spark, cohort_path, latest_accepted(checked), batch_id)
    return current_cohort(spark, cohort_path)


def utc(ts: dt.datetime) -> F.Column:
    """A timestamp literal for a UTC wall-clock time, whatever the session time zone."""
    ts = ts.replace(tzinfo=dt.timezone.utc)
    micros = int(ts.timestamp()) * 1_000_000 + ts.microsecond
    return F.timestamp_micros(F.lit(micros))


DEFAULT_AS_OF = dt.datetime(2025, 1, 1)
DEFAULT_MERGE_CUTOFF = dt.datetime(2025, 7, 1)


class CohortJobs:
    """The cohort jobs over one data folder, writing below a fresh run folder."""

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.work_dir = work_dir or new_run_folder(spark, "cohort")

    def forms(self) -> DataFrame:
        return tables.survey_submissions(self.spark, self.data_dir)

    def sites(self) -> DataFrame:
        return tables.collection_sites(self.spark, self.data_dir)

    def path(self, name: str) -> str:
        return os.path.join(self.work_dir, name)

    def ingest(self, forms: DataFrame | None = None, name: str = "cohort", quarantine: str | None = None) -> Ingested:
        return ingest(forms if forms is not None else self.forms(), self.sites(), self.path(name), self.path(quarantine or f"{name}_quarantine"))

    def as_of(self, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
        forms = self.forms().where(F.col("received_at") <= utc(as_of))
        return self.ingest(forms, name=f"cohort_as_of_{uuid.uuid4().hex[:12]}").cohort

    def merge_late(self, cutoff: dt.datetime = DEFAULT_MERGE_CUTOFF, out_dir: str | None = None) -> DataFrame:
        """Build the cohort of forms before the cutoff, then add the later ones as a batch."""
        root, forms = out_dir or self.path(f"merged_{uuid.uuid4().hex[:12]}"), self.forms()
        cohort_path = os.path.join(root, "cohort")
        ingest(forms.where(F.col("received_at") < utc(cutoff)), self.sites(), cohort_path, os.path.join(root, "quarantine"))
        batch = forms.where(F.col("received_at") >= utc(cutoff))
        return merge_batch(self.spark, cohort_path, batch, self.sites(), os.path.join(root, "batches"), f"{cutoff:%Y%m%dT%H%M%S}")


def approx_distinct_persons_by_site(forms: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons per canonical sending site over all raw forms.

    Unknown codes are their own sites; codes empty after trimming are left out. HyperLogLog
    sketches merge map-side, so a hot site is never gathered in one task.
    """
    site = C.canonical_code("site_code")
    return (
        forms.where(F.col("person_id").isNotNull())
        .select(site.alias("site"), "person_id")
        .where(F.col("site").isNotNull())
        .groupBy("site")
        .agg(F.approx_count_distinct("person_id", rsd).alias("approx_persons"))
    )


def clamp_forms(forms: DataFrame) -> DataFrame:
    """Each distinct form with its 21 measures clipped to their declared ranges."""
    from cohortlab.functions.study import clamp_bounds

    distinct = forms.select("submission_id", *P.MEASURES).dropDuplicates(["submission_id"])
    return distinct.select(
        "submission_id", *[C.clamp(m, *clamp_bounds(m)).alias(m) for m in P.MEASURES]
    )


# Reference SQL of the jobs above, over the raw tables registered as views.
INGEST_COHORT_SQL = sql.COHORT
COHORT_AS_OF_SQL = sql.cohort_sql(where="f.received_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'")
MERGE_LATE_SUBMISSIONS_SQL = sql.COHORT


def _reasons_sql() -> str:
    canon = sql.CANONICAL_SITE.format(c="f.site_code")
    parts = [
        "CASE WHEN f.person_id IS NULL THEN 'missing_person:person_id' END",
        f"CASE WHEN s.site_code IS NULL THEN 'unknown_site:site_code' END",
    ]
    parts += [f"CASE WHEN NOT {sql._code_ok(c)} THEN 'bad_code:{c}' END" for c in P.CODE_COLUMNS]
    parts += [f"CASE WHEN NOT {sql._measure_ok(m)} THEN 'out_of_range:{m}' END" for m in P.MEASURES]
    return (
        f"SELECT DISTINCT f.submission_id, f.person_id, f.site_code, f.received_at, "
        f"list_sort(list_filter([{', '.join(parts)}], lambda x: x IS NOT NULL)) AS reasons "
        f"FROM survey_submissions f LEFT JOIN collection_sites s ON s.site_code = {canon}"
    )


QUARANTINED_FORMS_SQL = f"SELECT * FROM ({_reasons_sql()}) WHERE len(reasons) > 0"

VALIDATION_SUMMARY_SQL = (
    "SELECT split_part(r, ':', 1) AS rule, split_part(r, ':', 2) AS column_name, "
    "CAST(count(DISTINCT submission_id) AS BIGINT) AS n_forms "
    f"FROM (SELECT submission_id, unnest(reasons) AS r FROM ({QUARANTINED_FORMS_SQL})) GROUP BY 1, 2"
)

CLAMP_RANGES_SQL = "SELECT DISTINCT submission_id, " + ", ".join(
    f"CASE WHEN {m} IS NULL OR isnan({m}) THEN NULL ELSE least({hi}, greatest({lo}, {m})) END AS {m}"
    for m, (lo, hi) in (
        (m, ((0.0, P.MEASURE_RANGES[m][1]) if m in P.ZERO_OR_RANGE else P.MEASURE_RANGES[m])) for m in P.MEASURES
    )
) + " FROM survey_submissions"
