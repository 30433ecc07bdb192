"""Readers of the raw tables under their declared schemas, and table writers.

A table is read from Parquet and checked against its declared schema before any work is
planned: a missing column or one of another type fails the job at once, instead of turning
into silent nulls. Only declared columns are selected, so Parquet scans prune the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlab.sources import schemas


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or holds it under another type."""


def conform(df: DataFrame, schema: StructType, table: str = "input") -> DataFrame:
    """Select the declared columns by name, failing on a missing or mistyped one."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of a data folder under its declared schema."""
    schema = schemas.TABLES[name]
    return conform(spark.read.parquet(table_path(data_dir, name)), schema, name)


def survey_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_submissions")


def collection_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collection_sites")


def intake_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "intake_requests")


def followup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "followup_outcomes")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as Parquet, replacing what was at ``path`` by default."""
    df.write.mode(mode).parquet(path)
