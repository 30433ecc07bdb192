"""Mixing sources to target weights by Poisson replication.

Every source has a repetition rate: its share of the mix, over its share of the corpus. A
document is repeated a Poisson number of times with that mean, found by inverting the
distribution at a uniform number that a seed and the document's id and text give. No document is
looked at twice, no source is gathered, and a rerun repeats the same documents. The copies
are then shuffled globally by a keyed hash.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.text import documents, stored


def tempered_weights(sizes: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Weights (source, weight) by size to a power: below 1 it lifts small sources."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def _poisson_steps(rate: pd.Series) -> pd.Series:
    """For each rate, the probability of at most k = 0, 1, 2, ... copies, up to nearly 1."""

    def steps(mean: float) -> list[float]:
        k = np.arange(int(mean + 12 * np.sqrt(mean) + 30))
        logs = k * np.log(mean) - mean - np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, len(k))))])
        total = np.cumsum(np.exp(logs))
        return total[total < 1 - 2.0**-53].tolist()

    return rate.map(lambda mean: steps(mean) if mean > 0 else None)


def repetition_rates(docs: DataFrame, weights: DataFrame | Mapping[str, float] | None = None, epochs: float = 1.0) -> DataFrame:
    """(source, size, rate) for a mix ``epochs`` times as large as the corpus.

    ``weights`` names the target weight of each source, as a table or a mapping; they are
    scaled to a sum of 1. A source without a weight is left out of the mix (rate 0). Without
    ``weights`` they follow ``tempered_weights``. A null source is a source of its own.
    """
    spark = docs.sparkSession
    sizes = stored(docs.groupBy("source").agg(F.count("*").alias("size")), "source_sizes")
    if isinstance(weights, Mapping):
        weights = spark.createDataFrame(list(weights.items()), "source string, weight double")
    named = tempered_weights(sizes) if weights is None else weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    both = sizes.join(named.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
    both = both.select("source", "size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    total = both.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / F.lit(float(total[1] or 1) or 1.0)
    return both.select("source", "size", (share * F.lit(epochs * (total[0] or 0)) / F.col("size")).alias("rate"))


def mix(docs: DataFrame, rates: DataFrame, seed: int = 1) -> DataFrame:
    """The documents of ``docs`` (doc_id, source and any other columns), repeated and shuffled.

    Adds ``mix_copy`` (from 1) and ``mix_key``, the hash that orders the mix: read partition by
    partition, rows come in a random order that mixes all sources. Rows with the same doc_id and
    text are repeated alike; rows without a doc_id are drawn by their text. Input columns named like the added ones are replaced.
    """
    steps = F.pandas_udf(_poisson_steps, "array<double>")
    rates = stored(rates.select(F.col("source").alias("_mix_source"), steps("rate").alias("_mix_steps")), "mix_rates")
    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("mix_copy", "mix_key")]
    identity = [c for c in ("doc_id", "text") if c in docs.columns]
    # 53 bits of the hash make a uniform number between 0 and 1.
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) * F.lit(2.0**-53)
    joined = docs.join(rates, F.col("source").eqNullSafe(F.col("_mix_source")))
    counted = joined.withColumn("_mix_copies", F.size(F.filter("_mix_steps", lambda p: p <= uniform))).where("_mix_steps IS NOT NULL AND _mix_copies > 0")
    repeated = counted.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))).alias("mix_copy"))
    keyed = repeated.withColumn("mix_key", F.xxhash64(F.lit(seed + 1), *identity, "mix_copy"))
    return keyed.repartition("mix_key").sortWithinPartitions("mix_key")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table mixed so that small sources count for more than their size."""
    docs = documents(spark, data_dir, "doc_id", "text", "lang", "source")
    return mix(docs, repetition_rates(docs.select("source")))
