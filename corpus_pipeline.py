"""The corpus pipeline: from raw documents to a mixed, tokenized training set.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps; the runner writes
its result and reads it back for the next stage, so a failure costs one stage and no plan
grows. The last stage adds token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortlab.llm import byte_pairs, mixing, near_duplicates, quality, toxicity
from cohortlab.llm.text import stored
from cohortlab.sources.storage import temporary_folders


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train on the folder's labels and drop documents called toxic for their language."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.train(docs, labels))


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop junk: texts of repeated words, symbols or capitals, and those without any word."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its 5-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and shuffle documents so that small sources count for more than their size."""
    return mixing.mix(docs, mixing.repetition_rates(docs)).select(*docs.columns)


def add_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids`` by the byte-pair ranks in the folder TOKENIZER_DIR names."""
    return byte_pairs.with_token_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", add_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table.

    Each stage's table is deleted once the next one is written; the last one stays.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    previous: list[str] = []
    for name, stage in STAGES:
        with temporary_folders(spark) as made:
            made += previous
            docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
            previous = [made.pop()]
    return docs
