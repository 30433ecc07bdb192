"""The corpus pipeline on small made-up documents and on empty tables."""

import os

import corpus_pipeline
from cohortlab.sources.storage import shared_folder

from made_up_text import prose

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, rows, labels):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))


def kept_folders(spark):
    folder = os.path.join(shared_folder(spark).removeprefix("file:"), "cohortlab")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_empty_tables_and_one_folder_left(spark, scratch):
    write(spark, scratch, [], [])
    before = kept_folders(spark)
    assert corpus_pipeline.run(spark, scratch).count() == 0
    assert [name.split("-")[0] for name in kept_folders(spark) - before] == ["token_ids"]


def test_stages_drop_what_they_should(spark, scratch):
    """Every third text holds a made-up insult; two texts are copies and one is junk."""
    rows = [(i, prose(i, 60) + (" snorfle" if i % 3 == 0 else ""), "en", f"s{i % 2}", 0) for i in range(240)]
    rows += [(900, rows[1][1], "en", "s0", 0), (901, "$$ ## %% " * 50, "en", "s0", 0), (902, None, None, None, None)]
    write(spark, scratch, rows, [(i, 1, int(i % 3 == 0)) for i in range(180)])
    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    sizes = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), "test_stage")
        sizes[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert sizes["toxicity"] == {i for i in range(240) if i % 3} | {900, 901, 902}
    assert sizes["quality rules"] == {i for i in range(240) if i % 3} | {900}
    assert sizes["near duplicates"] == {i for i in range(240) if i % 3}
    assert sizes["source mix"] <= sizes["near duplicates"] and len(sizes["source mix"]) > 60
    assert docs.where("size(token_ids) = 0").isEmpty()
