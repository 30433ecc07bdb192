"""Corpus operators against plain loops that state the same result."""

import math
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import fingerprints, mixing, toxicity

from made_up_text import prose


def plain_fingerprint(text: str) -> str:
    raw, letters = text.encode(), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    marks = []
    for end in range(len(raw)):
        total = sum(raw[end - back] * 2654435761 * 69069**back for back in range(min(7, end + 1))) % 2**32
        marks.append((((total ^ total >> 15) * 2246822519) % 2**32) >> 8)
    block = 3
    while sum(m * block < 2**24 for m in marks) >= 64:
        block *= 2
    out = [str(block)]
    for size in (block, 2 * block, 4 * block):
        signature, piece = "", b""
        for byte, mark in zip(raw, marks):
            piece += bytes([byte])
            if mark * size < 2**24:
                signature, piece = signature + letters[crc32(piece) % 64], b""
        out.append(signature + (letters[crc32(piece) % 64] if piece else ""))
    return ":".join(out)


@pytest.mark.parametrize("text", ["", "a", "short", "naïve 日本語 🙂", "x" * 500, prose(1, 40), prose(2, 700), "\n".join([prose(3, 9)] * 30)])
def test_fingerprint(text):
    assert fingerprints.fingerprint(text) == plain_fingerprint(text)


def test_convolution_scores():
    """A model with drawn weights; one word in three has no embedding."""
    draw = np.random.default_rng(5)
    words = [w.encode() for w in prose(7, 60).split()]
    buckets = np.array(sorted({b for i, w in enumerate(words) if i % 3 for b in toxicity.features(w)}), np.int64)
    embeddings = np.concatenate([np.zeros((1, 5)), draw.normal(size=(len(buckets), 5))]).astype(np.float32)
    kernels = {w: draw.normal(size=(w, 5, 2)).astype(np.float32) for w in (1, 2, 3)}
    model = toxicity.Model(buckets, embeddings, kernels, draw.normal(size=6).astype(np.float32), draw.normal(size=6).astype(np.float32) / 9, 0.1)
    rows = {b: embeddings[i + 1] for i, b in enumerate(buckets.tolist())}

    def plain(text: str) -> float:
        vectors = [sum((rows.get(b, np.zeros(5)) for b in toxicity.features(w)), np.zeros(5)) for w in text.encode().split()]
        total, unit = model.bias, 0
        for width, kernel in kernels.items():
            for k in range(2):
                windows = [sum(float(vectors[i + j] @ kernel[j, :, k]) for j in range(width)) for i in range(len(vectors) - width + 1)]
                total += float(model.weights[unit]) * max(0.0, max(windows, default=0.0) + float(model.shift[unit]))
                unit += 1
        return 1 / (1 + math.exp(-total))

    scorer = toxicity.Scorer(model, remembered=20)
    for n in (0, 1, 2, 3, 15, 60):
        text = b" ".join(words[:n]).decode()
        assert scorer.score(text) == pytest.approx(plain(text), abs=1e-4)


def test_copies_invert_the_poisson_distribution(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "abc"[min(i % 7, 2)]) for i in range(700)], "doc_id long, text string, source string")
    rates = mixing.repetition_rates(docs, {"a": 3.0, "b": 1.0, "c": 1.0})
    sizes = {s: docs.where(F.col("source") == s).count() for s in "abc"}
    rate = {s: w / 5 * 700 / sizes[s] for s, w in (("a", 3), ("b", 1), ("c", 1))}
    drawn = docs.select("doc_id", "source", F.xxhash64(F.lit(1), "doc_id", "text").alias("hash")).collect()
    want = {}
    for r in drawn:
        uniform, copies, chance = (r.hash % 2**64 >> 11) / 2**53, 0, math.exp(-rate[r.source])
        reached = chance
        while reached <= uniform:
            copies += 1
            chance *= rate[r.source] / copies
            reached += chance
        if copies:
            want[r.doc_id] = copies
    assert {r.doc_id: r["count"] for r in mixing.mix(docs, rates).groupBy("doc_id").count().collect()} == want
