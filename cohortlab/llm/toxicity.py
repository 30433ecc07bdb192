"""Toxicity scores by a small convolutional text classifier.

A word's vector is the sum of hashed embeddings of the word and of its first four and five
letters, so an inflected or compounded form resembles its stem. Filters of one, two and three
words slide over the whole text, each keeps its strongest response (max pooling), and a
logistic unit turns the responses into a score. The model learns from every labelled document:
a copy of it trains on each part of them, and the copies are averaged after every pass. A fifth is kept out
of training and calibrates a threshold per language. Language, source and id are never inputs
of a score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.joins import possibly_in
from cohortlab.llm.text import add_columns, alnum_words, documents, map_chunks, stored
from cohortlab.sources.storage import temporary_folders

WIDTHS = (1, 2, 3)
BUCKETS = 1 << 26


@dataclass(frozen=True)
class Training:
    """``per_task`` is about how many documents a task trains on at a time. A hashed feature gets an
    embedding if at least ``least_documents`` hold it and it tells the labels apart by more than
    chance; all others count 0."""

    per_task: int = 2500
    least_documents: int = 4
    dimensions: int = 8
    filters: int = 4
    epochs: int = 5
    batch: int = 128
    rate: float = 0.02
    seed: int = 7


def features(word: bytes) -> list[int]:
    """Hash buckets of a word and of its first four and five letters."""
    letters = word.decode()
    parts = [b"=" + word] + [b"^" + letters[:k].encode() for k in (4, 5) if len(letters) >= k]
    return [xxhash.xxh3_64_intdigest(p) % BUCKETS for p in parts]


@dataclass
class Model:
    """``buckets`` (sorted) name the rows of ``embeddings``; row 0 stands for all others."""

    buckets: np.ndarray
    embeddings: np.ndarray
    kernels: dict[int, np.ndarray]  # width -> (width, dimensions, filters)
    shift: np.ndarray
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.7

    def rows_of(self, words: list[bytes]) -> np.ndarray:
        """Three embedding rows of each word; row 0 where a feature is missing or unknown."""
        asked = np.array([(features(w) + [-1, -1])[:3] for w in words], np.int64).reshape(-1, 3)
        if not len(self.buckets):
            return np.zeros_like(asked)
        near = np.minimum(np.searchsorted(self.buckets, asked), len(self.buckets) - 1)
        return np.where(self.buckets[near] == asked, near + 1, 0)


class Scorer:
    """Scores texts in one task. Responses of each distinct word are computed once."""

    def __init__(self, model: Model, remembered: int = 300_000):
        self.model, self.remembered = model, remembered
        self.places: dict[bytes, int] = {}
        self._forget()

    def _forget(self) -> None:
        self.places = {}
        size = sum(w * k.shape[2] for w, k in self.model.kernels.items())
        self.known = np.zeros((1024, size), np.float32)

    def _learn(self, words: list[bytes]) -> None:
        if len(self.places) + len(words) > self.remembered:
            self._forget()
        start = len(self.places)
        while len(self.known) < start + len(words):
            self.known = np.concatenate([self.known, np.zeros_like(self.known)])
        vectors = self.model.embeddings[self.model.rows_of(words)].sum(axis=1)
        parts = [vectors @ kernel[j] for w, kernel in self.model.kernels.items() for j in range(w)]
        self.known[start : start + len(words)] = np.concatenate(parts, axis=1)
        self.places.update(zip(words, range(start, start + len(words))))

    def score(self, text: str | None) -> float:
        """0 to 1; the model's score of no words for a null or empty text."""
        words = alnum_words(text)
        new = list({w for w in words if w not in self.places})
        if new:
            self._learn(new if len(self.places) + len(new) <= self.remembered else list(set(words)))
        responses = self.known[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))]
        pooled, column = [], 0
        for width, kernel in self.model.kernels.items():
            n, total = kernel.shape[2], 0.0
            if len(words) >= width:
                for j in range(width):
                    total = total + responses[j : len(words) - width + 1 + j, column + j * n : column + (j + 1) * n]
                pooled.append(total.max(axis=0))
            else:
                pooled.append(np.zeros(n, np.float32))
            column += width * n
        hidden = np.maximum(np.concatenate(pooled) + self.model.shift, 0)
        return float(1 / (1 + np.exp(-np.clip(hidden @ self.model.weights + self.model.bias, -30, 30))))


def _held(rows: pa.RecordBatch) -> pa.RecordBatch:
    """How many documents of each label hold each feature, within a chunk of documents."""
    held: dict[int, list[int]] = {}
    known: dict[bytes, list[int]] = {}
    for text, label in zip(rows.column("text").to_pylist(), rows.column("toxic").to_pylist()):
        words = set(alnum_words(text))
        known.update((w, features(w)) for w in words if w not in known)
        for bucket in {b for w in words for b in known[w]}:
            held.setdefault(bucket, [0, 0])[label] += 1
    counts = np.array(list(held.values()), np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(list(held), pa.int64()), pa.array(counts[:, 0]), pa.array(counts[:, 1])], ["bucket", "clean", "toxic"])


def telling_features(kept: DataFrame, totals: list[int], least_documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted features and how much likelier each is in label 1: its log odds, less two standard
    errors. Features whose odds may be due to chance are left out."""
    held = map_chunks(kept, lambda: _held, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    clean, toxic = F.col("clean") + 0.5, F.col("toxic") + 0.5
    odds = F.log(toxic / (totals[1] + 1)) - F.log(clean / (totals[0] + 1))
    sure = F.abs(odds) - 2 * F.sqrt(1 / clean + 1 / toxic)
    found = held.where(F.col("clean") + F.col("toxic") >= least_documents).select("bucket", (F.signum(odds) * sure).alias("odds"), sure.alias("sure")).where("sure > 0")
    found = sorted((r.bucket, r.odds) for r in found.collect())
    return np.array([b for b, _ in found], np.int64), np.array([o for _, o in found], np.float64)


def first_state(odds: np.ndarray, settings: Training) -> dict[str, np.ndarray]:
    """Tensors before training, with Adam's moments and step count.

    Embeddings start along one direction by their odds, so the filters begin at words that tell
    the labels apart; training then moves embeddings, filters and the logistic unit together.
    """
    rng = np.random.default_rng(settings.seed)
    direction = np.ones(settings.dimensions) / np.sqrt(settings.dimensions)
    tensors = {"e": np.concatenate([np.zeros((1, settings.dimensions)), odds[:, None] * direction])}
    for width in WIDTHS:
        tensors[f"k{width}"] = rng.normal(0, 0.1, (width, settings.dimensions, settings.filters)) + direction[:, None] / width
    n_filters = settings.filters * len(WIDTHS)
    tensors |= {"shift": np.full(n_filters, -0.5), "weights": np.full(n_filters, 0.3), "bias": np.array([-1.0])}
    moments = {f"{m} {k}": np.zeros_like(v) for m in ("first", "second") for k, v in tensors.items()}
    return tensors | moments | {"step": np.zeros(1)}


def one_pass(state: dict[str, np.ndarray], docs: Sequence[np.ndarray], labels: np.ndarray, weight: np.ndarray, settings: Training, seed: int) -> None:
    """Adam steps over some documents, once each, changing ``state``."""
    order = np.random.default_rng(seed).permutation(len(docs))
    for start in range(0, len(order), settings.batch):
        chosen = order[start : start + settings.batch]
        state["step"] += 1
        for name, grad in _gradients(state, [docs[i] for i in chosen], labels[chosen], weight).items():
            first, second = state[f"first {name}"], state[f"second {name}"]
            first += 0.1 * (grad - first)
            second += 0.001 * (grad * grad - second)
            state[name] -= settings.rate * (first / (1 - 0.9 ** state["step"])) / (np.sqrt(second / (1 - 0.999 ** state["step"])) + 1e-8)
        state["e"][0] = 0


def dealt_parts(numbered: DataFrame, parts: int) -> RDD:
    """Rows of ``numbered`` (place, toxic, words) with their ``part``, each part whole and in order.

    Every pass reads the same shuffled rows, so they are dealt only once. A task holds up to eight
    parts, fewer as long as cores are idle, and passes on one model for all of them.
    """
    tasks = max(min(parts, numbered.sparkSession.sparkContext.defaultParallelism), -(-parts // 8))
    part = F.pmod(F.xxhash64("place"), F.lit(parts)).cast("int").alias("part")
    dealt = numbered.select(part, "place", "toxic", "words").repartitionById(tasks, "part")
    return dealt.sortWithinPartitions("part", "place").rdd


def averaged_pass(docs: RDD, state: dict[str, np.ndarray], weight: np.ndarray, settings: Training, seed: int) -> dict[str, np.ndarray]:
    """The mean, by documents, of what each part of ``docs`` (see `dealt_parts`) makes of ``state``."""
    shared = docs.context.broadcast(state)

    def learn(rows: Iterator) -> Iterator[tuple[int, np.ndarray]]:
        n, total = 0, 0.0
        for _, part in groupby(rows, lambda r: r.part):
            mine = {k: v.copy() for k, v in shared.value.items()}
            words, labels = zip(*((np.frombuffer(r.words, np.int32).reshape(-1, 3), r.toxic) for r in part))
            one_pass(mine, words, np.array(labels), weight, settings, seed)
            n, total = n + len(words), total + len(words) * np.concatenate([v.ravel() for v in mine.values()])
        if n:
            yield n, total

    n, total = docs.mapPartitions(learn).treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
    ends = np.cumsum([v.size for v in state.values()])[:-1]
    return {k: part.reshape(v.shape) for (k, v), part in zip(state.items(), np.split(total / n, ends))}


def _places(model) -> Callable:
    """Embedding rows of each document's words, as bytes of 32-bit numbers."""
    known: dict[bytes, np.ndarray] = {}

    def work(rows: pa.RecordBatch) -> list:
        texts = [alnum_words(t) for t in rows.column("text").to_pylist()]
        new = list({w for words in texts for w in words if w not in known})
        if len(known) + len(new) > 300_000:
            known.clear()
            new = list({w for words in texts for w in words})
        known.update(zip(new, model.value.rows_of(new).astype(np.int32)))
        return [[b"".join(known[w].tobytes() for w in words) for words in texts]]

    return work


def _gradients(t: dict[str, np.ndarray], docs: Sequence[np.ndarray], labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    """Loss gradients of a batch; through the pooling only the strongest window of each filter counts."""
    n, f = len(docs), t["k1"].shape[2]
    pooled = np.zeros((n, len(WIDTHS) * f))
    windows = {width: np.full((n, f, width, 3), -1) for width in WIDTHS}  # embedding rows of each strongest window
    for w, width in enumerate(WIDTHS):
        known = t["e"] @ np.concatenate(list(t[f"k{width}"]), axis=1)
        for i, rows in enumerate(docs):
            if len(rows) < width:
                continue
            word = known.take(rows[:, 0], axis=0)
            word += known.take(rows[:, 1], axis=0)
            word += known.take(rows[:, 2], axis=0)
            response = sum(word[j : len(rows) - width + 1 + j, j * f : (j + 1) * f] for j in range(width))
            best = response.argmax(axis=0)
            pooled[i, w * f : (w + 1) * f] = response[best, np.arange(f)]
            windows[width][i] = rows[best[:, None] + np.arange(width)]
    hidden = pooled + t["shift"]
    active = np.maximum(hidden, 0)
    score = 1 / (1 + np.exp(-np.clip(active @ t["weights"] + t["bias"], -30, 30)))
    out = (score - labels) * weight[labels] / n
    back = out[:, None] * t["weights"] * (hidden > 0)
    grads = {"weights": active.T @ out + 1e-4 * t["weights"], "bias": np.array([out.sum()]), "shift": back.sum(axis=0), "e": np.zeros_like(t["e"])}
    for w, width in enumerate(WIDTHS):
        kernel, grad = t[f"k{width}"], np.zeros_like(t[f"k{width}"])
        values = back[:, w * f : (w + 1) * f]
        i, k = np.nonzero((values != 0) & (windows[width][:, :, 0, 0] >= 0))
        value = values[i, k][:, None]
        for j in range(width):
            rows = windows[width][i, k, j]
            np.add.at(grad[j].T, k, value * t["e"][rows].sum(axis=1))
            np.add.at(grads["e"], rows, (value * kernel[j].T[k])[:, None])
        grads[f"k{width}"] = grad
    return grads


def no_model(settings: Training) -> Model:
    """A model that scores every text next to 0, for want of labels."""
    kernels = {w: np.zeros((w, settings.dimensions, settings.filters), np.float32) for w in WIDTHS}
    filters = np.zeros(settings.filters * len(WIDTHS), np.float32)
    return Model(np.zeros(0, np.int64), np.zeros((1, settings.dimensions), np.float32), kernels, filters, filters, -np.inf)


def train(docs: DataFrame, labels: DataFrame, settings: Training = Training()) -> Model:
    """Train on all documents (doc_id, text, lang) that ``labels`` (doc_id, toxic) marks 0 or 1.

    A fifth of them, by a hash of their ids, calibrates the thresholds: per language, the lowest
    score from which on at most one calibration document in a hundred of those without the label
    would be called toxic, between 0.5 and 0.9; 0.7 for a language with fewer than 50 of them.
    Without documents of both labels to learn from, the model calls nothing toxic.
    """
    spark = docs.sparkSession
    doc_id = F.col("doc_id").try_cast(docs.schema["doc_id"].dataType).alias("doc_id")
    marked = labels.where("toxic IN (0, 1)").select(doc_id, "toxic").where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    place = F.xxhash64("doc_id", F.lit(settings.seed))
    with temporary_folders(spark):
        # Labels grow with the documents, so they are merged and not gathered on the driver; texts
        # without a label stay out of the shuffle.
        texts = possibly_in(docs.select("doc_id", "lang", "text"), marked, "doc_id").join(marked.hint("merge"), "doc_id")
        found = stored(texts.select(place.alias("place"), "toxic", "lang", "text"), "labelled")
        aside = F.pmod("place", F.lit(5)) == 0
        kept = found.where(~aside)
        counts = dict(kept.groupBy("toxic").count().collect())
        if len(counts) < 2:
            return no_model(settings)
        totals = [counts[0], counts[1]]
        buckets, odds = telling_features(kept.select("text", "toxic"), totals, settings.least_documents)
        state = first_state(odds, settings)
        parts = -(-sum(totals) // settings.per_task)
        shared = spark.sparkContext.broadcast(_model(buckets, state))
        numbered = dealt_parts(add_columns(kept.select("place", "toxic", "text"), partial(_places, shared), "words binary"), parts)
        weight = sum(totals) / (2.0 * np.array(totals))
        for epoch in range(settings.epochs):
            state = averaged_pass(numbered, state, weight, settings, settings.seed + epoch)
        model = _model(buckets, state)
        clean = with_toxicity(found.where(aside & (F.col("toxic") == 0)).select("lang", "text"), model)
        limits = clean.groupBy(F.coalesce("lang", F.lit("")).alias("lang")).agg(F.count("*").alias("n"), F.percentile("toxicity_score", F.lit(0.99)).alias("high"))
        model.thresholds = {r.lang: float(np.clip(r.high + 0.01, 0.5, 0.9)) for r in limits.where("n >= 50").collect()}
    return model


def _model(buckets: np.ndarray, state: dict[str, np.ndarray]) -> Model:
    small = {k: v.astype(np.float32) for k, v in state.items()}
    return Model(buckets, small["e"], {w: small[f"k{w}"] for w in WIDTHS}, small["shift"], small["weights"], float(state["bias"][0]))


def _score(model, place: int, lang: int) -> Callable:
    scorer = Scorer(model.value)

    def work(rows: pa.RecordBatch) -> list:
        scores = [scorer.score(t) for t in rows.column(place).to_pylist()]
        limits = [model.value.thresholds.get(v or "", model.value.threshold) for v in rows.column(lang).to_pylist()]
        return [scores, [s >= limit for s, limit in zip(scores, limits)]]

    return work


def with_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Append ``toxicity_score`` (0 to 1) and ``toxic_text``, whether it reaches the threshold
    of the row's ``lang``. Null and empty texts get the model's score of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, partial(_score, shared, docs.columns.index("text"), docs.columns.index("lang")), "toxicity_score double, toxic_text boolean")


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """Rows whose text is not called toxic, with the columns of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = docs.columns.index("text"), docs.columns.index("lang")

    def make() -> Callable:
        work = _score(shared, *columns)
        return lambda rows: rows.filter(pa.array([not toxic for toxic in work(rows)[1]], pa.bool_()))

    return map_chunks(docs, make, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out third of the labels.

    A row is held out if the CRC-32 of its doc_id, as text, leaves 1 when divided by three.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = documents(spark, data_dir, "doc_id", "text", "lang")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = with_toxicity(docs, train(docs, labels))
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= 0.7).cast("int").alias("predicted"), F.col("toxic_text").alias("toxic_for_language"),
    )
