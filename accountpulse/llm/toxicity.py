"""A convolutional text classifier for toxicity, trained in numpy on a bounded sample.

Words are hashed into an embedding table; words that the training texts don't show
have a zero vector. Filters over one, two and three words slide over the whole
text, and the strongest response of each filter feeds a logistic output. Scores
are scaled on all labelled texts that training left out, and each language gets the
threshold that separates its own such texts best.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountpulse.llm.words import ALPHANUMERIC, small_batches, split_words

MAX_TRAINING_TEXTS = 6000
THRESHOLD = 0.7
_ROWS, _SIZE, _FILTERS, _WIDTHS = 1 << 15, 8, 6, (1, 2, 3)
_SLOPE, _DOUBT = 2, 2.5
_EPOCHS, _BATCH, _RATE, _DROP, _LEAST_TEXTS = 8, 64, 0.005, 0.2, 4
_STEPS, _FARTHEST = 16, 40  # of the histograms of outputs: bins for each unit, and the last unit


@dataclass
class ToxicityModel:
    """Weights, known words, output scale and thresholds by language."""

    known: np.ndarray
    weights: dict[str, np.ndarray]
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str, float] = field(default_factory=dict)

    @staticmethod
    def new(known: np.ndarray, seed: int = 0) -> ToxicityModel:
        rng = np.random.default_rng(seed)
        weights = {"words": rng.normal(0, 0.01, (_ROWS + 1, _SIZE)), "out": rng.normal(0, 0.3, _FILTERS * len(_WIDTHS)), "bias": np.zeros(1)}
        weights["words"][0] = 0  # of unknown words
        for width in _WIDTHS:
            weights[f"filter{width}"] = rng.normal(0, 0.5, (width, _SIZE, _FILTERS))
        return ToxicityModel(known, {name: value.astype(np.float32) for name, value in weights.items()})

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Embedding rows of words; 0 for unknown words."""
        distinct, where = np.unique(hashes, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        seen = at < len(self.known)
        seen[seen] = self.known[at[seen]] == distinct[seen]
        return np.where(seen, (distinct % np.uint64(_ROWS)).astype(np.int64) + 1, 0)[where]

    def _responses(self, rows: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
        """For each width: the rows at each offset (0 beyond the text), and every filter's response by place."""
        ends = np.repeat(bounds[1:], np.diff(bounds))
        used, where = np.unique(rows, return_inverse=True)
        vectors = self.weights["words"][used]
        for width in _WIDTHS:
            shifted, total = [], np.zeros((len(rows), _FILTERS), dtype=np.float32)
            for offset in range(width):
                at = np.minimum(np.arange(len(rows)) + offset, len(rows) - 1)
                inside = np.arange(len(rows)) + offset < ends
                shifted.append(np.where(inside, rows[at], 0))
                response = vectors @ self.weights[f"filter{width}"][offset]
                total += np.where(inside[:, None], response[where[at]], 0)
            yield width, shifted, total

    def logits(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Unscaled outputs; a text without words gets the bias alone."""
        pooled = np.zeros((len(bounds) - 1, _FILTERS * len(_WIDTHS)), dtype=np.float32)
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            for i, (_, _, total) in enumerate(self._responses(rows, bounds)):
                pooled[filled, i * _FILTERS : (i + 1) * _FILTERS] = np.maximum(np.maximum.reduceat(total, bounds[filled]), 0)
        return pooled @ self.weights["out"] + self.weights["bias"]

    def scores(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        slope, shift = self.scale
        return 1 / (1 + np.exp(-np.clip(slope * self.logits(self.rows(hashes), bounds).astype(np.float64) + shift, -40, 40)))

    def gradients(self, rows: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over texts that all have words."""
        count, out = len(labels), self.weights["out"]
        parts, pooled, best = list(self._responses(rows, bounds)), [], []
        for _, _, total in parts:
            best.append(np.stack([a + total[a:b].argmax(axis=0) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]))
            pooled.append(np.take_along_axis(total, best[-1], axis=0))
        pooled = np.concatenate(pooled, axis=1)
        active = np.maximum(pooled, 0)
        error = (1 / (1 + np.exp(-(active @ out + self.weights["bias"]))) - labels) / count
        grads = {name: np.zeros_like(value) for name, value in self.weights.items()}
        grads["out"], grads["bias"][0] = active.T @ error, error.sum()
        back = error[:, None] * out[None, :] * (pooled > 0)
        for i, (width, shifted, _) in enumerate(parts):
            own = back[:, i * _FILTERS : (i + 1) * _FILTERS]
            for offset in range(width):
                at = shifted[offset][best[i]]
                vectors = self.weights["words"][at]
                grads[f"filter{width}"][offset] = np.einsum("nfs,nf->sf", vectors, own)
                np.add.at(grads["words"], at, own[:, :, None] * self.weights[f"filter{width}"][offset].T[None])
        grads["words"][0] = 0
        return grads


def fit(texts: list[np.ndarray], labels: np.ndarray) -> ToxicityModel:
    """Train on word hashes of texts that all have words, with both labels among them."""
    known, evidence = _evidence([np.unique(text) for text in texts], labels)
    model = ToxicityModel.new(known)
    # The first filter starts out as a detector of words that toxic texts have more often than by chance.
    np.maximum.at(model.weights["words"][:, 0], model.rows(known), evidence.astype(np.float32))
    model.weights["filter1"][0, 0, 0], model.weights["out"][0] = 1, _SLOPE
    model.weights["bias"][0] = -_SLOPE * _DOUBT
    rows = [model.rows(text) for text in texts]
    join = lambda chosen: (np.concatenate([rows[i] for i in chosen]), np.append(0, np.cumsum([len(rows[i]) for i in chosen])))
    rng, step = np.random.default_rng(1), 0
    moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in model.weights.items()}
    for _ in range(_EPOCHS):
        order = rng.permutation(len(texts))
        for first in range(0, len(order), _BATCH):
            chosen, step = order[first : first + _BATCH], step + 1
            batch, bounds = join(chosen)
            batch = np.where(rng.random(len(batch)) < _DROP, 0, batch)  # so that no few words identify a text
            for name, grad in model.gradients(batch, bounds, labels[chosen].astype(np.float32)).items():
                mean, square = moments[name]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                rise = np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                model.weights[name] -= (_RATE * rise * mean / (np.sqrt(square) + 1e-7)).astype(np.float32)
    return model


def calibrate(model: ToxicityModel, languages: list[str | None], labels: np.ndarray, raw: np.ndarray, counts: np.ndarray, rate: float) -> None:
    """Set scale and thresholds from ``counts`` of texts by language, label and unscaled output.

    ``rate`` is the share of label 1 among all labelled texts, of which these may have
    another. Without texts of both labels every score is ``rate``.
    """
    if len(set(labels.tolist())) < 2:
        model.scale = (0.0, float(np.log(max(rate, 1e-6) / max(1 - rate, 1e-6))))
        return
    share = np.average(labels, weights=counts)
    weight = counts * np.where(labels == 1, rate / share, (1 - rate) / (1 - share))
    model.scale = _scale(raw, labels, weight)
    chance = 1 / (1 + np.exp(-(model.scale[0] * raw + model.scale[1])))
    names, numbers = np.unique([name or "" for name in languages], return_inverse=True)
    for number, language in enumerate(names.tolist()):
        own = numbers == number
        if language and len(set(labels[own].tolist())) == 2:
            model.thresholds[language] = _threshold(chance[own], labels[own], weight[own])


def _evidence(texts: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of at least ``_LEAST_TEXTS`` texts, with a cautious estimate of the log odds that they speak for label 1."""
    words = np.concatenate([*texts, np.zeros(0, dtype=np.uint64)])
    known, where, counts = np.unique(words, return_inverse=True, return_counts=True)
    toxic = np.bincount(where, np.repeat(labels, [len(text) for text in texts]), len(known)) + 0.5
    clean = counts - toxic + 1
    odds = np.log(toxic / clean * (np.sum(labels == 0) + 1) / (np.sum(labels == 1) + 1))
    cautious = np.maximum(odds - 1.5 * np.sqrt(1 / toxic + 1 / clean), 0)
    return known[counts >= _LEAST_TEXTS], cautious[counts >= _LEAST_TEXTS]


def _scale(raw: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a weighted logistic fit; targets just inside 0 and 1 keep them finite."""
    x, beta = np.stack([raw, np.ones(len(raw))], axis=1), np.zeros(2)
    target = np.where(labels == 1, 0.995, 0.002)

    def loss(beta: np.ndarray) -> float:
        return float(np.sum(weight * (np.logaddexp(0, x @ beta) - target * (x @ beta))) + 1e-4 * beta @ beta)

    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 2e-4 * np.eye(2)
        step, size = np.linalg.solve(hessian, x.T @ (weight * (p - target)) + 2e-4 * beta), 1.0
        while loss(beta - size * step) > loss(beta) and size > 1e-6:
            size /= 2
        beta = beta - size * step
    return float(beta[0]), float(beta[1])


def _threshold(chance: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> float:
    """Middle of the gap that leaves the least weight on the wrong side; ties go to the gap nearest to ``THRESHOLD``."""
    edges = np.unique(np.append(chance, [0.0, 1.0]))
    middles = (edges[1:] + edges[:-1]) / 2
    wrong = [weight[(chance >= m) != (labels == 1)].sum() for m in middles]
    return float(min(zip(np.round(wrong, 9), np.abs(middles - THRESHOLD), middles, strict=True))[2])


def train_toxicity(documents: DataFrame, labels: DataFrame, allowed: Column | None = None, limit: int = MAX_TRAINING_TEXTS) -> ToxicityModel:
    """Train on up to ``limit`` labelled documents, half of them toxic if there are as many.

    Of these a fifth of each language and label is left out. It sets the scale and the
    thresholds, together with all labelled documents beyond the limit.

    ``documents`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id`` and
    ``toxic``, of which nulls are ignored. ``allowed`` restricts the labels used.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1) and doc_id is not null")
    usable = usable.where(allowed) if allowed is not None else usable
    rate = usable.agg(F.avg("toxic")).first()[0] or 0.0
    halves = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id")).limit(limit // 2) for label in (0, 1)]
    sample = halves[0].union(halves[1])  # at most ``limit`` rows, so it may be broadcast
    chosen = documents.select("doc_id", "lang", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "lang", "toxic", "text")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch.column(3), ALPHANUMERIC)
            texts = [words.hashes[a:b].tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.binary())], [*batch.schema.names[:3], "words"])

    schema = T.StructType([*chosen.schema.fields[:3], T.StructField("words", T.BinaryType())])
    rows = sorted(chosen.mapInArrow(split, schema).collect(), key=lambda row: (row.doc_id * 2654435761 % 2**32, row.doc_id))
    seen: Counter[tuple[str | None, int]] = Counter()
    trained = []
    for row in (row for row in rows if row.words):
        seen[row.lang, row.toxic] += 1
        if seen[row.lang, row.toxic] % 5 != 2:
            trained.append(row)
    toxic = np.array([row.toxic for row in trained], dtype=np.int64)
    if len(set(toxic.tolist())) < 2:
        model, found = ToxicityModel.new(np.zeros(0, dtype=np.uint64)), []
    else:
        model = fit([np.frombuffer(row.words, dtype=np.uint64) for row in trained], toxic)
        ids = documents.sparkSession.createDataFrame([(row.doc_id,) for row in trained], T.StructType([chosen.schema["doc_id"]]))
        found = _histogram(documents, usable.join(F.broadcast(ids), "doc_id", "left_anti"), model).collect()
    label, raw, counts = (np.array([row[name] for row in found], dtype=kind) for name, kind in (("toxic", int), ("raw", float), ("n", float)))
    calibrate(model, [row.lang for row in found], label, raw, counts, rate)
    return model


def _histogram(documents: DataFrame, labels: DataFrame, model: ToxicityModel) -> DataFrame:
    """Number ``n`` and mean output ``raw`` of the labelled documents with words, by language, label and range of outputs."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select("doc_id", "lang", "text")

    def respond(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch.column(2), ALPHANUMERIC)
            raw = shared.value.logits(shared.value.rows(words.hashes), words.bounds).astype(np.float64)
            found = pa.array(raw, mask=np.diff(words.bounds) == 0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], found], ["doc_id", "lang", "raw"])

    outputs = rows.mapInArrow(respond, T.StructType([*rows.schema.fields[:2], T.StructField("raw", T.DoubleType())])).where("raw is not null")
    bins = F.round(F.greatest(F.least("raw", F.lit(_FARTHEST)), F.lit(-_FARTHEST)) * _STEPS).alias("bin")
    return outputs.join(labels, "doc_id").groupBy("lang", "toxic", bins).agg(F.count("*").alias("n"), F.avg("raw").alias("raw"))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", language: str = "lang") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, and ``toxic``, by the threshold of the document's language.

    Null and empty texts get a score, too. Without a known language the threshold is
    0.7. Columns of these names are replaced; all rows stay. The language has no part
    in the score; it needs no column of its own.
    """
    rows = documents.drop("toxicity", "toxic")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            words = split_words(batch.column(batch.schema.get_field_index(text)), ALPHANUMERIC)
            found = pa.array(shared.value.scores(words.hashes, words.bounds))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "toxicity"])

    scored = rows.mapInArrow(score, T.StructType([*rows.schema.fields, T.StructField("toxicity", T.DoubleType())]))
    threshold = F.lit(THRESHOLD)
    for name, value in model.thresholds.items() if language in rows.columns else ():
        threshold = F.when(F.col(language) == name, value).otherwise(threshold)
    return scored.withColumn("toxic", F.col("toxicity") >= threshold)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model that never saw the labels of every third of them by hash."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity(documents, spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out)
    scored = score_toxicity(documents.select("doc_id", "text", "lang"), model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
        F.col("toxic").alias("toxic_for_language"),
    )
