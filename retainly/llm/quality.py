"""Quality scores from random-indexing word vectors and a small network.

A text is cut into runs of lower-case letters, capitals, digits and other marks. Every run has a
sparse random index vector; its word vector adds the index vectors of its neighbours in the
training texts. A document is the mean of its word vectors. A two-layer network turns that into
a probability, and a temperature fitted on texts the network has not seen calibrates it.

The model is fitted on at most TRAINING_ROWS labelled documents and has a fixed size, because
words share BUCKETS hashed vectors. Scoring reads every whole text once and needs no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.scoring import labelled_sample, with_scores
from retainly.llm.text import byte_classes, word_hashes

TRAINING_ROWS = 8000
BUCKETS, DIMENSIONS, HIDDEN = 1 << 15, 48, 32
SEED = 11

_RUNS = byte_classes(
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(c for c in range(128) if not chr(c).isalnum() and not 9 <= c <= 13 and c != 32),
)


def runs(texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every run of every text, and where each text's runs begin.

    A run that repeats one of the three before it counts as a repetition, whatever it says.
    """
    hashes, starts = word_hashes(texts, fold_case=False, classes=_RUNS)
    repeated = np.zeros(len(hashes), bool)
    for back in (1, 2, 3):
        repeated[back:] |= hashes[back:] == hashes[:-back]
    hashes[repeated] = 0
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), starts


def segment_sums(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the rows of each segment; starts has one entry more than there are segments."""
    out = np.zeros((len(starts) - 1, *rows.shape[1:]), rows.dtype)
    filled = starts[1:] > starts[:-1]
    if filled.any():
        out[filled] = np.add.reduceat(rows, starts[:-1][filled])
    return out


def word_vectors(buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Random index vectors plus the accumulated index vectors of the neighbours in the given texts."""
    rng = np.random.default_rng(SEED)
    index = (rng.integers(0, 2, (BUCKETS, DIMENSIONS)) * 2 - 1).astype(np.float32) * (rng.random((BUCKETS, DIMENSIONS)) < 1 / 6)
    context = np.zeros_like(index)
    for first in range(0, len(starts) - 1, 200):
        begin, end = starts[first], starts[min(first + 200, len(starts) - 1)]
        own = buckets[begin:end]
        if len(own) < 2:
            continue
        near = np.zeros((len(own), DIMENSIONS), np.float32)
        near[1:] += index[own[:-1]]
        near[:-1] += index[own[1:]]
        order = np.argsort(own, kind="stable")
        distinct, at = np.unique(own[order], return_index=True)
        context[distinct] += np.add.reduceat(near[order], at)
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-6)
    return (unit(index) + unit(context)).astype(np.float32)


@dataclass
class QualityModel:
    words: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def pooled(self, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Mean word vector of every text; zero for texts without words. Works on bounded stretches of words."""
        sums = np.zeros((len(starts) - 1, DIMENSIONS), np.float32)
        for begin in range(0, len(buckets), 1 << 18):
            end = min(begin + (1 << 18), len(buckets))
            first, last = np.searchsorted(starts, begin, "right") - 1, np.searchsorted(starts, end)
            sums[first:last] += segment_sums(self.words[buckets[begin:end]], np.clip(starts[first : last + 1], begin, end) - begin)
        return sums / np.maximum(np.diff(starts), 1)[:, None]

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((pooled - self.centre) / self.scale @ w1 + b1) @ w2 + b2[0]

    def scores(self, texts) -> np.ndarray:
        return sigmoid(self.logits(self.pooled(*runs(texts)).astype(np.float64)) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(np.asarray(x) / 2))


def fit(buckets: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Word vectors, network and temperature from labelled texts. Without both labels the score is constant."""
    model = QualityModel(word_vectors(buckets, starts), np.zeros(DIMENSIONS), np.ones(DIMENSIONS), [])
    x, y = model.pooled(buckets, starts).astype(np.float64), labels.astype(np.float64)
    if len(y):
        model.centre, model.scale = x.mean(0), x.std(0) + 1e-6
    x = (x - model.centre) / model.scale
    rng = np.random.default_rng(SEED)
    share = (y.sum() + 0.5) / (len(y) + 1)
    model.layers = [rng.standard_normal((DIMENSIONS, HIDDEN)) / np.sqrt(DIMENSIONS), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([np.log(share / (1 - share))])]
    if len(set(labels.tolist())) < 2:
        return model
    kept_back = rng.random(len(y)) < 0.2
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.layers]
    own, target = x[~kept_back], y[~kept_back]
    for step in range(1, 401):
        w1, b1, w2, b2 = model.layers
        hidden = np.tanh(own @ w1 + b1)
        error = (sigmoid(hidden @ w2 + b2[0]) - target) / len(target)
        back = np.outer(error, w2) * (1 - hidden**2)
        gradients = [own.T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, np.array([error.sum()])]
        for w, g, (m, v) in zip(model.layers, gradients, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    if kept_back.any():
        logits = model.logits(x[kept_back] * model.scale + model.centre)
        choices = np.geomspace(0.25, 8, 61)
        loss = [np.logaddexp(0, np.where(y[kept_back] > 0, -logits, logits) / t).mean() for t in choices]
        model.temperature = float(choices[int(np.argmin(loss))])
    return model


def _packed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, starts = runs(batch.column("text"))
        packed = [part.astype(np.uint16).tobytes() for part in np.split(buckets, starts[1:-1])] if batch.num_rows else []
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(packed, pa.binary())], ["label", "runs"])


def train(docs: DataFrame, labels: DataFrame, where: Column | None = None, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most `rows` documents with a quality label; `where` restricts the label rows."""
    sample = labelled_sample(docs, labels, "quality", rows, where).mapInArrow(_packed_runs, "label int, runs binary").toArrow()
    parts = [np.frombuffer(value, np.uint16) for value in sample.column("runs").to_pylist()]
    starts = np.concatenate(([0], np.cumsum([len(part) for part in parts], dtype=np.int64)))
    return fit(np.concatenate([*parts, np.zeros(0, np.uint16)]).astype(np.int64), starts, sample.column("label").to_numpy())


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """docs with quality_score: the probability of label 1.

    Null and empty texts get the score of a text without words. A column quality_score of docs
    is replaced. An empty table gives an empty result.
    """
    return with_scores(docs, lambda texts: {"quality_score": model.scores(texts)}, ["quality_score"])


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a fixed third of the ids is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = with_quality(docs, train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out))
    score = F.col("quality_score")
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
