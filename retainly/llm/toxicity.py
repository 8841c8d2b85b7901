"""Toxicity grades by cumulative-link ordinal regression on sparse word features.

A text is the set of its words (runs of letters, A-Z lower-cased). Words that the model knows
count 1 / sqrt(n) in a text that holds n of them, so one mark of abuse weighs nearly as much as
the tenth. One weight vector is shared by all severity grades; grade k or worse has the
probability sigmoid(weights . text - threshold[k]) with ascending thresholds. The expected
severity is the sum of these probabilities.

Labels say only whether a text is toxic. The severity of toxic training texts is graded by how
many different words they hold that mark toxic texts: in thirds, from mild to severe.

The model is fitted on at most TRAINING_ROWS labelled documents and keeps only words whose
share of toxic texts is no chance, so it stays small. Scoring reads every whole text once and
needs no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.quality import sigmoid
from retainly.llm.scoring import labelled_sample, with_scores
from retainly.llm.text import byte_classes, word_hashes

TRAINING_ROWS = 12000
GRADES = 3
#: A word counts as a feature if it occurs in this many training texts and its share of toxic
#: ones is this many standard errors from the share among all texts. Without that, thousands of
#: rare words would fit the training texts by chance.
LEAST_TEXTS, LEAST_ERRORS = 4, 5.0
PENALTY, LEAST_GAP = 1e-6, 0.01

_LETTERS = byte_classes(string.ascii_letters.encode() + bytes(range(128, 256)))


@dataclass
class SeverityModel:
    """Ascending word hashes with their weights, and one threshold per grade from 1 up."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, texts) -> np.ndarray:
        """Probability of each grade from 1 up or worse, one column per grade."""
        hashes, starts = word_hashes(texts, classes=_LETTERS)
        owner, at = np.repeat(np.arange(len(starts) - 1), np.diff(starts)), np.searchsorted(self.words, hashes)
        known = np.append(self.words, 0)[at] == hashes
        known &= at < len(self.words)
        size = max(len(self.words), 1)
        owner, at = np.divmod(np.unique(owner[known] * size + at[known]), size)
        sums = np.bincount(owner, self.weights[at], len(starts) - 1) / np.sqrt(np.maximum(np.bincount(owner, minlength=len(starts) - 1), 1))
        return sigmoid(sums[:, None] - self.thresholds)

    def scores(self, texts) -> dict[str, np.ndarray]:
        chance = self.at_least(texts)
        return {"toxicity": chance[:, 0], "severity": chance.sum(1)}


def word_sets(texts) -> list[np.ndarray]:
    """Ascending distinct word hashes of every text."""
    hashes, starts = word_hashes(texts, classes=_LETTERS)
    return [np.unique(hashes[begin:end]) for begin, end in zip(starts, starts[1:])]


def severity_grades(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """0 for harmless texts, 1 to GRADES for toxic ones; text rows[i] holds word columns[i]."""
    grades = toxic.astype(np.int64)
    if toxic.any():
        bad, texts = np.bincount(columns, toxic[rows] > 0), np.bincount(columns)
        marks = (bad >= LEAST_TEXTS) & (bad >= 0.9 * texts)
        marked = np.bincount(rows, marks[columns], len(toxic))[toxic > 0]
        grades[toxic > 0] += np.searchsorted(np.quantile(marked, np.arange(1, GRADES) / GRADES), marked)
    return grades


def fit(sets: list[np.ndarray], toxic: np.ndarray) -> SeverityModel:
    """The model of texts, given as sets of word hashes, with labels 0 and 1."""
    rows = np.repeat(np.arange(len(sets)), [len(words) for words in sets])
    words, columns = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True)
    grades = severity_grades(rows, columns, toxic)
    texts, share = np.bincount(columns, minlength=len(words)), (toxic > 0).mean() if len(toxic) else 0.0
    gap = np.abs(np.bincount(columns, toxic[rows] > 0, len(words)) - texts * share)
    known = (texts >= LEAST_TEXTS) & (gap >= LEAST_ERRORS * np.sqrt(texts * share * (1 - share))) & (gap > 0)
    kept = known[columns]
    weights, thresholds = ordinal_fit(rows[kept], (np.cumsum(known) - 1)[columns[kept]], int(known.sum()), grades)
    return SeverityModel(words[known], weights, thresholds)


def ordinal_fit(rows: np.ndarray, columns: np.ndarray, width: int, grades: np.ndarray, top: int = GRADES, steps: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and thresholds of greatest likelihood, by Adam; grades run from 0 to top.

    Without any text, or with a single grade, the weights stay 0 and only the thresholds speak.
    """
    n = len(grades)
    value = 1 / np.sqrt(np.maximum(np.bincount(rows, minlength=n), 1))[rows]
    worse = (grades[:, None] >= np.arange(1, top + 1)).mean(0) if n else np.full(top, 0.5)
    worse = np.clip(worse, 0.5 / (n + 1), 1 - 0.5 / (n + 1))
    state = [np.zeros(width), np.log((1 - worse) / worse)]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in state]
    for step in range(1, steps + 1 if len(np.unique(grades)) > 1 else 1):
        weights, cuts = state
        above = np.column_stack((np.ones(n), sigmoid(np.bincount(rows, value * weights[columns], n)[:, None] - cuts), np.zeros(n)))
        slopes = above * (1 - above)
        chance = np.maximum(above[np.arange(n), grades] - above[np.arange(n), grades + 1], 1e-12)
        by_cut = np.zeros((n, top + 2))  # gradient of -log(chance) with respect to each cut
        by_cut[np.arange(n), grades] += slopes[np.arange(n), grades] / chance
        by_cut[np.arange(n), grades + 1] -= slopes[np.arange(n), grades + 1] / chance
        by_cut = by_cut[:, 1:-1] / n
        gradients = [np.bincount(columns, -by_cut.sum(1)[rows] * value, width) + PENALTY * weights, by_cut.sum(0)]
        for x, g, (m, v) in zip(state, gradients, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
        cuts[:] = np.maximum.accumulate(cuts - LEAST_GAP * np.arange(top)) + LEAST_GAP * np.arange(top)
    return state[0], state[1]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [words.tobytes() for words in word_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(packed, pa.binary())], ["label", "words"])


def train(docs: DataFrame, labels: DataFrame, where: Column | None = None, rows: int = TRAINING_ROWS) -> SeverityModel:
    """Fit on at most `rows` documents with a toxic label; `where` restricts the label rows.

    Texts of the same words with one label count once, as the words of a text copied many times
    would look like marks of its label.
    """
    sample = labelled_sample(docs, labels, "toxic", rows, where).mapInArrow(_packed, "label int, words binary").toArrow()
    distinct = dict.fromkeys(zip(*(sample.column(i).to_pylist() for i in (0, 1))))
    return fit([np.frombuffer(packed, np.uint64) for _, packed in distinct], np.array([label for label, _ in distinct], np.int64))


def with_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """docs with toxicity (probability of any grade above 0) and severity (expected grade).

    Null and empty texts get the values of a text without words. Columns of docs with these
    names are replaced. An empty table gives an empty result.
    """
    return with_scores(docs, model.scores, ["toxicity", "severity"])


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity, expected severity and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = with_toxicity(docs, train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return scored.select("doc_id", "toxicity", "severity", (F.col("toxicity") >= 0.5).alias("toxic"))
