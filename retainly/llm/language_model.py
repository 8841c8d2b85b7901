"""Scores of whole texts under a bigram backoff automaton learned from the corpus itself.

Tokens are words (A-Z lower-cased) and one end per text. The automaton has a state for every
word seen in training and a root. A state has an arc for every word that followed it; its
weight is the interpolated log-probability. Any other word is reached over the failure arc to
the root, which costs log(m / (c(state) + m)), and then the root's own arc. Root arcs hold
discounted unigram probabilities; the mass taken off is the probability of an unknown word.
Texts are read once from left to right: the state left by one token picks the arc of the next.

Scale: the automaton grows with the corpus and is never in one place. Texts are handled in
blocks of about a million words. Each block asks for the counts of just its own distinct words
and pairs; the requests are dealt by hash into buckets, where they are summed over all blocks
and answered. Then every block builds the part of the automaton that its texts can reach.
However common a word or pair is, a block sends it once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.text import mix, word_hashes
from retainly.sources.io import written

BLOCK_WORDS = 1 << 20
#: Bytes of text whose words and pairs are counted in one bucket at most, on average.
BUCKET_BYTES = 32 << 20
#: Weight of the root's distribution against the counts of a state.
BACKOFF_MASS = 20.0
END = np.uint64(1)
_PAIR = np.uint64(0xD6E8FEB86659FD93)

_REQUESTS = "bucket int, block long, words binary, word_counts binary, pairs binary, pair_counts binary"
_ANSWERS = "block long, bucket int, words binary, pairs binary, tokens long, types long, once long, twice long"
_TEXTS = "block long, bucket int, doc_ids binary, held_out binary, starts binary, path binary, arcs binary"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass
class Block:
    """Texts as token sequences: `path` names each token's pair, `arcs` the (previous, own) word of a pair.

    A previous word of -1 is the start of a text.
    """

    key: int
    doc_ids: np.ndarray
    held_out: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    path: np.ndarray
    word_of: np.ndarray
    arcs: np.ndarray

    def training_counts(self) -> tuple[np.ndarray, np.ndarray]:
        trained = np.repeat(~self.held_out, np.diff(self.starts))
        return np.bincount(self.word_of[trained], minlength=len(self.words)), np.bincount(self.path[trained], minlength=len(self.pairs))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Blocks of (doc_id, held_out, text) rows; the same rows in the same split give the same keys."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        all_ids, held_out = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        hashes, word_starts = word_hashes(batch.column(2))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(word_starts, word_starts[begin] + BLOCK_WORDS, "right")) - 1)
            ends = word_starts[begin + 1 : end + 1] - word_starts[begin]
            tokens = np.insert(hashes[word_starts[begin] : word_starts[end]], ends, END)
            starts = np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))
            before = np.concatenate(([END], tokens[:-1]))  # the end of one text stands for the start of the next
            words, word_of = np.unique(tokens, return_inverse=True)
            pairs, first, path = np.unique(mix(before * _PAIR + tokens), return_index=True, return_inverse=True)
            previous = np.concatenate(([-1], word_of[:-1]))
            previous[starts[:-1]] = -1
            number += 1
            key = mix(all_ids[begin:end].astype(np.uint64)).sum(dtype=np.uint64) + mix(np.array([number], np.uint64))
            yield Block(int(key.view(np.int64)[0]), all_ids[begin:end], held_out[begin:end], starts, words, pairs, path, word_of, np.stack((previous[first], word_of[first])))
            begin = end


def _ask(buckets: int):
    edges = (np.arange(1, buckets, dtype=object) * (1 << 64) // buckets).astype(np.uint64)

    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            columns = []
            for keys, counts in zip((block.words, block.pairs), block.training_counts()):
                cuts = np.searchsorted(keys, edges)
                columns += [[part.tobytes() for part in np.split(keys, cuts)], [part.tobytes() for part in np.split(counts.astype(np.int32), cuts)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(buckets), pa.int32()), pa.array([block.key] * buckets, pa.int64()), *(pa.array(column, pa.binary()) for column in columns)],
                ["bucket", "block", "words", "word_counts", "pairs", "pair_counts"],
            )

    return requests


def _joined(column: pa.ChunkedArray, kind) -> tuple[np.ndarray, np.ndarray]:
    """All packed arrays of a column in one, and where each begins."""
    parts = [np.frombuffer(value, kind) for value in column.to_pylist()]
    return np.concatenate(parts), np.cumsum([len(part) for part in parts])[:-1]


def _answer(requests: pa.Table) -> pa.Table:
    """Corpus-wide training counts for every request of one bucket, and the bucket's word statistics."""
    columns = []
    for keys, counts in (("words", "word_counts"), ("pairs", "pair_counts")):
        asked, cuts = _joined(requests.column(keys), np.uint64)
        distinct, which = np.unique(asked, return_inverse=True)
        totals = np.bincount(which, _joined(requests.column(counts), np.int32)[0], len(distinct)).astype(np.int64)
        if keys == "words":
            statistics = [int(totals.sum()), *(int((x).sum()) for x in (totals > 0, totals == 1, totals == 2))]
        columns.append(pa.array([part.tobytes() for part in np.split(totals[which], cuts)], pa.binary()))
    first = [pa.array([value] + [0] * (requests.num_rows - 1), pa.int64()) for value in statistics]
    return pa.Table.from_arrays([requests.column("block"), requests.column("bucket"), *columns, *first], ["block", "bucket", "words", "pairs", "tokens", "types", "once", "twice"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        packed = [block.doc_ids.astype(np.int64), block.held_out, block.starts.astype(np.int64), block.path.astype(np.int32), block.arcs.astype(np.int32)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([block.key], pa.int64()), pa.array([-1], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in packed)],
            ["block", "bucket", "doc_ids", "held_out", "starts", "path", "arcs"],
        )


def _traverse(tokens: int, types: int, once: int, twice: int, mass: float):
    discount = once / (once + 2 * twice) if once and twice else 0.5

    def scores(group: pa.Table) -> pa.Table:
        group = group.sort_by("bucket")
        text = group.slice(0, 1).to_pylist()[0]
        if text["bucket"] != -1 or group.num_rows < 2:
            raise RuntimeError("the documents were split differently when they were read again")
        word_counts, pair_counts = (_joined(group.slice(1).column(name), np.int64)[0] for name in ("words", "pairs"))
        doc_ids, held_out, starts = (np.frombuffer(text[name], kind) for name, kind in (("doc_ids", np.int64), ("held_out", bool), ("starts", np.int64)))
        path, (before, word) = np.frombuffer(text["path"], np.int32), np.frombuffer(text["arcs"], np.int32).reshape(2, -1)
        root = np.where(word_counts > 0, word_counts - discount, discount * types) / max(tokens, 1) if tokens else np.ones(len(word_counts))
        # Every text starts in the state that the end of a text leaves; it was left once per training text.
        ends = int(word_counts[word[path[starts[1] - 1]]])
        left = np.where(before < 0, ends, word_counts[before])
        arc = np.log10((pair_counts + mass * root[word]) / (left + mass))
        base = np.log10((word_counts + 1) / (tokens + types + 1))
        total = lambda values: np.add.reduceat(values[path], starts[:-1])
        return pa.Table.from_arrays(
            [pa.array(doc_ids), pa.array(held_out), pa.array(np.diff(starts)), pa.array(total((word_counts[word] > 0).astype(np.int64))), pa.array(np.full(len(doc_ids), tokens)), pa.array(total(base[word])), pa.array(total(arc))],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    return scores


def score_texts(docs: DataFrame, held_out, mass: float = BACKOFF_MASS) -> DataFrame:
    """Log10 probability of every text, learned from the rows where the column held_out is false.

    docs needs doc_id and text; other columns are ignored. A null or empty text is a lone end.
    Repeated rows are scored, and counted, as often as they occur. Without any training row all
    probability is on the unknown word. An empty table gives an empty result. docs is read twice and must
    come in the same order, as files do; write a shuffled result before scoring it. base_score is the
    score under add-one unigram counts; unknown words are one type in both models.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), F.col("text").cast("string").alias("text"))
    answers = written(rows.mapInArrow(_ask(buckets), _REQUESTS).groupBy("bucket").applyInArrow(_answer, _ANSWERS), "ngram_counts")
    statistics = answers.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in ("tokens", "types", "once", "twice"))).first()
    texts = rows.mapInArrow(_texts, _TEXTS).unionByName(answers.drop("tokens", "types", "once", "twice"), allowMissingColumns=True)
    return texts.groupBy("block").applyInArrow(_traverse(*statistics, mass), _SCORES)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every document; a fixed seventh of the documents, picked by id, is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), held_out)
