"""Fingerprints of whole texts as homomorphic multiset hashes of their paragraphs.

Every paragraph (line) is hashed to a wide vector, and a text's fingerprint is the sum of its
paragraphs' vectors. So the order of paragraphs does not matter, and a paragraph is inserted or
deleted by adding or subtracting its vector (`combine`), without reading the text again.

A vector has two parts. Eight lanes modulo 2**64 hold a 512-bit digest of the paragraph; they
decide equality. 256 lanes modulo 2**32 hold signed counts of the paragraph's word pairs; the
cosine of two such parts estimates how much text two documents share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.text import mix, word_hashes

EXACT_LANES, COUNT_LANES = 8, 256
_PAIR = np.uint64(0xA24BAED4963EE407)


def vectors(texts) -> tuple[np.ndarray, np.ndarray]:
    """Both parts of the fingerprint of each text: (n, 8) uint64 and (n, 256) int32. Null counts as empty."""
    texts = pc.fill_null(pa.array(texts, pa.large_string()), "")
    lines = pc.split_pattern(texts, "\n")
    text_of = pc.list_parent_indices(lines).to_numpy()
    lines = lines.flatten()
    exact = np.zeros((len(texts), EXACT_LANES), np.uint64)
    # An empty text is one empty line; it adds nothing, so that it is the neutral fingerprint.
    digests = b"".join(hashlib.blake2b(line.as_buffer(), digest_size=8 * EXACT_LANES).digest() for line in lines)
    digests = np.frombuffer(digests, np.uint64).reshape(-1, EXACT_LANES)
    filled = np.asarray(pc.binary_length(texts)) > 0
    if len(texts):
        exact = np.add.reduceat(digests, np.flatnonzero(np.diff(text_of, prepend=-1)), axis=0)
        exact[~filled] = 0

    words, starts = word_hashes(lines, fold_case=False)
    before = np.concatenate((np.zeros(1, np.uint64), words[:-1]))[: len(words)]
    lengths = np.diff(starts)
    before[starts[:-1][lengths > 0]] = 0  # the first word of a line has no word before it
    pairs = mix(before * _PAIR + words)
    place = np.repeat(text_of, lengths) * COUNT_LANES + (pairs % np.uint64(COUNT_LANES)).astype(np.int64)
    signs = np.where(pairs >> np.uint64(63), 1.0, -1.0)
    counts = np.bincount(place, signs, len(texts) * COUNT_LANES).astype(np.int64).astype(np.int32)
    return exact, counts.reshape(len(texts), COUNT_LANES)


def encoded(exact: np.ndarray, counts: np.ndarray) -> list[str]:
    return [base64.b64encode(e.tobytes() + c.tobytes()).decode() for e, c in zip(exact, counts)]


def decoded(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(fingerprint)
    return np.frombuffer(raw[: 8 * EXACT_LANES], np.uint64), np.frombuffer(raw[8 * EXACT_LANES :], np.int32)


def combine(fingerprint: str, other: str, delete: bool = False) -> str:
    """Fingerprint of a text after the lines behind `other` were inserted, or deleted."""
    (a, x), (b, y) = decoded(fingerprint), decoded(other)
    return encoded([a - b if delete else a + b], [x - y if delete else x + y])[0]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated share of common text of paired fingerprints, 0 to 1; equal fingerprints give 1."""
    x, y = a[1].astype(np.float64), b[1].astype(np.float64)
    norm = np.sqrt((x * x).sum(1) * (y * y).sum(1))
    cosine = np.divide((x * y).sum(1), norm, out=np.zeros(len(x)), where=norm > 0)
    return np.where((a[0] == b[0]).all(1), 1.0, np.clip(cosine, 0.0, 1.0))


def with_neighbours(docs: DataFrame) -> DataFrame:
    """Rows dealt into ranges of ascending doc_id, each range followed by the first row of the next.

    That extra row has ahead = true; the last range gets the very first row. Range borders are
    ids of the table, so a range's end knows its successor without a second pass over the texts.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    first, borders = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 100 * ranges)).first()
    borders = np.array(sorted({int(x) for x in borders or []} - {first}), np.int64)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, ids.to_numpy(), "right").astype(np.int32))

    place = docs.withColumn("place", range_of("doc_id"))
    last = F.lit(len(borders))
    begins = F.col("doc_id").isin([first, *borders.tolist()])
    before = F.when(F.col("place") > 0, F.col("place") - 1).otherwise(last)
    own = F.struct(F.col("place").alias("place"), F.lit(False).alias("ahead"))
    other = F.struct(before.alias("place"), F.lit(True).alias("ahead"))
    dealt = place.withColumn("to", F.explode(F.when(begins, F.array(own, other)).otherwise(F.array(own)))).select("doc_id", "text", "to.place", "to.ahead")
    return dealt.repartitionById(len(borders) + 1, "place").sortWithinPartitions("ahead", "doc_id", "text")


def _pairs_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str]]]:
    """(ids, texts) with one text more than ids: the successor of the last id."""
    held: tuple[int, str] | None = None
    for batch in batches:
        ids, texts, ahead = batch.column(0).to_pylist(), [text or "" for text in batch.column(1).to_pylist()], batch.column(3).to_pylist()
        if held:
            ids, texts, ahead = [held[0], *ids], [held[1], *texts], [False, *ahead]
        end = ahead.index(True) if True in ahead else len(ids) - 1
        if end > 0:
            yield ids[:end], texts[: end + 1]
        if True in ahead:
            return
        held = ids[-1], texts[-1]


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for all_ids, all_texts in _pairs_in_order(batches):
        for begin in range(0, len(all_ids), 1000):
            ids, texts = all_ids[begin : begin + 1000], all_texts[begin : begin + 1001]
            edited = [text[: len(text) - len(text) // 2] + after[: len(text) // 2] for text, after in zip(texts, texts[1:])]
            marks, edited_marks = vectors(texts), vectors(edited)
            own, following = tuple(part[:-1] for part in marks), tuple(part[1:] for part in marks)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(ids, pa.int64()),
                    "n_chars": pa.array([len(text) for text in texts[:-1]], pa.int64()),
                    "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
                    "fingerprint": encoded(*own),
                    "edited_fingerprint": encoded(*edited_marks),
                    "near_edited": likeness(own, edited_marks),
                    "near_next": likeness(own, following),
                }
            )


_SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text, and of the text with its second half taken from the next document.

    docs needs doc_id and text; other columns are ignored. Null texts count as empty; an empty
    text has the neutral fingerprint. Documents follow each other by doc_id, repeated ids by
    text, and the first one follows the last; a single document follows itself. An empty table
    gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return with_neighbours(rows).mapInArrow(_fingerprints, _SCHEMA)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited text and to the next document."""
    return fingerprint_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
