"""What the text classifiers share: a bounded labelled sample to fit on, and scoring whole tables."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


SCORED_TEXTS = 250


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, where: Column | None = None) -> DataFrame:
    """(doc_id, text, label) of at most `rows` labelled documents, picked by a hash of the id.

    Only labels 0 and 1 count. `where` restricts the label rows.
    """
    marked = labels if where is None else labels.where(where)
    marked = marked.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)  # small enough to broadcast, by its limit
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")


def with_scores(docs: DataFrame, scores: Callable[[pa.Array], dict[str, np.ndarray]], names: list[str]) -> DataFrame:
    """docs with double columns computed from whole texts; columns that have these names are replaced.

    Only the texts go to Python. No row is dropped or added.
    """
    kind = T.StructType([T.StructField(name, T.DoubleType()) for name in names])

    @F.arrow_udf(kind)
    def scored(texts: pa.Array) -> pa.Array:
        # A few hundred texts at once keep a worker's memory small however large Spark's batches are.
        found = [scores(texts.slice(begin, SCORED_TEXTS)) for begin in range(0, len(texts), SCORED_TEXTS)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([part[name] for part in found] or [[]]), pa.float64()) for name in names], names)

    taken = {name.lower() for name in names}
    kept = [f"`{name}`" for name in docs.columns if name.lower() not in taken]
    found = docs.select(*kept, scored(F.col("text").cast("string")).alias("_scores"))
    return found.select(*kept, *(F.col(f"_scores.{name}").alias(name) for name in names))
