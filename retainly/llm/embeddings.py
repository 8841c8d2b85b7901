"""Near-duplicate embeddings by sorted projection passes.

Two vectors with the same label are linked when their cosine is at least 0.98. Each pass hashes
every vector to the signs of random projections, orders the vectors by these bits and compares
each one with the next few in that order. A small angle flips few bits, so a close pair stands
side by side in most orders; pairs found in any pass are united into components. Where more
vectors share the first bits of an order than are compared in it, all pairs of them are compared.

Scale: equal vectors are folded first, so a vector repeated a million times is compared once.
An order is cut into ranges that are sorted apart, and no task holds a whole label. Links are
then counted inside the components only, in blocks of bounded size, so that dense groups with
more members than a window get their full counts while no list of their pairs is ever made.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.graph import components, paired_blocks, spanning_links
from retainly.llm.minhash import groups_of
from retainly.sources.io import written

COSINE = 0.98
WINDOW = 24
BLOCK = 1024
#: Least number of first bits of a code that a crowd shares, and the share of pairs at the least cosine that may share them in no pass.
PREFIX, MISSED = 12, 6e-6
SEED = 7


def passes(rows: int) -> tuple[int, int]:
    """(first bits that a crowd shares, number of passes) for so many distinct vectors.

    The bits grow with the table, so that a prefix holds no more vectors on average than a window.
    Longer prefixes are shared by fewer close pairs, which further passes make up for.
    """
    bits = max(PREFIX, math.ceil(math.log2(max(rows, 1) / WINDOW)))
    together = (1 - math.acos(COSINE) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log1p(-together))


def matrix(column) -> np.ndarray:
    """Unit vectors in double precision from a list column whose lists have one length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x /= np.abs(x).max(1, keepdims=True)  # keeps the squares of very large or small values finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _by_width(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    widths = np.diff(batch.column(column).offsets.to_numpy())
    for width in np.unique(widths):
        yield batch.filter(pa.array(widths == width))


def _codes(number: int):
    """Per vector one 63-bit order code for each of so many passes."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_width(batch, 2):
                x = matrix(part.column(2))
                planes = np.random.default_rng([SEED, x.shape[1]]).standard_normal((x.shape[1], number * 63))
                bits = (x @ planes > 0).reshape(len(x), number, 63)
                found = bits @ (1 << np.arange(62, -1, -1, dtype=np.int64))
                found = pa.ListArray.from_arrays(np.arange(0, found.size + 1, number, dtype=np.int32), found.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, found], ["rep", "label", "embedding", "codes"])

    return codes


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within the window that are close enough, for rows sorted by pass, label and code."""
    held: dict[int, pa.Table] = {}  # the last rows of each vector length, whose windows reach into the next batch
    for batch in batches:
        for part in _by_width(batch, 3):
            width = len(part.column(3)[0])
            table = pa.concat_tables([*([held[width]] if width in held else []), pa.Table.from_batches([part])])
            held[width] = table.slice(max(0, len(table) - WINDOW))
            place, label, ids, x = table.column(0).to_numpy(), table.column(1).to_numpy(), table.column(2).to_numpy(), matrix(table.column(3))
            for step in range(1, min(WINDOW, len(ids) - 1) + 1):
                close = np.einsum("ij,ij->i", x[:-step], x[step:]) >= COSINE
                close &= (place[:-step] == place[step:]) & (label[:-step] == label[step:])
                if close.any():
                    yield pa.RecordBatch.from_arrays([pa.array(ids[:-step][close]), pa.array(ids[step:][close])], ["a", "b"])


def _crowd_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join what all links between the members of two blocks of a crowd join."""
    for group in groups_of(batches, ["pass", "label", "prefix", "one", "other"]):
        ids, block, x = group.column("rep").to_numpy(), group.column("block").to_numpy(), matrix(group.column("embedding"))
        left, right = np.flatnonzero(block == group.column("one")[0].as_py()), np.flatnonzero(block == group.column("other")[0].as_py())
        linked = np.zeros((len(ids), len(ids)), bool)
        linked[np.ix_(left, right)] = x[left] @ x[right].T >= COSINE
        np.fill_diagonal(linked, False)
        a, b = spanning_links(linked | linked.T)
        yield pa.RecordBatch.from_arrays([pa.array(ids[a], pa.int64()), pa.array(ids[b], pa.int64())], ["a", "b"])


def _link_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the members of two blocks of a component, weighted by the copies of each vector."""
    for group in groups_of(batches, ["component", "one", "other"]):
        ids, block, copies, x = group.column("rep").to_numpy(), group.column("block").to_numpy(), group.column("copies").to_numpy(), matrix(group.column("embedding"))
        one, other = group.column("one")[0].as_py(), group.column("other")[0].as_py()
        left, right = block == one, block == other
        close = x[left] @ x[right].T >= COSINE
        if one == other:
            np.fill_diagonal(close, False)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(close @ copies)], ["rep", "links"])
        else:
            counts = np.concatenate((close @ copies[right], copies[left] @ close))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((ids[left], ids[right]))), pa.array(counts)], ["rep", "links"])


def near_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of vectors (vec_id, embedding, label, ...).

    n_links counts the other vectors linked directly; component_id is the smallest vec_id
    reachable over links and kept marks it. Vectors that are null, empty, all zero or hold null,
    NaN or infinite components, and rows without a label, link with nothing. So do vectors of
    different length with each other. Other columns are ignored, and an empty table gives an empty result.
    """
    usable = "label IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.withColumn("embedding", F.when(F.expr(usable), F.col("embedding")))
    reps = rows.where("embedding IS NOT NULL").groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    reps = written(reps.withColumn("label", F.xxhash64("label")), "distinct_vectors")

    prefix, number = passes(reps.count())
    coded = reps.select("rep", F.xxhash64("label", F.size("embedding")).alias("label"), "embedding").mapInArrow(_codes(number), "rep long, label long, embedding array<double>, codes array<long>")
    ordered = coded.select(F.posexplode("codes").alias("pass", "code"), "label", "rep", "embedding")
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(parts, "pass", "label", "code").sortWithinPartitions("pass", "label", "code", "rep")
    links = ordered.select("pass", "label", "rep", "embedding").mapInArrow(_neighbours, "a long, b long")
    crowd = ["pass", "label", "prefix"]
    prefixes = coded.select(F.posexplode("codes").alias("pass", "code"), "label", "rep", "embedding").withColumn("prefix", F.shiftright("code", 63 - prefix))
    crowds = prefixes.groupBy(*crowd).agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > WINDOW + 1)
    crowded = prefixes.join(crowds.select(*crowd, F.ceil(F.col("members") / BLOCK).alias("blocks")), crowd).select(*crowd, "rep", "embedding", "blocks")
    links = links.union(paired_blocks(crowded, crowd, "rep").select(*crowd, "one", "other", "block", "rep", "embedding").mapInArrow(_crowd_links, "a long, b long"))
    found = written(components(links).withColumnRenamed("node", "rep"), "vector_components")

    sizes = found.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = found.join(sizes, "component").join(reps.select("rep", "embedding", "copies"), "rep").withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
    members = members.withColumn("against", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.withColumns({"one": F.least("block", "against"), "other": F.greatest("block", "against")})
    keys = ["component", "one", "other"]
    members = members.select(*keys, "block", "rep", "copies", "embedding").repartition(*keys).sortWithinPartitions(*keys, "rep")
    counts = members.mapInArrow(_link_counts, "rep long, links long").groupBy("rep").agg(F.sum("links").alias("links"))

    classes = reps.select("rep", "copies").join(found, "rep", "left").join(counts, "rep", "left")
    classes = classes.select("rep", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component"))
    copies = rows.where("embedding IS NOT NULL").select("vec_id", F.xxhash64("label").alias("label"), "embedding")
    membership = copies.join(reps.select("label", "embedding", "rep"), ["label", "embedding"]).select("vec_id", "rep")
    linked = membership.join(classes, "rep").select("vec_id", "n_links", F.col("component").alias("component_id"))
    alone = rows.where("embedding IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group and link count of every embedding."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
