"""Approximate nearest neighbours by inner product along shifted space-filling curves.

Each curve turns the vectors by its own random rotation, shifts them and orders them along a
Hilbert curve through a few of the turned dimensions. Vectors that are near each other stand near
each other in most of these orders. An order is cut into blocks of near-equal size, and a query is
compared with all vectors of its own block and of some blocks on both sides. Queries that follow
each other in an order form a group: a task holds them, lets the vectors of their blocks pass by and
keeps the best, so a query has one short answer per curve, however many blocks it visits. What the
curves find is merged, and the scores are those of the original vectors.

How many blocks a query visits is measured, not guessed: for a sample of the queries the true
neighbours are found by comparison with every row, and the window grows until the curves together
reach RECALL of them. Vectors with a few strong directions need one or two blocks at any table
size; vectors spread evenly in all directions have no order to follow, and need most of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainly.sources.io import written

NEIGHBOURS = 20
CURVES = 3
#: Turned dimensions that a curve runs through, and bits for each.
DIMS, BITS = 8, 6
#: Vectors in a block. Tables with more than MOST_BLOCKS blocks get larger ones, so that the cuts stay small.
BLOCK, MOST_BLOCKS = 4096, 65_536
#: Queries in a group, which a task holds together.
GROUP = 4096
#: Share of the sampled queries' true neighbours that the windows must reach.
RECALL = 0.95
#: Vectors from which scales are fitted, and queries by which the window is measured.
FITTED, MEASURED = 4000, 200
#: Products of larger entries may exceed a double.
LARGEST = 1e150
SEED = 11


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row's cell; cells has one column per dimension, of `bits` bits."""
    x = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):  # undo the turns and reflections of each level of the curve
        below = (1 << bit) - 1
        for i in range(len(x)):
            on = (x[i] >> bit & 1).astype(bool)
            swapped = np.where(on, 0, (x[0] ^ x[i]) & below)
            x[i] = x[i] ^ swapped
            x[0] = np.where(on, x[0] ^ below, x[0] ^ swapped if i else x[0])
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for column in x:
            place = place << 1 | (column ^ flips) >> bit & 1
    return place


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors in double precision; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return entries.reshape(-1, width)
    found = np.zeros((len(lengths), width))
    found[np.arange(width) < lengths[:, None]] = entries
    return found


@dataclass
class Curves:
    """Orders of the vectors along several curves, each cut into blocks."""

    width: int
    longest: float
    turns: np.ndarray  # width + 1 entries to DIMS coordinates of each curve
    low: np.ndarray
    span: np.ndarray
    cuts: list[np.ndarray]  # keys at which blocks begin, but for the first
    groups: list[np.ndarray]  # the same for groups of queries
    window: int = 0  # blocks that a query visits on each side of its own

    @classmethod
    def fitted(cls, x: np.ndarray, longest: float, curves: int) -> Curves:
        random, width = np.random.default_rng(SEED), x.shape[1]
        turns = np.concatenate([np.linalg.qr(random.standard_normal((width + 1, min(DIMS, width + 1))))[0] for _ in range(curves)], axis=1)
        found = cls(width, longest, turns, np.zeros(turns.shape[1]), np.ones(turns.shape[1]), *[[np.zeros(0, np.int64)] * curves] * 2)
        at = found._lifted(x, False) @ turns
        middle, deviation = np.median(at, 0), at.std(0) + 1e-9
        found.low, found.span = middle - deviation * (4 + random.random(len(middle))), 9 * deviation
        return found

    def _lifted(self, x: np.ndarray, query: bool) -> np.ndarray:
        """Points on a sphere where the nearest point to a query is the vector with the largest inner product."""
        x = x / (np.linalg.norm(x, axis=1, keepdims=True) if query else self.longest)
        return np.column_stack((x, np.zeros(len(x)) if query else np.sqrt(np.maximum(0, 1 - (x * x).sum(1)))))

    def keys(self, x: np.ndarray, ties: np.ndarray, query: bool = False) -> np.ndarray:
        """One row of places per vector. Vectors of one cell are told apart by ties, so a crowded cell can be cut."""
        cells = np.clip((self._lifted(x, query) @ self.turns - self.low) / self.span * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
        free = 62 - DIMS * BITS
        places = [hilbert_places(part, BITS) << free | (ties >> 2 & (1 << free) - 1) for part in np.split(cells, len(self.cuts), axis=1)]
        return np.column_stack(places)

    def blocks(self, x: np.ndarray, ties: np.ndarray, query: bool = False) -> np.ndarray:
        return _parts(self.cuts, self.keys(x, ties, query))

    def met(self, x: np.ndarray, ties: np.ndarray, query: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per vector and curve its block, and the first and last group that it goes to.

        A query goes to its own group, any other vector to all groups with a query that may visit its block.
        """
        keys = self.keys(x, ties, query)
        blocks = _parts(self.cuts, keys)
        if query:
            own = _parts(self.groups, keys)
            return blocks, own, own
        # A group's queries are in the blocks from the one where it begins to the one where the next begins.
        begins = [np.searchsorted(cuts, groups, "right") for cuts, groups in zip(self.cuts, self.groups)]
        first = [np.searchsorted(begin + self.window, block, "left") for begin, block in zip(begins, blocks.T)]
        last = [np.searchsorted(begin - self.window, block, "right") for begin, block in zip(begins, blocks.T)]
        return blocks, np.column_stack(first).astype(np.int32), np.column_stack(last).astype(np.int32)


def _parts(cuts: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Which part of each order the keys are in."""
    return np.column_stack([np.searchsorted(cut, key, "right") for cut, key in zip(cuts, keys.T)]).astype(np.int32)


def _cuts(vectors: DataFrame, curves: Curves, parts: int, query: bool) -> list[np.ndarray]:
    """Keys that cut each curve's order of the vectors into parts of near-equal size."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = curves.keys(_matrix(batch.column(0), curves.width), batch.column(1).to_numpy(), query)
            yield pa.RecordBatch.from_arrays([pa.array(np.tile(np.arange(CURVES, dtype=np.int32), len(found))), pa.array(found.ravel())], ["curve", "key"])

    places = vectors.select("embedding", "tie").mapInArrow(keys, "curve int, key long")
    cuts = places.groupBy("curve").agg(F.percentile_approx("key", [i / parts for i in range(1, parts)], max(10_000, 20 * parts)).alias("cuts"))
    return [np.unique(row.cuts) for row in cuts.orderBy("curve").collect()]


def _best(queries: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, scores) of the k rows of x with the largest inner product for each query, ties to smaller ids.

    The product of matrices rounds differently from place to place, so the best 2 k by it are
    scored again in one fixed order of summation: equal vectors then tie exactly.
    """
    rough = queries @ x.T
    likely = np.argpartition(-rough, 2 * k, axis=1)[:, : 2 * k] if rough.shape[1] > 2 * k else np.tile(np.arange(len(x)), (len(queries), 1))
    scores = np.stack([(x[rows] * query).sum(1) for rows, query in zip(likely, queries)])
    order = np.lexsort((ids[likely], -scores), axis=1)[:, :k]
    return np.take_along_axis(likely, order, 1), np.take_along_axis(scores, order, 1)


def _extent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and norm of the longest vectors of a task, and its number of rows."""
    rows, width, norm = 0, 0, 0.0
    for batch in batches:
        if len(batch):
            here = int(np.diff(batch.column(0).offsets.to_numpy()).max())
            rows, width, norm = rows + len(batch), max(width, here), max(norm, float(np.linalg.norm(_matrix(batch.column(0), here), axis=1).max()))
    yield pa.RecordBatch.from_arrays([pa.array([rows]), pa.array([width]), pa.array([norm])], ["rows", "width", "norm"])


def _window(rows: DataFrame, queries: DataFrame, curves: Curves, k: int) -> int:
    """Blocks to visit on each side so that the curves together reach RECALL of a sample's true neighbours."""
    sample = queries.orderBy("tie", "vec_id").limit(MEASURED).toArrow()
    own, x = sample["vec_id"].to_numpy(), _matrix(sample["embedding"], curves.width)
    home = curves.blocks(x, sample["tie"].to_numpy(), True)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids, there = batch.column(0).to_numpy(), _matrix(batch.column(1), curves.width)
            best, scores = _best(x, there, ids, k + 1)
            away = np.abs(curves.blocks(there, batch.column(2).to_numpy())[best] - home[:, None]).min(2)
            others = ids[best] != own[:, None]
            query = np.broadcast_to(np.arange(len(own))[:, None], best.shape)
            yield pa.RecordBatch.from_arrays([pa.array(query[others]), pa.array(ids[best][others]), pa.array(scores[others]), pa.array(away[others])], ["query", "vec_id", "score", "away"])

    found = rows.select("vec_id", "embedding", "tie").mapInArrow(nearest, "query long, vec_id long, score double, away int")
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= k)
    away = np.sort([row.away for row in best.select("away").collect()])  # at most k for each sampled query
    return int(away[min(int(np.ceil(RECALL * len(away))), len(away)) - 1]) if len(away) else 0


def _search(width: int, k: int, window: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Best k for each query among the vectors of the blocks that it visits.

        The queries of a group come before its vectors, both in the order of their blocks.
        """
        place, held, group = None, [], None
        for batch in batches:
            curve, number, vector, block = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            cuts = np.flatnonzero((np.diff(curve) != 0) | (np.diff(number) != 0) | (vector[1:] != vector[:-1])) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(batch)]):
                if begin == end:
                    continue
                if (curve[begin], number[begin]) != place:
                    if group:
                        yield group.answers()
                    place, held, group = (curve[begin], number[begin]), [], None
                part = block[begin:end], batch.column(4).to_numpy()[begin:end], _matrix(batch.column(5).slice(begin, end - begin), width)
                if not vector[begin]:
                    held.append(part)
                elif held or group:
                    group, held = group or Group(*map(np.concatenate, zip(*held)), k), []
                    group.compare(*part, window)
        if group:
            yield group.answers()

    return search


class Group:
    """Queries in the order of their blocks, with the best k vectors that each has met."""

    def __init__(self, blocks: np.ndarray, names: np.ndarray, queries: np.ndarray, k: int):
        self.blocks, self.names, self.queries, self.k = blocks, names, queries, k
        self.ids, self.scores = np.zeros((len(names), k), np.int64), np.full((len(names), k), -np.inf)

    def compare(self, blocks: np.ndarray, ids: np.ndarray, x: np.ndarray, window: int) -> None:
        """Vectors in the order of their blocks pass by the queries that visit one of these."""
        first, last = np.searchsorted(self.blocks, [blocks[0] - window, blocks[-1] + window + 1])
        for start in range(first, last, 256):
            some = slice(start, min(start + 256, last))
            best, scores = _best(self.queries[some], x, ids, self.k)
            met, scores = np.column_stack((self.ids[some], ids[best])), np.column_stack((self.scores[some], scores))
            order = np.lexsort((met, -scores), axis=1)[:, : self.k]
            self.ids[some], self.scores[some] = np.take_along_axis(met, order, 1), np.take_along_axis(scores, order, 1)

    def answers(self) -> pa.RecordBatch:
        found = self.scores > -np.inf
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(self.names, found.sum(1))), pa.array(self.ids[found]), pa.array(self.scores[found])], ["query", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, block: int = BLOCK, group: int = GROUP) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the largest inner product for each query row.

    is_query marks the queries among vectors (vec_id, embedding). Every row but the query's own is
    a candidate; rank counts from 1, ties go to the smaller vec_id, and with k candidates or fewer
    all return. score is exact. Tables of one block are searched whole, larger ones find about
    RECALL of the true neighbours or more.

    Vectors that are null, empty, all zero or hold null, NaN or infinite entries, or entries beyond
    1e150, take no part. Shorter vectors count as ending in zeros. Repeated rows count once. An empty
    table gives an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = f"vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < {LARGEST}D) AND exists(embedding, x -> x != 0)"
    kind = vectors.schema["embedding"].dataType.simpleString()
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind if kind == "array<float>" else "array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.where(usable).withColumns({"tie": F.xxhash64(F.lit(1), "embedding"), "other": F.xxhash64(F.lit(2), "embedding")})
    same = ["tie", "other"]  # equal vectors share both hashes
    total, width, norm = rows.select("embedding").mapInArrow(_extent, "rows long, width long, norm double").agg(F.sum("rows"), F.max("width"), F.max("norm")).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    # Of a vector's copies only the k + 1 smallest ids can be among anyone's neighbours, and its queries share one answer.
    ranked = rows.select(*same, "vec_id").withColumn("place", F.dense_rank().over(Window.partitionBy(*same).orderBy("vec_id")))
    crowded = written(ranked.where(F.col("place") == k + 1).select(*same, F.col("vec_id").alias("last")).distinct(), "crowded_vectors")
    candidates = rows.join(crowded, same, "left").where("last IS NULL OR vec_id <= last")
    asked = written(rows.where("is_query").select("vec_id", *same, "embedding"), "queries")
    leaders = asked.groupBy(*same).agg(F.min("vec_id").alias("query"))
    asking = asked.join(leaders.select(F.col("query").alias("vec_id"), *same), ["vec_id", *same], "left_semi").dropDuplicates(["vec_id"])

    sample = rows.select("embedding", "tie").orderBy("tie").limit(FITTED).toArrow()
    curves = Curves.fitted(_matrix(sample["embedding"], width), norm, CURVES)
    count, groups = min(total // block, MOST_BLOCKS), min(-(-asking.count() // group), MOST_BLOCKS)
    if count > 1:
        curves.cuts = _cuts(candidates, curves, count, False)
        curves.window = _window(candidates, asking, curves, k)
    if groups > 1:
        curves.groups = _cuts(asking, curves, groups, True)

    def dealt(query: bool):
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                met = curves.met(_matrix(batch.column(1), width), batch.column(2).to_numpy(), query)
                lists = [pa.ListArray.from_arrays(np.arange(0, part.size + 1, CURVES, dtype=np.int32), part.ravel()) for part in met]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], ["vec_id", "embedding", "block", "first", "last"])

        return deal

    kind = rows.schema["embedding"].dataType.simpleString()
    places = F.arrays_zip("block", "first", "last")
    places = places if count > 1 else F.slice(places, 1, 1)  # a table of one block needs one order only
    parts = [
        source.select("vec_id", "embedding", "tie")
        .mapInArrow(dealt(query), f"vec_id long, embedding {kind}, block array<int>, first array<int>, last array<int>")
        .select("vec_id", "embedding", F.posexplode(places).alias("curve", "at"), F.lit(not query).alias("vector"))
        for source, query in ((candidates, False), (asking, True))
    ]
    order = ["curve", "group", "vector", "block"]
    met = parts[0].unionByName(parts[1]).select("curve", F.explode(F.sequence("at.first", "at.last")).alias("group"), "vector", "at.block", "vec_id", "embedding")
    met = met.repartition("curve", "group").sortWithinPartitions(*order)
    found = met.mapInArrow(_search(width, k + 1, curves.window), "query long, vec_id long, score double").repartition("query").groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= k + 1)
    answers = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))
    questions = asked.join(leaders, same).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("query").alias("query"))
    near = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    answered = questions.join(answers, "query").select("query_id", F.posexplode(near).alias("place", "hit"))
    return answered.select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
