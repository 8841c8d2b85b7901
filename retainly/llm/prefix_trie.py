"""Prefix tree of conversations: which openings they share, and how many tokens sharing would save.

A node is a sequence of first turns that at least one conversation has. Every turn gets a hash of
all turns up to it, so nodes are groups of equal hashes and texts are read once and never moved.

Totals of subtrees are gathered by time-forward processing. Nodes are sorted in reverse level
order; a finished node posts itself to its parent through a priority queue that is ordered like
the nodes and spills, and the parent takes its children from there. This runs in shards: subtrees
of conversations few enough for one task. The openings that more conversations share are few. Each
shard root adds its totals to one of them, and a last traversal over these openings ends at the root.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainly.sources.io import written

#: A shard's subtree holds at most this many conversations, or a 50,000th of all turns if that is more.
#: So at most 50,000 openings are shared by too many conversations for a shard.
SHARD, SHARED = 100, 50_000
#: Nodes that a queue holds in memory.
QUEUED = 200_000
#: Range of conversation ids that is joined into one text before all texts of a node are hashed.
JOINED = 10_000

NODE, PARENT, ROOT = ["depth", "k1", "k2"], ["p1", "p2"], ["s1", "s2"]
NUMBERS = ["conv_id", "n_convs", "chars", "n_children", "n_leaves", "saved_tokens"]
_FINISHED = [*NODE, *PARENT, *NUMBERS, "parent_conv_id"]


class SpillingQueue:
    """A priority queue of tuples that moves its entries to sorted runs on disk beyond a size.

    Runs are nameless files in the folder where Spark spills, and end with the task.
    """

    def __init__(self, size: int = QUEUED):
        self.size, self.heap, self.runs = size, [], []

    def push(self, entry: tuple) -> None:
        heapq.heappush(self.heap, entry)
        if len(self.heap) > self.size:
            run = tempfile.TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)
            for item in sorted(self.heap):
                pickle.dump(item, run)
            run.seek(0)
            self.heap = []
            heapq.heappush(self.runs, (pickle.load(run), len(self.runs), run))

    def take(self, place: tuple) -> Iterator[tuple]:
        """Removes and returns, in order, all entries that begin with place."""
        while True:
            spilled = bool(self.runs) and (not self.heap or self.runs[0][0] < self.heap[0])
            first = self.runs[0][0] if spilled else self.heap[0] if self.heap else ()
            if first[: len(place)] != place:
                return
            if spilled:
                _, number, run = self.runs[0]
                try:
                    heapq.heapreplace(self.runs, (pickle.load(run), number, run))
                except EOFError:
                    heapq.heappop(self.runs)
                    run.close()
            else:
                heapq.heappop(self.heap)
            yield first


def _time_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes with the totals of their subtrees, from shards whose nodes come in reverse level order.

    A node may bring totals along from other shards. It is emitted when its parent takes it, which
    then fills in parent_conv_id; a shard's root is emitted at once, without it.
    """
    queue = SpillingQueue()
    for batch in batches:
        done = []
        for depth, k1, k2, p1, p2, s1, s2, conv_id, n_convs, chars, n_children, n_leaves, saved in zip(*(column.to_pylist() for column in batch.columns)):
            for child in queue.take((-depth, k1, k2)):
                done.append((*child[3:], conv_id))
                n_children += 1
                n_leaves += child[-2]
                saved += child[-1]
            node = (depth, k1, k2, p1, p2, conv_id, n_convs, chars, n_children, n_leaves or 1, saved + (n_convs - 1) * chars)
            if (k1, k2) == (s1, s2):
                done.append((*node, None))
            else:
                queue.push((1 - depth, p1, p2, *node))
        columns = zip(*done) if done else [[]] * len(_FINISHED)
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], _FINISHED)


def _traversed(nodes: DataFrame, name: str) -> DataFrame:
    nodes = nodes.select(*NODE, *PARENT, *ROOT, *NUMBERS).sortWithinPartitions(*ROOT, F.desc("depth"), "k1", "k2")
    return written(nodes.mapInArrow(_time_forward, ", ".join(f"{column} long" for column in _FINISHED)), name)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts joined by commas, for rows sorted by node; only one hash state is held."""
    names = [*NODE, "ends_sha256"]
    node, state = None, None
    for batch in batches:
        done = []
        for *key, text in zip(*(column.to_pylist() for column in batch.columns)):
            if key != node:
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(text.encode())
            else:
                state.update(b"," + text.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], _DIGEST)
    if node:
        yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, state.hexdigest())))], _DIGEST)


_DIGEST = pa.schema([*((name, pa.int64()) for name in NODE), ("ends_sha256", pa.string())])


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and number of first turns, from 0: (conv_id, node, parent, chars, last)."""
    content = [F.xxhash64(F.lit(lane), F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(f"c{lane}") for lane in (1, 2)]
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *content, F.coalesce(F.char_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "c1", "c2")
    rows = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    rows = rows.withColumns({f"m{lane}": F.xxhash64(F.lit(lane), "depth", f"c{lane}") for lane in (1, 2)})
    # The hash of a turn depends on its place, so combining them without order still tells all sequences apart.
    rows = rows.withColumns({f"k{lane}": F.bit_xor(f"m{lane}").over(order.rowsBetween(Window.unboundedPreceding, 0)) for lane in (1, 2)})
    rows = rows.withColumn("last", F.lead("depth").over(order).isNull())
    rows = written(rows.select("conv_id", *NODE, *(F.col(f"k{lane}").bitwiseXOR(F.col(f"m{lane}")).alias(f"p{lane}") for lane in (1, 2)), "chars", "last"), "conversation_prefixes")
    start = "conv_id", "0L AS depth", "0L AS k1", "0L AS k2", "0L AS p1", "0L AS p2", "0L AS chars"
    found = rows.unionByName(rows.where("depth = 1").selectExpr(*start, "false AS last"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(rows.where("depth = 1"), "conv_id", "left_anti")
        found = found.unionByName(silent.selectExpr(*start, "true AS last"))
    return found


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """One row per distinct sequence of first turns (role, text), the empty one included.

    conv_id is the smallest conversation that starts with the sequence and depth its length; both
    together name the node, and parent_conv_id with depth - 1 its parent. n_convs counts the
    conversations that start with it, n_children the different next turns and n_leaves the
    childless nodes below, itself included. saved_tokens is what a cache of the subtree's turns
    would save, in characters: each turn's length times all conversations but one that share it.
    ends_sha256 hashes the ids of the conversations that end here, ascending and joined by commas.

    turns needs conv_id, turn, role and text; conversations may name more conv_ids, which have no
    turn. Turns are ordered by turn, nulls first, and by a hash of their content where it is equal.
    Null roles and texts count as empty. Repeated rows are turns of their own. Rows without a
    conv_id are left out, other columns ignored, and an empty table gives an empty result.
    """
    rows = prefixes(turns, conversations)
    limit = max(shard, -(-rows.count() // SHARED))
    # A node counts more conversations than the limit only if it has as many rows, so there are few such nodes.
    shared = written(rows.groupBy(*NODE).count().where(F.col("count") > limit).select(*NODE, F.lit(True).alias("shared")), "shared_openings")
    rows = rows.join(F.broadcast(shared), NODE, "left")
    root = F.min(F.when(F.col("shared").isNull(), F.struct(*NODE))).over(Window.partitionBy("conv_id"))
    rows = rows.withColumn("root", F.when(F.col("shared").isNull(), root))
    nodes = rows.groupBy(*NODE).agg(
        *(F.first(name).alias(name) for name in (*PARENT, "chars", "shared")),
        F.first("root.k1").alias("s1"),
        F.first("root.k2").alias("s2"),
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
    )
    nodes = written(nodes.fillna(0, ROOT).withColumns({name: F.lit(0).cast("long") for name in NUMBERS[3:]}), "trie_nodes")
    inside = _traversed(nodes.where("shared IS NULL").repartition(*ROOT), "trie_shards")

    roots = inside.where("parent_conv_id IS NULL AND depth > 0")
    totals = roots.groupBy(*PARENT).agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    above = nodes.where("shared").drop(*NUMBERS[3:]).join(totals.withColumnsRenamed({"p1": "k1", "p2": "k2"}), ["k1", "k2"], "left")
    top = _traversed(above.fillna(0, NUMBERS[3:]).coalesce(1), "trie_top")
    parents = top.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("above"))
    inside = inside.join(F.broadcast(parents), PARENT, "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.when(F.col("depth") > 0, F.col("above"))))

    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    ends = rows.where("last").groupBy(*NODE, F.floor(F.col("conv_id") / JOINED).alias("range")).agg(ids.alias("ids"))
    ends = ends.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids").mapInArrow(_digests, "depth long, k1 long, k2 long, ends_sha256 string")
    found = inside.select(*_FINISHED).unionByName(top).join(ends, NODE, "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
