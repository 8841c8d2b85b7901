"""Shards of near-equal byte size by histogram sort.

Documents are ordered by a key that keeps equal texts side by side. The key range is probed at
candidate boundaries: every task counts the exact bytes and rows below each of them in its own
rows, only these sums reach the driver, and the probes close in until each boundary is within
tolerance of its share of the bytes. Then the rows are exchanged once. The counts below the
boundaries also tell at which slot of its shard every exchanged piece begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainly.sources.io import written

#: Probes per boundary and pass over the keys.
PROBES = 32
#: A boundary may miss its share by this part of a shard.
TOLERANCE = 0.001
#: A boundary moves to the edge of a group of equal texts if it then misses by no more than this part.
GROUP_TOLERANCE = 1 / 64
_GROUP = 1 << 32  # equal texts agree in the upper half of their keys


def _counted(probes: np.ndarray):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(probes) + 1), np.zeros(len(probes) + 1)
        for batch in batches:
            at = np.searchsorted(probes, batch.column(0).to_numpy(), "right")
            size += np.bincount(at, batch.column(1).to_numpy(), len(size))
            rows += np.bincount(at, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(size[used].astype(np.int64)), pa.array(rows[used].astype(np.int64))], ["place", "bytes", "rows"])

    return counts


def below(keys: DataFrame, probes: list[int]) -> dict[int, tuple[int, int]]:
    """Exact (bytes, rows) of all (key, size) rows whose key is below each probe."""
    probes = sorted(set(probes))
    found = keys.mapInArrow(_counted(np.array(probes, np.int64)), "place int, bytes long, rows long").groupBy("place").agg(F.sum("bytes"), F.sum("rows"))
    sums = np.zeros((len(probes) + 1, 2), np.int64)
    for place, size, rows in found.collect():  # at most one row per probe
        sums[place] = size, rows
    return {probe: (int(size), int(rows)) for probe, (size, rows) in zip(probes, sums.cumsum(0))}


def boundaries(keys: DataFrame, parts: int, shards: int, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """(key, rows below it) for the parts - 1 inner boundaries of equal byte shares, ascending.

    parts is a multiple of shards. keys holds (key, size) with long keys.
    """
    lowest, highest, total, rows = keys.agg(F.min("key"), F.max("key"), F.sum("size"), F.count("key")).first()
    if not rows:
        return [(0, 0)] * (parts - 1)
    allowed = tolerance * total / shards
    targets = [total * i / parts for i in range(1, parts)]
    known = {lowest: (0, 0), highest + 1 if highest < (1 << 63) - 1 else highest: (total, rows)}
    while True:
        ordered = sorted(known)
        sizes = [known[key][0] for key in ordered]
        probes: set[int] = set()
        for target in targets:
            at = int(np.searchsorted(sizes, target))
            low, high = ordered[max(at - 1, 0)], ordered[at]
            near = min(abs(known[key][0] - target) for key in (low, high))
            if near > allowed and known[high][1] - known[low][1] > 1 and high - low > 1:
                step = max(1, (high - low) // (PROBES + 1))
                probes.update(range(low + step, high, step))
        if not probes - known.keys():
            break
        known |= below(keys, list(probes))
    ordered = sorted(known)
    sizes = np.array([known[key][0] for key in ordered], np.float64)
    chosen = [ordered[int(np.abs(sizes - target).argmin())] for target in targets]
    edges = below(keys, [edge for key in chosen for edge in (key // _GROUP * _GROUP, min(key // _GROUP * _GROUP + _GROUP, (1 << 63) - 1))])
    for i, target in enumerate(targets):
        edge = min((chosen[i] // _GROUP * _GROUP, min(chosen[i] // _GROUP * _GROUP + _GROUP, (1 << 63) - 1)), key=lambda x: abs(edges[x][0] - target))
        if abs(edges[edge][0] - target) <= GROUP_TOLERANCE * total / shards:
            known[edge], chosen[i] = edges[edge], edge
    chosen.sort()
    return [(key, known[key][1]) for key in chosen]


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """docs with size, shard and slot; shards are near equal in bytes, slots count up from 0 in each.

    docs needs doc_id and text. size is the text's UTF-8 length plus 1, so null and empty texts
    weigh 1. Equal texts share a shard unless that would unbalance it; then the group is cut at
    an exact place. Repeated rows get slots of their own. With fewer documents than shards some
    shards stay empty, and without any the result is empty. Columns of docs named size, shard or slot are replaced.
    """
    high, low = F.xxhash64(F.coalesce("text", F.lit(""))), F.xxhash64("doc_id")
    key = high.bitwiseAND(F.lit(-_GROUP)).bitwiseOR(low.bitwiseAND(F.lit(_GROUP - 1)))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    keys = written(docs.select(key.alias("key"), size.alias("size")), "shard_keys")
    pieces = -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    found = boundaries(keys, shards * pieces, shards)
    cuts, rows_below = np.array([key for key, _ in found], np.int64), [0, *(rows for _, rows in found)]
    starts = [rows_below[i] - rows_below[i // pieces * pieces] for i in range(shards * pieces)]

    @F.pandas_udf("int")
    def piece_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(), "right").astype(np.int32))

    names = [name for name in docs.columns if name.lower() not in ("size", "shard", "slot")]
    dealt = docs.select(*names, F.struct(key.alias("key"), size.alias("size"), piece_of(key).alias("piece")).alias("_place"))
    order = Window.partitionBy("_place.piece").orderBy("_place.key", "doc_id")
    start = F.element_at(F.lit(starts), F.col("_place.piece") + 1)
    return dealt.select(
        *names,
        F.col("_place.size").alias("size"),
        F.floor(F.col("_place.piece") / pieces).cast("int").alias("shard"),
        (start + F.row_number().over(order) - 1).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and a checksum of its text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return shard_documents(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
