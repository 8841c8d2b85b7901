"""Near-duplicate documents by SuperMinHash signatures, banding, exact checks and components.

A document is the set of its distinct shingles of neighbouring words, five unless told otherwise. Two documents are linked when
100 * |intersection| >= 80 * |union|; components of links are the near-duplicate groups.

Signatures: every shingle visits the slots in its own random order and offers slot number j of
that order the value j + r, so early visits win. Visiting stops as soon as no slot can improve.
This gives a lower variance than independent minima, above all for short texts.

Scale: equal sets are folded into one representative first. Only band values that several
representatives share move on. A shared band value is split into chunks of bounded size, dealt
anew for each band, so a group that holds a large part of the corpus is spread over many tasks.
The likeliest links of each chunk, checked exactly, join most of a group cheaply. Every other
pair of a band value that is likely linked and still in two components is then checked too, in
blocks whose full shingle sets are compared by matrix products, so no list of pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.graph import components, paired_blocks, spanning_links
from retainly.sources.io import written
from retainly.llm.text import mix, shingle_hashes, word_hashes

BANDS, ROWS = 25, 5
CHUNK = 512
#: Texts in a block whose signatures, or whose shingle sets, are compared with another block's; and shingles in the latter.
SIGN_BLOCK, SET_BLOCK, SET_SHINGLES = 4096, 512, 1 << 22
#: Places of the bitmap that picks the texts to check.
BITMAP = 1 << 22
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64(0xFFFFFFFF)
SALTS = np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * GOLDEN
#: Estimated likeness from which a pair is checked exactly: four standard errors below 0.8.
LIKELY = 0.65


def super_minhash(elements: np.ndarray, slots: int = BANDS * ROWS) -> np.ndarray:
    """Signature of a set of distinct uint64 hashes: per slot the smallest (visit, random) value, as uint64."""
    best = np.full(slots, np.iinfo(np.uint64).max, np.uint64)
    step = max(1, (1 << 24) // slots)  # elements at once, so that the visiting orders stay small
    for begin in range(0, len(elements), step):
        part = elements[begin : begin + step]
        rows = np.arange(len(part))
        order = None
        for visit in range(slots):
            draw = mix(part + SALTS[visit])
            at = visit + ((draw & LOW) % np.uint64(slots - visit)).astype(np.int64)
            if visit == 0:
                slot = first = at
            else:
                if order is None:
                    order = np.tile(np.arange(slots, dtype=np.uint16), (len(part), 1))
                    order[rows, first] = 0
                slot = order[rows, at]
                order[rows, at] = order[:, visit]
            np.minimum.at(best, slot, (np.uint64(visit) << np.uint64(32)) | (draw >> np.uint64(32)))
            if int(best.max()) >> 32 <= visit:
                break
    return best


def band_values(signature: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One hash per band of `rows` slots; the band's number is part of it."""
    value = np.arange(1, bands + 1, dtype=np.uint64) * GOLDEN
    for column in signature.reshape(bands, rows).T:
        value = mix(value ^ column) * GOLDEN
    return value


def shingle_sets(texts, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer words count as one shingle, none as an empty set."""
    hashes, starts = word_hashes(texts)
    for begin, end in zip(starts[:-1], starts[1:]):
        yield np.unique(shingle_hashes(hashes[begin:end], width)) if end > begin else hashes[:0]


def _signed(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signs, bands = [], [], [], []
        for elements in shingle_sets(batch.column(1), width):
            sizes.append(len(elements))
            keys.append(int(mix(elements * GOLDEN).sum(dtype=np.uint64).view(np.int64)) if len(elements) else 0)
            signature = super_minhash(elements) if len(elements) else np.zeros(0, np.uint64)
            signs.append(mix(signature).astype(np.uint8).tobytes())
            bands.append(band_values(signature).view(np.int64) if len(elements) else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(signs, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "sign", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [elements.tobytes() for elements in shingle_sets(batch.column(1), width)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "elements"])


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys from sorted batches, also across the border of two batches."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        held = held.combine_chunks()
        changed = np.zeros(max(held.num_rows - 1, 0), bool)
        for key in keys:
            values = held.column(key).to_numpy()
            changed |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(changed) + 1)]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            yield held.slice(begin, end - begin)
        held = held.slice(cuts[-1])
    if held is not None and held.num_rows:
        yield held


def _likeliest_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of each chunk: the tree of its likeliest links, which joins most of what belongs together."""
    found: list[tuple[int, int]] = []
    for group in groups_of(batches, ["band", "chunk"]):
        n = group.num_rows
        if n < 2:
            continue
        ids = group.column("doc_id").to_numpy()
        signs = np.frombuffer(b"".join(group.column("sign").to_pylist()), np.uint8).reshape(n, -1)
        best, via, outside = np.full(n, -1), np.zeros(n, np.int64), np.ones(n, bool)
        j = 0
        for _ in range(n - 1):
            outside[j] = False
            alike = (signs == signs[j]).sum(1)
            nearer = alike > best
            best[nearer], via[nearer] = alike[nearer], j
            j = int(np.where(outside, best, -2).argmax())
            if best[j] >= LIKELY * signs.shape[1]:
                found.append((min(ids[via[j]], ids[j]), max(ids[via[j]], ids[j])))
        if len(found) > 50_000:
            yield _pair_batch(found)
            found = []
    yield _pair_batch(found)


def _pair_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column(2), batch.column(3)):
            x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
            both = np.concatenate((x, y))
            both.sort(kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= 80 * (len(both) - common))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _open_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of two blocks of a band value that are likely linked to a text of another component."""
    for group in groups_of(batches, ["band", "one", "other"]):
        block, component = group.column("block").to_numpy(), group.column("component").to_numpy()
        left, right = np.flatnonzero(block == group.column("one")[0].as_py()), np.flatnonzero(block == group.column("other")[0].as_py())
        if not len(left) or not len(right):
            continue
        signs = np.frombuffer(b"".join(group.column("sign").to_pylist()), np.uint8).reshape(len(block), -1).T
        wanted, facing = np.zeros(len(block), bool), np.ascontiguousarray(signs[:, right])
        step = max(1, (1 << 22) // facing.size)
        for begin in range(0, len(left), step):
            part = left[begin : begin + step]
            alike = (signs[:, part, None] == facing[:, None]).view(np.uint8).sum(0, dtype=np.uint8)
            likely = (alike >= LIKELY * len(signs)) & (component[part, None] != component[right])
            wanted[part] |= likely.any(1)
            wanted[right] |= likely.any(0)
        yield pa.RecordBatch.from_arrays([group.column(name).combine_chunks().filter(pa.array(wanted)) for name in ("band", "doc_id", "component")], ["band", "doc_id", "component"])


def common_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of common elements of every set at the places `left` with every set at the places `right`."""
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    shared = np.bincount(place, minlength=len(values)) > 1
    kept = shared[place]
    row, place = row[kept], (np.cumsum(shared) - 1)[place[kept]]
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    common = np.zeros((len(left), len(right)))
    for begin in range(0, int(shared.sum()), 2048):
        first, last = np.searchsorted(place, (begin, begin + 2048))
        holds = np.zeros((len(sets), int(place[last - 1]) + 1 - begin), np.float32)
        holds[row[first:last], place[first:last] - begin] = 1
        common += holds[left] @ holds[right].T
    return common


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between components, from the full shingle sets of every pair of two blocks' members."""
    for group in groups_of(batches, ["band", "one", "other"]):
        ids, block, component = (group.column(name).to_numpy() for name in ("doc_id", "block", "component"))
        left, right = np.flatnonzero(block == group.column("one")[0].as_py()), np.flatnonzero(block == group.column("other")[0].as_py())
        if not len(left) or not len(right):
            continue
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("elements")]
        sizes = np.array([len(x) for x in sets])
        common = common_counts(sets, left, right)
        close = 100 * common >= 80 * (sizes[left, None] + sizes[right] - common)
        linked = np.zeros((len(ids), len(ids)), bool)
        linked[np.ix_(left, right)] = close & (component[left, None] != component[right])
        a, b = spanning_links(linked | linked.T)
        yield pa.RecordBatch.from_arrays([pa.array(ids[a], pa.int64()), pa.array(ids[b], pa.int64())], ["a", "b"])


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of texts whose doc_id is in ids, without a shuffle of all other texts.

    The hashes of the ids fill a bitmap of fixed size, which lets few other rows through while
    it is sparse. The join after it decides; a full bitmap would only leave it more work.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP)).cast("int")
    hit = np.zeros(BITMAP, bool)
    hit[ids.select(place.alias("place")).distinct().toArrow().column(0).to_numpy()] = True
    packed = np.packbits(hit)

    @F.pandas_udf("boolean")
    def wanted(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((packed[at >> 3] >> (7 - (at & 7)) & 1).astype(bool))

    return texts.where(wanted(place)).join(ids, "doc_id", "left_semi")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The candidate pairs whose full shingle sets are alike enough."""
    both = pairs.join(sets.selectExpr("doc_id AS a", "elements AS x"), "a").join(sets.selectExpr("doc_id AS b", "elements AS y"), "b")
    return both.select("a", "b", "x", "y").mapInArrow(_confirmed, "a long, b long")


def _missing_links(members: DataFrame, joined: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """All links between texts that share a band value and are still in different components.

    members has doc_id, band and sign. Signatures are compared first, so that only texts with a
    likely link to another component take their shingle sets along.
    """
    placed = members.join(joined.selectExpr("node AS doc_id", "component"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    sizes = placed.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / SIGN_BLOCK).alias("blocks"), (F.min("component") < F.max("component")).alias("apart"))
    placed = placed.join(sizes.where("apart").drop("apart"), "band").select("band", "doc_id", "component", "sign", "blocks")
    likely = paired_blocks(placed, ["band"], "doc_id").select("band", "one", "other", "block", "doc_id", "component", "sign")
    likely = written(likely.mapInArrow(_open_members, "band long, doc_id long, component long").distinct(), "open_members")

    sets = _texts_of(texts, likely.select("doc_id").distinct()).mapInArrow(lambda batches: _sets(batches, width), "doc_id long, elements binary")
    sets = written(sets, "open_sets")
    weights = likely.join(sets.select("doc_id", (F.length("elements") / 8).alias("n")), "doc_id").groupBy("band")
    blocks = weights.agg(F.ceil(F.greatest(F.count(F.lit(1)) / SET_BLOCK, F.sum("n") / SET_SHINGLES)).alias("blocks"))
    blocks = likely.join(blocks, "band").join(sets, "doc_id")
    return paired_blocks(blocks, ["band"], "doc_id").select("band", "one", "other", "block", "doc_id", "component", "elements").mapInArrow(_block_links, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of docs (doc_id, text, ...).

    width is the number of words in a shingle. The smaller it is, the more alike texts count as.
    component_id is the smallest doc_id reachable over links, kept marks that document. Null
    and empty texts have no shingle, link with nothing and are kept. An empty table gives an empty
    result. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = written(texts.mapInArrow(lambda batches: _signed(batches, width), "doc_id long, n_shingles long, set_key long, sign binary, bands array<long>"), "signatures")
    filled = signed.where("n_shingles > 0")
    classes = written(filled.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("class_id")), "classes")

    bands = filled.join(classes.selectExpr("class_id AS doc_id"), "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    chunk = F.pmod(F.xxhash64("doc_id", "band"), F.ceil(F.col("members") / CHUNK))
    members = bands.join(shared, "band").select("doc_id", "band", chunk.alias("chunk"))
    members = members.join(filled.select("doc_id", "sign"), "doc_id")
    dealt = members.repartition("band", "chunk").sortWithinPartitions("band", "chunk", "doc_id")
    pairs = written(dealt.mapInArrow(_likeliest_tree, "a long, b long").distinct(), "candidates")

    ends = pairs.selectExpr("a AS doc_id").union(pairs.selectExpr("b AS doc_id")).distinct()
    sets = written(_texts_of(texts, ends).mapInArrow(lambda batches: _sets(batches, width), "doc_id long, elements binary"), "shingle_sets")
    links = written(_links(pairs, sets), "tree_links")
    found = components(links.union(_missing_links(members.select("doc_id", "band", "sign"), components(links), texts, width)))

    groups = classes.join(found.withColumnRenamed("node", "class_id"), "class_id", "left").select("set_key", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "set_key").join(groups, ["set_key", "n_shingles"], "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, found on the 2-word shingles of whole texts."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=2)
