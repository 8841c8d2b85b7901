from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from retainly.llm.neighbours import _search, hilbert_places, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, query long, tie string, rank string"


def table(spark, vectors, ids=None):
    rows = [(int(i), None if v is None else [None if x is None else float(x) for x in v], 1, 1, "x", "x") for i, v in zip(range(len(vectors)) if ids is None else ids, vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def brute(x, ids, queries, k):
    x, ids = np.asarray(x, np.float32).astype(float), np.asarray(ids)
    found = {}
    for i in np.flatnonzero(queries):
        scores = (x * x[i]).sum(1)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        found[int(ids[i])] = [(int(ids[j]), float(scores[j])) for j in order]
    return found


def answers(df):
    found = {}
    for row in df.orderBy("query_id", "rank").collect():
        assert row["rank"] == len(found.setdefault(row.query_id, [])) + 1
        found[row.query_id].append((row.vec_id, row.score))
    return found


def test_curve_visits_every_cell_in_single_steps():
    for dims, bits in ((2, 4), (3, 3), (4, 2), (1, 4)):
        cells = np.array(list(product(range(1 << bits), repeat=dims)))
        places = hilbert_places(cells, bits)
        assert sorted(places) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def test_one_block_is_searched_exactly(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((700, 12)).astype(np.float32) * rng.uniform(0.1, 3, (700, 1)).astype(np.float32)
    x = np.concatenate((x, np.repeat(x[5:6], 90, 0)))  # more copies than neighbours are asked for
    ids = rng.permutation(len(x)) * 3
    assert answers(nearest_vectors(table(spark, x, ids), F.col("vec_id") % 4 == 0)) == brute(x, ids, ids % 4 == 0, 20)


def test_windows_reach_the_neighbours(spark):
    rng = np.random.default_rng(6)
    flat = rng.standard_normal((6000, 6)) @ rng.standard_normal((6, 48)) + 0.1 * rng.standard_normal((6000, 48))
    even = rng.standard_normal((6000, 48))
    lengths = flat * rng.lognormal(0, 0.5, (6000, 1))
    for x in (flat, even, lengths):
        found = answers(nearest_vectors(table(spark, x), F.col("vec_id") % 20 == 0, block=500))
        true = brute(x, range(6000), np.arange(6000) % 20 == 0, 20)
        assert found.keys() == true.keys() and all(len(near) == 20 for near in found.values())
        hits = sum(len({i for i, _ in found[q]} & {i for i, _ in true[q]}) for q in true)
        assert hits / (20 * len(true)) >= 0.9
        assert all(abs(score - float(np.float32(x[q]).astype(float) @ np.float32(x[i]).astype(float))) < 1e-9 for q in list(found)[:20] for i, score in found[q])


def test_a_query_has_one_answer_for_all_blocks_it_visits():
    x = np.random.default_rng(4).standard_normal((900, 5))
    blocks = np.arange(900) // 100
    asked = np.arange(0, 900, 30)

    def batch(vector, rows):
        columns = [np.zeros(len(rows), np.int32), np.zeros(len(rows), np.int32), np.full(len(rows), vector), blocks[rows], rows]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(list(x[rows]))], ["curve", "group", "vector", "block", "vec_id", "embedding"])

    batches = [batch(False, asked), *(batch(True, np.flatnonzero(blocks == b)) for b in range(9))]
    found = pa.Table.from_batches(_search(5, 7, 2)(iter(batches))).to_pydict()
    assert len(found["query"]) == 7 * len(asked)
    for i, q in enumerate(asked):
        near = np.flatnonzero(abs(blocks - blocks[q]) <= 2)
        assert found["vec_id"][7 * i : 7 * i + 7] == list(near[np.argsort(-(x[near] @ x[q]))[:7]])


def test_groups_of_queries_find_the_same(spark):
    x = np.random.default_rng(8).standard_normal((3000, 3)) @ np.random.default_rng(9).standard_normal((3, 16))
    whole, cut = (answers(nearest_vectors(table(spark, x), F.col("vec_id") % 5 == 0, block=2000, group=size)) for size in (600, 70))
    assert whole == cut == brute(x, range(3000), np.arange(3000) % 5 == 0, 20)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [nan, 1], [inf, 1], [None, 1], [0, 0], [], [1, 2], [1, 2], [3], [-1, -2]]
    found = answers(nearest_vectors(table(spark, vectors), F.lit(True)))
    assert found == {6: [(7, 5.0), (8, 3.0), (9, -5.0)], 7: [(6, 5.0), (8, 3.0), (9, -5.0)], 8: [(6, 3.0), (7, 3.0), (9, -3.0)], 9: [(8, -3.0), (6, -5.0), (7, -5.0)]}
    assert nearest_vectors(table(spark, []), F.lit(True)).collect() == []
    assert nearest_vectors(table(spark, [[1, 2]]), F.lit(True)).collect() == []
    doubled = table(spark, [[1, 2], [2, 1]]).union(table(spark, [[1, 2], [2, 1]]))
    assert answers(nearest_vectors(doubled, F.lit(True))) == {0: [(1, 4.0)], 1: [(0, 4.0)]}
