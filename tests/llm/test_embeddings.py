import numpy as np

from retainly.llm.embeddings import near_vectors, passes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, rep int, block int"


def table(spark, vectors, labels):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], label, "x", 1, 1) for i, (v, label) in enumerate(zip(vectors, labels))]
    return spark.createDataFrame(rows, SCHEMA)


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((60, 32))
    near = [c + 0.02 * k * rng.standard_normal(32) for c in centres for k in range(9)]
    dense = [centres[0] + 0.05 * rng.standard_normal(32) for _ in range(1500)]
    vectors = [*near, *dense, *near[:30], 3 * near[0]]
    labels = [int(x) for x in rng.integers(0, 2, len(vectors))]
    x = np.array(vectors, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.98) & np.equal.outer(labels, labels)
    np.fill_diagonal(linked, False)
    group = np.arange(len(x))
    while True:
        lowest = np.minimum(group, np.where(linked, group, len(x)).min(1))
        if (lowest == group).all():
            break
        group = lowest
    found = {row.vec_id: row for row in near_vectors(table(spark, vectors, labels)).collect()}
    assert [found[i].n_links for i in range(len(x))] == linked.sum(1).tolist()
    assert [found[i].component_id for i in range(len(x))] == group.tolist()
    assert all(found[i].kept == (group[i] == i) for i in range(len(x)))


def test_pairs_in_a_dense_neighbourhood_are_found(spark):
    rng = np.random.default_rng(5)
    centre, *own = np.linalg.qr(rng.standard_normal((64, 64)))[0]
    first = rng.standard_normal((5000, 63))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    second = rng.standard_normal((5000, 63))
    second -= (second * first).sum(1, keepdims=True) * first
    second = 0.82 * first + np.sqrt(1 - 0.82**2) * second / np.linalg.norm(second, axis=1, keepdims=True)
    vectors = np.sqrt(0.9) * centre + np.sqrt(0.1) * np.concatenate((first, second)) @ np.array(own)
    found = {row.vec_id: row for row in near_vectors(table(spark, vectors, [1] * 10_000)).collect()}
    assert sum(found[i].component_id != found[i + 5000].component_id for i in range(5000)) == 0


def test_unusable_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [0, 0], [0, 0], [1, None], [nan, 1], [inf, 1], [1, 2], [1, 2], [1, 2], [1, 2, 3], [1e30, 2e30]]
    labels = [1] * 9 + [None, 1, 1]
    found = {row.vec_id: row for row in near_vectors(table(spark, vectors, labels)).collect()}
    assert {i: row.n_links for i, row in found.items()} == {i: 2 if i in (7, 8, 11) else 0 for i in range(12)}
    assert found[11].component_id == 7 and found[9].kept
    assert near_vectors(table(spark, [], [])).collect() == []


def test_prefixes_and_passes_grow_slowly_with_the_table():
    assert passes(0) == passes(50_000) == (12, 20)
    sizes = [passes(10**n) for n in range(5, 11)]
    assert all(10**n / 2**bits <= 24 for n, (bits, _) in zip(range(5, 11), sizes))
    assert [number for _, number in sizes] == sorted(number for _, number in sizes) and sizes[-1][1] < 150
