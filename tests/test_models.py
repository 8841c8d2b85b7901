"""Model and statistics operators checked against brute-force NumPy versions on small,
made-up inputs that the tests build themselves."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType
from retainly.operators.features import rebalance, sample_n
from retainly.operators.models import fit_forest, fit_logistic, model_partitions
from retainly.operators.stats import correlation_matrix, mann_whitney


def _schema(*fields) -> StructType:
    types = {"string": StringType(), "double": DoubleType(), "long": LongType(), "vector": VectorUDT()}
    return StructType([StructField(name, types[kind]) for name, kind in fields])


LABELLED = _schema(("agent_id", "string"), ("label", "double"), ("features", "vector"))


def _brute_rank_test(a: np.ndarray, b: np.ndarray) -> tuple[float, float, float]:
    """U of group a, continuity-corrected z and two-sided p with tie-corrected variance."""
    both = np.concatenate([a, b])
    ranks = pd.Series(both).rank(method="average").to_numpy()
    n1, n2 = len(a), len(b)
    u = ranks[:n1].sum() - n1 * (n1 + 1) / 2
    n = n1 + n2
    _, t = np.unique(both, return_counts=True)
    ties = float((t**3 - t).sum())
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - ties / (n * (n - 1))))
    diff = u - n1 * n2 / 2
    z = math.copysign(1.0, diff) * (abs(diff) - 0.5) / sigma if diff != 0 else -0.5 / sigma
    return u, z, min(1.0, math.erfc(abs(z) / math.sqrt(2)))


def test_rank_test_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    # Made-up agents: 40 success, 30 failure, 10 dormant (ignored by the test).
    segments = ["success"] * 40 + ["failure"] * 30 + ["dormant"] * 10
    ids = [f"a{i}" for i in range(len(segments))]
    population = spark.createDataFrame(list(zip(ids, segments)), "agent_id string, success_segment string")
    dense = {
        # Heavy ties and many zeros; a shift between the groups.
        "tool_x": np.where(np.arange(80) < 40, rng.integers(0, 4, 80), rng.integers(0, 3, 80)).astype(float),
        # Continuous values, almost no ties.
        "tool_y": rng.normal(size=80).round(6),
        # Only a few non-zero agents.
        "tool_z": np.where(rng.random(80) < 0.1, 1.5, 0.0),
    }
    rows = [(ids[i], f, float(v[i])) for f, v in dense.items() for i in range(80) if v[i] != 0]
    values = spark.createDataFrame(rows, "agent_id string, feature string, value double")
    got = {r["feature"]: r for r in mann_whitney(values, population).collect()}
    assert set(got) == set(dense)
    for f, v in dense.items():
        a, b = v[:40], v[40:70]
        u, z, p = _brute_rank_test(a, b)
        r = got[f]
        assert r["u"] == pytest.approx(u, abs=1e-9)
        assert r["z"] == pytest.approx(z, rel=1e-9, abs=1e-12)
        assert r["p_value"] == pytest.approx(p, rel=1e-7, abs=1e-12)
        assert r["mean_a"] == pytest.approx(a.mean())
        assert r["mean_b"] == pytest.approx(b.mean())


def test_rank_test_needs_two_agents_per_group(spark):
    population = spark.createDataFrame([("a", "success"), ("b", "failure"), ("c", "failure")], "agent_id string, success_segment string")
    values = spark.createDataFrame([("a", "t", 1.0), ("b", "t", 2.0)], "agent_id string, feature string, value double")
    (r,) = mann_whitney(values, population).collect()
    assert r["u"] is None and r["z"] is None and r["p_value"] is None


def test_rank_test_of_equal_values_in_large_groups_has_no_z(spark):
    population = spark.range(396_060 + 308_890).select(
        F.col("id").cast("string").alias("agent_id"), F.when(F.col("id") < 396_060, "success").otherwise("failure").alias("success_segment")
    )
    values = population.select("agent_id", F.lit("t").alias("feature"), F.lit(1.0).alias("value"))
    (r,) = mann_whitney(values, population).collect()
    assert r["u"] == 396_060 * 308_890 / 2 and r["z"] is None and r["p_value"] is None


def test_correlations_match_numpy(spark):
    rng = np.random.default_rng(2)
    x = np.where(rng.random((200, 6)) < 0.4, rng.normal(5, 2, (200, 6)), 0.0)
    x[:, 1] = (x[:, 0] == 0) * 1.0  # never together with feature 0
    x[:, 2] = 3.0
    x[:, 3] = x[:, 4]
    ids = [f"a{i}" for i in range(200)]
    population = spark.createDataFrame([(i,) for i in ids], "agent_id string")
    rows = [(ids[i], f"f{j}", float(x[i, j])) for i in range(200) for j in range(6) if x[i, j]] + [("elsewhere", "f0", 9.0)]
    got = {(r.feature_a, r.feature_b): r.correlation for r in correlation_matrix(population, spark.createDataFrame(rows, "agent_id string, feature string, value double")).collect()}
    assert len(got) == 36
    for i in range(6):
        for j in range(6):
            if 2 in (i, j):
                assert got[f"f{i}", f"f{j}"] is None
            else:
                assert got[f"f{i}", f"f{j}"] == pytest.approx(np.corrcoef(x[:, i], x[:, j])[0, 1], abs=1e-10)
    assert got["f0", "f1"] < 0 and got["f3", "f4"] == 1.0


def _forest_predict(spark, model, points: np.ndarray) -> np.ndarray:
    df = spark.createDataFrame([(i, Vectors.dense(p)) for i, p in enumerate(points)], _schema(("i", "long"), ("features", "vector")))
    out = model.transform(df).select("i", "prediction").toPandas().sort_values("i")
    return out["prediction"].to_numpy()


def test_forest_ranks_the_deciding_feature_first(spark):
    rng = np.random.default_rng(11)
    n = 300
    x = rng.normal(size=(n, 3))
    # Made-up label that depends on the second feature only.
    label = (x[:, 1] > 0.2).astype(float)
    data = spark.createDataFrame([(f"a{i}", float(label[i]), Vectors.dense(x[i])) for i in range(n)], LABELLED)
    imp = fit_forest(data, numTrees=20, maxDepth=4).featureImportances.toArray()
    assert imp.sum() == pytest.approx(1.0)
    assert (imp >= 0).all()
    assert int(np.argmax(imp)) == 1


def _newton_logistic(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Minimizes c * sum(log loss) + ||w||^2 / 2 with an unpenalized intercept."""
    n, k = x.shape
    design = np.hstack([np.ones((n, 1)), x])
    w = np.zeros(k + 1)
    penalty = np.eye(k + 1) / c
    penalty[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-design @ w))
        grad = design.T @ (p - y) + penalty @ w
        hess = design.T @ (design * (p * (1 - p))[:, None]) + penalty
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_logistic_fit_matches_newton_solution(spark):
    rng = np.random.default_rng(5)
    n = 400
    x = rng.normal(size=(n, 3))
    # Made-up, non-separable outcome drawn from a known logistic model.
    prob = 1 / (1 + np.exp(-(0.3 + 1.2 * x[:, 0] - 0.8 * x[:, 1])))
    y = (rng.random(n) < prob).astype(float)
    data = spark.createDataFrame([(f"a{i}", float(y[i]), Vectors.dense(x[i])) for i in range(n)], LABELLED)
    spark.sparkContext.setJobGroup("logistic", "fit")
    model = fit_logistic(data, n)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("logistic")) < 30
    spark.sparkContext.setJobGroup("tests", "other tests")
    want = _newton_logistic(x, y, 1e6)
    assert model.intercept == pytest.approx(want[0], abs=1e-4)
    np.testing.assert_allclose(model.coefficients.toArray(), want[1:], atol=1e-4)


@pytest.mark.parametrize("bits", [16, 2])
def test_sample_n_is_exact_and_repeatable(spark, bits):
    df = spark.range(1000).select(F.concat(F.lit("a"), F.col("id").cast("string")).alias("agent_id"), F.col("id"))
    first = sample_n(df, 137, seed=42, buckets_bits=bits)
    ids = [r["agent_id"] for r in first.collect()]
    assert len(ids) == 137 == len(set(ids))
    again = sorted(r["agent_id"] for r in sample_n(df, 137, seed=42, buckets_bits=bits).collect())
    assert again == sorted(ids)
    other = sorted(r["agent_id"] for r in sample_n(df, 137, seed=7, buckets_bits=bits).collect())
    assert other != sorted(ids)
    assert sample_n(df, 5000, buckets_bits=bits).count() == 1000


def test_sample_n_takes_the_lowest_hash_order(spark):
    df = spark.range(500).select(F.concat(F.lit("a"), F.col("id").cast("string")).alias("agent_id"))
    got = sorted(r["agent_id"] for r in sample_n(df, 40, seed=42, buckets_bits=3).collect())
    # Brute force: the whole table ordered by the seeded hash, as unsigned 64-bit numbers.
    ordered = df.select("agent_id", F.xxhash64(F.lit(42), F.col("agent_id")).alias("h")).toPandas()
    ordered["u"] = ordered["h"].astype("int64").astype("uint64")
    assert got == sorted(ordered.sort_values(["u", "agent_id"])["agent_id"].head(40))


def test_rebalance_only_outside_the_bounds(spark):
    # Made-up labels: 10% positives, so the larger class is cut to three times the smaller.
    rows = [(f"a{i}", 1.0 if i < 100 else 0.0) for i in range(1000)]
    skewed = spark.createDataFrame(rows, "agent_id string, label double")
    out = rebalance(skewed)
    counts = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts == {1.0: 100, 0.0: 300}
    assert out.select("agent_id").distinct().count() == 400
    even = spark.createDataFrame([(f"a{i}", 1.0 if i < 300 else 0.0) for i in range(1000)], "agent_id string, label double")
    assert rebalance(even).count() == 1000


def test_forest_predicts_held_out_agents(spark):
    rng = np.random.default_rng(21)
    n = 600
    x = rng.integers(0, 2, size=(n, 6)).astype(float)
    # Made-up label: success when two of the first three indicators are set, 5% flipped.
    label = ((x[:, 0] + x[:, 1] + x[:, 2]) >= 2).astype(float)
    flip = rng.random(n) < 0.05
    label[flip] = 1 - label[flip]
    rows = [(f"a{i}", float(label[i]), Vectors.dense(x[i])) for i in range(n)]
    train = spark.createDataFrame(rows[:400], LABELLED)
    test = spark.createDataFrame(rows[400:], LABELLED)
    model = fit_forest(train, numTrees=30, maxDepth=5)
    scored = model.transform(test).select(((F.col("prediction") >= 0.5).cast("double") == F.col("label")).alias("hit"))
    accuracy = scored.select(F.avg(F.col("hit").cast("double"))).first()[0]
    # The noise caps accuracy near 0.95; a forest that learned the rule clears 0.85.
    assert accuracy > 0.85


def test_correlations_of_thousands_of_features_match_numpy(spark):
    rng = np.random.default_rng(12)
    agents, features = 300, 2100
    x = np.where(rng.random((agents, features)) < 0.02, rng.normal(1, 1, (agents, features)), 0.0)
    row, column = np.nonzero(x)
    frame = pd.DataFrame({"agent_id": row.astype(str), "feature": [f"f{j:04}" for j in column], "value": x[row, column]})
    population = spark.createDataFrame(pd.DataFrame({"agent_id": np.arange(agents).astype(str)}))
    found = correlation_matrix(population, spark.createDataFrame(frame))
    plan = found._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    got = found.toPandas().sort_values(["feature_a", "feature_b"])
    used = np.flatnonzero(x.any(0))
    assert len(got) == len(used) ** 2
    assert np.allclose(got["correlation"].to_numpy().reshape(len(used), -1), np.corrcoef(x[:, used].T), atol=1e-10)


def test_model_inputs_have_one_partition_per_core_at_most():
    assert model_partitions(100, 40, cores=12) == 1
    assert model_partitions(2_000_000, 200, cores=12) == 12
