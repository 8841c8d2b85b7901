from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from retainly.operators.combinations import tool_combinations
from retainly.operators.hazards import hazard_ratios


def test_hazards_of_two_agents(spark):
    # Made-up agents: x is deleted after one day, y after two.
    aged = spark.createDataFrame([("x", 1, True), ("y", 2, True)], "agent_id string, age_days int, deleted boolean")
    one_hot = spark.createDataFrame([("x", "d", "d=a"), ("y", "d", "d=b")], "agent_id string, dimension string, feature string")
    found = {row.feature: row.hazard_ratio for row in hazard_ratios(aged, one_hot).collect()}
    assert found == {"d=a": pytest.approx(1.4013, abs=1e-4), "d=b": pytest.approx(0.7136, abs=1e-4)}
    assert hazard_ratios(aged.limit(0), one_hot).collect() == []


def test_hazards_make_the_likelihood_stationary(spark):
    rng = np.random.default_rng(8)
    n = 300
    levels = rng.integers(0, 3, (n, 2))
    age, deleted = rng.integers(0, 30, n), rng.random(n) < 0.6
    age = np.where(levels[:, 0] == 1, age // 3, age)
    aged = spark.createDataFrame([(str(i), int(age[i]), bool(deleted[i])) for i in range(n)], "agent_id string, age_days int, deleted boolean")
    hot = [(str(i), f"d{j}", f"d{j}={levels[i, j]}") for i in range(n) for j in range(2)]
    rows = sorted(hazard_ratios(aged, spark.createDataFrame(hot, "agent_id string, dimension string, feature string")).collect(), key=lambda row: row.feature)
    weights = np.log([row.hazard_ratio for row in rows])
    x = np.column_stack([levels[:, j] == level for j in range(2) for level in range(3)]).astype(float)
    risk = np.exp(x @ weights)
    slope = -weights
    for i in np.flatnonzero(deleted):
        at_risk = age >= age[i]
        slope = slope + x[i] - (risk[at_risk] @ x[at_risk]) / risk[at_risk].sum()
    assert np.abs(slope).max() < 1e-6 and rows[1].hazard_ratio > 1
    assert abs(weights[:3].sum()) < 1e-8 and abs(weights[3:].sum()) < 1e-8


def plain_combinations(baskets):
    counts = Counter(tools for _, _, basket in baskets for size in range(1, len(basket) + 1) for tools in combinations(basket, size))
    total, found = len(baskets), {}
    for tools, runs in counts.items():
        if len(tools) > 1 and 100 * runs >= total:
            agents = {(agent, segment) for agent, segment, basket in baskets if set(tools) <= set(basket)}
            success = sum(segment == "success" for _, segment in agents)
            lift = runs / total / np.prod([counts[tool,] / total for tool in tools])
            found[tools] = (runs, pytest.approx(lift), len(agents), success, pytest.approx(success / len(agents)))
    return found
