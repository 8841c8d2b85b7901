import math

import numpy as np
import pytest

from retainly.operators.turnover import adjusted_effects
from retainly.plans import queries as Q


def test_effects_are_compared_within_strata(spark):
    # Made-up agents in two strata with (a, b, c, d) = (2, 1, 1, 2) and (1, 0, 1, 1), and one alone.
    agents, held = [], []
    for stratum, counts in (("x", (2, 1, 1, 2)), (None, (1, 0, 1, 1))):
        for kind, count in enumerate(counts):
            for _ in range(count):
                agents.append((f"a{len(agents)}", "failure" if kind % 2 else "success", stratum))
                if kind < 2:
                    held.append((agents[-1][0], "d", "d=v"))
    strata = spark.createDataFrame(agents, "agent_id string, success_segment string, stratum string")
    row = adjusted_effects(spark.createDataFrame(held, "agent_id string, dimension string, feature string"), strata, ["stratum"]).first()
    assert (row.agents, row.crude_odds_ratio, row.adjusted_odds_ratio) == (4, 4.5, pytest.approx(6.0))
    assert row.p_value == pytest.approx(0.309442, abs=1e-6)


def test_prompt_effects_equal_sums_over_all_strata(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    attributes = Q.agent_attributes(spark, folder).toPandas().set_index("agent_id")
    features = Q.dimension_one_hot(spark, folder).toPandas()
    success = attributes["success_segment"].eq("success")
    stratum = attributes.groupby(["trigger_source", "template_type"]).ngroup()
    found = {row.feature: row for row in Q.adjusted_prompt_effects(spark, folder).collect()}
    assert found.keys() == set(features["feature"])
    for feature, part in features.groupby("feature"):
        has, sums = attributes.index.isin(part["agent_id"]), np.zeros(4)
        for members in (stratum == i for i in range(stratum.max() + 1)):
            a, b, c, d = (float((members & x & y).sum()) for x in (has, ~has) for y in (success, ~success))
            n = a + b + c + d
            sums += [a * d / n, b * c / n, a - (a + b) * (a + c) / n, (a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1)) if n > 1 else 0]
        row = found[feature]
        assert row.agents == has.sum()
        assert row.adjusted_odds_ratio == (pytest.approx(sums[0] / sums[1]) if sums[1] else None)
        assert row.p_value == (pytest.approx(math.erfc(math.sqrt(sums[2] ** 2 / sums[3] / 2)), abs=1e-9) if sums[3] else None)
