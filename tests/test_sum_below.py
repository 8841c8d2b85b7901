"""The range-split running sum equals a plain per-part cumulative sum, including for a part
that holds most of the rows."""

import numpy as np
import pandas as pd
import pytest

from retainly.operators.features import sum_below


@pytest.mark.parametrize("ranges", [1, 4, 64])
def test_sum_below_matches_cumulative_sum(spark, ranges):
    rng = np.random.default_rng(1)
    # Made-up histogram: one hot part with 3,000 distinct values, two small ones, one single row.
    parts = [("hot", 3000), ("small", 7), ("tiny", 2), ("one", 1)]
    rows = []
    for name, size in parts:
        values = rng.choice(np.arange(-5000, 5000), size=size, replace=False) / 7.0
        rows += [(name, float(v), float(rng.integers(1, 9))) for v in values]
    df = spark.createDataFrame(rows, "feature string, value double, count double")
    got = sum_below(df, "feature", "value", "count", "below", ranges=ranges).toPandas()
    want = pd.DataFrame(rows, columns=["feature", "value", "count"]).sort_values(["feature", "value"])
    want["below"] = want.groupby("feature")["count"].cumsum() - want["count"]
    got = got.sort_values(["feature", "value"])
    assert len(got) == len(rows)
    assert list(got["feature"]) == list(want["feature"])
    np.testing.assert_allclose(got["value"].to_numpy(), want["value"].to_numpy())
    np.testing.assert_allclose(got["below"].to_numpy(), want["below"].to_numpy())
