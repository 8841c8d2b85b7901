"""Proportional hazards: which features go with agents being deleted sooner or later.

Cox's model with Breslow's rule for ties and a penalty of half the squared coefficients. Agents of
one age and one set of features are counted together first. Each Newton step then sums over these
counts on the executors. What reaches the driver is bounded by the ages in days and the features.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainly.sources.io import written

AGENT_KEY = "agent_id"


def _solved(profiles: DataFrame, width: int, steps: int = 50) -> np.ndarray:
    """Coefficients of greatest likelihood for profiles (age, places, agents, deleted) with `width` features."""
    ages = profiles.groupBy("age").agg(F.sum("deleted").alias("deleted")).orderBy("age").toPandas()
    at, deaths = {int(age): i for i, age in enumerate(ages["age"])}, ages["deleted"].to_numpy(float)
    events = np.zeros(width)
    for place, deleted in profiles.select(F.explode("places").alias("place"), "deleted").groupBy("place").agg(F.sum("deleted")).collect():
        events[place] = deleted
    weights, step, best = np.zeros(width), np.zeros(width), -np.inf
    for _ in range(steps):
        score = F.aggregate("places", F.lit(0.0), lambda total, place: total + F.element_at(F.lit(weights.tolist()), place + 1))
        weighed = profiles.select("age", "places", (F.exp(score) * F.col("agents")).alias("weight"))
        own = np.zeros((len(at), width + 1))  # by age: the weight of all agents, then of those with each feature
        place = F.explode(F.concat(F.col("places"), F.array(F.lit(width)))).alias("place")
        for age, place, weight in weighed.select("age", place, "weight").groupBy("age", "place").agg(F.sum("weight")).collect():
            own[at[age], place] = weight
        risk = own[::-1].cumsum(0)[::-1]
        everyone, means = risk[:, -1], risk[:, :-1] / risk[:, -1:]
        value = weights @ events - deaths @ np.log(everyone) - weights @ weights / 2
        if value < best - 1e-9 * abs(best):
            step /= 2
            weights = weights - step
            continue
        best = value
        slope = events - deaths @ means - weights
        passed = F.element_at(F.lit(np.cumsum(deaths / everyone).tolist()), F.array_position(F.lit(list(at)), F.col("age")).cast("int"))
        pairs = weighed.select("places", F.explode("places").alias("one"), (F.col("weight") * passed).alias("weight")).select("one", F.explode("places").alias("other"), "weight")
        curve = np.eye(width) - (means * deaths[:, None]).T @ means
        for one, other, weight in pairs.groupBy("one", "other").agg(F.sum("weight")).collect():
            curve[one, other] += weight
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def hazard_ratios(aged: DataFrame, one_hot: DataFrame) -> DataFrame:
    """(dimension, feature, agents, deleted_agents, hazard_ratio), above 1 where deletion comes sooner.

    aged is (agent_id, age_days, deleted) and one_hot (agent_id, dimension, feature), over the same agents.
    """
    spark = aged.sparkSession
    held = written(one_hot.join(aged, AGENT_KEY), "aged_features")
    counts = held.groupBy("dimension", "feature").agg(F.count(F.lit(1)).alias("agents"), F.count_if("deleted").alias("deleted_agents")).orderBy("feature").collect()
    schema = "dimension string, feature string, agents bigint, deleted_agents bigint, hazard_ratio double"
    if not counts:
        return spark.createDataFrame([], schema)
    numbers = spark.createDataFrame([(row.feature, i) for i, row in enumerate(counts)], "feature string, place int")
    profiles = held.join(numbers, "feature").groupBy(AGENT_KEY, F.col("age_days").alias("age"), "deleted").agg(F.sort_array(F.collect_list("place")).alias("places"))
    profiles = profiles.groupBy("age", "places").agg(F.count(F.lit(1)).alias("agents"), F.count_if("deleted").alias("deleted"))
    ratios = np.exp(_solved(written(profiles, "hazard_profiles"), len(counts))).tolist()
    return spark.createDataFrame([(*row, ratio) for row, ratio in zip(counts, ratios)], schema)
