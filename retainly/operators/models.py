"""Models of success: random-forest importance, logistic coefficients and their rankings.

Features stay long and sparse until the MLlib boundary, where each agent's entries are
gathered (bounded by the vocabulary) into one dense vector in vocabulary order.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainly.operators.features import agent_vectors

AGENT_KEY = "agent_id"

# Forest settings: 100 trees, depth at most 10, square-root feature subsets, seed 42.
FOREST = {"numTrees": 100, "maxDepth": 10, "featureSubsetStrategy": "sqrt", "seed": 42, "maxBins": 128}

# Features up to which MLlib solves least squares by normal equations.
LEAST_SQUARES_WIDTH = 4096

# Inverse penalty strength of the nearly unpenalized logistic regression.
LOGISTIC_C = 1e6


def labelled(population: DataFrame) -> DataFrame:
    """(agent_id, label): 1.0 for success, 0.0 for every other segment."""
    return population.select(AGENT_KEY, F.when(F.col("success_segment") == "success", 1.0).otherwise(0.0).alias("label"))


def class_guard(labels: DataFrame, min_class: int = 10) -> bool:
    """True when both label classes have at least min_class rows."""
    row = labels.agg(F.count_if(F.col("label") == 1.0).alias("pos"), F.count_if(F.col("label") == 0.0).alias("neg")).first()
    return min(row["pos"], row["neg"]) >= min_class


def assemble(labels: DataFrame, matrix: DataFrame, features: list[str], value: str = "value") -> DataFrame:
    """(agent_id, label, features vector): dense vectors in `features` order, absent = 0."""
    return agent_vectors(labels.select(AGENT_KEY, "label"), matrix, features, value)


# Dense model inputs are cut into partitions of about this many doubles (2 MB): small inputs
# stay in one partition, so each optimizer pass is one task, and large ones spread out.
CELLS_PER_PARTITION = 250_000


def model_partitions(rows: int, width: int, cores: int, cells: int = CELLS_PER_PARTITION) -> int:
    """Partitions for rows x width dense doubles, one per core at most.

    On every pass each partition sends the forest's split statistics, which do not shrink with it.
    """
    return max(1, min(cores, math.ceil(rows * max(width, 1) / cells)))


def standardize_vectors(data: DataFrame, stats: DataFrame, features: list[str]) -> DataFrame:
    """data's feature vectors as z-scores from per-feature (feature, mean, deviation, constant).

    The statistics hold one row per feature, so they are collected and inlined as arrays in
    vocabulary order; features without statistics, constant ones and those with zero
    deviation become 0.
    """
    by_name = {r["feature"]: r for r in stats.select("feature", "mean", "deviation", "constant").collect()}
    means, devs = [], []
    for f in features:
        r = by_name.get(f)
        flat = r is None or r["constant"] or not r["deviation"]
        means.append(0.0 if flat else float(r["mean"]))
        devs.append(0.0 if flat else float(r["deviation"]))
    mean_arr = F.array(*[F.lit(v) for v in means])
    dev_arr = F.array(*[F.lit(v) for v in devs])

    def z(x, i):
        dev = F.element_at(dev_arr, i + 1)
        return F.when(dev == 0, F.lit(0.0)).otherwise((x - F.element_at(mean_arr, i + 1)) / dev)

    return data.select(AGENT_KEY, "label", array_to_vector(F.transform(vector_to_array("features"), z)).alias("features"))


def sorted_features(matrix: DataFrame) -> list[str]:
    """The vocabulary of a long matrix, sorted; small enough to hold on the driver."""
    return sorted(r.feature for r in matrix.select("feature").distinct().collect())


def fit_forest(data: DataFrame, **overrides):
    params = {**FOREST, **overrides}
    return RandomForestRegressor(featuresCol="features", labelCol="label", **params).fit(data)


def importance_table(spark: SparkSession, model, features: list[str]) -> DataFrame:
    """(feature, importance): impurity importances normalized to sum 1."""
    values = model.featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(features, [float(v) for v in values])), "feature string, importance double")


def fit_logistic(data: DataFrame, n: int, max_iter: int = 1000, c: float = LOGISTIC_C):
    """Logistic regression with an L2 penalty of strength 1 / (c n), which hardly matters for large c.

    Iteratively reweighted least squares: one pass over the data per step, and some ten to
    twenty-five steps. It solves for all features at once on the driver, so wider inputs than
    MLlib accepts there take its gradient method instead, with up to max_iter passes.
    """
    penalty = 1.0 / (c * max(n, 1))
    columns = {"featuresCol": "features", "labelCol": "label", "regParam": penalty, "tol": 1e-10}
    if data.first()["features"].size <= LEAST_SQUARES_WIDTH:
        return GeneralizedLinearRegression(family="binomial", link="logit", maxIter=25, **columns).fit(data)
    return LogisticRegression(standardization=False, maxIter=max_iter, **columns).fit(data)


def coefficient_table(spark: SparkSession, model, features: list[str]) -> DataFrame:
    values = model.coefficients.toArray().tolist()
    return spark.createDataFrame(list(zip(features, [float(v) for v in values])), "feature string, coefficient double")


def empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def driver_table(importance: DataFrame, coefficients: DataFrame, min_abs: float = 0.05) -> DataFrame:
    """Importance with the coefficient's sign as direction and a flag for |coefficient| >= min_abs."""
    joined = importance.join(coefficients, "feature", "left")
    direction = F.when(F.col("coefficient") > 0, "positive").when(F.col("coefficient") < 0, "negative").otherwise("none")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return joined.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "feature",
        "importance",
        "coefficient",
        direction.alias("direction"),
        (F.abs(F.coalesce("coefficient", F.lit(0.0))) >= min_abs).alias("strong_coefficient"),
    )


def rank_scores(df: DataFrame, score: str, k: int, ascending: bool, ranking: str, by_abs: bool = False) -> DataFrame:
    """(ranking, rank, feature, score): the k best rows by a score, ties by feature name."""
    key = F.abs(F.col(score)) if by_abs else F.col(score)
    order = [key.asc() if ascending else key.desc(), F.col("feature").asc()]
    top = df.where(F.col(score).isNotNull()).orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.lit(ranking).alias("ranking"), F.row_number().over(w).cast("int").alias("rank"), "feature", F.col(score).cast("double").alias("score")
    )
