"""Rank-sum tests and Pearson correlations over long, zero-omitted features.

The rank test is a composition of aggregates over a histogram of distinct values per feature
(zeros added from the population size); correlations come from a product of the matrix with
itself, block by block. Neither collects agents' values into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainly.operators.features import feature_stats, sum_below
from retainly.operators.products import BLOCK, block_products
from retainly.sources.io import written

AGENT_KEY = "agent_id"


def erfc(x: Column) -> Column:
    """Complementary error function, evaluated in the JVM by Apache Commons Math; NULL stays
    NULL (the reflected method takes a primitive double and rejects NULL)."""
    x = x.cast("double")
    return F.when(x.isNotNull(), F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), x).cast("double"))


def mann_whitney(values: DataFrame, population: DataFrame, a: str = "success", b: str = "failure", feature: str = "feature", value: str = "value") -> DataFrame:
    """(feature, mean_a, mean_b, u, z, p_value): two-sided rank-sum test of group a against b.

    values is (agent_id, feature, value) without zero entries; population is
    (agent_id, success_segment). Per feature and distinct value, ca and cb count agents of
    each group (the zero value gets each group's size minus its non-zero agents). Then
    U = sum(ca * (cb_below + cb / 2)) with average ranks for ties,
    sigma^2 = n1 n2 / 12 * sum(t (n - t) (n + t)) / (n (n - 1)) and
    z = sign(U - n1 n2 / 2) * (|U - n1 n2 / 2| - 0.5) / sigma, p = erfc(|z| / sqrt 2).
    u, z and p are NULL when a group has under 2 agents; z and p when sigma is 0.
    """
    groups = population.where(F.col("success_segment").isin(a, b)).select(AGENT_KEY, "success_segment")
    n1 = groups.select(F.count_if(F.col("success_segment") == a).cast("double")).scalar()
    n2 = groups.select(F.count_if(F.col("success_segment") == b).cast("double")).scalar()
    tagged = values.where(F.col(value) != 0).join(groups, AGENT_KEY, "inner")
    nonzero = tagged.groupBy(feature, value).agg(
        F.count_if(F.col("success_segment") == a).cast("double").alias("ca"),
        F.count_if(F.col("success_segment") == b).cast("double").alias("cb"),
    )
    features = values.select(feature).distinct()
    nz_totals = nonzero.groupBy(feature).agg(F.sum("ca").alias("nza"), F.sum("cb").alias("nzb"), F.sum(F.col(value) * F.col("ca")).alias("sa"), F.sum(F.col(value) * F.col("cb")).alias("sb"))
    per_feature = features.join(nz_totals, feature, "left").select(
        feature,
        F.coalesce("nza", F.lit(0.0)).alias("nza"),
        F.coalesce("nzb", F.lit(0.0)).alias("nzb"),
        F.coalesce("sa", F.lit(0.0)).alias("sa"),
        F.coalesce("sb", F.lit(0.0)).alias("sb"),
    )
    zeros = per_feature.select(feature, F.lit(0.0).alias(value), (n1 - F.col("nza")).alias("ca"), (n2 - F.col("nzb")).alias("cb"))
    hist = nonzero.unionByName(zeros).where((F.col("ca") > 0) | (F.col("cb") > 0))
    # The histogram (distinct values per feature) is read several times below; checkpointing
    # it to the shared folder keeps the cohort and rates from being recomputed for each read.
    hist = sum_below(written(hist, "value_counts"), feature, value, "cb", "cb_below")
    t, n = F.col("ca") + F.col("cb"), n1 + n2
    sums = hist.groupBy(feature).agg(
        F.sum(F.col("ca") * (F.col("cb_below") + F.col("cb") / 2)).alias("u"),
        # No term is negative, so the sum is 0 exactly when all agents share one value.
        F.sum(t * (n - t) * (n + t)).alias("spread"),
    )
    mu = n1 * n2 / 2
    sigma = F.sqrt(n1 * n2 / 12 * F.try_divide(F.col("spread"), n * (n - 1)))
    enough = (n1 >= 2) & (n2 >= 2)
    diff = F.col("u") - mu
    z = F.when(enough & (sigma > 0), F.signum(diff) * (F.abs(diff) - 0.5) / sigma)
    return (
        per_feature.join(sums, feature, "left")
        .select(
            feature,
            F.try_divide(F.col("sa"), n1).alias("mean_a"),
            F.try_divide(F.col("sb"), n2).alias("mean_b"),
            F.when(enough, F.col("u")).alias("u"),
            z.alias("z"),
        )
        .withColumn("p_value", F.when(F.col("z").isNotNull(), F.least(F.lit(1.0), erfc(F.abs(F.col("z")) / math.sqrt(2.0)))))
    )


def correlation_matrix(population: DataFrame, matrix: DataFrame) -> DataFrame:
    """(feature_a, feature_b, correlation): Pearson r of every ordered pair over the population.

    Features are numbered and cut into blocks, whose products are summed over the agents that have
    entries in them; every other agent adds 0. Every pair gets a row, also one that no agent has.
    Constant features (smallest and largest value equal, zeros counted) give NULL, diagonal
    included; the rest are clamped to [-1, 1] and rounded to 12 decimals, so features that are
    equal on every agent tie exactly in rankings.
    """
    n = population.select(F.count(F.lit(1)).cast("double")).scalar()
    scoped = matrix.join(population.select(AGENT_KEY).distinct(), AGENT_KEY).select(AGENT_KEY, "feature", "value")
    deviation = F.when(~F.col("constant") & (F.col("deviation") > 0), F.col("deviation"))
    place = (F.row_number().over(Window.orderBy("feature")) - 1).alias("place")
    # One row per feature, fewer than the pairs of a single feature in the result.
    stats = written(feature_stats(scoped, n).select("feature", "mean", deviation.alias("deviation"), place), "feature_statistics")
    entries = scoped.join(stats.select("feature", "place"), "feature").select(AGENT_KEY, "place", "value")
    products = block_products(entries, AGENT_KEY, stats.count())

    block = F.floor(F.col("place") / BLOCK).cast("int")
    described = F.struct("place", "feature", "mean", "deviation")
    columns = stats.groupBy(block.alias("other")).agg(F.sort_array(F.collect_list(described)).alias("columns"))
    rows = stats.select("place", F.col("feature").alias("feature_a"), F.col("mean").alias("mean_a"), F.col("deviation").alias("deviation_a"))
    pairs = products.join(rows, "place").join(columns, "other").select("feature_a", "mean_a", "deviation_a", "one", "other", F.explode(F.arrays_zip("columns", "products")).alias("pair")).where("pair.columns IS NOT NULL")
    r = (F.col("pair.products") / n - F.col("mean_a") * F.col("pair.columns.mean")) / (F.col("deviation_a") * F.col("pair.columns.deviation"))
    value = F.when(F.col("feature_a") == F.col("pair.columns.feature"), F.when(r.isNotNull(), 1.0)).otherwise(F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)), 12))
    value = F.when(r.isNotNull(), value)
    found = pairs.select("feature_a", F.col("pair.columns.feature").alias("feature_b"), value.alias("correlation"), (F.col("one") != F.col("other")).alias("across"))
    # Blocks are multiplied in one order; the pairs between two of them are turned around for the other.
    turned = F.array(F.struct("feature_a", "feature_b"), F.struct(F.col("feature_b").alias("feature_a"), F.col("feature_a").alias("feature_b")))
    return found.select("correlation", F.explode(F.when(F.col("across"), turned).otherwise(F.slice(turned, 1, 1))).alias("pair")).select("pair.feature_a", "pair.feature_b", "correlation")


def tag_groups(corr: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add group_a, group_b and block 'a_vs_b' from the vocabulary's feature groups."""
    ga = vocab.select(F.col("feature").alias("feature_a"), F.col("feature_group").alias("group_a"))
    gb = vocab.select(F.col("feature").alias("feature_b"), F.col("feature_group").alias("group_b"))
    tagged = corr.join(ga, "feature_a").join(gb, "feature_b")
    return tagged.select(
        F.concat_ws("_vs_", "group_a", "group_b").alias("block"), "group_a", "group_b", "feature_a", "feature_b", "correlation"
    )


def tag_axes(corr: DataFrame, axes: DataFrame) -> DataFrame:
    """Add row_axis and col_axis from the chart axes of feature_a and feature_b."""
    ra = axes.select(F.col("feature").alias("feature_a"), F.col("axis").alias("row_axis"))
    ca = axes.select(F.col("feature").alias("feature_b"), F.col("axis").alias("col_axis"))
    tagged = corr.join(ra, "feature_a").join(ca, "feature_b")
    return tagged.select("row_axis", "col_axis", "feature_a", "feature_b", "correlation")


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def top_dimension_correlations(blocks: DataFrame, vocab: DataFrame, k: int = 10) -> DataFrame:
    """Per dimension and sign, the k strongest non-zero r of its prompt features against
    triggers, 'template=' features and tools (the two template flags excluded)."""
    dims = vocab.where(F.col("feature_group") == "prompts").select(F.col("feature").alias("feature_a"), "dimension")
    external = (F.col("group_b").isin("triggers", "tools")) | ((F.col("group_b") == "templates") & F.col("feature_b").startswith("template="))
    pairs = (
        blocks.where((F.col("group_a") == "prompts") & external & _finite(F.col("correlation")) & (F.col("correlation") != 0))
        .join(dims, "feature_a")
        .select(
            "dimension",
            F.when(F.col("correlation") > 0, "positive").otherwise("negative").alias("sign"),
            F.col("feature_a").alias("classification_feature"),
            F.col("feature_b").alias("external_feature"),
            "correlation",
        )
    )
    strength = F.when(F.col("sign") == "positive", -F.col("correlation")).otherwise(F.col("correlation"))
    w = Window.partitionBy("dimension", "sign").orderBy(strength, "classification_feature", "external_feature")
    return (
        pairs.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("dimension", "sign", "rank", "classification_feature", "external_feature", "correlation")
    )


def top_tools_per_value(top: DataFrame, tools: DataFrame, dims, k: int = 6, min_abs: float = 0.05) -> DataFrame:
    """Per value and sign, up to k tools from the per-dimension top lists with |r| >= min_abs."""
    picked = (
        top.where(F.col("dimension").isin(*dims) & (F.abs("correlation") >= min_abs))
        .join(tools.select(F.col("feature").alias("external_feature")), "external_feature", "left_semi")
    )
    w = Window.partitionBy("classification_feature", "sign").orderBy(F.abs("correlation").desc(), F.col("external_feature"))
    return (
        picked.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("dimension", "classification_feature", "sign", "rank", F.col("external_feature").alias("tool"), "correlation")
    )


def top_prompts_per_value(corr: DataFrame, vocab: DataFrame, dims, k: int = 6, min_abs: float = 0.05) -> DataFrame:
    """Per prompt value and sign, up to k values of other dimensions with |r| >= min_abs.

    Every prompt value of the listed dimensions appears; one without partners gets a row of
    NULLs.
    """
    prompts = vocab.where(F.col("feature_group") == "prompts").select("feature", "dimension")
    a = prompts.select(F.col("feature").alias("feature_a"), F.col("dimension").alias("dimension"))
    b = prompts.select(F.col("feature").alias("feature_b"), F.col("dimension").alias("dim_b"))
    pairs = (
        corr.join(a, "feature_a")
        .join(b, "feature_b")
        .where(
            F.col("dimension").isin(*dims)
            & (F.col("dimension") != F.col("dim_b"))
            & _finite(F.col("correlation"))
            & (F.abs("correlation") >= min_abs)
        )
        .select(
            "dimension",
            F.col("feature_a").alias("classification_feature"),
            F.when(F.col("correlation") > 0, "positive").otherwise("negative").alias("sign"),
            F.col("feature_b").alias("other_feature"),
            "correlation",
        )
    )
    w = Window.partitionBy("classification_feature", "sign").orderBy(F.abs("correlation").desc(), F.col("other_feature"))
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    values = a.where(F.col("dimension").isin(*dims)).select("dimension", F.col("feature_a").alias("classification_feature"))
    lonely = values.join(ranked.select("classification_feature").distinct(), "classification_feature", "left_anti").select(
        "dimension",
        "classification_feature",
        F.lit(None).cast("string").alias("sign"),
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("other_feature"),
        F.lit(None).cast("double").alias("correlation"),
    )
    cols = ["dimension", "classification_feature", "sign", "rank", "other_feature", "correlation"]
    return ranked.select(*cols).unionByName(lonely.select(*cols))
