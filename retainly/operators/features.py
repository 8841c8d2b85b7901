"""Agent-level feature matrix (long and sparse), chart axes, z-scores, quartile bins and samples.

The matrix is (agent_id, feature_group, dimension, feature, value) with zero entries left
out; the population DataFrame says which agents exist, so every statistic takes its
denominator from the population, never from the number of stored entries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainly.operators import segments as S
from retainly.operators import usage as U
from retainly.sources.tables import DIMENSIONS

AGENT_KEY = "agent_id"
LONG_COLUMNS = [AGENT_KEY, "feature_group", "dimension", "feature", "value"]
GROUPS = ("prompts", "triggers", "templates", "tools")


def prompt_features(classified: DataFrame, dims=DIMENSIONS) -> DataFrame:
    return S.one_hot(classified, dims).select(
        AGENT_KEY, F.lit("prompts").alias("feature_group"), "dimension", "feature", "value"
    )


def trigger_features(attributes: DataFrame) -> DataFrame:
    return attributes.select(
        AGENT_KEY,
        F.lit("triggers").alias("feature_group"),
        F.lit(None).cast("string").alias("dimension"),
        F.concat(F.lit("trigger="), F.col("trigger_source")).alias("feature"),
        F.lit(1.0).alias("value"),
    )


def template_features(attributes: DataFrame) -> DataFrame:
    """'template=<primary template>' plus the two flags where they are 1."""
    entries = F.array(
        F.struct(F.concat(F.lit("template="), F.col("template_type")).alias("feature"), F.lit(1).alias("on")),
        F.struct(F.lit("template_is_custom").alias("feature"), F.col("template_is_custom").alias("on")),
        F.struct(F.lit("template_is_templated").alias("feature"), F.col("template_is_templated").alias("on")),
    )
    return (
        attributes.select(AGENT_KEY, F.inline(entries))
        .where(F.col("on") == 1)
        .select(
            AGENT_KEY,
            F.lit("templates").alias("feature_group"),
            F.lit(None).cast("string").alias("dimension"),
            "feature",
            F.lit(1.0).alias("value"),
        )
    )


def tool_features(rates: DataFrame) -> DataFrame:
    return rates.where(F.col("avg_per_run") > 0).select(
        AGENT_KEY,
        F.lit("tools").alias("feature_group"),
        F.lit(None).cast("string").alias("dimension"),
        F.col("call_name").alias("feature"),
        F.col("avg_per_run").alias("value"),
    )


def feature_matrix(parts: list[DataFrame]) -> DataFrame:
    """Union of feature groups; absent entries mean 0."""
    return reduce(DataFrame.unionByName, [p.select(*LONG_COLUMNS) for p in parts])


def full_feature_matrix(cohort: DataFrame, runs: DataFrame, calls: DataFrame, classifications: DataFrame, groups=GROUPS) -> DataFrame:
    """All four groups for the classified cohort: prompts, triggers, templates, tools."""
    classified = S.classified_cohort(cohort, classifications)
    population = classified.select(AGENT_KEY, "success_segment")
    attrs = S.agent_attributes(population, runs)
    parts = []
    if "prompts" in groups:
        parts.append(prompt_features(classified))
    if "triggers" in groups:
        parts.append(trigger_features(attrs))
    if "templates" in groups:
        parts.append(template_features(attrs))
    if "tools" in groups:
        parts.append(tool_features(U.agent_tool_rates(population, runs, calls)))
    return feature_matrix(parts)


def agent_vectors(rows: DataFrame, matrix: DataFrame, features: list[str], value: str = "value") -> DataFrame:
    """rows plus a dense `features` vector in `features` order from the long matrix, absent = 0.

    Each agent's entries are gathered into a map bounded by the vocabulary, then read out in
    vocabulary order.
    """
    idx = rows.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, idx int")
    entries = (
        matrix.join(idx, "feature")
        .groupBy(AGENT_KEY)
        .agg(F.map_from_entries(F.collect_list(F.struct("idx", F.col(value).cast("double")))).alias("__m"))
    )
    positions = F.sequence(F.lit(0), F.lit(len(features) - 1))
    dense = F.transform(positions, lambda i: F.coalesce(F.try_element_at(F.col("__m"), i), F.lit(0.0)))
    return rows.join(entries, AGENT_KEY, "left").select(*rows.columns, array_to_vector(dense).alias("features"))


def vocabulary(matrix: DataFrame) -> DataFrame:
    """(feature_group, dimension, feature): the distinct features of a matrix."""
    return matrix.select("feature_group", "dimension", "feature").distinct()


def feature_axes(vocab: DataFrame, size: int = 6) -> DataFrame:
    """(axis, feature_group, feature, position): one axis per dimension, triggers, templates,
    and sorted tools in consecutive chunks of `size` (tools_g1, tools_g2, ...)."""
    tool_rank = F.row_number().over(Window.partitionBy("feature_group").orderBy("feature"))
    ranked = vocab.withColumn("__r", tool_rank)
    chunk = F.floor((F.col("__r") - 1) / size) + 1
    axis = (
        F.when(F.col("feature_group") == "prompts", F.col("dimension"))
        .when(F.col("feature_group") == "tools", F.concat(F.lit("tools_g"), chunk.cast("string")))
        .otherwise(F.col("feature_group"))
    )
    with_axis = ranked.withColumn("axis", axis)
    position = F.row_number().over(Window.partitionBy("axis").orderBy("feature")).cast("int")
    return with_axis.select("axis", "feature_group", "feature", position.alias("position"))


def feature_stats(matrix: DataFrame, n: Column) -> DataFrame:
    """(feature, n_nonzero, mean, deviation, constant) with implicit zeros included.

    n is the population size. The deviation is the population one (divide by n); a feature
    whose smallest and largest value agree, zeros counted, is constant.
    """
    per = matrix.groupBy("feature").agg(
        F.count(F.lit(1)).alias("nnz"),
        F.sum("value").alias("sx"),
        F.avg("value").alias("own_mean"),
        F.var_pop("value").alias("own_var"),
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
    )
    has_zero = F.col("nnz") < n
    lo = F.when(has_zero, F.least(F.col("vmin"), F.lit(0.0))).otherwise(F.col("vmin"))
    hi = F.when(has_zero, F.greatest(F.col("vmax"), F.lit(0.0))).otherwise(F.col("vmax"))
    mean = F.col("sx") / n
    # Spread of the stored values, of their mean and of the zeros around the mean of all; no
    # large numbers are subtracted from each other.
    own = F.col("nnz") * (F.col("own_var") + (F.col("own_mean") - mean) * (F.col("own_mean") - mean))
    var = (own + (n - F.col("nnz")) * mean * mean) / n
    return per.select(
        "feature",
        F.col("nnz"),
        mean.alias("mean"),
        F.sqrt(var).alias("deviation"),
        (lo == hi).alias("constant"),
        lo.alias("min"),
        hi.alias("max"),
    )


def standardize(population: DataFrame, matrix: DataFrame) -> DataFrame:
    """(agent_id, feature, z) for every agent and feature: population z-scores, constants 0.

    An agent's stored entries travel as one row, which is spread over the vocabulary at the very end.
    """
    n = population.select(F.count(F.lit(1)).cast("double")).scalar()
    flat = F.col("constant") | (F.col("deviation") == 0)
    stats = feature_stats(matrix, n).select("feature", "mean", F.when(~flat, F.col("deviation")).alias("deviation")).orderBy("feature").collect()
    features, means, deviations = ([row[i] for row in stats] for i in range(3))
    if not features:
        return population.select(AGENT_KEY, F.lit("").alias("feature"), F.lit(0.0).alias("z")).limit(0)
    dense = agent_vectors(population.select(AGENT_KEY), matrix, features)
    columns = [F.lit(features), vector_to_array("features"), F.lit(means), F.array(*map(F.lit, deviations)).cast("array<double>")]
    entries = F.arrays_zip(*(column.alias(name) for name, column in zip(("feature", "value", "mean", "deviation"), columns)))
    z = F.coalesce((F.col("entry.value") - F.col("entry.mean")) / F.col("entry.deviation"), F.lit(0.0))
    return dense.select(AGENT_KEY, F.explode(entries).alias("entry")).select(AGENT_KEY, "entry.feature", z.alias("z"))


# ---------------------------------------------------------------- quartiles


def value_histogram(values: DataFrame, population_size: DataFrame, feature: str = "feature", value: str = "value") -> DataFrame:
    """(feature, value, count, below) with the implicit zeros of each feature added.

    values holds only non-zero entries; population_size is (feature, n). The running count
    `below` runs over the distinct values of one feature, not over agents, and is split into
    value ranges by sum_below so that no feature is counted whole in one task.
    """
    nonzero = values.where(F.col(value) != 0).groupBy(feature, value).agg(F.count(F.lit(1)).alias("count"))
    nnz = nonzero.groupBy(feature).agg(F.sum("count").alias("nnz"))
    zeros = population_size.join(nnz, feature, "left").select(
        feature, F.lit(0.0).alias(value), (F.col("n") - F.coalesce(F.col("nnz"), F.lit(0))).alias("count")
    )
    hist = nonzero.unionByName(zeros).where(F.col("count") > 0)
    return sum_below(hist, feature, value, "count", "below")


def sum_below(df: DataFrame, part: str, order: str, col: str, out: str, ranges: int = 64) -> DataFrame:
    """df plus `out`: the sum of `col` over the rows of the same `part` with a smaller `order`.

    `order` must be distinct within a part (a histogram). A plain running-sum window would send
    each part whole to one task, so a part that holds a third of all rows would stall; here
    each part's values are cut into about `ranges` ranges at approximate quantiles (equal
    values always fall in the same range, so the result is exact), range totals are summed in
    order, and the running sum inside each range adds the rest. The cut points and the range
    offsets hold at most (number of parts) x `ranges` rows; Spark broadcasts them if they are small.
    """
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        cuts = df.groupBy(part).agg(F.percentile_approx(order, probs).alias("__cuts"))
        tagged = df.join(cuts, part).withColumn("__r", F.size(F.filter("__cuts", lambda c: c < F.col(order)))).drop("__cuts")
    else:
        tagged = df.withColumn("__r", F.lit(0))
    before = Window.partitionBy(part).orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(part, "__r")
        .agg(F.sum(col).alias("__t"))
        .select(part, "__r", F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__off"))
    )
    inside = Window.partitionBy(part, "__r").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.withColumn("__in", F.coalesce(F.sum(col).over(inside), F.lit(0)))
        .join(offsets, [part, "__r"])
        .withColumn(out, F.col("__off") + F.col("__in"))
        .drop("__r", "__off", "__in")
    )


def quantiles(hist: DataFrame, probs=(0.25, 0.5, 0.75), feature: str = "feature", value: str = "value") -> DataFrame:
    """(feature, q25, q50, q75, vmin, vmax): linear-interpolation quantiles, position p(n-1)."""
    sizes = hist.groupBy(feature).agg(F.sum("count").alias("n"), F.min(value).alias("vmin"), F.max(value).alias("vmax"))
    wanted = sizes.select(
        feature,
        "vmin",
        "vmax",
        F.explode(F.array(*[F.lit(p) for p in probs])).alias("p"),
        "n",
    ).select("*", (F.col("p") * (F.col("n") - 1)).alias("pos"))
    wanted = wanted.select("*", F.floor("pos").cast("bigint").alias("k"), (F.col("pos") - F.floor("pos")).alias("frac"))
    # Value at sorted index i (0-based) is the histogram entry with below <= i < below + count.
    h = hist.select(feature, value, "below", (F.col("below") + F.col("count")).alias("upto"))
    lo = h.alias("lo")
    hi = h.alias("hi")
    w = wanted.alias("w")
    joined = (
        w.join(lo, (F.col(f"w.{feature}") == F.col(f"lo.{feature}")) & (F.col("lo.below") <= F.col("w.k")) & (F.col("w.k") < F.col("lo.upto")))
        .join(
            hi,
            (F.col(f"w.{feature}") == F.col(f"hi.{feature}"))
            & (F.col("hi.below") <= F.least(F.col("w.k") + 1, F.col("w.n") - 1))
            & (F.least(F.col("w.k") + 1, F.col("w.n") - 1) < F.col("hi.upto")),
        )
        .select(
            F.col(f"w.{feature}").alias(feature),
            "w.p",
            "w.vmin",
            "w.vmax",
            (F.col(f"lo.{value}") + F.col("w.frac") * (F.col(f"hi.{value}") - F.col(f"lo.{value}"))).alias("q"),
        )
    )
    names = [f"q{round(p * 100)}" for p in probs]
    label = F.concat(F.lit("q"), F.round(F.col("p") * 100).cast("int").cast("string"))
    return joined.withColumn("qname", label).groupBy(feature, "vmin", "vmax").pivot("qname", names).agg(F.first("q")).select(
        feature, "vmin", "vmax", *names
    )


def bin_conditions(closed: str) -> list[tuple[str, Column]]:
    """Bins q1..q4 over value x and cut points q25, q50, q75.

    'disjoint': (-inf, q25], (q25, q50], (q50, q75], (q75, inf).
    'overlapping': [min, q25], [q25, q50], [q50, q75], [q75, max], so boundaries repeat.
    """
    x, a, b, c = F.col("x"), F.col("q25"), F.col("q50"), F.col("q75")
    if closed == "disjoint":
        return [("q1", x <= a), ("q2", (x > a) & (x <= b)), ("q3", (x > b) & (x <= c)), ("q4", x > c)]
    return [
        ("q1", (x >= F.col("vmin")) & (x <= a)),
        ("q2", (x >= a) & (x <= b)),
        ("q3", (x >= b) & (x <= c)),
        ("q4", (x >= c) & (x <= F.col("vmax"))),
    ]


def assign_bins(df: DataFrame, closed: str) -> Column:
    """Array of the bin labels a row's x falls in, under the given rule."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(label)) for label, cond in bin_conditions(closed)]),
        lambda v: v.isNotNull(),
    )


def quartile_bin_counts(hist: DataFrame, cuts: DataFrame, feature: str = "feature", value: str = "value") -> DataFrame:
    """(feature, mode, value_bin, n_agents) under both bin rules, empty bins left out."""
    joined = hist.join(cuts, feature).withColumnRenamed(value, "x")
    out = []
    for mode in ("disjoint", "overlapping"):
        out.append(
            joined.select(feature, F.lit(mode).alias("mode"), F.explode(assign_bins(joined, mode)).alias("value_bin"), "count")
        )
    return (
        reduce(DataFrame.unionByName, out)
        .groupBy(feature, "mode", "value_bin")
        .agg(F.sum("count").cast("bigint").alias("n_agents"))
        .where(F.col("n_agents") > 0)
    )


# ---------------------------------------------------------------- sampling


def sample_order(key: str, seed: int) -> Column:
    """A seeded pseudo-random 64-bit order of the key."""
    return F.xxhash64(F.lit(seed), F.col(key))


def sample_n(df: DataFrame, n: int, seed: int = 42, key: str = AGENT_KEY, buckets_bits: int = 16) -> DataFrame:
    """Exactly min(n, rows) rows, drawn without replacement in seeded hash order.

    Rows are spread over 2^bits hash buckets; a histogram of bucket sizes (at most 65,536
    small counts) fixes the cut-off bucket, so only that one bucket is sorted. Everything
    before it is taken whole by a filter, and no task ever holds the whole sample.
    """
    h = sample_order(key, seed)
    bucket = F.shiftrightunsigned(h, 64 - buckets_bits)
    tagged = df.withColumn("__h", h).withColumn("__b", bucket)
    counts = sorted((r["__b"], r["count"]) for r in tagged.groupBy("__b").count().collect())
    taken, cut, rest = 0, None, 0
    for b, c in counts:
        if taken + c >= n:
            cut, rest = b, n - taken
            break
        taken += c
    if cut is None:
        return df
    whole = tagged.where(F.col("__b") < cut)
    part = tagged.where(F.col("__b") == cut).orderBy("__h", key).limit(rest)
    return whole.unionByName(part).drop("__h", "__b")


def rebalance(labelled: DataFrame, low: float = 0.2, high: float = 0.8, ratio: int = 3, seed: int = 42) -> DataFrame:
    """Class-balanced rows only when the positive share is strictly outside [low, high].

    Keeps the smaller class whole and min(n_large, ratio * n_small) rows of the larger.
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    pos, neg = counts.get(1.0, 0), counts.get(0.0, 0)
    total = pos + neg
    if total == 0:
        return labelled
    share = pos / total
    if low <= share <= high:
        return labelled
    small, large = (1.0, 0.0) if pos < neg else (0.0, 1.0)
    n_small = min(pos, neg)
    keep = labelled.where(F.col("label") == small)
    drawn = sample_n(labelled.where(F.col("label") == large), min(max(pos, neg), ratio * n_small), seed)
    return keep.unionByName(drawn)
