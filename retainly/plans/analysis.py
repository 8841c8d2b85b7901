"""Driver analyses: one feature set through label, models, attributions and summaries.

Six feature sets reuse the same operators:

| set            | population        | features                                         |
|----------------|-------------------|--------------------------------------------------|
| triggers       | agents with runs  | trigger percentages (rebalanced when skewed)     |
| tools          | all cohort agents | per-run tool rates                               |
| prompts        | classified agents | one-hot dimensions                               |
| templates      | classified agents | template flags and template one-hots             |
| classification | classified agents | prompts, primary trigger, template flags/one-hot |
| full           | classified agents | all four groups                                  |

Each run writes its model data once (cutting lineage), fits the forest and the logistic
regression, explains every agent against all agents, and returns every result, with the report
tables of its features, stacked into one long table (result, feature, key, value).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.operators import cohort as C
from retainly.operators import explain as X
from retainly.operators import features as FE
from retainly.operators import models as MD
from retainly.operators import segments as S
from retainly.operators import stats as ST
from retainly.operators import usage as U
from retainly.sources.io import written
from retainly.sources.tables import DIMENSIONS, SEGMENTS, Tables

AGENT_KEY = "agent_id"
RESULT_SCHEMA = "result string, feature string, key string, value double"

# An attribution task goes through all leaves of the forest once, whatever its number of rows. Small
# sets are spread over the cores down to the first number of rows, large ones cut at the second.
EXPLAINED_ROWS = (100, X.BLOCK_ROWS)


@dataclass(frozen=True)
class FeatureSet:
    name: str
    population: str  # 'with_runs', 'cohort' or 'classified'
    groups: tuple[str, ...]
    rebalance: bool = False
    summary: str = "binary"  # 'binary', 'disjoint' or 'mixed' (binary, and overlapping quartiles for tools)
    max_iter: int = 1000
    guarded: bool = True


FEATURE_SETS = {
    "triggers": FeatureSet("triggers", "with_runs", ("trigger_mix",), rebalance=True, summary="disjoint", guarded=False),
    "tools": FeatureSet("tools", "cohort", ("tools",), summary="disjoint"),
    "prompts": FeatureSet("prompts", "classified", ("prompts",)),
    "templates": FeatureSet("templates", "classified", ("templates_only",)),
    "classification": FeatureSet("classification", "classified", ("prompts", "triggers", "templates")),
    "full": FeatureSet("full", "classified", ("prompts", "triggers", "templates", "tools"), summary="mixed", max_iter=2000),
}


@dataclass
class ModelData:
    spec: FeatureSet
    population: DataFrame  # agent_id, success_segment
    matrix: DataFrame  # long: agent_id, feature_group, feature, value
    labels: DataFrame  # agent_id, label (after rebalancing)
    features: list[str]


def build_model_data(spark: SparkSession, t: Tables, spec: FeatureSet, cohort: DataFrame | None = None) -> ModelData:
    """Population, long features and labels of one feature set, written once and read back.

    A cohort that several analyses share is passed in as a written table.
    """
    # The cohort and the population feed every feature part, so they are written first.
    if cohort is None:
        cohort = written(C.success_cohort(t.agents, t.runs), f"{spec.name}_cohort")
    if spec.population == "classified":
        population = S.classified_agents(cohort, t.classifications)
    elif spec.population == "with_runs":
        counts = U.trigger_counts(cohort, t.runs)
        population = U.trigger_mix(counts).select(AGENT_KEY, "success_segment").distinct()
    else:
        population = cohort.select(AGENT_KEY, "success_segment")
    population = written(population, f"{spec.name}_population")
    parts = []
    if "trigger_mix" in spec.groups:
        mix = U.trigger_mix(U.trigger_counts(cohort, t.runs))
        parts.append(
            mix.select(
                AGENT_KEY,
                F.lit("triggers").alias("feature_group"),
                F.lit(None).cast("string").alias("dimension"),
                F.col("trigger_source").alias("feature"),
                F.col("pct").alias("value"),
            )
        )
    if "tools" in spec.groups and spec.population == "cohort":
        parts.append(FE.tool_features(U.agent_tool_rates(population, t.runs, t.calls)))
    if spec.population == "classified":
        classified = S.classified_cohort(cohort, t.classifications)
        attrs = S.agent_attributes(population, t.runs)
        if "prompts" in spec.groups:
            parts.append(FE.prompt_features(classified))
        if "triggers" in spec.groups:
            parts.append(FE.trigger_features(attrs))
        if "templates" in spec.groups or "templates_only" in spec.groups:
            parts.append(FE.template_features(attrs))
        if "tools" in spec.groups:
            parts.append(FE.tool_features(U.agent_tool_rates(population, t.runs, t.calls)))
    matrix = written(FE.feature_matrix(parts).where(F.col(AGENT_KEY).isNotNull()), f"{spec.name}_matrix")
    labels = MD.labelled(population)
    if spec.rebalance:
        labels = FE.rebalance(labels)
    labels = written(labels, f"{spec.name}_labels")
    return ModelData(spec, population, matrix, labels, MD.sorted_features(matrix))


def _rows(name: str, df: DataFrame, feature: str, value: str, key=None) -> DataFrame:
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(F.lit(name).alias("result"), F.col(feature).alias("feature"), key_col.alias("key"), F.col(value).cast("double").alias("value"))


def stack_results(parts: list[DataFrame], spark: SparkSession) -> DataFrame:
    """Union all of tagged result tables."""
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


@dataclass
class Fitted:
    importance: DataFrame
    coefficients: DataFrame
    shap: DataFrame | None
    data: ModelData


def fit_and_explain(spark: SparkSession, md: ModelData, explain: bool = True, forest: bool = True, logistic: bool = True) -> Fitted | None:
    """Forest importance, logistic coefficients and tree attributions for one feature set.

    Only the requested models are fitted (attributions need the forest); the others are left
    as None. Returns None when the class-size guard applies and fails.
    """
    spec = md.spec
    if spec.guarded and not MD.class_guard(md.labels):
        return None
    if not md.features:
        return None
    n = md.labels.count()
    parts = MD.model_partitions(n, len(md.features), spark.sparkContext.defaultParallelism)
    # Each optimizer pass is one Spark job, so model inputs use as few partitions as their size allows.
    scoped = md.matrix.join(md.labels.select(AGENT_KEY), AGENT_KEY, "left_semi")
    data = written(MD.assemble(md.labels, scoped, md.features).repartition(parts), f"{spec.name}_vectors")
    importance = coefficients = shap = None
    model = None
    if forest or explain:
        model = MD.fit_forest(data)
        importance = MD.importance_table(spark, model, md.features)
    if logistic:
        # Population z-scores (zeros included, divide by n) applied to the written vectors.
        z_data = MD.standardize_vectors(data, FE.feature_stats(scoped, float(n)), md.features)
        z_data = written(z_data.repartition(parts), f"{spec.name}_z_vectors")
        coefficients = MD.coefficient_table(spark, MD.fit_logistic(z_data, n, max_iter=spec.max_iter), md.features)
    if explain:
        fewest, most = EXPLAINED_ROWS
        cores = min(spark.sparkContext.defaultParallelism, math.ceil(n / fewest))
        leaves = X.forest_leaves(spark, model)
        # Every task that counts sends a table as large as the forest, so there is one per core.
        background = X.mask_counts(data.repartition(cores), leaves)
        shap = X.shap_values(data.repartition(max(math.ceil(n / most), cores)), background, leaves, model.getNumTrees, md.features)
        shap = written(shap, f"{spec.name}_shap")
    return Fitted(importance, coefficients, shap, md)


def shap_by_quartile(shap: DataFrame, closed: str = "disjoint", features=None) -> DataFrame:
    """(feature, value_bin, mean_shap, n_agents): bins at the quartiles over all explained agents.

    The quartiles come from counts of distinct values and go to the attributions, a row per feature,
    so no feature's values meet in one task.
    """
    if features is not None:
        shap = shap.join(F.broadcast(features), "feature", "left_semi")
    sizes = shap.groupBy("feature").agg(F.count(F.lit(1)).alias("n"))
    cuts = FE.quantiles(written(FE.value_histogram(shap, sizes), "attribution_values"))
    joined = shap.join(F.broadcast(cuts), "feature").withColumn("x", F.col("value"))
    binned = joined.select("feature", "shap", F.explode(FE.assign_bins(joined, closed)).alias("value_bin"))
    return binned.groupBy("feature", "value_bin").agg(F.avg("shap").alias("mean_shap"), F.count(F.lit(1)).alias("n_agents"))


def correlation_readout(population: DataFrame, matrix: DataFrame) -> list[DataFrame]:
    """Correlations by block of feature groups, and what each prompt value goes with most and least."""
    vocabulary = FE.vocabulary(matrix)
    corr = written(ST.correlation_matrix(population, matrix), "correlations")
    blocks = ST.tag_groups(corr, vocabulary)
    top = written(ST.top_dimension_correlations(blocks, vocabulary), "top_correlations")
    tools = ST.top_tools_per_value(top, vocabulary.where(F.col("feature_group") == "tools"), DIMENSIONS)
    prompts = ST.top_prompts_per_value(corr, vocabulary, DIMENSIONS).where("other_feature IS NOT NULL")
    tagged = blocks.select(F.concat(F.lit("correlation_"), "block").alias("result"), F.col("feature_a").alias("feature"), F.col("feature_b").alias("key"), F.col("correlation").alias("value"))
    return [
        tagged,
        _rows("top_correlation", top, "classification_feature", "correlation", "external_feature"),
        _rows("top_tool", tools, "classification_feature", "correlation", "tool"),
        _rows("top_prompt", prompts, "classification_feature", "correlation", "other_feature"),
    ]


def summaries(fitted: Fitted) -> list[DataFrame]:
    """Result tables of one fitted feature set, tagged for stacking."""
    out = [
        _rows("importance", fitted.importance, "feature", "importance"),
        _rows("coefficient", fitted.coefficients, "feature", "coefficient"),
    ]
    if fitted.shap is not None:
        direction = X.shap_direction(fitted.shap)
        out += [_rows("mean_shap", direction, "feature", "mean_shap"), _rows("mean_abs_shap", direction, "feature", "mean_abs_shap")]
        summary = fitted.data.spec.summary
        if summary in ("binary", "mixed"):
            by_value = X.shap_by_binary_value(fitted.shap)
            out += [_rows("shap_at_value", by_value, "feature", "mean_shap", "value"), _rows("agents_at_value", by_value, "feature", "n_agents", "value")]
        if summary in ("disjoint", "mixed"):
            closed = "disjoint" if summary == "disjoint" else "overlapping"
            feats = None
            if summary == "mixed":
                feats = fitted.data.matrix.where(F.col("feature_group") == "tools").select("feature").distinct()
            q = shap_by_quartile(fitted.shap, closed, feats)
            out += [_rows("shap_in_bin", q, "feature", "mean_shap", "value_bin"), _rows("agents_in_bin", q, "feature", "n_agents", "value_bin")]
    return out


def _by_segment(name: str, df: DataFrame, feature: str, columns=SEGMENTS) -> DataFrame:
    """One row per feature and segment column of a report table."""
    long = df.select(F.col(feature).alias("feature"), *[F.col(c).cast("double").alias(c) for c in columns])
    return long.unpivot(["feature"], list(columns), "key", "value").select(F.lit(name).alias("result"), "feature", "key", "value")


def report_tables(t: Tables, md: ModelData) -> list[DataFrame]:
    """What a reader sees before any model: totals, segment means, crosstabs and distributions."""
    groups, out = md.spec.groups, []
    if "trigger_mix" in groups:
        counts = U.trigger_counts(md.population, t.runs)
        out.append(_rows("total_runs", U.category_taxonomy(counts, "trigger_source"), "trigger_source", "total_runs"))
        out.append(_by_segment("mean_percentage", U.segment_means(md.matrix, md.population, "feature", "value"), "feature"))
    if md.spec.population == "cohort" and "tools" in groups:
        totals = U.category_taxonomy(U.tool_totals(md.population, t.calls), "call_name", "total_calls", "total_calls")
        out.append(_rows("total_calls", totals, "call_name", "total_calls"))
        out.append(_by_segment("mean_per_run", U.segment_means(md.matrix, md.population, "feature", "value"), "feature"))
    if md.spec.population == "classified":
        present = md.matrix.where((F.col("feature_group") != "tools") & (F.col("value") == 1)).join(md.population, AGENT_KEY)
        out.append(_by_segment("agents", S.crosstab(present, ["feature"]), "feature", (*SEGMENTS, "success_rate")))
    if md.spec.name == "full":
        stats = FE.feature_stats(md.matrix, md.population.select(F.count(F.lit(1)).cast("double")).scalar())
        out.append(_by_segment("distribution", stats, "feature", ("nnz", "mean", "deviation", "min", "max")))
    return out


def run_feature_set(spark: SparkSession, folder: str, name: str, cohort: DataFrame | None = None) -> DataFrame:
    """The whole job of one feature set, as one stacked result table."""
    t = Tables(spark, folder)
    spec = FEATURE_SETS[name]
    md = build_model_data(spark, t, spec, cohort)
    parts = report_tables(t, md)
    if name == "tools":
        rates = md.matrix.select(AGENT_KEY, "feature", "value")
        test = written(ST.mann_whitney(rates, md.population), "rank_test")
        parts += [_rows("rank_test_p", test, "feature", "p_value"), _rows("rank_test_u", test, "feature", "u")]
    if name == "full":
        parts += correlation_readout(md.population, md.matrix)
    fitted = fit_and_explain(spark, md)
    if fitted is not None:
        parts += summaries(fitted)
    return stack_results(parts, spark)
