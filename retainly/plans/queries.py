"""Named jobs over a folder of export tables: each takes (spark, folder) and returns a DataFrame.

These are the entry points a data team schedules. Each reads the Parquet exports under the
folder it is given and composes the operators of retainly.operators into one lazy plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.operators import cohort as C
from retainly.operators import chains as G
from retainly.operators import combinations as TC
from retainly.operators import gate as QG
from retainly.operators import hazards as H
from retainly.operators import lifecycle as L
from retainly.operators import models as MD
from retainly.operators import features as FE
from retainly.operators import stats as ST
from retainly.operators import metrics as M
from retainly.operators import profile as P
from retainly.operators import typed as T
from retainly.operators import ranking as R
from retainly.operators import readout as RO
from retainly.operators import segments as S
from retainly.operators import turnover as TO
from retainly.operators import usage as U
from retainly.plans import analysis as A
from retainly.session import scratch_dir
from retainly.sources.io import written
from retainly.sources.tables import DIMENSIONS, TABLES, Tables, table_path, unique_rows


def _cohort(t: Tables) -> DataFrame:
    return C.success_cohort(t.agents, t.runs)


# ---------------------------------------------------------------- cohort


def retention_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag agents used seven days or more after creation."""
    t = Tables(spark, folder)
    return C.retention_flags(t.agents, t.runs)


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Agents per retention segment of the whole cohort."""
    return C.segment_counts(_cohort(Tables(spark, folder)))


def cohort_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """One row: as-of date, usage window and segment sizes."""
    t = Tables(spark, folder)
    return C.cohort_metadata(_cohort(t), t.runs)


def first_run(spark: SparkSession, folder: str) -> DataFrame:
    """First and latest run and run count per agent named in runs."""
    return C.first_run(Tables(spark, folder).runs)


# ---------------------------------------------------------------- triggers


def _trigger_counts(t: Tables) -> DataFrame:
    return U.trigger_counts(_cohort(t), t.runs)


def agent_trigger_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per cohort agent and normalized trigger."""
    return _trigger_counts(Tables(spark, folder))


def trigger_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each trigger's percentage of a cohort agent's runs."""
    return U.trigger_mix(_trigger_counts(Tables(spark, folder)))


def trigger_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort runs per normalized trigger, largest first."""
    return U.category_taxonomy(_trigger_counts(Tables(spark, folder)), "trigger_source")


def trigger_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per-agent trigger percentage per segment, zeros included."""
    counts = _trigger_counts(Tables(spark, folder))
    mix = U.trigger_mix(counts)
    population = mix.select("agent_id", "success_segment").distinct()
    features = mix.select("trigger_source").distinct()
    return U.segment_means(mix, population, "trigger_source", "pct", features=features)


# ---------------------------------------------------------------- tools


def agent_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct runs per cohort agent."""
    t = Tables(spark, folder)
    return U.run_counts(_cohort(t), t.runs)


def agent_tool_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tool calls per cohort agent and tool."""
    t = Tables(spark, folder)
    return U.tool_totals(_cohort(t), t.calls)


def agent_tool_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Average tool calls per run for each cohort agent and tool."""
    t = Tables(spark, folder)
    return U.agent_tool_rates(_cohort(t), t.runs, t.calls)


def tool_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Total tool calls per tool over the cohort, largest first."""
    t = Tables(spark, folder)
    return U.category_taxonomy(U.tool_totals(_cohort(t), t.calls), "call_name", "total_calls", "total_calls")


def _tool_means(t: Tables, population: DataFrame) -> DataFrame:
    return U.tool_means(written(U.tool_totals(population, t.calls), "tool_totals"), t.runs, population)


def tool_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per-run tool rate per segment over all cohort agents, zeros included."""
    t = Tables(spark, folder)
    return _tool_means(t, _cohort(t).select("agent_id", "success_segment"))


def classified_tool_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per-run tool rate per segment over the classified cohort."""
    t = Tables(spark, folder)
    return _tool_means(t, S.classified_agents(_cohort(t), t.classifications))


def top_tools_by_segment(spark: SparkSession, folder: str, k: int = 12) -> DataFrame:
    """Success and failure mean rates of the k most-called tools."""
    t = Tables(spark, folder)
    cohort = _cohort(t).select("agent_id", "success_segment")
    totals = written(U.tool_totals(cohort, t.calls), "tool_totals")
    taxonomy = U.category_taxonomy(totals, "call_name", "total_calls", "total_calls")
    top = R.top_k(taxonomy, k, [F.col("total_calls").desc(), F.col("call_name").asc()])
    means = U.tool_means(totals, t.runs, cohort)
    return top.join(means, "call_name", "left").select(
        "rank",
        "call_name",
        "total_calls",
        F.coalesce("success", F.lit(0.0)).alias("mean_success"),
        F.coalesce("failure", F.lit(0.0)).alias("mean_failure"),
    )


# ---------------------------------------------------------------- classified cohort


def _classified(t: Tables) -> DataFrame:
    return S.classified_cohort(_cohort(t), t.classifications)


def classified_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Classified cohort agents with their segment and 14 dimension values."""
    return _classified(Tables(spark, folder))


def classified_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Classified agents per retention segment."""
    t = Tables(spark, folder)
    return C.segment_counts(S.classified_agents(_cohort(t), t.classifications))


def classified_population(spark: SparkSession, folder: str) -> DataFrame:
    """Segment sizes of the classified cohort with the overall success rate."""
    t = Tables(spark, folder)
    return S.population_summary(S.classified_agents(_cohort(t), t.classifications))


def success_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Binary success label per classified agent with the class-size guard."""
    t = Tables(spark, folder)
    return S.success_labels(S.classified_agents(_cohort(t), t.classifications))


def _attributes(t: Tables) -> DataFrame:
    population = S.classified_agents(_cohort(t), t.classifications)
    return S.agent_attributes(population, t.runs)


def agent_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Primary trigger, primary template and template flags per classified agent."""
    return _attributes(Tables(spark, folder))


def primary_trigger(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent raw trigger of each classified agent."""
    t = Tables(spark, folder)
    return S.primary_trigger(t.runs, t.classifications)


def primary_template(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent raw template of each classified agent; NULL competes as unknown."""
    t = Tables(spark, folder)
    return S.primary_template(t.runs, t.classifications)


def template_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Runs and classified agents per template label, agents split by segment."""
    t = Tables(spark, folder)
    population = S.classified_agents(_cohort(t), t.classifications)
    return S.template_taxonomy(population, t.runs, t.classifications)


def primary_trigger_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Segment counts and success rate per primary trigger."""
    return S.crosstab(_attributes(Tables(spark, folder)), ["trigger_source"])


def primary_template_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Segment counts and success rate per primary template."""
    return S.crosstab(_attributes(Tables(spark, folder)), ["template_type"])


def dimension_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension value: classified agents by segment and success rate."""
    return S.dimension_crosstab(_classified(Tables(spark, folder)))


def top_values_by_success(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension, the ten values with the highest success percentage."""
    return S.top_values_by_success(_classified(Tables(spark, folder)))


def dimension_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """dimension=value indicators for every classified agent and dimension."""
    return S.one_hot(_classified(Tables(spark, folder)), DIMENSIONS)


# ---------------------------------------------------------------- profiles


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and schema of every export table."""
    t = Tables(spark, folder)
    return P.table_overview({name: getattr(t, name) for name in TABLES})


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact null and distinct counts for every column of runs."""
    return P.column_profile(Tables(spark, folder).runs)


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, maximum and mean of every numeric column of agents."""
    return P.numeric_profile(Tables(spark, folder).agents)


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    """The eight most frequent values of the categorical run columns."""
    cols = ["trigger_source", "template_type", "trigger_surface_type", "trigger_surface_subtype", "agent_model", "entitlement_name", "use_type"]
    return P.top_values(Tables(spark, folder).runs, cols, k=8)


def call_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct counts of the call, run, agent and workspace keys of calls."""
    keys = {"n_calls": "agent_tool_id", "n_runs": "run_id", "n_agents": "agent_id", "n_workspaces": "workspace_id"}
    return P.key_cardinality(Tables(spark, folder).calls, keys)


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts and approximate distinct counts for every column of calls."""
    return P.approx_column_profile(Tables(spark, folder).calls)


# ---------------------------------------------------------------- typed tables and written stages


def typed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated runs, written as a table and read back."""
    return written(T.typed_runs(Tables(spark, folder).runs), "typed_runs")


def typed_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated calls, written as a table and read back."""
    return written(T.typed_calls(Tables(spark, folder).calls), "typed_calls")


def typed_agents(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicated agents with parsed list columns, written as a table and read back."""
    return written(T.typed_agents(Tables(spark, folder).agents), "typed_agents")


# ---------------------------------------------------------------- declared measures


AGENT_MEASURES = ("agents", "active_agents", "deleted_agents", "avg_tool_count", "avg_schedule_count", "total_doc_assets", "total_task_assets")
RUN_MEASURES = ("runs", "agents", "total_llm_calls", "avg_llm_calls", "total_tool_calls", "total_ai_actions", "runs_with_ai")
CALL_MEASURES = ("calls", "runs", "agents", "llm_calls", "tool_calls", "billed_calls", "total_cost", "input_tokens", "output_tokens")


def agent_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Agent measures per workspace."""
    return M.metrics(Tables(spark, folder).agents, M.agents_model(), AGENT_MEASURES, by=["workspace_id"]).select("workspace_id", *AGENT_MEASURES)


def run_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Run measures per raw trigger."""
    return M.metrics(Tables(spark, folder).runs, M.runs_model(), RUN_MEASURES, by=["trigger_source"]).select("trigger_source", *RUN_MEASURES)


def call_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Call measures per vendor."""
    return M.metrics(Tables(spark, folder).calls, M.calls_model(), CALL_MEASURES, by=["vendor"]).select("vendor", *CALL_MEASURES)


def classification_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Classification rows per dimension value, with the table total."""
    return M.dimension_values(Tables(spark, folder).classifications)


def monthly_run_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, active agents and billed cost per calendar month of run start."""
    runs = Tables(spark, folder).runs.withColumn("month", M.time_grain("run_started_at", "month"))
    return M.metrics(runs, M.runs_model(), ["runs", "agents", "billed_cost"], by=["month"], where=F.col("month").isNotNull()).select(
        "month", "runs", "agents", "billed_cost"
    )


def cost_by_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, calls and billed cost per functional archetype of the fact's agent."""
    t = Tables(spark, folder)
    archetype = t.classifications.select("agent_id", "functional_archetype").join(
        t.agents.select("agent_id").distinct(), "agent_id", "left_semi"
    )
    runs = M.by_parent_attribute(t.runs, M.runs_model(), ["runs", "billed_cost"], archetype, "agent_id", "functional_archetype")
    calls = M.by_parent_attribute(t.calls, M.calls_model(), ["calls"], archetype, "agent_id", "functional_archetype")
    return M.null_safe_outer(runs, calls, "functional_archetype").select(
        "functional_archetype",
        F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"),
        F.col("billed_cost").cast("decimal(38,10)").alias("billed_cost"),
    )


def joined_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every measure of agents, runs and calls, by the attributes of the agent and run they belong to."""
    t = Tables(spark, folder)
    agents = unique_rows(t.agents, "agent_id", "current_agent_status").join(t.classifications.select("agent_id", *DIMENSIONS), "agent_id", "left")
    agents = written(agents, "agent_attributes")
    runs = unique_rows(t.runs, "run_id", "trigger_source", "template_type", "agent_model")
    parts = [
        ("agents", t.agents, M.agents_model(), AGENT_MEASURES, "agent_id", agents),
        ("runs", t.runs, M.runs_model(), RUN_MEASURES, "agent_id", agents),
        ("calls", t.calls, M.calls_model(), CALL_MEASURES, "agent_id", agents),
        ("calls", t.calls, M.calls_model(), CALL_MEASURES, "run_id", runs),
    ]
    return reduce(DataFrame.unionByName, (M.long_measures(M.by_parent_attributes(facts, model, names, key, parents), names, source) for source, facts, model, names, key, parents in parts))


def classification_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of agents that have a classification."""
    t = Tables(spark, folder)
    return M.coverage(t.agents, t.classifications)


def run_cost_duration_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Duration, cost and credit sums and means per agent model."""
    names = ["runs", "total_duration_ms", "avg_duration_ms", "total_llm_cost", "avg_llm_cost", "total_billed_cost", "avg_billed_cost", "total_credits"]
    return M.metrics(Tables(spark, folder).runs, M.runs_model(), names, by=["agent_model"]).select("agent_model", *names)


def per_entity_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per agent and calls per run for each workspace."""
    t = Tables(spark, folder)
    runs = M.metrics(t.runs, M.runs_model(), ["runs", "agents"], by=["workspace_id"])
    calls = M.metrics(t.calls, M.calls_model(), ["calls"], by=["workspace_id"])
    joined = M.null_safe_outer(runs, calls, "workspace_id")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("runs", "agents", "calls")]
    return joined.select("workspace_id", *counts).select(
        "*",
        F.try_divide(F.col("runs").cast("double"), F.nullif(F.col("agents"), F.lit(0)).cast("double")).alias("runs_per_agent"),
        F.try_divide(F.col("calls").cast("double"), F.nullif(F.col("runs"), F.lit(0)).cast("double")).alias("calls_per_run"),
    )


def time_grain_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Agents created, runs and calls per year, quarter, month, week, day and hour."""
    t = Tables(spark, folder)
    facts = {
        "agents": M.by_time_grain(t.agents, "agent_id", F.col("agent_created_at"), None),
        "runs": M.by_time_grain(t.runs, "run_id", F.col("run_started_at"), "customer_billed_cost"),
        "calls": M.by_time_grain(t.calls, "agent_tool_id", T.text_timestamp("call_started_at"), "cost"),
    }
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("source"), "*") for name, df in facts.items()])


def call_usage_by_trigger(spark: SparkSession, folder: str) -> DataFrame:
    """Calls with their duration and cost, sliced by the trigger of the run they belong to."""
    t = Tables(spark, folder)
    return M.calls_by_run_attribute(t.calls, t.runs)


def tool_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of successful calls per call type and name, unknown outcomes in the total."""
    rates = M.metrics(Tables(spark, folder).calls, M.calls_model(), ["calls", "successful"], by=["call_type", "call_name"])
    return rates.select("call_type", "call_name", "calls", "successful", (F.col("successful") / F.col("calls")).alias("success_rate"))


def trigger_surface_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort runs and agents per trigger surface type and subtype."""
    t = Tables(spark, folder)
    return U.surface_mix(_cohort(t), t.runs)


# ---------------------------------------------------------------- features


# The 11 dimensions the per-value correlation readout covers.
READOUT_DIMENSIONS = (
    "functional_archetype",
    "execution_dataset",
    "domain_knowledge_depth",
    "operational_scope",
    "data_flow_direction",
    "autonomy_level",
    "tone_and_persona",
    "domain_industry_vertical",
    "external_integration_scope",
    "use_case_context",
    "implied_end_date",
)


def _matrix(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(population, long feature matrix) of the classified cohort."""
    cohort = _cohort(t)
    population = S.classified_agents(cohort, t.classifications)
    return population, FE.full_feature_matrix(cohort, t.runs, t.calls, t.classifications)


def full_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Long sparse matrix of prompts, triggers, templates and tools for classified agents."""
    return _matrix(Tables(spark, folder))[1]


def feature_axes(spark: SparkSession, folder: str) -> DataFrame:
    """Chart axis of every feature."""
    return FE.feature_axes(FE.vocabulary(_matrix(Tables(spark, folder))[1]))


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of every feature for every classified agent."""
    population, matrix = _matrix(Tables(spark, folder))
    return FE.standardize(population, written(matrix, "feature_matrix"))


def _cohort_tool_rates(t: Tables) -> tuple[DataFrame, DataFrame]:
    cohort = _cohort(t).select("agent_id", "success_segment")
    rates = U.agent_tool_rates(cohort, t.runs, t.calls).select(
        "agent_id", F.col("call_name").alias("feature"), F.col("avg_per_run").alias("value")
    )
    return cohort, rates


def quartile_bin_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Agents per quartile bin of each tool rate, under both bin rules."""
    cohort, rates = _cohort_tool_rates(Tables(spark, folder))
    # The rates and their histogram are read several times below, so both are written once.
    rates = written(rates, "tool_rates")
    n = cohort.select(F.count(F.lit(1))).scalar()
    sizes = rates.select("feature").distinct().select("feature", n.alias("n"))
    hist = written(FE.value_histogram(rates, sizes), "rate_histogram")
    cuts = FE.quantiles(hist)
    return FE.quartile_bin_counts(hist, cuts).withColumnRenamed("feature", "call_name")


def trigger_rebalance(spark: SparkSession, folder: str) -> DataFrame:
    """Class-balanced agents for the trigger model when success is under 20% or over 80%."""
    mix = U.trigger_mix(_trigger_counts(Tables(spark, folder)))
    labelled = mix.select("agent_id", "success_segment").distinct().select(
        "agent_id", F.when(F.col("success_segment") == "success", 1.0).otherwise(0.0).alias("label")
    )
    return FE.rebalance(labelled)


def explain_sample(spark: SparkSession, folder: str, n: int = 500, seed: int = 42) -> DataFrame:
    """Seeded sample of classified agents to explain."""
    t = Tables(spark, folder)
    return FE.sample_n(S.classified_agents(_cohort(t), t.classifications), n, seed)


def tool_rank_test(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-sum test per tool of success against failure agents' per-run rates."""
    cohort, rates = _cohort_tool_rates(Tables(spark, folder))
    test = ST.mann_whitney(rates, cohort)
    return test.select(
        F.col("feature").alias("call_name"),
        F.col("mean_a").alias("mean_success"),
        F.col("mean_b").alias("mean_failure"),
        "u",
        "z",
        "p_value",
    )


def distinct_names(names: list[str], taken=("agent_id",)) -> list[str]:
    """Column names that differ in more than case: of names that do not, the later ones get a number."""
    used, out = {name.lower() for name in taken}, []
    for name in names:
        label, number = name, 2
        while label.lower() in used:
            label, number = f"{name} ({number})", number + 1
        used.add(label.lower())
        out.append(label)
    return out


def tool_rate_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Agent by tool matrix of per-run rates, zero-filled, one column per tool in sorted order.

    Tools whose names differ only in case get a number from the second on, because tables
    cannot hold both columns otherwise.
    """
    cohort, rates = _cohort_tool_rates(Tables(spark, folder))
    rates = written(rates, "tool_rates")
    tools = sorted(r.feature for r in rates.select("feature").distinct().collect())
    # Tools may differ only in case, which Spark's column lookup cannot tell apart, so the
    # pivot runs on each tool's position in the sorted list and names are given at the end.
    index = spark.createDataFrame(list(enumerate(tools)), "pos int, feature string")
    positions = list(range(len(tools)))
    wide = rates.join(index, "feature").groupBy("agent_id").pivot("pos", positions).agg(F.first("value"))
    joined = cohort.select("agent_id").join(wide, "agent_id", "left")
    return joined.select("agent_id", *[F.coalesce(F.col(f"`{i}`"), F.lit(0.0)).alias(t) for i, t in enumerate(distinct_names(tools))])


# ---------------------------------------------------------------- correlations


def _correlations(spark: SparkSession, t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(correlations, vocabulary, matrix), with the matrix and correlations written once."""
    population, matrix = _matrix(t)
    # Both are read by several jobs (counts, statistics, vectors), so they are written once.
    population = written(population, "classified_population")
    matrix = written(matrix, "feature_matrix")
    corr = written(ST.correlation_matrix(population, matrix), "correlations")
    return corr, FE.vocabulary(matrix), matrix


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every ordered pair of features over classified agents."""
    return _correlations(spark, Tables(spark, folder))[0]


def _top_dimension(spark: SparkSession, t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    corr, vocab, _ = _correlations(spark, t)
    return ST.top_dimension_correlations(ST.tag_groups(corr, vocab), vocab), corr, vocab


def top_dimension_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension, the ten strongest positive and negative external correlations."""
    return _top_dimension(spark, Tables(spark, folder))[0]


def top_tools_per_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension value and sign, up to six correlated tools from the top lists."""
    top, _, vocab = _top_dimension(spark, Tables(spark, folder))
    tools = vocab.where(F.col("feature_group") == "tools")
    return ST.top_tools_per_value(top, tools, READOUT_DIMENSIONS)


def top_prompts_per_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension value and sign, up to six correlated values of other dimensions."""
    corr, vocab, _ = _correlations(spark, Tables(spark, folder))
    return ST.top_prompts_per_value(corr, vocab, READOUT_DIMENSIONS)


def _correlation_labels(spark: SparkSession, t: Tables) -> DataFrame:
    top, corr, vocab = _top_dimension(spark, t)
    tools = ST.top_tools_per_value(top, vocab.where(F.col("feature_group") == "tools"), DIMENSIONS)
    prompts = ST.top_prompts_per_value(corr, vocab, DIMENSIONS)
    values = vocab.where(F.col("feature_group") == "prompts").select("dimension", F.col("feature").alias("classification_feature"))
    return RO.correlation_labels(values, tools, prompts, t.tool_groups)


def correlation_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension value, text labels of its top correlated tools (by tool group)
    and of other dimensions' values, for each sign."""
    return _correlation_labels(spark, Tables(spark, folder))


def dimension_report(spark: SparkSession, folder: str) -> DataFrame:
    """One readout row per dimension value: glossary description, segments, success rate and
    the four correlation labels."""
    t = Tables(spark, folder)
    labels = _correlation_labels(spark, t)
    return RO.dimension_report(S.dimension_crosstab(_classified(t)), t.dimension_glossary, labels, DIMENSIONS)


# ---------------------------------------------------------------- models and attributions


def _fit(spark: SparkSession, folder: str, name: str, explain: bool = True, forest: bool = True, logistic: bool = True):
    md = A.build_model_data(spark, Tables(spark, folder), A.FEATURE_SETS[name])
    return A.fit_and_explain(spark, md, explain=explain, forest=forest, logistic=logistic)


def forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity importance of each prompt feature in a forest predicting success."""
    fitted = _fit(spark, folder, "prompts", explain=False, logistic=False)
    return fitted.importance if fitted else MD.empty(spark, "feature string, importance double")


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of a nearly unpenalized logistic regression on standardized prompt features."""
    fitted = _fit(spark, folder, "prompts", explain=False, forest=False)
    return fitted.coefficients if fitted else MD.empty(spark, "feature string, coefficient double")


def driver_table(spark: SparkSession, folder: str) -> DataFrame:
    """Prompt-feature importance with the coefficient's sign and a strong-coefficient flag."""
    fitted = _fit(spark, folder, "prompts", explain=False)
    if fitted is None:
        return MD.empty(spark, "rank int, feature string, importance double, coefficient double, direction string, strong_coefficient boolean")
    return MD.driver_table(fitted.importance, fitted.coefficients)


SHAP_SCHEMA = "agent_id string, feature string, value double, shap double"


def shap_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per-agent, per-feature tree attributions of the full-feature forest."""
    fitted = _fit(spark, folder, "full", logistic=False)
    return fitted.shap if fitted else MD.empty(spark, SHAP_SCHEMA)


def shap_by_quartile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean attribution per disjoint quartile bin of each tool rate of the tool model."""
    fitted = _fit(spark, folder, "tools", logistic=False)
    if fitted is None:
        return MD.empty(spark, "feature string, value_bin string, mean_shap double, n_agents bigint")
    return A.shap_by_quartile(fitted.shap, "disjoint")


def trigger_driver_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Whole trigger job: percentages, rebalance, forest, attributions, quartiles, logistic."""
    return A.run_feature_set(spark, folder, "triggers")


def tool_driver_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Whole tool job: rates, rank tests, forest, attributions, quartiles, logistic."""
    return A.run_feature_set(spark, folder, "tools")


def prompts_driver_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Whole prompts-only job: one-hots, forest, attributions of all agents, logistic."""
    return A.run_feature_set(spark, folder, "prompts")


def templates_driver_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Whole templates-only job: template flags and one-hots, forest, attributions, logistic."""
    return A.run_feature_set(spark, folder, "templates")


def classification_driver_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Whole classification job: prompts, primary trigger, template features, models, attributions."""
    return A.run_feature_set(spark, folder, "classification")


def full_feature_driver_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Whole full-feature job: all four groups, models, attributions and correlations."""
    return A.run_feature_set(spark, folder, "full")


# ---------------------------------------------------------------- call chains


def call_chain_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Root call, depth and chain size of every call, following parent pointers."""
    return G.call_chain_roots(Tables(spark, folder).calls)


def call_chain_depth_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per segment, chain depth and attempt: do retained agents retry and nest calls differently?"""
    t = Tables(spark, folder)
    return G.depth_profile(_cohort(t), t.calls, G.call_chain_roots(t.calls))


def tool_chain_success(spark: SparkSession, folder: str) -> DataFrame:
    """Share of root tool calls whose retries and nested calls end well, per tool and segment."""
    t = Tables(spark, folder)
    return G.chain_success(_cohort(t), t.calls, G.call_chain_roots(t.calls))


# ---------------------------------------------------------------- life of agents, checks


def monthly_agent_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """New, kept, revived and lapsed agents per month and functional archetype."""
    t = Tables(spark, folder)
    return TO.monthly_turnover(t.agents, t.runs, t.classifications)


def activation_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How far new agents get towards lasting use, and how long each step takes."""
    t = Tables(spark, folder)
    return TO.activation_funnel(t.agents, t.runs, t.classifications)


def deletion_hazards(spark: SparkSession, folder: str) -> DataFrame:
    """Hazard ratio of deletion for every classification value, all weighed against each other."""
    t = Tables(spark, folder)
    aged = written(L.ages_at_deletion(t.agents, t.runs), "agent_ages")
    labels = unique_rows(t.classifications, "agent_id", *DIMENSIONS)
    return H.hazard_ratios(aged, S.one_hot(labels, DIMENSIONS))


def tool_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of tools used together in at least one run in a hundred, and how many of their agents are retained."""
    t = Tables(spark, folder)
    return TC.tool_combinations(_cohort(t), t.runs, t.calls)


def adjusted_prompt_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Odds of success per classification value among agents of one primary trigger and template."""
    t = Tables(spark, folder)
    classified = written(_classified(t), "classified_cohort")
    strata = written(S.agent_attributes(classified.select("agent_id", "success_segment"), t.runs), "agent_strata")
    return TO.adjusted_effects(S.one_hot(classified, DIMENSIONS), strata, ["trigger_source", "template_type"])


def creation_week_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Retention curves: share of agents still being run in each week of their life."""
    t = Tables(spark, folder)
    return L.creation_week_retention(t.agents, t.runs)


def agent_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How long agents last before they are deleted, per functional archetype."""
    t = Tables(spark, folder)
    return L.survival_curve(t.agents, t.runs, t.classifications)


def configured_tool_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Tools that agents are set up with but never use, and tools used without set-up."""
    t = Tables(spark, folder)
    return L.configured_tool_adoption(_cohort(t), t.agents, t.calls)


def export_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Failure counts of the exports' checks; failing rows go to a quarantine under the checkpoint folder."""
    t = Tables(spark, folder)
    return QG.quality_gate(t.agents, t.runs, t.calls, t.classifications, t.dimension_glossary, scratch_dir(spark, "quarantine"))
