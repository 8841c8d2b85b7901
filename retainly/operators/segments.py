"""Classified cohort, primary trigger and template, and segment crosstabs.

All 14 dimensions are handled in one pass: the classified cohort is unpivoted to
(agent_id, dimension, value) and aggregated once, instead of one scan per dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainly.functions.categories import UNKNOWN, normalize_category
from retainly.operators.usage import unique_runs
from retainly.sources.tables import DIMENSIONS, SEGMENTS, unique_rows

AGENT_KEY = "agent_id"


def classified_cohort(cohort: DataFrame, classifications: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Cohort agents that have a classification, with their segment and dimension values.

    Classification rows naming no cohort agent drop out; values are copied unchanged.
    """
    labels = unique_rows(classifications, AGENT_KEY, *dims)
    return cohort.select(AGENT_KEY, "success_segment").join(labels, AGENT_KEY, "inner")


def classified_agents(cohort: DataFrame, classifications: DataFrame) -> DataFrame:
    """(agent_id, success_segment) of the classified cohort."""
    ids = classifications.select(AGENT_KEY).distinct()
    return cohort.select(AGENT_KEY, "success_segment").join(ids, AGENT_KEY, "left_semi")


def population_summary(population: DataFrame) -> DataFrame:
    """(success_segment, count, success_rate): the overall success share on every row."""
    counts = population.groupBy("success_segment").agg(F.count(F.lit(1)).alias("count"))
    rate = population.select(F.avg(F.when(F.col("success_segment") == "success", 1.0).otherwise(0.0))).scalar()
    return counts.select("success_segment", "count", rate.alias("success_rate"))


def success_labels(population: DataFrame, min_class: int = 10) -> DataFrame:
    """1.0 for success and 0.0 for every other segment; guard_passed when both classes have min_class agents."""
    labelled = population.select(
        AGENT_KEY, "success_segment", F.when(F.col("success_segment") == "success", 1.0).otherwise(0.0).alias("label")
    )
    guard = labelled.select(
        (F.least(F.count_if(F.col("label") == 1.0), F.count_if(F.col("label") == 0.0)) >= min_class)
    ).scalar()
    return labelled.select(AGENT_KEY, "success_segment", "label", guard.alias("guard_passed"))


def primary_category(
    runs: DataFrame,
    scope: DataFrame,
    column: str,
    whitespace: bool,
    out: str | None = None,
) -> DataFrame:
    """Most frequent raw value per agent, reported by its cleaned label.

    Runs of agents in scope (repeats once) are counted per raw value, NULL included, so
    differently padded spellings compete as rivals. The winner has the most runs; ties go to
    the label that sorts first. A min over (-count, label) keeps this a partial aggregate.
    """
    out = out or column
    counts = (
        unique_runs(runs, column)
        .groupBy(AGENT_KEY, column)
        .agg(F.count(F.lit(1)).alias("run_count"))
        .join(scope.select(AGENT_KEY).distinct(), AGENT_KEY)
        .withColumn("label", normalize_category(F.col(column), fill_null=True, whitespace=whitespace))
    )
    best = counts.groupBy(AGENT_KEY).agg(F.min(F.struct((-F.col("run_count")).alias("neg"), F.col("label"))).alias("best"))
    return best.select(AGENT_KEY, F.col("best.label").alias(out), (-F.col("best.neg")).alias("run_count"))


def primary_trigger(runs: DataFrame, scope: DataFrame) -> DataFrame:
    """(agent_id, trigger_source, run_count); labels trimmed of spaces only."""
    return primary_category(runs, scope, "trigger_source", whitespace=False)


def primary_template(runs: DataFrame, scope: DataFrame) -> DataFrame:
    """(agent_id, template_type, run_count); labels trimmed of all white space."""
    return primary_category(runs, scope, "template_type", whitespace=True)


def template_flags(col: str = "template_type") -> list:
    c = F.col(col)
    return [
        (c == "custom").cast("int").alias("template_is_custom"),
        (~c.isin("custom", UNKNOWN)).cast("int").alias("template_is_templated"),
    ]


def agent_attributes(population: DataFrame, runs: DataFrame, scope: DataFrame | None = None) -> DataFrame:
    """Primary trigger and template (or 'unknown' without runs) and the two template flags."""
    scope = population if scope is None else scope
    trig = primary_trigger(runs, scope).select(AGENT_KEY, "trigger_source")
    tmpl = primary_template(runs, scope).select(AGENT_KEY, "template_type")
    joined = (
        population.select(AGENT_KEY, "success_segment")
        .join(trig, AGENT_KEY, "left")
        .join(tmpl, AGENT_KEY, "left")
        .select(
            AGENT_KEY,
            "success_segment",
            F.coalesce("trigger_source", F.lit(UNKNOWN)).alias("trigger_source"),
            F.coalesce("template_type", F.lit(UNKNOWN)).alias("template_type"),
        )
    )
    return joined.select("*", *template_flags())


def segment_columns(segment: str = "success_segment", segments=SEGMENTS) -> list:
    return [F.count_if(F.col(segment) == s).alias(s) for s in segments]


def crosstab(df: DataFrame, by: list[str], segments=SEGMENTS) -> DataFrame:
    """Agents per segment for each group, their total and the exact success share."""
    counts = df.groupBy(*by).agg(*segment_columns(segments=segments))
    total = sum((F.col(s) for s in segments), F.lit(0)).cast("bigint")
    return counts.select(*by, *segments, total.alias("total")).withColumn(
        "success_rate", F.try_divide(F.col("success").cast("double"), F.col("total").cast("double"))
    )


def unpivot_dimensions(classified: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """(agent_id, success_segment, dimension, value) in one pass over the classified cohort."""
    return classified.unpivot([AGENT_KEY, "success_segment"], list(dims), "dimension", "value")


def dimension_crosstab(classified: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Per dimension and non-NULL value as written: agents by segment and success rate."""
    long = unpivot_dimensions(classified, dims).where(F.col("value").isNotNull())
    return crosstab(long, ["dimension", "value"])


def top_values_by_success(classified: DataFrame, k: int = 10, dims=DIMENSIONS) -> DataFrame:
    """Per dimension, the k values with the highest success percentage, ties by value."""
    long = unpivot_dimensions(classified, dims).where(F.col("value").isNotNull())
    per_value = long.groupBy("dimension", "value").agg(
        (F.avg(F.when(F.col("success_segment") == "success", 1.0).otherwise(0.0)) * 100.0).alias("success_pct"),
        F.count(F.lit(1)).alias("n_agents"),
    )
    w = Window.partitionBy("dimension").orderBy(F.col("success_pct").desc(), F.col("value").asc())
    return (
        per_value.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("dimension", F.col("rank").cast("int"), "value", "success_pct", "n_agents")
    )


def one_hot(df: DataFrame, cols, key: str = AGENT_KEY) -> DataFrame:
    """(key, dimension, feature, value=1.0): one 'col=value' indicator per row and column.

    NULL becomes 'unknown'; no level is dropped; columns the frame lacks are skipped.
    """
    present = [c for c in cols if c in df.columns]
    long = df.unpivot([key], present, "dimension", "raw")
    return long.select(
        key,
        "dimension",
        F.concat_ws("=", F.col("dimension"), F.coalesce(F.col("raw"), F.lit(UNKNOWN))).alias("feature"),
        F.lit(1.0).alias("value"),
    )


def template_taxonomy(population: DataFrame, runs: DataFrame, scope: DataFrame) -> DataFrame:
    """Runs per template label over classified agents, full-outer-joined with agents per primary template.

    Run totals count every run of agents in scope (classified ids, with or without a cohort
    row); agent counts cover the population, whose agents without runs count as 'unknown'.
    """
    label = normalize_category(F.col("template_type"), fill_null=True, whitespace=True)
    # Runs are counted per agent before the join, so a busy agent brings few rows to it.
    per_agent = unique_runs(runs, "template_type").groupBy(AGENT_KEY, label.alias("template_type")).agg(F.count(F.lit(1)).alias("n"))
    totals = per_agent.join(scope.select(AGENT_KEY).distinct(), AGENT_KEY, "left_semi").groupBy("template_type").agg(F.sum("n").alias("total_runs"))
    attrs = agent_attributes(population, runs, scope)
    agents = attrs.groupBy("template_type").agg(
        F.count(F.lit(1)).alias("agent_count"), *segment_columns(segments=("dormant", "failure", "success"))
    )
    joined = totals.join(agents, "template_type", "full")
    return joined.select(
        "template_type",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("total_runs", "agent_count", "dormant", "failure", "success")],
    )
