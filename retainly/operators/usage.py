"""Trigger and tool usage per cohort agent: counts, shares, rates and segment means.

Facts (runs, calls) are deduplicated on their own id, aggregated to (agent, category) grain
and only then joined to the cohort, which is agent-grain and small next to the facts.
Means over a segment always take their denominator from the population, because the long
tables leave out the zero entries.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainly.functions.categories import normalize_category
from retainly.sources.tables import SEGMENTS, unique_rows

AGENT_KEY = "agent_id"

#: Calls whose repeats one task looks for.
CALLS_PER_TASK = 100_000


def unique_runs(runs: DataFrame, *cols: str) -> DataFrame:
    """Runs with repeated export rows removed (rows equal in run_id are copies)."""
    return unique_rows(runs, "run_id", AGENT_KEY, *cols)


def trigger_counts(cohort: DataFrame, runs: DataFrame, trigger: str = "trigger_source", out: str = "trigger_source") -> DataFrame:
    """(agent_id, success_segment, trigger, run_count) for cohort agents with runs.

    The trigger is trimmed of spaces, blank becomes 'unknown' and NULL stays a group of its
    own. Orphan runs and agents without runs drop out through the inner join.
    """
    counts = (
        unique_runs(runs, trigger)
        .where(F.col(AGENT_KEY).isNotNull())
        .select(AGENT_KEY, normalize_category(F.col(trigger), fill_null=False).alias(out))
        .groupBy(AGENT_KEY, out)
        .agg(F.count(F.lit(1)).alias("run_count"))
    )
    return counts.join(cohort.select(AGENT_KEY, "success_segment"), AGENT_KEY, "inner").select(
        AGENT_KEY, "success_segment", out, "run_count"
    )


def trigger_mix(counts: DataFrame, trigger: str = "trigger_source") -> DataFrame:
    """Each trigger's share of the agent's runs on a 0-100 scale.

    The agent total includes runs with a NULL trigger; those rows are dropped afterwards.
    """
    total = F.sum("run_count").over(Window.partitionBy(AGENT_KEY))
    return (
        counts.withColumn("pct", F.col("run_count") * 100.0 / total)
        .where(F.col(trigger).isNotNull())
        .select(AGENT_KEY, "success_segment", trigger, "pct")
    )


def category_taxonomy(counts: DataFrame, category: str, measure: str = "run_count", out: str = "total_runs") -> DataFrame:
    """Total of a count per non-NULL category, largest first, ties by name."""
    return (
        counts.where(F.col(category).isNotNull())
        .groupBy(category)
        .agg(F.sum(measure).alias(out))
        .orderBy(F.col(out).desc(), F.col(category).asc())
    )


def segment_means(
    long: DataFrame,
    population: DataFrame,
    feature: str,
    value: str,
    segments=SEGMENTS,
    features: DataFrame | None = None,
) -> DataFrame:
    """Mean of a long, zero-omitted feature per segment over every population agent.

    population is (agent_id, success_segment). Each feature's sum within a segment is divided
    by the segment's population size, so agents without the feature count as 0. One row per
    feature, one column per segment; NULL when a segment has no population agent.
    """
    sizes = population.groupBy("success_segment").agg(F.count(F.lit(1)).alias("segment_size"))
    sums = (
        long.select(AGENT_KEY, feature, value)
        .join(population.select(AGENT_KEY, "success_segment"), AGENT_KEY, "inner")
        .groupBy(feature, "success_segment")
        .agg(F.sum(value).alias("total"))
    )
    if features is None:
        features = long.select(feature).distinct()
    # Every (feature, segment-with-agents) pair, so zero sums are kept as 0 rather than lost.
    seg_values = list(segments)
    cells = (
        features.select(feature)
        .withColumn("success_segment", F.explode(F.array(*[F.lit(s) for s in seg_values])))
        .join(F.broadcast(sizes), "success_segment", "inner")
        .join(sums, [feature, "success_segment"], "left")
        .select(feature, "success_segment", (F.coalesce(F.col("total"), F.lit(0.0)) / F.col("segment_size")).alias("mean"))
    )
    return cells.groupBy(feature).pivot("success_segment", list(seg_values)).agg(F.first("mean")).select(
        feature, *[F.col(s).cast("double").alias(s) for s in seg_values]
    )


# ---------------------------------------------------------------- tools


def tool_calls(calls: DataFrame, *cols: str, call_type: str = "tool") -> DataFrame:
    """(agent_id, call_name) and cols of calls of one type with a non-blank name, repeats once.

    The name is kept as written: untrimmed and case-sensitive. Nearly all calls are distinct, so
    they are dealt by id before repeats are dropped, into parts that stay small in a large table.
    """
    named = calls.where((F.col("call_type") == call_type) & F.col("call_name").isNotNull() & (F.trim("call_name") != ""))
    parts = math.ceil(calls.count() / CALLS_PER_TASK) or 1
    return unique_rows(named.repartition(parts, "agent_tool_id"), "agent_tool_id", AGENT_KEY, "call_name", *cols).select(AGENT_KEY, "call_name", *cols)


def run_counts(population: DataFrame, runs: DataFrame) -> DataFrame:
    """(agent_id, run_count): distinct run ids per population agent that has runs."""
    per_agent = runs.where(F.col(AGENT_KEY).isNotNull()).groupBy(AGENT_KEY).agg(F.count_distinct("run_id").alias("run_count"))
    return per_agent.join(population.select(AGENT_KEY), AGENT_KEY, "left_semi")


def tool_totals(population: DataFrame, calls: DataFrame) -> DataFrame:
    """(agent_id, call_name, total_calls); calls join the population on agent_id alone."""
    per_tool = tool_calls(calls).groupBy(AGENT_KEY, "call_name").agg(F.count(F.lit(1)).alias("total_calls"))
    return per_tool.join(population.select(AGENT_KEY), AGENT_KEY, "left_semi")


def tool_rates(totals: DataFrame, counts: DataFrame) -> DataFrame:
    """(agent_id, call_name, avg_per_run) = total_calls / max(run_count, 1)."""
    return totals.join(counts, AGENT_KEY, "left").select(
        AGENT_KEY,
        "call_name",
        (F.col("total_calls") / F.greatest(F.coalesce(F.col("run_count"), F.lit(0)), F.lit(1))).cast("double").alias("avg_per_run"),
    )


def agent_tool_rates(population: DataFrame, runs: DataFrame, calls: DataFrame) -> DataFrame:
    return tool_rates(tool_totals(population, calls), run_counts(population, runs))


def tool_means(totals: DataFrame, runs: DataFrame, population: DataFrame) -> DataFrame:
    """Mean per-run rate of every tool per segment of the population, from tool_totals of it or of more agents."""
    totals = totals.join(population.select(AGENT_KEY), AGENT_KEY, "left_semi")
    rates = tool_rates(totals, run_counts(population, runs))
    return segment_means(rates, population, "call_name", "avg_per_run", features=totals.select("call_name").distinct())


def surface_mix(cohort: DataFrame, runs: DataFrame, cols=("trigger_surface_type", "trigger_surface_subtype")) -> DataFrame:
    """Cohort runs and distinct agents per combination of surface columns, with the run share."""
    # Runs are counted per agent before the join, so a busy agent brings few rows to it.
    per_agent = unique_runs(runs, *cols).groupBy(AGENT_KEY, *cols).agg(F.count(F.lit(1)).alias("n"))
    scoped = per_agent.join(cohort.select(AGENT_KEY).distinct(), AGENT_KEY)
    mix = scoped.groupBy(*cols).agg(F.sum("n").alias("total_runs"), F.count(F.lit(1)).alias("agent_count"))
    total = scoped.select(F.sum("n")).scalar()
    return mix.select(*cols, "total_runs", "agent_count", (F.col("total_runs") / total).alias("run_share"))
