"""What happens to agents over their life: weekly retention, survival, and use of configured tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainly.operators.typed import text_list
from retainly.operators.usage import tool_calls
from retainly.sources.tables import unique_rows

AGENT_KEY = "agent_id"


def whole_periods(start: Column, end: Column, hours: int) -> Column:
    """Complete periods of so many hours from start to end, rounded down; negative before start.

    Times without a zone are subtracted as they are, so the session's zone and its clock changes do not matter.
    """
    passed = end - start
    days, rest_hours, minutes, seconds = (F.extract(F.lit(part), passed) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return F.floor((((days * 24 + rest_hours) * 60 + minutes) * 60 + seconds) / F.lit(hours * 3600)).cast("int")


def latest_run(runs: DataFrame) -> Column:
    """Start of the latest run of all: the end of what the exports know."""
    return runs.select(F.max("run_started_at")).scalar()


def creation_week_retention(agents: DataFrame, runs: DataFrame) -> DataFrame:
    """(creation_week, life_week, agents, active_agents, retention): who is still run, week by week.

    A week of life counts for an agent once it lies wholly before the latest run.
    """
    born = unique_rows(agents, AGENT_KEY, "agent_created_at").where("agent_created_at IS NOT NULL")
    created = F.col("agent_created_at")
    born = born.select(AGENT_KEY, created, F.date_trunc("week", created).cast("date").alias("creation_week"), whole_periods(created, latest_run(runs), 168).alias("complete"))
    starts = unique_rows(runs, AGENT_KEY, "run_started_at").where("run_started_at IS NOT NULL")
    weeks = starts.join(born, AGENT_KEY).withColumn("life_week", whole_periods(created, F.col("run_started_at"), 168))
    active = weeks.where("life_week >= 0 AND life_week < complete").select(AGENT_KEY, "creation_week", "life_week").distinct()
    active = active.groupBy("creation_week", "life_week").agg(F.count(F.lit(1)).alias("active_agents"))
    # One row per creation week and number of complete weeks: a few thousand however many agents there are.
    sizes = born.groupBy(F.col("creation_week").alias("week"), "complete").agg(F.count(F.lit(1)).alias("n"))
    joined = active.join(sizes, (F.col("creation_week") == F.col("week")) & (F.col("complete") > F.col("life_week")))
    out = joined.groupBy("creation_week", "life_week", "active_agents").agg(F.sum("n").alias("agents"))
    return out.select("creation_week", "life_week", "agents", "active_agents", (F.col("active_agents") / F.col("agents")).alias("retention"))


def ages_at_deletion(agents: DataFrame, runs: DataFrame) -> DataFrame:
    """(agent_id, age_days, deleted): age at deletion, or at the latest run for agents not deleted."""
    seen = unique_rows(agents, AGENT_KEY, "agent_created_at", "agent_deleted_at")
    end = F.coalesce("agent_deleted_at", latest_run(runs))
    aged = seen.where(end >= F.col("agent_created_at"))
    return aged.select(AGENT_KEY, whole_periods(F.col("agent_created_at"), end, 24).alias("age_days"), F.col("agent_deleted_at").isNotNull().alias("deleted"))


def survival_curve(agents: DataFrame, runs: DataFrame, classifications: DataFrame, by: str = "functional_archetype") -> DataFrame:
    """(by, age_days, at_risk, deleted, survival): Kaplan-Meier estimate of the time to deletion.

    Agents not deleted are under observation until the latest run.
    """
    aged = ages_at_deletion(agents, runs).join(unique_rows(classifications, AGENT_KEY, by), AGENT_KEY, "left")
    ages = aged.groupBy(by, "age_days").agg(F.count(F.lit(1)).alias("left"), F.count_if("deleted").alias("deleted"))
    # Windows run over days of age, not over agents.
    group = Window.partitionBy(by).orderBy("age_days")
    at_risk = F.sum("left").over(group.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    risks = ages.withColumn("at_risk", at_risk).where("deleted > 0")
    survival = F.product(1 - F.col("deleted") / F.col("at_risk")).over(group.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return risks.select(by, "age_days", "at_risk", "deleted", survival.alias("survival"))


def configured_tool_adoption(cohort: DataFrame, agents: DataFrame, calls: DataFrame) -> DataFrame:
    """Per tool and segment: agents set up for the tool, those of them that use it, and users without set-up."""
    configured = unique_rows(agents, AGENT_KEY, "configured_agent_tool_names").select(AGENT_KEY, F.explode(text_list("configured_agent_tool_names")).alias("tool_name"))
    configured = configured.where("tool_name IS NOT NULL").distinct().withColumn("configured", F.lit(True))
    used = tool_calls(calls).select(AGENT_KEY, F.col("call_name").alias("tool_name")).distinct().withColumn("used", F.lit(True))
    pairs = configured.join(used, [AGENT_KEY, "tool_name"], "full").join(cohort.select(AGENT_KEY, "success_segment"), AGENT_KEY)
    counts = pairs.groupBy("tool_name", "success_segment").agg(
        F.count("configured").alias("configured_agents"),
        F.count_if(F.col("configured") & F.col("used")).alias("using_agents"),
        F.count_if(F.col("configured").isNull()).alias("unconfigured_users"),
    )
    return counts.withColumn("adoption", F.try_divide(F.col("using_agents").cast("double"), F.col("configured_agents").cast("double")))
