"""Retention cohort: usage flag, segment per agent, segment counts and cohort metadata.

Runs are reduced to one row per agent before they meet the agents, so the join is between
two agent-grain tables that are hash-partitioned on agent_id; a very busy agent costs one
partial-aggregate row per task, not a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainly.sources.tables import SEGMENTS, unique_rows

AGENT_KEY = "agent_id"


def agent_rows(agents: DataFrame, *cols: str) -> DataFrame:
    """One row per agent_id; repeated export rows are exact copies."""
    return unique_rows(agents, AGENT_KEY, *cols)


def run_activity(runs: DataFrame) -> DataFrame:
    """(agent_id, first_run_at, last_run_at, run_count) per non-NULL agent_id of runs.

    run_count counts distinct run_id, so repeated export rows count once.
    """
    return (
        runs.where(F.col(AGENT_KEY).isNotNull())
        .groupBy(AGENT_KEY)
        .agg(
            F.min("run_started_at").alias("first_run_at"),
            F.max("run_started_at").alias("last_run_at"),
            F.count_distinct("run_id").alias("run_count"),
        )
    )


def usage_flag(created: str, last_run: str, days: int) -> F.Column:
    """1 when the latest run starts at or after creation plus exactly `days` days."""
    later = F.col(last_run) >= F.col(created) + F.make_dt_interval(F.lit(days))
    return F.when(later, F.lit(1)).otherwise(F.lit(0)).cast("int")


def retention_flags(agents: DataFrame, runs: DataFrame, days: int = 7) -> DataFrame:
    """(agent_id, agent_created_at, last_run_at, has_usage_after_7d) for every agent.

    Some run at or after creation + N days exists exactly when the latest run is that late,
    so a max per agent replaces the run-level inequality join.
    """
    last = runs.where(F.col(AGENT_KEY).isNotNull()).groupBy(AGENT_KEY).agg(F.max("run_started_at").alias("last_run_at"))
    base = agent_rows(agents, "agent_created_at")
    return base.join(last, AGENT_KEY, "left").select(
        AGENT_KEY,
        "agent_created_at",
        "last_run_at",
        usage_flag("agent_created_at", "last_run_at", days).alias("has_usage_after_7d"),
    )


def segment_rule(status: str = "current_agent_status", deleted_at: str = "agent_deleted_at", flag: str = "has_usage_after_7d") -> F.Column:
    """First matching rule: failure, success, dormant, else unknown. Status compares exactly."""
    s = F.col(status)
    return (
        F.when(s.isin("deleted", "inactive") | F.col(deleted_at).isNotNull(), F.lit("failure"))
        .when((s == "active") & (F.col(flag) == 1), F.lit("success"))
        .when(s == "active", F.lit("dormant"))
        .otherwise(F.lit("unknown"))
    )


def success_cohort(agents: DataFrame, runs: DataFrame, days: int = 7) -> DataFrame:
    """Every agent with its usage flag and retention segment."""
    last = runs.where(F.col(AGENT_KEY).isNotNull()).groupBy(AGENT_KEY).agg(F.max("run_started_at").alias("last_run_at"))
    base = agent_rows(agents, "current_agent_status", "agent_created_at", "agent_deleted_at")
    flagged = base.join(last, AGENT_KEY, "left").withColumn(
        "has_usage_after_7d", usage_flag("agent_created_at", "last_run_at", days)
    )
    return flagged.select(
        AGENT_KEY,
        "current_agent_status",
        "agent_created_at",
        "agent_deleted_at",
        "has_usage_after_7d",
        segment_rule().alias("success_segment"),
    )


def segment_counts(cohort: DataFrame, segment: str = "success_segment") -> DataFrame:
    """Agents per segment; segments without agents have no row."""
    return cohort.groupBy(segment).agg(F.count(F.lit(1)).alias("agent_count"))


def cohort_metadata(cohort: DataFrame, runs: DataFrame, days: int = 7, as_of=None) -> DataFrame:
    """One row: as-of date (given, or the date of the latest run), window and segment sizes.

    The as-of date is recorded only; it filters nothing.
    """
    sizes = cohort.agg(
        F.count(F.lit(1)).alias("total_agents"),
        *[F.count_if(F.col("success_segment") == s).alias(s) for s in SEGMENTS],
    )
    if as_of is None:
        date = runs.select(F.to_date(F.max("run_started_at"))).scalar()
    else:
        date = F.to_date(F.lit(str(as_of)))
    return sizes.select(
        date.alias("as_of_date"),
        F.lit(days).cast("int").alias("usage_days"),
        "total_agents",
        *SEGMENTS,
    )


def first_run(runs: DataFrame) -> DataFrame:
    """First and latest run per agent named in runs (orphans included), and its run count."""
    return run_activity(runs)
