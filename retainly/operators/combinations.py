"""Sets of tools that agents use together in one run."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainly.operators.usage import tool_calls
from retainly.sources.io import written
from retainly.sources.tables import unique_rows

AGENT_KEY = "agent_id"


def tool_baskets(cohort: DataFrame, runs: DataFrame, calls: DataFrame) -> DataFrame:
    """(agent_id, success_segment, tools): the distinct tools of each run of a cohort agent."""
    used = tool_calls(calls, "run_id").groupBy("run_id").agg(F.array_sort(F.collect_set("call_name")).alias("tools"))
    owners = unique_rows(runs, "run_id", AGENT_KEY).join(cohort.select(AGENT_KEY, "success_segment"), AGENT_KEY)
    return used.join(owners, "run_id").select(AGENT_KEY, "success_segment", "tools")


def tool_combinations(cohort: DataFrame, runs: DataFrame, calls: DataFrame, share: float = 0.01) -> DataFrame:
    """(tools, runs, lift, agents, success_agents, success_share) of every set of two or more tools in at least that share of runs.

    lift compares how often the tools occur together with how often they would by chance.
    """
    baskets = written(tool_baskets(cohort, runs, calls), "tool_baskets")
    total = baskets.count()
    least = max(1, math.ceil(share * total - 1e-6))
    # Half a basket less keeps rounding from losing sets that just reach the share.
    frequent = FPGrowth(itemsCol="tools", minSupport=(least - 0.5) / max(total, 1)).fit(baskets).freqItemsets
    frequent = written(frequent.select(F.array_sort("items").alias("tools"), F.col("freq").alias("runs")).where(F.col("runs") >= least), "frequent_tools")
    single = frequent.where(F.size("tools") == 1).select(F.col("tools")[0].alias("tool"), F.col("runs").alias("alone"))
    sets = frequent.where(F.size("tools") > 1)
    parts = sets.select("tools", "runs", F.explode("tools").alias("tool")).join(single, "tool").groupBy("tools", "runs")
    sets = parts.agg(F.product(F.col("alone") / total).alias("chance"), F.min_by("tool", "alone").alias("rarest"))

    # A set is looked up by its rarest tool only, in each different basket of an agent.
    own = baskets.distinct().select("*", F.explode("tools").alias("rarest")).withColumnRenamed("tools", "basket")
    met = own.join(sets.select("tools", "rarest"), "rarest").where(F.size(F.array_except("tools", "basket")) == 0).select("tools", AGENT_KEY, "success_segment").distinct()
    users = met.groupBy("tools").agg(F.count(F.lit(1)).alias("agents"), F.count_if(F.col("success_segment") == "success").alias("success_agents"))
    return sets.join(users, "tools").select(
        "tools", "runs", (F.col("runs") / total / F.col("chance")).alias("lift"), "agents", "success_agents", (F.col("success_agents") / F.col("agents")).alias("success_share")
    )
