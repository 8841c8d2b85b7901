"""Parent-pointer chains of calls (retries and nested calls) resolved to their roots.

Pointer jumping: every unresolved call points at an ancestor and, in each round, jumps to
its ancestor's ancestor, so chains of length L resolve in about log2(L) rounds of one join
each. A round in which nothing resolves proves the remaining calls sit on or lead into a
loop. Only calls that some other call names as its parent can be jumped to, so each round
joins the calls still open with those few, not with the whole table.

Joins with a row per call are merge joins by hint: ids are a small part of the exports' bytes, so
Spark may take millions of them for a table small enough to broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainly.sources.io import written
from retainly.sources.tables import unique_rows


def call_chain_roots(calls: DataFrame) -> DataFrame:
    """(agent_tool_id, root_agent_tool_id, depth, chain_size) for every distinct call.

    A call whose parent is NULL or names no call is a root (depth 0). Calls in or leading
    into a loop get NULL root, depth and chain size.
    """
    nodes = unique_rows(calls, "agent_tool_id", "parent_agent_tool_id")
    named = nodes.where("parent_agent_tool_id IS NOT NULL").select(F.col("parent_agent_tool_id").alias("id")).distinct()
    ids = named.join(nodes.select(F.col("agent_tool_id").alias("id")).hint("merge"), "id", "left_semi")
    parents = ids.select(F.col("id").alias("parent_agent_tool_id"), F.lit(True).alias("linked"))
    # Most calls have no parent. Joined by it, they would all meet in one task.
    nested = nodes.where("parent_agent_tool_id IS NOT NULL").join(parents, "parent_agent_tool_id", "left").select(*nodes.columns, "linked")
    state = nested.unionByName(nodes.where("parent_agent_tool_id IS NULL").withColumn("linked", F.lit(False)))
    state = state.join(ids.select(F.col("id").alias("agent_tool_id"), F.lit(True).alias("is_parent")), "agent_tool_id", "left")
    linked = F.coalesce("linked", F.lit(False))
    state = written(
        state.select(
            "agent_tool_id",
            F.when(linked, F.col("parent_agent_tool_id")).otherwise(F.col("agent_tool_id")).alias("ptr"),
            linked.cast("int").alias("depth"),
            (~linked).alias("done"),
            F.coalesce("is_parent", F.lit(False)).alias("is_parent"),
        ),
        "chain_links",
    )
    resolved, open_rows, targets = [state.where("done")], state.where("NOT done"), state.where("is_parent")
    pending = open_rows.count()
    while pending:
        hop = targets.select(F.col("agent_tool_id").alias("ptr"), F.col("ptr").alias("next_ptr"), F.col("depth").alias("next_depth"), F.col("done").alias("next_done"))
        advanced = open_rows.join(hop, "ptr").select(
            "agent_tool_id", F.col("next_ptr").alias("ptr"), (F.col("depth") + F.col("next_depth")).alias("depth"), F.col("next_done").alias("done"), "is_parent"
        )
        advanced = written(advanced, "chain_jumps")
        resolved.append(advanced.where("done"))
        open_rows = advanced.where("NOT done")
        targets = written(targets.where("done").unionByName(advanced.where("is_parent")), "chain_targets")
        still = open_rows.count()
        if still == pending:
            break
        pending = still
    done = reduce(DataFrame.unionByName, resolved).select("agent_tool_id", F.col("ptr").alias("root_agent_tool_id"), "depth")
    looped = open_rows.select("agent_tool_id", F.lit(None).cast("string").alias("root_agent_tool_id"), F.lit(None).cast("int").alias("depth"))
    sizes = done.groupBy("root_agent_tool_id").agg(F.count(F.lit(1)).alias("chain_size"))
    return done.unionByName(looped).join(sizes, "root_agent_tool_id", "left").select("agent_tool_id", "root_agent_tool_id", "depth", "chain_size")


def depth_profile(cohort: DataFrame, calls: DataFrame, chains: DataFrame) -> DataFrame:
    """Calls per segment, chain depth and attempt number, with their agents and share of the segment."""
    own = unique_rows(calls, "agent_tool_id", "agent_id", "call_attempt_number").join(chains.select("agent_tool_id", "depth").hint("merge"), "agent_tool_id")
    keys = ["depth", "call_attempt_number"]
    per_agent = own.groupBy("agent_id", *keys).agg(F.count(F.lit(1)).alias("n")).join(cohort.select("agent_id", "success_segment"), "agent_id")
    counts = per_agent.groupBy("success_segment", *keys).agg(F.sum("n").alias("calls"), F.count(F.lit(1)).alias("agents"))
    total = F.sum("calls").over(Window.partitionBy("success_segment"))
    return counts.select("success_segment", *keys, "calls", "agents", (F.col("calls") / total).alias("call_share"))


def chain_success(cohort: DataFrame, calls: DataFrame, chains: DataFrame) -> DataFrame:
    """Per tool and segment, the share of root calls whose chain ends in a successful call.

    The last call is the deepest one; ties go to the later invocation, then to the higher id.
    """
    linked = chains.where("root_agent_tool_id IS NOT NULL").select("agent_tool_id", "root_agent_tool_id", "depth")
    success = F.coalesce(F.lower(F.trim("is_success")) == "true", F.lit(False)).alias("success")
    outcomes = unique_rows(calls, "agent_tool_id", "invocation_order", "is_success").join(linked.hint("merge"), "agent_tool_id")
    last = outcomes.groupBy(F.col("root_agent_tool_id").alias("agent_tool_id")).agg(F.max(F.struct("depth", "invocation_order", "agent_tool_id", success)).alias("last"))
    roots = unique_rows(calls, "agent_tool_id", "agent_id", "call_type", "call_name").where("call_type = 'tool' AND trim(call_name) != ''")
    per_agent = roots.join(last.hint("merge"), "agent_tool_id").groupBy("agent_id", "call_name").agg(F.count(F.lit(1)).alias("n"), F.count_if("last.success").alias("good"))
    counts = per_agent.join(cohort.select("agent_id", "success_segment"), "agent_id").groupBy("call_name", "success_segment")
    out = counts.agg(F.sum("n").alias("root_calls"), F.sum("good").alias("successful_chains"))
    return out.withColumn("success_share", F.col("successful_chains") / F.col("root_calls"))
