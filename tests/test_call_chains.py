"""Pointer-jumping chain resolution checked against a plain walk on made-up parent links."""

from retainly.operators import chains
from retainly.operators.chains import call_chain_roots
from retainly.sources.io import written


def _walk(parent: dict) -> dict:
    """agent_tool_id -> (root, depth, chain_size) by following parents one step at a time."""
    out = {}
    for start in parent:
        seen, cur, depth = {start}, start, 0
        while parent.get(cur) in parent:
            cur = parent[cur]
            depth += 1
            if cur in seen:
                cur = None
                break
            seen.add(cur)
        out[start] = (cur, depth if cur is not None else None)
    sizes = {}
    for root, _ in out.values():
        if root is not None:
            sizes[root] = sizes.get(root, 0) + 1
    return {k: (r, d, sizes.get(r) if r is not None else None) for k, (r, d) in out.items()}


def test_chain_roots_match_a_plain_walk(spark):
    # Made-up call links: a 40-step retry chain, a branching tree, a three-call loop with a
    # call leading into it, a parent that names no call, and one repeated row.
    parent = {"c0": None}
    for i in range(1, 41):
        parent[f"c{i}"] = f"c{i - 1}"
    parent.update({"t0": None, "t1": "t0", "t2": "t0", "t3": "t1", "t4": "t3", "t5": "t3"})
    parent.update({"l0": "l2", "l1": "l0", "l2": "l1", "into": "l1"})
    parent.update({"orphan": "missing-call", "orphan_child": "orphan"})
    rows = [(k, v) for k, v in parent.items()] + [("t4", "t3")]
    calls = spark.createDataFrame(rows, "agent_tool_id string, parent_agent_tool_id string")
    got = {r["agent_tool_id"]: (r["root_agent_tool_id"], r["depth"], r["chain_size"]) for r in call_chain_roots(calls).collect()}
    assert got == _walk(parent)
    assert got["c40"] == ("c0", 40, 41)
    assert got["into"] == (None, None, None)
    assert got["orphan_child"] == ("orphan", 1, 2)


def test_calls_without_a_parent_are_not_joined_by_it(spark, monkeypatch):
    plans = {}

    def kept(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return written(df, name)

    monkeypatch.setattr(chains, "written", kept)
    # Made-up calls: one nested call among many roots.
    calls = spark.createDataFrame([("a", None), ("b", "a"), *((f"r{i}", None) for i in range(20))], "agent_tool_id string, parent_agent_tool_id string")
    found = {r.agent_tool_id: (r.root_agent_tool_id, r.depth, r.chain_size) for r in chains.call_chain_roots(calls).collect()}
    assert found["b"] == ("a", 1, 2) and found["r7"] == ("r7", 0, 1) and len(found) == 22
    assert "isnull(parent_agent_tool_id" in plans["chain_links"]


def test_outcomes_are_not_broadcast(spark):
    # Made-up calls: a failed root whose retry succeeds.
    rows = [("a", None, "x", "tool", "search", 1, "false"), ("b", "a", "x", "tool", "search", 2, "true")]
    calls = spark.createDataFrame(rows, "agent_tool_id string, parent_agent_tool_id string, agent_id string, call_type string, call_name string, invocation_order int, is_success string")
    cohort = spark.createDataFrame([("x", "success")], "agent_id string, success_segment string")
    shares = chains.chain_success(cohort, calls, call_chain_roots(calls))
    assert [(r.root_calls, r.successful_chains) for r in shares.collect()] == [(1, 1)]
    assert shares._jdf.queryExecution().optimizedPlan().toString().count("strategy=merge") == 2


def test_calls_are_never_broadcast(spark):
    # Made-up calls: a root, its retry and a root of its own.
    calls = spark.createDataFrame([("a", None, "x", 1), ("b", "a", "x", 2), ("c", None, "x", 1)], "agent_tool_id string, parent_agent_tool_id string, agent_id string, call_attempt_number int")
    cohort = spark.createDataFrame([("x", "success")], "agent_id string, success_segment string")
    profile = chains.depth_profile(cohort, calls, call_chain_roots(calls))
    assert {(r.depth, r.call_attempt_number): r.calls for r in profile.collect()} == {(0, 1): 2, (1, 2): 1}
    assert "strategy=merge" in profile._jdf.queryExecution().optimizedPlan().toString()
