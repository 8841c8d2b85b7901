"""Tool counts over made-up calls."""

from retainly.operators import usage


def test_repeated_calls_are_dropped_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(usage, "CALLS_PER_TASK", 10)
    rows = [(f"c{i}", f"a{i % 3}", f"r{i}", "tool", "search") for i in range(90)]
    calls = spark.createDataFrame(rows + rows[:10], "agent_tool_id string, agent_id string, run_id string, call_type string, call_name string")
    found = usage.tool_calls(calls)
    assert found.count() == 90
    assert found.rdd.getNumPartitions() == 10
