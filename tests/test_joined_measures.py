from retainly.operators.metrics import by_parent_attributes, calls_model

CALLS = "agent_tool_id string, run_id string, agent_id string, call_type string, total_duration_ms string"


def test_distinct_counts_and_means_by_attributes_of_the_parent(spark):
    # Made-up calls: run r1 belongs to agents of one colour and r2 to agents of two, c1 is repeated.
    rows = [
        ("c1", "r1", "a1", "tool", "10"), ("c1", "r1", "a1", "tool", "10"), ("c2", "r1", "a2", "tool", None), ("c3", "r2", "a1", "llm_call", "20"),
        ("c4", "r2", "a3", "tool", "60"), ("c5", "r3", "a3", "tool", "x"), ("c6", "r4", None, "tool", "5"), ("c7", None, "gone", "tool", "7"),
    ]
    agents = spark.createDataFrame([("a1", "red", "x"), ("a2", "red", None), ("a3", "blue", "x")], "agent_id string, colour string, size string")
    names = ["calls", "runs", "agents", "avg_duration_ms"]
    found = by_parent_attributes(spark.createDataFrame(rows, CALLS), calls_model(), names, "agent_id", agents)
    assert {tuple(row) for row in found.collect()} == {
        ("colour", "red", 3, 2, 2, 15.0),
        ("colour", "blue", 2, 2, 1, 60.0),
        ("colour", None, 2, 1, 1, 6.0),
        ("size", "x", 4, 3, 2, 30.0),
        ("size", None, 3, 2, 2, 6.0),
    }
