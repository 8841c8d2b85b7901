"""The quality gate's quarantine over made-up exports."""

from retainly.operators import gate
from retainly.sources.io import written
from retainly.sources.tables import DIMENSIONS


def test_only_columns_that_checks_read_are_compared(spark, tmp_path, monkeypatch):
    kept = {}

    def keep(df, name):
        kept[name] = df.columns
        return written(df, name)

    monkeypatch.setattr(gate, "written", keep, raising=False)
    agents = spark.sql("SELECT 'a' agent_id, TIMESTAMP_NTZ '2025-01-01 00:00:00' agent_created_at")
    runs = spark.sql("SELECT 'r' run_id, 'a' agent_id, TIMESTAMP_NTZ '2025-01-02 00:00:00' run_started_at, 2L native_tool_call_count")
    # Made-up calls: one comes twice, one belongs to no run, and two columns differ only in which is null.
    rows = [("1", "r", "a", "tool", "x", None), ("1", "r", "a", "tool", "x", None), ("2", "r", "a", "tool", None, "x"), ("3", "gone", "a", "llm", "y", "z")]
    calls = spark.createDataFrame(rows, "agent_tool_id string, run_id string, agent_id string, call_type string, model string, cost string")
    labels = spark.createDataFrame([("a", *[None] * len(DIMENSIONS))], f"agent_id string, {', '.join(f'{d} string' for d in DIMENSIONS)}")
    glossary = spark.createDataFrame([("tone_and_persona", "warm")], "dimension string, value string")
    found = {(r.table_name, r.check_name): (r.rows_checked, r.rows_failed) for r in gate.quality_gate(agents, runs, calls, labels, glossary, str(tmp_path)).collect()}
    assert {k: v for k, v in found.items() if v[1]} == {("calls", "unknown_run"): (3, 1), ("calls", "repeated_row"): (4, 1)}
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/calls").collect()] == [(*rows[3], "unknown_run")]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/calls_repeated").collect()] == [(*rows[0], 2)]
    assert "cost" not in kept["calls_checked"]
