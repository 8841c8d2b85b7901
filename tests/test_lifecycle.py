"""Retention curves, survival, chains, adoption, time grains and the quality gate on small made-up exports."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retainly.operators import chains as G
from retainly.operators import lifecycle as L
from retainly.operators import metrics as M
from retainly.plans import queries as Q

START = datetime(2025, 6, 4, 10)  # a Wednesday
AGENTS = "agent_id string, agent_created_at timestamp_ntz, agent_deleted_at timestamp_ntz"
RUNS = "run_id string, agent_id string, run_started_at timestamp_ntz"


def after(days):
    return START + timedelta(days=days)


def test_week_one_is_complete_for_two_of_three_agents(spark):
    agents = spark.createDataFrame([("a", START, None), ("a", START, None), ("b", after(1), None), ("c", after(3), None), ("d", None, None)], AGENTS)
    runs = spark.createDataFrame([("1", "a", after(8)), ("2", "a", after(9)), ("3", "x", after(15.5)), ("4", "a", after(-1)), ("5", "c", after(11)), ("6", "d", START)], RUNS)
    (row,) = L.creation_week_retention(agents, runs).collect()
    assert (str(row.creation_week), row.life_week, row.agents, row.active_agents, row.retention) == ("2025-06-02", 1, 2, 1, 0.5)


def test_survival_with_agents_still_under_observation(spark):
    rows = [("a", START, after(2.5)), ("b", START, after(5)), ("c", after(3), None), ("d", after(1), None), ("e", START, after(-1))]
    labels = spark.createDataFrame([("x", "z")], "agent_id string, functional_archetype string")
    runs = spark.createDataFrame([("1", "a", after(6.1))], RUNS)
    got = L.survival_curve(spark.createDataFrame(rows, AGENTS), runs, labels).orderBy("age_days").collect()
    assert [(r.functional_archetype, r.age_days, r.at_risk, r.deleted, r.survival) for r in got] == [(None, 2, 4, 1, 0.75), (None, 5, 2, 1, 0.375)]


CALLS = "agent_tool_id string, agent_id string, run_id string, parent_agent_tool_id string, call_type string, call_name string, invocation_order long, call_attempt_number long, is_success string"


@pytest.fixture(scope="module")
def cohort(spark):
    return spark.createDataFrame([("x", "success"), ("y", "success"), ("z", "success")], "agent_id string, success_segment string")


def test_a_retry_and_a_nested_call(spark, cohort):
    rows = [("a", "x", "r", None, "tool", "t", 1, 1, "false"), ("b", "x", "r", "a", "tool", "t", 2, 2, "false"), ("c", "x", "r", "b", "tool", "t", 3, 1, " True "), ("d", "other", "r", None, "tool", "t", 1, 1, "true")]
    calls = spark.createDataFrame(rows + rows[:1], CALLS)
    chains = G.call_chain_roots(calls)
    profile = G.depth_profile(cohort, calls, chains).collect()
    assert {(r.depth, r.call_attempt_number): (r.calls, r.agents) for r in profile} == {(0, 1): (1, 1), (1, 2): (1, 1), (2, 1): (1, 1)}
    assert all(r.call_share == pytest.approx(1 / 3) for r in profile)
    (row,) = G.chain_success(cohort, calls, chains).collect()
    assert (row.call_name, row.success_segment, row.root_calls, row.successful_chains, row.success_share) == ("t", "success", 1, 1, 1.0)


def test_tools_configured_and_used(spark, cohort):
    agents = spark.createDataFrame([("x", '["t","t"]'), ("y", '["t"]'), ("z", "[broken")], "agent_id string, configured_agent_tool_names string")
    calls = spark.createDataFrame([(str(i), agent, "r", None, "tool", "t", 1, 1, None) for i, agent in enumerate("yyz")], CALLS)
    (row,) = L.configured_tool_adoption(cohort, agents, calls).collect()
    assert (row.configured_agents, row.using_agents, row.unconfigured_users, row.adoption) == (2, 1, 1, 0.5)


def test_cost_of_calls_by_trigger(spark):
    schema = "agent_tool_id string, run_id string, call_type string, total_duration_ms string, cost string"
    calls = spark.createDataFrame([("1", "r", "tool", "5", "1.50"), ("2", "r", "tool", None, "\\N"), ("3", "s", "tool", " ", "2.25"), ("4", None, "tool", None, None)], schema)
    runs = spark.createDataFrame([("r", "dm"), ("s", "dm")], "run_id string, trigger_source string")
    got = {r.trigger_source: r for r in M.calls_by_run_attribute(calls, runs).collect()}
    dm = got["dm"]
    assert (dm.calls, dm.runs, dm.total_duration_ms, dm.avg_duration_ms, dm.total_cost, dm.avg_cost) == (3, 2, 5, 5.0, Decimal("3.75"), 1.875)
    assert (got[None].calls, got[None].runs, got[None].total_cost, got[None].avg_cost) == (1, 0, None, None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_grain_adds_up_to_the_same_totals(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    totals = {}
    for row in Q.time_grain_measures(spark, path).groupBy("source", "grain").agg({"items": "sum", "cost": "sum"}).collect():
        totals.setdefault(row.source, set()).add((row["sum(items)"], row["sum(cost)"]))
    assert set(totals) == {"agents", "runs", "calls"} and all(len(found) == 1 for found in totals.values())
    runs = spark.read.parquet(f"{path}/runs.parquet").where("run_started_at IS NOT NULL")
    assert next(iter(totals["runs"]))[0] == runs.select("run_id").distinct().count()


def test_quality_gate_counts_and_quarantine(spark, data_dir, tmp_path):
    from retainly.operators.gate import quality_gate
    from retainly.sources.tables import Tables

    t = Tables(spark, f"{data_dir}/odd")
    rows = {(r.table_name, r.check_name): r for r in quality_gate(t.agents, t.runs, t.calls, t.classifications, t.dimension_glossary, str(tmp_path)).collect()}
    assert len(rows) == 11
    runs, agents = t.runs.distinct(), t.agents.select("agent_id").distinct()
    orphans = runs.join(agents, "agent_id", "left_anti").count()
    assert rows["runs", "unknown_agent"].rows_failed == orphans and rows["runs", "unknown_agent"].rows_checked == runs.count()
    assert rows["calls", "repeated_row"].rows_failed == t.calls.count() - t.calls.distinct().count()
    kept = spark.read.parquet(f"{tmp_path}/runs").groupBy("check_name").count().collect()
    assert {r.check_name: r["count"] for r in kept} == {name: r.rows_failed for (table, name), r in rows.items() if table == "runs" and r.rows_failed and name != "repeated_row"}


def test_periods_do_not_depend_on_the_zone_of_the_session(spark):
    times = spark.sql("SELECT TIMESTAMP_NTZ '2025-10-30 12:00:00' AS a, TIMESTAMP_NTZ '2025-11-06 11:30:00' AS b, TIMESTAMP_NTZ '2025-11-06 12:00:00' AS c")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # clocks go back on 2 November
    try:
        row = times.select(*(L.whole_periods(F.col(x), F.col(y), 168).alias(x + y) for x, y in ("ab", "ac", "ba", "ca"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == (0, 1, -1, -1)
