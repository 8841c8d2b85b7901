"""What the physical plans of the main jobs must show, and that results can be compared with each other."""

import pytest
from retainly.plans import queries as Q


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_call_filters_reach_the_scan(spark, data_dir):
    text = plan(Q.agent_tool_totals(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(call_type,tool)" in text


def test_runs_are_counted_before_they_meet_the_agents(spark, data_dir):
    text = plan(Q.primary_trigger(spark, f"{data_dir}/sf0.001"))
    join = min(i for i in (text.find("BroadcastHashJoin"), text.find("SortMergeJoin"), text.find("ShuffledHashJoin")) if i >= 0)
    assert text.find("count(1)", join) > join


@pytest.mark.parametrize("job", [Q.retention_flags, Q.agent_measures])
def test_results_can_be_subtracted(spark, data_dir, job):
    df = job(spark, f"{data_dir}/sf0.001")
    assert df.exceptAll(df).isEmpty()


def test_templates_are_counted_per_agent_before_the_join(spark, data_dir):
    text = plan(Q.template_taxonomy(spark, f"{data_dir}/sf0.001"))
    assert "count(1)" in text[text.index("LeftSemi") :]


def test_z_scores_are_spread_over_the_vocabulary_after_all_shuffles(spark, data_dir):
    text = plan(Q.standardized_features(spark, f"{data_dir}/sf0.001"))
    assert text.index("Generate") < text.index("Exchange")
    assert text.count("Generate") == 1


def test_top_tools_sum_the_calls_once(spark, data_dir):
    assert "calls.parquet" not in plan(Q.top_tools_by_segment(spark, f"{data_dir}/sf0.001"))
