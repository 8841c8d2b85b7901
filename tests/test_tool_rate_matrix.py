"""The wide tool-rate matrix holds exactly the long per-run rates, zero elsewhere."""

import pytest

from retainly.plans import queries as Q
from retainly.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matrix_survives_parquet_and_holds_the_long_rates(spark, data_dir, folder, tmp_path):
    path = f"{data_dir}/{folder}"
    cohort, rates = Q._cohort_tool_rates(Tables(spark, path))
    want = {(r.agent_id, r.feature): r.value for r in rates.collect() if r.value}
    Q.tool_rate_matrix(spark, path).write.parquet(str(tmp_path / "wide"))
    wide = spark.read.parquet(str(tmp_path / "wide"))
    tools = sorted({r.feature for r in rates.select("feature").distinct().collect()})
    assert wide.columns[1:] == Q.distinct_names(tools)
    got, agents = {}, set()
    for row in wide.collect():
        agents.add(row[0])
        got |= {(row[0], tool): value for tool, value in zip(tools, row[1:]) if value}
    assert agents == {r.agent_id for r in cohort.select("agent_id").collect()}
    assert got == want


def test_names_that_differ_only_in_case_get_a_number():
    assert Q.distinct_names(["A", "B", "Agent_Id", "a", "a (2)"]) == ["A", "B", "Agent_Id (2)", "a (2)", "a (2) (2)"]
