import csv
import json
from pathlib import Path

import numpy as np
import pytest

from retainly.operators import early as EA
from retainly.plans import queries as Q
from retainly.plans.reports import cells, early_retention_scores, segment_report_tables

NAMES = [
    "segment_counts", "trigger_taxonomy", "trigger_by_segment", "tool_taxonomy", "tool_by_segment", "classified_population", "dimension_crosstab",
    "primary_trigger_crosstab", "primary_template_crosstab", "template_taxonomy", "classified_tool_by_segment",
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_each_report_equals_its_own_job_and_its_file(spark, data_dir, tmp_path, tables):
    folder = f"{data_dir}/{tables}"
    found = {}
    for row in segment_report_tables(spark, folder, str(tmp_path / "out")).collect():
        assert (row.item, row.measure) not in found.setdefault(row.report, {})
        found[row.report][row.item, row.measure] = row.value
    assert found.keys() == set(NAMES)
    for name in NAMES:
        single = getattr(Q, name)(spark, folder)
        if name == "dimension_crosstab":
            single = single.selectExpr("concat(dimension, '=', value) AS item", *single.columns[2:])
        expected = {(row.item, row.measure): row.value for row in cells(name, single).collect()}
        assert found[name].keys() == expected.keys() and all(found[name][key] == pytest.approx(expected[key]) for key in expected)
        (file,) = Path(tmp_path / "out" / name).glob("*.csv")
        with open(file, newline="") as rows:
            table = list(csv.DictReader(rows))
        assert len(table) == single.count() and list(table[0]) == single.columns


def test_early_scores_use_only_what_is_known_at_the_cut_off(spark, data_dir):
    from retainly.operators import cohort as C
    from retainly.sources.io import written
    from retainly.sources.tables import Tables

    t = Tables(spark, f"{data_dir}/sf0.01")
    cohort = written(C.success_cohort(t.agents, t.runs), "cohort")
    population = EA.decided_agents(cohort, t.runs)
    cut = {row.agent_id: row.cut_off for row in population.collect()}
    runs, calls = EA.known_by(population, t.runs, t.calls)
    expected = {row.run_id for row in t.runs.collect() if row.agent_id in cut and row.run_started_at and row.run_started_at < cut[row.agent_id]}
    assert {row.run_id for row in runs.collect()} == expected and expected
    assert {row.run_id for row in calls.select("run_id").distinct().collect()} <= expected


def test_early_scores_hold_for_unseen_agents(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.1"
    scores = early_retention_scores(spark, folder, str(tmp_path / "quality"))
    rows = scores.toPandas()
    assert rows["agent_id"].is_unique and rows["probability"].between(0, 1).all()
    order = rows["probability"].rank().to_numpy()
    positive = rows["label"].to_numpy() == 1
    area = (order[positive].sum() - positive.sum() * (positive.sum() + 1) / 2) / (positive.sum() * (~positive).sum())
    (record,) = [json.loads(line) for file in (tmp_path / "quality").glob("*.json") for line in file.read_text().splitlines()]
    assert area >= 0.65 and record["area_under_roc"] == pytest.approx(area, abs=1e-3)
    error = np.mean((rows["probability"] - rows["label"]) ** 2)
    assert record["squared_error"] == pytest.approx(error) and error < record["squared_error_of_share"]


def test_a_model_never_sees_the_agents_it_scores(spark):
    # Made-up agents whose only feature is their own number: nothing can be learned from the others.
    from pyspark.ml.functions import array_to_vector
    from pyspark.sql import functions as F

    n = 80
    label = (F.xxhash64("id") % 2 == 0).cast("double")
    own = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: (i == F.col("id")).cast("double"))
    data = spark.range(n).select(F.col("id").cast("string").alias("agent_id"), label.alias("label"), array_to_vector(own).alias("features"))
    scores = EA.cross_scored(data, folds=4, penalty=1e-6).toPandas()
    assert len(scores) == n and scores["probability"].nunique() <= 8  # one value per fold, up to rounding


def test_too_few_agents_of_a_label_give_no_scores(spark, data_dir):
    from retainly.operators import cohort as C
    from retainly.sources.tables import Tables

    t = Tables(spark, f"{data_dir}/sf0.001")
    cohort = C.success_cohort(t.agents, t.runs).where("success_segment != 'success'")
    found = EA.early_scores(cohort, t.runs, t.calls, t.classifications)
    assert found.columns == ["agent_id", "label", "probability"] and found.count() == 0
