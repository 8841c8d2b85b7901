"""The readout's tables in one job: each written as a CSV file of its own, all returned as one result.

The exports are read once. Runs are cut to the columns the reports need, calls are summed per agent
and tool, and every report is made from these and from the cohort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.operators import cohort as C
from retainly.operators import early as EA
from retainly.operators import segments as S
from retainly.operators import usage as U
from retainly.session import scratch_dir
from retainly.sources.io import write_csv, write_json_record, written
from retainly.sources.tables import Tables, unique_rows


def report_tables(t: Tables) -> dict[str, DataFrame]:
    """Every report by name. The first column is what a row is about, the others are its figures."""
    runs = written(unique_rows(t.runs, "run_id", "agent_id", "run_started_at", "trigger_source", "template_type"), "report_runs")
    cohort = written(C.success_cohort(t.agents, runs), "report_cohort").select("agent_id", "success_segment")
    totals = written(U.tool_totals(cohort, t.calls), "report_tools")
    triggers = written(U.trigger_counts(cohort, runs), "report_triggers")
    mix = U.trigger_mix(triggers)
    classified = written(S.classified_cohort(cohort, t.classifications), "report_classified")
    population = classified.select("agent_id", "success_segment")
    attributes = written(S.agent_attributes(population, runs), "report_attributes")
    dimensions = S.dimension_crosstab(classified)
    return {
        "segment_counts": C.segment_counts(cohort),
        "trigger_taxonomy": U.category_taxonomy(triggers, "trigger_source"),
        "trigger_by_segment": U.segment_means(mix, mix.select("agent_id", "success_segment").distinct(), "trigger_source", "pct"),
        "tool_taxonomy": U.category_taxonomy(totals, "call_name", "total_calls", "total_calls"),
        "tool_by_segment": U.tool_means(totals, runs, cohort),
        "classified_population": S.population_summary(population),
        "dimension_crosstab": dimensions.select(F.concat_ws("=", "dimension", "value").alias("item"), *dimensions.columns[2:]),
        "primary_trigger_crosstab": S.crosstab(attributes, ["trigger_source"]),
        "primary_template_crosstab": S.crosstab(attributes, ["template_type"]),
        "template_taxonomy": S.template_taxonomy(population, runs, t.classifications),
        "classified_tool_by_segment": U.tool_means(totals, runs, population),
    }


def cells(name: str, report: DataFrame) -> DataFrame:
    """(report, item, measure, value): one row per figure that is not NULL."""
    item, *measures = report.columns
    figures = report.select(F.col(item).alias("item"), *(F.col(measure).cast("double").alias(measure) for measure in measures))
    return figures.unpivot(["item"], measures, "measure", "value").where("value IS NOT NULL").select(F.lit(name).alias("report"), "item", "measure", "value")


def segment_report_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """All reports as (report, item, measure, value); each is also written as headed CSV to target/<name>."""
    target = target or scratch_dir(spark, "reports")
    found = {name: written(report, name) for name, report in report_tables(Tables(spark, folder)).items()}
    for name, report in found.items():
        write_csv(report.coalesce(1), f"{target}/{name}")
    return reduce(DataFrame.unionByName, (cells(name, report) for name, report in found.items()))


def early_retention_scores(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Chance of being retained for every agent, as known a week after creation.

    How well the scores hold for agents that a model has not seen is written to target as a JSON record.
    """
    t = Tables(spark, folder)
    cohort = written(C.success_cohort(t.agents, t.runs), "scored_cohort")
    scores = EA.early_scores(cohort, t.runs, t.calls, t.classifications)
    if not scores.isEmpty():
        write_json_record(spark, EA.score_quality(scores), target or scratch_dir(spark, "early_score_quality"))
    return scores
