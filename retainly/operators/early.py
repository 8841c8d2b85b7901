"""Early scores: who will be retained, judged one week after creation.

Features come only from what is known at an agent's cut-off. The scores are cross-fitted: agents
are dealt into folds by a hash of their id, and each fold is scored by a model of the other folds.
So every agent gets a score from a model that has not seen it, and the quality figures hold for
new agents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainly.operators import features as FE
from retainly.operators import models as MD
from retainly.operators import segments as S
from retainly.operators import usage as U
from retainly.sources.io import written
from retainly.sources.tables import unique_rows

AGENT_KEY = "agent_id"
HOURS = 168
FOLDS = 4
#: Penalty on the size of weights, in units of the mean loss.
PENALTY = 0.1


def decided_agents(cohort: DataFrame, runs: DataFrame, hours: int = HOURS) -> DataFrame:
    """(agent_id, success_segment, cut_off) of cohort agents whose cut-off the runs export reaches."""
    latest = runs.select(F.max("run_started_at")).scalar()
    cut_off = F.col("agent_created_at") + F.make_dt_interval(hours=F.lit(hours))
    return cohort.select(AGENT_KEY, "success_segment", cut_off.alias("cut_off")).where(F.col("cut_off") <= latest)


def known_by(population: DataFrame, runs: DataFrame, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The population's runs that start before their agent's cut-off, and the tool calls of these runs."""
    columns = ["run_id", AGENT_KEY, "run_started_at", "trigger_source", "template_type"]
    early = unique_rows(runs, *columns).join(population.select(AGENT_KEY, "cut_off"), AGENT_KEY).where(F.col("run_started_at") < F.col("cut_off"))
    early = written(early.select(*columns, (F.col("cut_off") - F.col("run_started_at")).cast("interval day to second").alias("ahead")), "early_runs")
    return early, calls.join(early.select("run_id", AGENT_KEY), ["run_id", AGENT_KEY], "left_semi")


def _long(df: DataFrame, group: str, feature: Column, value: Column) -> DataFrame:
    nothing = F.lit(None).cast("string")
    return df.select(AGENT_KEY, F.lit(group).alias("feature_group"), nothing.alias("dimension"), feature.alias("feature"), value.cast("double").alias("value"))


def early_features(population: DataFrame, runs: DataFrame, calls: DataFrame, classifications: DataFrame) -> DataFrame:
    """Long feature matrix of usage before the cut-off and of the classification."""
    counts = U.trigger_counts(population, runs)
    days = runs.groupBy(AGENT_KEY).agg(F.count(F.lit(1)).alias("runs"), F.count_distinct(F.to_date("run_started_at")).alias("days"), F.extract(F.lit("DAY"), F.min("ahead")).alias("idle"))
    usage = F.inline(F.array(*(F.struct(F.lit(f"early {name}").alias("name"), F.log1p(F.col(name)).alias("amount")) for name in ("runs", "days", "idle"))))
    parts = [
        _long(days.select(AGENT_KEY, usage), "usage", F.col("name"), F.col("amount")),
        _long(days, "usage", F.lit("any early run"), F.lit(1.0)),
        _long(U.trigger_mix(counts), "triggers", F.concat(F.lit("trigger="), "trigger_source"), F.col("pct") / 100),
        _long(U.agent_tool_rates(population, runs, calls), "tools", F.concat(F.lit("tool="), "call_name"), F.log1p("avg_per_run")),
        FE.prompt_features(S.classified_cohort(population, classifications)),
    ]
    return FE.feature_matrix(parts)


def cross_scored(data: DataFrame, folds: int = FOLDS, penalty: float = PENALTY) -> DataFrame:
    """(agent_id, label, probability) for data (agent_id, label, features), each from a model of the other folds."""
    fold = F.pmod(F.xxhash64(AGENT_KEY), F.lit(folds))
    learner = LogisticRegression(featuresCol="features", labelCol="label", regParam=penalty, maxIter=50)

    def scored(number: int) -> DataFrame:
        model = learner.fit(data.where(fold != number))
        return model.transform(data.where(fold == number)).select(AGENT_KEY, "label", vector_to_array("probability")[1].alias("probability"))

    return reduce(DataFrame.unionByName, map(scored, range(folds)))


def score_quality(scores: DataFrame) -> DataFrame:
    """One row: agents, area under the ROC curve, mean squared error, and that of the overall share for all."""
    area = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(scores)
    return scores.agg(
        F.count(F.lit(1)).alias("agents"),
        F.lit(area).alias("area_under_roc"),
        F.avg(F.pow(F.col("probability") - F.col("label"), F.lit(2.0))).alias("squared_error"),
        F.var_pop("label").alias("squared_error_of_share"),
    )


def early_scores(cohort: DataFrame, runs: DataFrame, calls: DataFrame, classifications: DataFrame) -> DataFrame:
    """(agent_id, label, probability) of success for every decided agent; no rows without 10 agents of each label."""
    population = written(decided_agents(cohort, runs), "decided_agents")
    labels = MD.labelled(population)
    if not MD.class_guard(labels):
        return population.sparkSession.createDataFrame([], f"{AGENT_KEY} string, label double, probability double")
    early_runs, early_calls = known_by(population, runs, calls)
    matrix = written(early_features(population, early_runs, early_calls, classifications), "early_features")
    vectors = MD.assemble(labels, matrix, MD.sorted_features(matrix)).orderBy(AGENT_KEY)
    return written(cross_scored(written(vectors, "early_vectors")), "early_scores")
