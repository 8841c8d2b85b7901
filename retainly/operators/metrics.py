"""Declared business measures over the exports, sliced by any dimension.

A measure is a name and an aggregate Column; a model is a fact table, its key and its
measures. `metrics` groups once and computes every requested measure in a single pass.
Measures of different facts are aggregated separately and then matched on the slice, so a
join never fans a fact out. Text-held numbers are read as exact decimals.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainly.operators.typed import text_decimal, text_flag
from retainly.sources.io import written
from retainly.sources.tables import DIMENSIONS, unique_rows


@dataclass(frozen=True)
class Measure:
    """An aggregate and the columns it reads.

    Its values over parts of the facts add up to the whole, unless it is the mean of mean_of or
    counts the different values of the column named by distinct.
    """

    value: Column
    columns: tuple[str, ...] = ()
    mean_of: Column | None = None
    distinct: str | None = None


@dataclass(frozen=True)
class Model:
    """A fact table: its unique key and its named measures."""

    key: str
    measures: dict[str, Measure] = field(default_factory=dict)


def _count() -> Column:
    return F.count(F.lit(1))


def _sum(col: str) -> Measure:
    return Measure(F.sum(col), (col,))


def _avg(col: str) -> Measure:
    return Measure(F.avg(col).cast("double"), (col,), mean_of=F.col(col))


def _distinct(col: str) -> Measure:
    return Measure(F.count_distinct(col), (col,), distinct=col)


def _count_if(cond: Column, col: str) -> Measure:
    return Measure(F.count_if(cond), (col,))


def _sum_decimal(col: str, kind: str | None = None) -> Measure:
    total = F.sum(text_decimal(col))
    return Measure(total.cast(kind) if kind else total, (col,))


def _avg_decimal(col: str) -> Measure:
    return Measure(F.avg(text_decimal(col)).cast("double"), (col,), mean_of=text_decimal(col))


def _sum_both(a: str, b: str) -> Measure:
    """Sum of the present values of two columns; NULL when neither has any."""
    present = F.count(a) + F.count(b)
    return Measure(F.when(present > 0, F.coalesce(F.sum(a), F.lit(0)) + F.coalesce(F.sum(b), F.lit(0))), (a, b))


def agents_model() -> Model:
    return Model(
        key="agent_id",
        measures={
            "agents": Measure(_count()),
            "active_agents": _count_if(F.col("current_agent_status") == "active", "current_agent_status"),
            "deleted_agents": _count_if(F.col("agent_deleted_at").isNotNull(), "agent_deleted_at"),
            "avg_tool_count": _avg("configured_agent_tool_count"),
            "avg_schedule_count": _avg("schedule_count"),
            "total_doc_assets": _sum_both("workspace_assets_doc_count", "private_assets_doc_count"),
            "total_task_assets": _sum_both("workspace_assets_task_count", "private_assets_task_count"),
        },
    )


def runs_model() -> Model:
    return Model(
        key="run_id",
        measures={
            "runs": Measure(_count()),
            "agents": _distinct("agent_id"),
            "total_llm_calls": _sum("total_llm_call_count"),
            "avg_llm_calls": _avg("total_llm_call_count"),
            "total_tool_calls": _sum("native_tool_call_count"),
            "total_ai_actions": _sum("ai_actions_consumed"),
            "runs_with_ai": _count_if(F.col("has_ai_uses_consumed"), "has_ai_uses_consumed"),
            "billed_cost": _sum_decimal("customer_billed_cost"),
            "total_duration_ms": _sum_decimal("run_duration_ms", "decimal(38,0)"),
            "avg_duration_ms": _avg_decimal("run_duration_ms"),
            "total_llm_cost": _sum_decimal("total_external_llm_call_cost"),
            "avg_llm_cost": _avg_decimal("total_external_llm_call_cost"),
            "total_billed_cost": _sum_decimal("customer_billed_cost"),
            "avg_billed_cost": _avg_decimal("customer_billed_cost"),
            "total_credits": _sum_decimal("credits"),
        },
    )


def calls_model() -> Model:
    return Model(
        key="agent_tool_id",
        measures={
            "calls": Measure(_count()),
            "runs": _distinct("run_id"),
            "agents": _distinct("agent_id"),
            "llm_calls": _count_if(F.col("call_type") == "llm_call", "call_type"),
            "tool_calls": _count_if(F.col("call_type") == "tool", "call_type"),
            "billed_calls": _count_if(F.col("is_call_billed_to_customer"), "is_call_billed_to_customer"),
            "total_duration_ms": _sum_decimal("total_duration_ms", "decimal(38,0)"),
            "avg_duration_ms": _avg_decimal("total_duration_ms"),
            "total_cost": _sum_decimal("cost"),
            "avg_cost": _avg_decimal("cost"),
            "input_tokens": _sum_decimal("input_token_count", "bigint"),
            "output_tokens": _sum_decimal("output_token_count", "bigint"),
            "successful": _count_if(text_flag("is_success"), "is_success"),
        },
    )


def metrics(df: DataFrame, model: Model, names, by=(), where: Column | None = None) -> DataFrame:
    """The named measures of a model per slice `by`, over de-duplicated facts.

    Only the key, the slice and the columns that the measures read are taken from df; `where`
    may use these.
    """
    chosen = {name: model.measures[name] for name in names}
    facts = unique_rows(df, model.key, *by, *(column for measure in chosen.values() for column in measure.columns))
    if where is not None:
        facts = facts.where(where)
    return facts.groupBy(*by).agg(*(measure.value.alias(name) for name, measure in chosen.items()))


def time_grain(col: str, grain: str) -> Column:
    """A timestamp truncated to year, quarter, month, week, day or hour."""
    if grain in ("year", "quarter", "month", "week", "day"):
        return F.trunc(F.col(col).cast("date"), grain) if grain != "day" else F.col(col).cast("date")
    return F.date_trunc(grain, F.col(col)).cast("timestamp_ntz")


def dimension_values(classifications: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Rows per (dimension, value) over all classification rows, NULL a value, with the table total."""
    long = classifications.select(*dims).unpivot([], list(dims), "dimension", "value")
    counts = long.groupBy("dimension", "value").agg(_count().alias("agents"))
    total = classifications.select(_count()).scalar()
    return counts.select("dimension", "value", "agents", total.alias("total_agents"))


def coverage(agents: DataFrame, classifications: DataFrame) -> DataFrame:
    """Distinct agents, those with a classification, and their share."""
    ids = agents.select("agent_id").distinct()
    labelled = ids.join(classifications.select("agent_id").distinct(), "agent_id", "left_semi")
    n_all = ids.select(_count()).scalar()
    return labelled.agg(_count().alias("classified_agents")).select(
        n_all.alias("agents"),
        "classified_agents",
        F.try_divide(F.col("classified_agents").cast("double"), n_all.cast("double")).alias("coverage"),
    )


def by_parent_attributes(facts: DataFrame, model: Model, names, key: str, parents: DataFrame) -> DataFrame:
    """(attribute, value, *names): measures of a fact by every attribute of its parent.

    parents holds one row per key, and its other columns, of one type, are the attributes. Facts
    without a parent count under the value NULL.

    The fact is first reduced to its ids, so that a very busy parent is absorbed by partial sums, and
    only then repeated for the attributes. Means travel as a sum and a number. An id that occurs
    under one parent only, as nearly all runs do, is counted there and added up; the others are
    counted once per value of an attribute.
    """
    attributes = [column for column in parents.columns if column != key]
    chosen = {name: model.measures[name] for name in names}
    ids = list(dict.fromkeys([key, *(measure.distinct for measure in chosen.values() if measure.distinct)]))
    parts = {}
    for name, measure in chosen.items():
        if measure.mean_of is not None:
            parts |= {f"{name}_total": F.sum(measure.mean_of), f"{name}_number": F.count(measure.mean_of)}
        elif not measure.distinct:
            parts[name] = measure.value
    rows = unique_rows(facts, model.key, *ids, *(column for measure in chosen.values() for column in measure.columns))
    partial = rows.groupBy(*ids).agg(_count().alias("facts"), *(part.alias(name) for name, part in parts.items()))
    if len(ids) > 1:
        partial = written(partial, "partial_measures")

    def reach(df: DataFrame) -> DataFrame:
        others = [column for column in df.columns if column != key]
        return df.join(parents, key, "left").unpivot(others, attributes, "attribute", "value")

    per_parent = partial.groupBy(key).agg(*(F.sum(name).alias(name) for name in ("facts", *parts)))
    for name, measure in chosen.items():
        if measure.distinct == key:
            per_parent = per_parent.withColumn(name, F.when(F.col(key).isNotNull(), 1))
    found = reach(per_parent)
    for column in ids[1:]:
        counted = [name for name, measure in chosen.items() if measure.distinct == column]
        pairs = partial.where(F.col(column).isNotNull()).select(key, column).distinct()
        spread = pairs.groupBy(column).agg(_count().alias("parents"), F.min(key).alias("only"))
        own = spread.where("parents = 1").groupBy(F.col("only").alias(key)).agg(*(_count().alias(name) for name in counted))
        shared = pairs.join(spread.where("parents > 1").select(column), column, "left_semi")
        shared = reach(shared).distinct().groupBy("attribute", "value").agg(*(_count().alias(name) for name in counted))
        found = found.unionByName(reach(own), allowMissingColumns=True).unionByName(shared, allowMissingColumns=True)

    def merged(name: str, measure: Measure) -> Column:
        if measure.mean_of is not None:
            return F.try_divide(F.sum(f"{name}_total").cast("double"), F.sum(f"{name}_number").cast("double"))
        return F.coalesce(F.sum(name), F.lit(0)) if measure.distinct else F.sum(name)

    return found.groupBy("attribute", "value").agg(*(merged(name, measure).alias(name) for name, measure in chosen.items()))


def by_parent_attribute(facts: DataFrame, model: Model, names, attribute: DataFrame, key: str, attr: str) -> DataFrame:
    """Measures of a fact sliced by one attribute of its parent, joined along an N:1 edge."""
    return by_parent_attributes(facts, model, names, key, attribute.select(key, attr)).select(F.col("value").alias(attr), *names)


def long_measures(found: DataFrame, names, source: str) -> DataFrame:
    """(source, attribute, value, measure, amount): one row per measure that has a value."""
    amounts = [F.col(name).cast("double").alias(name) for name in names]
    long = found.select("attribute", "value", *amounts).unpivot(["attribute", "value"], list(names), "measure", "amount")
    return long.where("amount IS NOT NULL").select(F.lit(source).alias("source"), "attribute", "value", "measure", "amount")


def null_safe_outer(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Full outer join on one column where NULL matches NULL."""
    r = right.withColumnRenamed(on, "__r_key")
    joined = left.join(r, left[on].eqNullSafe(r["__r_key"]), "full")
    return joined.withColumn(on, F.coalesce(F.col(on), F.col("__r_key"))).drop("__r_key")


GRAINS = ("year", "quarter", "month", "week", "day", "hour")


def by_time_grain(facts: DataFrame, key: str, time: Column, cost: str | None) -> DataFrame:
    """(grain, period_start, items, agents, cost) of one fact table at every grain.

    Facts are summed per agent and hour before they are repeated for the grains.
    """
    names = [key, "agent_id", "at", *([cost] if cost else [])]
    rows = unique_rows(facts.withColumn("at", time), *names).where(F.col("at").isNotNull())
    amount = F.sum(text_decimal(cost)) if cost else F.lit(None).cast("decimal(38,10)")
    hourly = rows.groupBy("agent_id", F.date_trunc("hour", "at").alias("at")).agg(_count().alias("items"), amount.alias("cost"))
    starts = F.explode(F.array(*[F.struct(F.lit(grain).alias("grain"), F.date_trunc(grain, "at").cast("timestamp_ntz").alias("period_start")) for grain in GRAINS]))
    long = hourly.select("agent_id", "items", "cost", starts.alias("p")).groupBy("p.grain", "p.period_start", "agent_id").agg(F.sum("items").alias("items"), F.sum("cost").alias("cost"))
    return long.groupBy("grain", "period_start").agg(F.sum("items").alias("items"), F.count("agent_id").alias("agents"), F.sum("cost").cast("decimal(38,10)").alias("cost"))


def calls_by_run_attribute(calls: DataFrame, runs: DataFrame, attribute: str = "trigger_source") -> DataFrame:
    """Calls, their runs, duration and cost per call type and attribute of the run they belong to.

    Calls are summed per run before they meet the runs; a call without a run keeps a NULL attribute.
    """
    duration, cost = text_decimal("total_duration_ms"), text_decimal("cost")
    per_run = unique_rows(calls, "agent_tool_id", "run_id", "call_type", "total_duration_ms", "cost").groupBy("run_id", "call_type").agg(
        _count().alias("n"), F.sum(duration).alias("duration"), F.count(duration).alias("timed"), F.sum(cost).alias("cost"), F.count(cost).alias("priced")
    )
    joined = per_run.join(unique_rows(runs, "run_id", attribute), "run_id", "left")
    mean = lambda total, number: F.try_divide(F.sum(total).cast("double"), F.sum(number).cast("double"))
    return joined.groupBy(attribute, "call_type").agg(
        F.sum("n").alias("calls"),
        F.count("run_id").alias("runs"),
        F.sum("duration").cast("decimal(38,0)").alias("total_duration_ms"),
        mean("duration", "timed").alias("avg_duration_ms"),
        F.sum("cost").cast("decimal(38,10)").alias("total_cost"),
        mean("cost", "priced").alias("avg_cost"),
    )
