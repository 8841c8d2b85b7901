"""How use of agents starts, lasts and ends, and which prompts go with it among like agents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainly.operators.features import quantiles, value_histogram
from retainly.operators.lifecycle import latest_run
from retainly.operators.stats import erfc
from retainly.sources.io import written
from retainly.sources.tables import unique_rows

AGENT_KEY = "agent_id"
STEPS = ("created", "run", "used", "retained")


def monthly_turnover(agents: DataFrame, runs: DataFrame, classifications: DataFrame, by: str = "functional_archetype") -> DataFrame:
    """(by, month, active_agents, new_agents, kept_agents, revived_agents, lapsed_agents).

    An active agent is new in its first month, kept if it was active in the month before, and else
    revived. An agent lapses in the month after an active one, if the runs reach that month.
    """
    month = F.date_trunc("month", "run_started_at").cast("date")
    used = runs.where("run_started_at IS NOT NULL").select(AGENT_KEY, month.alias("month")).distinct()
    used = used.join(agents.select(AGENT_KEY).distinct(), AGENT_KEY, "left_semi")
    order = Window.partitionBy(AGENT_KEY).orderBy("month")  # a row per active month, so an agent has few
    following = F.add_months("month", 1)
    used = used.withColumns({"before": F.lag("month").over(order), "after": F.lead("month").over(order)})
    kind = F.when(F.col("before").isNull(), "new_agents").when(F.add_months("before", 1) == F.col("month"), "kept_agents").otherwise("revived_agents")
    lapses = (F.col("after").isNull() | (F.col("after") > following)) & (following <= latest_run(runs).cast("date"))
    events = F.array(F.struct("month", kind.alias("kind")), F.when(lapses, F.struct(following.alias("month"), F.lit("lapsed_agents").alias("kind"))))
    events = used.select(AGENT_KEY, F.explode(F.array_compact(events)).alias("event")).select(AGENT_KEY, "event.*")
    named = events.join(unique_rows(classifications, AGENT_KEY, by), AGENT_KEY, "left")
    kinds = ["new_agents", "kept_agents", "revived_agents", "lapsed_agents"]
    active = F.count_if(F.col("kind") != "lapsed_agents").alias("active_agents")
    return named.groupBy(by, "month").agg(active, *(F.count_if(F.col("kind") == name).alias(name) for name in kinds))


def activation_funnel(agents: DataFrame, runs: DataFrame, classifications: DataFrame, by: str = "functional_archetype", hours: int = 168) -> DataFrame:
    """(by, step, agents, share_of_previous, median_hours) for agents old enough to have been retained.

    'run' is any run since creation, 'used' one that is no introduction, and 'retained' any run after
    so many hours by an agent that was used.
    """
    span = F.make_dt_interval(hours=F.lit(hours))
    created, started = F.col("agent_created_at"), F.col("run_started_at")
    born = unique_rows(agents, AGENT_KEY, "agent_created_at").where(created + span <= latest_run(runs))
    # Runs are reduced to one row per agent before anything else is joined.
    own = runs.select(AGENT_KEY, "run_started_at", "trigger_source").join(born, AGENT_KEY).where(started >= created)
    real = F.trim("trigger_source").eqNullSafe("introduction")
    first = own.groupBy(AGENT_KEY).agg(F.min(started).alias("run"), F.min(F.when(~real, started)).alias("used"), F.min(F.when(started >= created + span, started)).alias("late"))
    reached = born.join(first, AGENT_KEY, "left").join(unique_rows(classifications, AGENT_KEY, by), AGENT_KEY, "left")
    times = {"created": created, "run": F.col("run"), "used": F.col("used"), "retained": F.when(F.col("used").isNotNull(), F.col("late"))}
    passed = lambda time: F.timestamp_diff("MICROSECOND", created, time) / 3.6e9
    steps = F.explode(F.array(*(F.struct(F.lit(place).alias("place"), passed(times[step]).alias("hours")) for place, step in enumerate(STEPS))))
    # A key that is never NULL: the group without a value is '', all others begin with '='.
    long = written(reached.select(by, F.coalesce(F.concat(F.lit("="), by), F.lit("")).alias("key"), steps.alias("step")).select(by, F.concat("step.place", "key").alias("feature"), "step.*"), "funnel_steps")
    counts = long.groupBy(by, "feature", "place").agg(F.count("hours").alias("agents"))
    values = long.where("hours IS NOT NULL").select("feature", F.col("hours").alias("value"))
    sizes = values.groupBy("feature").agg(F.count(F.lit(1)).alias("n"))
    medians = quantiles(written(value_histogram(values, sizes), "funnel_hours"), (0.5,)).select("feature", F.col("q50").alias("median_hours"))
    previous = F.lag("agents").over(Window.partitionBy(by).orderBy("place"))
    shares = counts.join(medians, "feature", "left").withColumn("previous", previous)
    step = F.element_at(F.lit(list(STEPS)), F.col("place") + 1)
    return shares.select(by, step.alias("step"), "agents", F.try_divide(F.col("agents").cast("double"), F.col("previous").cast("double")).alias("share_of_previous"), "median_hours")


def adjusted_effects(one_hot: DataFrame, strata: DataFrame, by: list[str]) -> DataFrame:
    """(dimension, feature, agents, crude_odds_ratio, adjusted_odds_ratio, p_value) of success.

    one_hot is (agent_id, dimension, feature), strata (agent_id, success_segment, *by). The adjusted
    ratio compares agents within one stratum only (Mantel-Haenszel), as does the test behind p_value.
    """
    success = F.col("success_segment") == "success"
    totals = strata.groupBy(*by).agg(F.count(F.lit(1)).cast("double").alias("n"), F.count_if(success).cast("double").alias("s"))
    whole = totals.agg(F.sum("n").alias("all_n"), F.sum("s").alias("all_s"))
    held = one_hot.join(strata, AGENT_KEY).groupBy("dimension", "feature", *by).agg(F.count_if(success).cast("double").alias("a"), F.count_if(~success).cast("double").alias("b"))
    matches = reduce(lambda x, y: x & y, (held[name].eqNullSafe(totals[name]) for name in by))
    a, b, n, s = (F.col(name) for name in "abns")
    c, d, having = s - a, n - s - b, a + b
    # Strata where nobody has the feature add nothing to any of the sums.
    sums = held.join(totals, matches).groupBy("dimension", "feature").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b"), F.sum(a * d / n).alias("up"), F.sum(b * c / n).alias("down"), F.sum(having * s / n).alias("expected"),
        F.coalesce(F.sum(F.when(n > 1, having * (n - having) * s * (n - s) / (n * n * F.nullif(n - 1, F.lit(0.0))))), F.lit(0.0)).alias("spread"),
    )
    chi = F.try_divide(F.pow(F.col("a") - F.col("expected"), F.lit(2.0)), F.col("spread"))
    all_n, all_s = whole.select("all_n").scalar(), whole.select("all_s").scalar()
    crude = F.try_divide(F.col("a") * (all_n - all_s - F.col("b")), F.col("b") * (all_s - F.col("a")))
    return sums.select("dimension", "feature", (F.col("a") + F.col("b")).cast("bigint").alias("agents"), crude.alias("crude_odds_ratio"), F.try_divide("up", "down").alias("adjusted_odds_ratio"), erfc(F.sqrt(chi / 2)).alias("p_value"))
