"""Checks of the exports against each other before an analysis, with failing rows set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainly.sources.io import write_parquet, written
from retainly.sources.tables import DIMENSIONS, unique_rows


def _marked(table: DataFrame) -> DataFrame:
    """The table with a number per row, row_mark, that is the same for equal rows."""
    return table.withColumn("row_mark", F.xxhash64(*table.columns, *[F.col(c).isNull() for c in table.columns]))


def _narrow(name: str, table: DataFrame, *columns: str) -> DataFrame:
    """(columns, row_mark, copies), one row per distinct row of the table; columns begin with its key.

    Key and mark tell the rows apart, so the columns that no check reads are not moved.
    """
    return written(_marked(table).groupBy(*columns, "row_mark").agg(F.count(F.lit(1)).alias("copies")), f"{name}_checked")


def _whole_rows(table: DataFrame, found: DataFrame) -> DataFrame:
    """found (key, row_mark and more) with all columns of the table.

    The marks alone are small enough to broadcast unless very many rows are found, so the table's
    other rows stay where they are.
    """
    picked = _marked(table).join(found.select("row_mark"), "row_mark", "left_semi").distinct()
    return picked.join(found, [found.columns[0], "row_mark"]).select(*table.columns, *found.columns[2:])


def _checked(name: str, table: DataFrame, narrow: DataFrame, rows: DataFrame, checks: dict[str, Column], quarantine: str) -> DataFrame:
    """Counts per check; rows that fail one are written once per check under quarantine/<table>.

    rows is the narrow table with what the checks compare it with. Failures are counted from the
    written rows, so the joins behind them run once.
    """
    path = f"{quarantine}/{name}"
    failed = F.array_compact(F.array(*[F.when(check, F.lit(label)) for label, check in checks.items()]))
    found = written(rows.select(narrow.columns[0], "row_mark", failed.alias("failed")).where(F.size("failed") > 0), f"{name}_failed")
    write_parquet(_whole_rows(table, found).select(*table.columns, F.explode("failed").alias("check_name")), path, by="check_name")
    failures = rows.sparkSession.read.schema("check_name string").parquet(path).groupBy("check_name").agg(F.count(F.lit(1)).alias("rows_failed"))
    every = rows.sparkSession.createDataFrame([(name, label) for label in checks], "table_name string, check_name string")
    checked = narrow.select(F.count(F.lit(1))).scalar()
    return every.join(failures, "check_name", "left").select("table_name", "check_name", checked.alias("rows_checked"), F.coalesce("rows_failed", F.lit(0)).cast("bigint").alias("rows_failed"))


def _repeats(name: str, table: DataFrame, narrow: DataFrame, quarantine: str) -> DataFrame:
    repeated = written(narrow.where("copies > 1").select(narrow.columns[0], "row_mark", "copies"), f"{name}_copies")
    write_parquet(_whole_rows(table, repeated), f"{quarantine}/{name}_repeated")
    return narrow.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_checked"), F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("rows_failed")).select(
        F.lit(name).alias("table_name"), F.lit("repeated_row").alias("check_name"), "rows_checked", "rows_failed"
    )


def quality_gate(agents: DataFrame, runs: DataFrame, calls: DataFrame, classifications: DataFrame, glossary: DataFrame, quarantine: str) -> DataFrame:
    """(table_name, check_name, rows_checked, rows_failed), one row per check also if nothing fails.

    Copies of a row count once, but for the check that looks for them. The glossary is a short
    list made by hand, so it is read into the plan.
    """
    own_agents = _narrow("agents", agents, "agent_id", "agent_created_at")
    own_runs = _narrow("runs", runs, "run_id", "agent_id", "run_started_at", "native_tool_call_count")
    own_calls = _narrow("calls", calls, "agent_tool_id", "run_id", "agent_id", "call_type")
    own_labels = _narrow("classifications", classifications, "agent_id", *DIMENSIONS)
    known = unique_rows(own_agents, "agent_id", "agent_created_at").select(F.col("agent_id").alias("known_agent"), "agent_created_at")
    tools = own_calls.where("call_type = 'tool'").groupBy(F.col("run_id").alias("tool_run")).agg(F.count_distinct("agent_tool_id").alias("tool_calls"))
    checked_runs = own_runs.join(known, F.col("agent_id") == F.col("known_agent"), "left").join(tools, F.col("run_id") == F.col("tool_run"), "left")
    run_checks = {
        "unknown_agent": F.col("known_agent").isNull(),
        "missing_start": F.col("run_started_at").isNull(),
        "before_creation": F.col("run_started_at") < F.col("agent_created_at"),
        "tool_count_differs": F.col("native_tool_call_count") != F.coalesce("tool_calls", F.lit(0)),
    }
    owners = unique_rows(own_runs, "run_id", "agent_id").select(F.col("run_id").alias("known_run"), F.col("agent_id").alias("run_agent"))
    checked_calls = own_calls.join(owners, F.col("run_id") == F.col("known_run"), "left")
    call_checks = {
        "unknown_run": F.col("known_run").isNull(),
        "other_agent": F.col("known_run").isNotNull() & ~F.col("agent_id").eqNullSafe(F.col("run_agent")),
    }
    declared: dict[str, list[str]] = {}
    for row in glossary.select("dimension", "value").distinct().collect():
        declared.setdefault(row.dimension, []).append(row.value)
    undeclared = [F.col(dim).isNotNull() & ~F.coalesce(F.col(dim).isin(declared.get(dim, [])), F.lit(False)) for dim in DIMENSIONS]
    checked_labels = own_labels.join(known, F.col("agent_id") == F.col("known_agent"), "left")
    label_checks = {"unknown_agent": F.col("known_agent").isNull(), "undeclared_value": reduce(Column.__or__, undeclared)}
    parts = [
        _checked("runs", runs, own_runs, checked_runs, run_checks, quarantine),
        _checked("calls", calls, own_calls, checked_calls, call_checks, quarantine),
        _checked("classifications", classifications, own_labels, checked_labels, label_checks, quarantine),
        *(_repeats(name, rows, narrow, quarantine) for name, rows, narrow in (("agents", agents, own_agents), ("runs", runs, own_runs), ("calls", calls, own_calls))),
    ]
    return reduce(DataFrame.unionByName, parts)
