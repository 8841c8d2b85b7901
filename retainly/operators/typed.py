"""Typed, de-duplicated projections of the exports with semantic column types.

Numbers, flags and times that the exports hold as text are cast with try_cast so that the
missing marker, blanks and junk become NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainly.functions.categories import trim_whitespace


def _clean(col: str) -> Column:
    return trim_whitespace(F.col(col))


def text_bigint(col: str) -> Column:
    """Whole number from text; decimals with a zero fraction count, others and junk are NULL."""
    dec = _clean(col).try_cast("decimal(38,10)")
    return F.when(dec == F.floor(dec), dec.try_cast("bigint"))


def text_decimal(col: str) -> Column:
    return _clean(col).try_cast("decimal(38,10)")


def text_flag(col: str) -> Column:
    low = F.lower(_clean(col))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def text_timestamp(col: str) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.ffffff]' text as a timestamp without zone; anything else is NULL."""
    c = _clean(col)
    well_formed = c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$")
    return F.when(well_formed, c.try_cast("timestamp_ntz"))


def typed_runs(runs: DataFrame) -> DataFrame:
    return runs.dropDuplicates(["run_id"]).select(
        "run_id",
        "agent_id",
        "workspace_id",
        "run_started_at",
        "trigger_source",
        "trigger_surface_type",
        "trigger_surface_subtype",
        "template_type",
        text_bigint("run_duration_ms").alias("run_duration_ms"),
        text_bigint("external_llm_call_count").alias("external_llm_call_count"),
        text_decimal("total_external_llm_call_cost").alias("total_external_llm_call_cost"),
        text_decimal("customer_billed_cost").alias("customer_billed_cost"),
        text_decimal("credits").alias("credits"),
        text_flag("is_missing_tool_call_and_external_call_details").alias("is_missing_details"),
    )


def typed_calls(calls: DataFrame) -> DataFrame:
    return calls.dropDuplicates(["agent_tool_id"]).select(
        "agent_tool_id",
        "run_id",
        "agent_id",
        "call_type",
        "call_name",
        "parent_agent_tool_id",
        "invocation_order",
        text_timestamp("call_started_at").alias("call_started_at"),
        text_bigint("total_duration_ms").alias("total_duration_ms"),
        text_flag("is_success").alias("is_success"),
        text_decimal("cost").alias("cost"),
        text_bigint("input_token_count").alias("input_token_count"),
        text_bigint("output_token_count").alias("output_token_count"),
    )


def text_list(col: str) -> Column:
    """A JSON list of strings as an array, NULL when the text is NULL or not such a list."""
    return F.from_json(F.col(col), "array<string>")


def typed_agents(agents: DataFrame) -> DataFrame:
    return agents.dropDuplicates(["agent_id"]).select(
        "agent_id",
        "current_agent_status",
        "workspace_id",
        "agent_created_at",
        "agent_deleted_at",
        "schedule_count",
        text_list("schedule_ids").alias("schedule_ids"),
        text_list("configured_agent_tool_names").alias("configured_agent_tool_names"),
        F.col("agent_deleted_at").isNotNull().alias("is_deleted"),
    )
