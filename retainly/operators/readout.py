"""Readout text per dimension value: labelled lists of correlated tools and prompt values.

The ranked lists come from the per-value correlation operators and hold at most a few rows
per (value, sign), so every label is built by a bounded per-group aggregation; nothing
leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Group of the tools that the reader put in none; it always sorts last.
OTHER_GROUP = "Other actions"

# Text of an empty label cell.
NONE_LABEL = "—"

SIGNS = ("positive", "negative")


def _signed(c: str) -> F.Column:
    """A correlation as signed text with two decimals, e.g. +0.12."""
    return F.format_string("%+.2f", F.col(c))


def _ordered_join(items: F.Column, sep: str) -> F.Column:
    """Join the `text` fields of collected (order..., text) structs in struct order."""
    return F.array_join(F.transform(F.array_sort(items), lambda s: s["text"]), sep)


def tool_labels(top_tools: DataFrame, groups: DataFrame) -> DataFrame:
    """(classification_feature, sign, label), with the reader's (tool_name, tool_group) table, from ranked (classification_feature, sign, rank, tool,
    correlation) rows: 'Group: tool (+r), tool (+r); Group: ...', groups by name with the other
    group last, tools within a group in rank order."""
    grouped = (
        top_tools.where(F.col("sign").isNotNull())
        .join(groups.select(F.col("tool_name").alias("tool"), "tool_group"), "tool", "left")
        .withColumn("tool_group", F.coalesce("tool_group", F.lit(OTHER_GROUP)))
        .groupBy("classification_feature", "sign", "tool_group")
        .agg(
            _ordered_join(
                F.collect_list(F.struct("rank", F.concat("tool", F.lit(" ("), _signed("correlation"), F.lit(")")).alias("text"))), ", "
            ).alias("items")
        )
    )
    part = F.struct(
        (F.col("tool_group") == OTHER_GROUP).alias("other"),
        F.col("tool_group").alias("name"),
        F.concat("tool_group", F.lit(": "), "items").alias("text"),
    )
    return grouped.groupBy("classification_feature", "sign").agg(_ordered_join(F.collect_list(part), "; ").alias("label"))


def prompt_labels(top_prompts: DataFrame) -> DataFrame:
    """(classification_feature, sign, label): 'dimension_value (+r); ...' in rank order."""
    text = F.concat(F.regexp_replace("other_feature", "=", "_"), F.lit(" ("), _signed("correlation"), F.lit(")"))
    return (
        top_prompts.where(F.col("sign").isNotNull())
        .groupBy("classification_feature", "sign")
        .agg(_ordered_join(F.collect_list(F.struct("rank", text.alias("text"))), "; ").alias("label"))
    )


def _by_sign(labels: DataFrame, prefix: str) -> DataFrame:
    """One row per classification_feature with a label column per sign."""
    return (
        labels.groupBy("classification_feature")
        .pivot("sign", list(SIGNS))
        .agg(F.first("label"))
        .select("classification_feature", *[F.col(s).alias(f"{prefix}_{s}") for s in SIGNS])
    )


LABEL_COLUMNS = ("tools_positive", "tools_negative", "prompts_positive", "prompts_negative")


def correlation_labels(values: DataFrame, top_tools: DataFrame, top_prompts: DataFrame, groups: DataFrame) -> DataFrame:
    """(dimension, value, classification_feature, four label columns) for every prompt value in
    `values` (dimension, classification_feature); a value with nothing to list shows NONE_LABEL."""
    tools = _by_sign(tool_labels(top_tools, groups), "tools")
    prompts = _by_sign(prompt_labels(top_prompts), "prompts")
    joined = values.join(tools, "classification_feature", "left").join(prompts, "classification_feature", "left")
    value = F.expr("substring(classification_feature, length(dimension) + 2)")
    return joined.select(
        "dimension",
        value.alias("value"),
        "classification_feature",
        *[F.coalesce(F.col(c), F.lit(NONE_LABEL)).alias(c) for c in LABEL_COLUMNS],
    )


def dimension_report(crosstab: DataFrame, glossary: DataFrame, labels: DataFrame, dims) -> DataFrame:
    """One row per (dimension, value) of the crosstab for `dims`: the glossary description,
    segment counts, success rate and the four correlation labels (NONE_LABEL where absent)."""
    described = glossary.select("dimension", "value", "description", "value_order")
    rows = crosstab.where(F.col("dimension").isin(*dims))
    joined = rows.join(described, ["dimension", "value"], "left").join(
        labels.select("dimension", "value", *LABEL_COLUMNS), ["dimension", "value"], "left"
    )
    return joined.select(
        "dimension",
        "value",
        F.coalesce("description", F.lit(NONE_LABEL)).alias("description"),
        "value_order",
        "dormant",
        "failure",
        "success",
        "total",
        "success_rate",
        *[F.coalesce(F.col(c), F.lit(NONE_LABEL)).alias(c) for c in LABEL_COLUMNS],
    )
