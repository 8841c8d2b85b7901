"""Readout labels and the dimension report, on small hand-built rankings."""

import pytest

from retainly.operators import readout as RO

TOP_TOOLS = "dimension string, classification_feature string, sign string, rank int, tool string, correlation double"
TOP_PROMPTS = "dimension string, classification_feature string, sign string, rank int, other_feature string, correlation double"


@pytest.fixture(scope="module")
def groups(spark):
    """Made-up grouping of a few tools."""
    rows = [("plan_day", "Planning"), ("move_card", "Planning"), ("say_hello", "Chatting"), ("draw_map", "Drawing")]
    return spark.createDataFrame(rows, "tool_name string, tool_group string")


def test_tool_labels_group_and_order(spark, groups):
    rows = [
        ("d", "d=a", "positive", 1, "zz_custom", 0.31),
        ("d", "d=a", "positive", 2, "plan_day", 0.2),
        ("d", "d=a", "positive", 3, "say_hello", 0.125),
        ("d", "d=a", "positive", 4, "move_card", 0.06),
        ("d", "d=a", "negative", 1, "draw_map", -0.5),
        # A value with no partner in the ranking comes as a row of NULLs and adds nothing.
        ("d", "d=b", None, None, None, None),
    ]
    got = {(r.classification_feature, r.sign): r.label for r in RO.tool_labels(spark.createDataFrame(rows, TOP_TOOLS), groups).collect()}
    assert got == {
        ("d=a", "positive"): "Chatting: say_hello (+0.13); Planning: plan_day (+0.20), move_card (+0.06); Other actions: zz_custom (+0.31)",
        ("d=a", "negative"): "Drawing: draw_map (-0.50)",
    }


def test_prompt_labels_replace_equals_and_keep_rank_order(spark):
    rows = [
        ("d", "d=a", "negative", 2, "e=y", -0.07),
        ("d", "d=a", "negative", 1, "e=x", -0.4),
        ("d", "d=b", None, None, None, None),
    ]
    got = RO.prompt_labels(spark.createDataFrame(rows, TOP_PROMPTS)).collect()
    assert [(r.classification_feature, r.sign, r.label) for r in got] == [("d=a", "negative", "e_x (-0.40); e_y (-0.07)")]


def test_correlation_labels_cover_every_value(spark, groups):
    values = spark.createDataFrame([("d", "d=a"), ("d", "d=b"), ("dim_two", "dim_two=x=y")], "dimension string, classification_feature string")
    tools = spark.createDataFrame([("d", "d=a", "positive", 1, "draw_map", 0.1)], TOP_TOOLS)
    prompts = spark.createDataFrame(
        [("d", "d=a", "negative", 1, "dim_two=x=y", -0.2), ("d", "d=b", None, None, None, None)], TOP_PROMPTS
    )
    got = {r.classification_feature: r for r in RO.correlation_labels(values, tools, prompts, groups).collect()}
    assert set(got) == {"d=a", "d=b", "dim_two=x=y"}
    a = got["d=a"]
    assert (a.value, a.tools_positive, a.tools_negative, a.prompts_positive, a.prompts_negative) == (
        "a", "Drawing: draw_map (+0.10)", "—", "—", "dim_two_x_y (-0.20)",
    )
    assert got["dim_two=x=y"].value == "x=y"
    assert all(getattr(got["d=b"], c) == "—" for c in RO.LABEL_COLUMNS)


def test_dimension_report_joins_counts_descriptions_and_labels(spark):
    crosstab = spark.createDataFrame(
        [("d", "a", 1, 2, 3, 0, 6, 0.5), ("d", "Unknown", 0, 1, 0, 0, 1, 0.0), ("other", "z", 1, 0, 0, 0, 1, 0.0)],
        "dimension string, value string, dormant bigint, failure bigint, success bigint, unknown bigint, total bigint, success_rate double",
    )
    glossary = spark.createDataFrame([("d", "a", 1, "The a value.")], "dimension string, value string, value_order int, description string")
    labels = spark.createDataFrame(
        [("d", "a", "d=a", "T+", "T-", "P+", "P-")],
        "dimension string, value string, classification_feature string, tools_positive string, tools_negative string, prompts_positive string, prompts_negative string",
    )
    got = {r.value: r for r in RO.dimension_report(crosstab, glossary, labels, ["d"]).collect()}
    assert set(got) == {"a", "Unknown"}
    a = got["a"]
    assert (a.description, a.value_order, a.success, a.total, a.success_rate, a.tools_positive, a.prompts_negative) == (
        "The a value.", 1, 3, 6, 0.5, "T+", "P-",
    )
    u = got["Unknown"]
    assert u.description == "—" and u.value_order is None and u.tools_positive == "—"
