"""Profiles of export tables: schema and size, null and distinct counts, numeric ranges, top values.

Each profile reads its table once for all columns: columns are unpivoted into
(column_name, value) rows and aggregated together, rather than one scan per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def table_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, ordinal, column_type, row_count) for every column of every table."""
    parts = []
    for name, df in tables.items():
        columns = F.array(
            *[
                F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("ordinal"), F.lit(f.dataType.simpleString()).alias("column_type"))
                for i, f in enumerate(df.schema.fields, start=1)
            ]
        )
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.inline(columns), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, parts).select("table_name", "column_name", "ordinal", "column_type", "row_count")


def _as_text_rows(df: DataFrame, cols) -> DataFrame:
    """(column_name, value) with every value as text; distinct values stay distinct."""
    return df.select([F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "value")


def null_counts(df: DataFrame, cols=None) -> DataFrame:
    """(column_name, non_null, nulls) in one aggregate over the table."""
    cols = list(cols or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null")) for c in cols])
    return agg.select(F.inline(pairs), "__rows").select(
        "column_name", "non_null", (F.col("__rows") - F.col("non_null")).alias("nulls")
    )


def column_profile(df: DataFrame, cols=None) -> DataFrame:
    """(column_name, non_null, nulls, distinct_count): exact, NULL not counted as a value.

    Distinct values are counted by grouping (column_name, value) once for all columns; the
    partial aggregate absorbs low-cardinality columns before the shuffle.
    """
    cols = list(cols or df.columns)
    distinct = (
        _as_text_rows(df, cols)
        .where(F.col("value").isNotNull())
        .dropDuplicates(["column_name", "value"])
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_count"))
    )
    return (
        null_counts(df, cols)
        .join(distinct, "column_name", "left")
        .select("column_name", "non_null", "nulls", F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"))
    )


def numeric_profile(df: DataFrame) -> DataFrame:
    """(column_name, min, max, mean) of integer and floating columns with any non-NULL value."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    aggs = []
    for c in cols:
        aggs += [
            F.count(F.col(c)).alias(f"{c}__n"),
            F.min(F.col(c)).cast("double").alias(f"{c}__min"),
            F.max(F.col(c)).cast("double").alias(f"{c}__max"),
            F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
        ]
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").alias("n"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
                F.col(f"{c}__mean").alias("mean"),
            )
            for c in cols
        ]
    )
    return stats.select(F.inline(rows)).where(F.col("n") > 0).select("column_name", "min", "max", "mean")


# Hash buckets per column in the first round of top_values.
TOP_VALUE_BUCKETS = 256


def top_values(df: DataFrame, cols, k: int = 8) -> DataFrame:
    """(column_name, rank, value, n, n_groups): the k largest groups per column, NULL a group.

    Ties go to the smaller value, NULL last. A column with many distinct values is not ranked
    in one task: groups are first ranked within hash buckets of their value, keeping k per
    bucket (the overall top k is among them), and only those survivors are ranked per column.
    """
    groups = _as_text_rows(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    n_groups = groups.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_groups"))
    order = (F.col("n").desc(), F.col("value").asc_nulls_last())
    bucket = F.pmod(F.xxhash64("value"), F.lit(TOP_VALUE_BUCKETS))
    in_bucket = Window.partitionBy("column_name", "__bucket").orderBy(*order)
    survivors = groups.withColumn("__bucket", bucket).withColumn("__r", F.row_number().over(in_bucket)).where(F.col("__r") <= k)
    w = Window.partitionBy("column_name").orderBy(*order)
    top = survivors.drop("__bucket", "__r").withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(n_groups, "column_name", "inner").select(
        "column_name", F.col("rank").cast("int"), "value", "n", "n_groups"
    )


def key_cardinality(df: DataFrame, keys, prefix: str = "n_") -> DataFrame:
    """One row: the row count and the exact number of distinct non-NULL values of each key."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_distinct(F.col(c)).alias(name) for name, c in keys.items()])


def approx_column_profile(df: DataFrame, cols=None) -> DataFrame:
    """(column_name, non_null, nulls, approx_distinct) with sketched distinct counts, in one pass.

    The sketch counts a few hundred distinct values exactly and stays well within 5 % beyond.
    """
    cols = list(cols or df.columns)
    texts = {c: F.col(c).cast("string") for c in cols}
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.struct(F.lit(c).alias("column_name"), F.count(F.col(c)).alias("non_null"), F.hll_sketch_estimate(F.hll_sketch_agg(texts[c], 14)).alias("approx_distinct")).alias(f"c{i}") for i, c in enumerate(cols)],
    )
    return stats.select("rows", F.explode(F.array(*[f"c{i}" for i in range(len(cols))])).alias("c")).select(
        "c.column_name", "c.non_null", (F.col("rows") - F.col("c.non_null")).alias("nulls"), F.coalesce("c.approx_distinct", F.lit(0)).alias("approx_distinct")
    )
