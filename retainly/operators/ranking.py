"""Top-k rankings. Every ranking breaks ties by name, ascending."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list, by: list | None = None, rank: str = "rank") -> DataFrame:
    """The first k rows in `order`, within each `by` group when given, numbered 1..k.

    Without groups this plans as a TakeOrderedAndProject; with groups the rank filter lets
    Spark apply a per-group limit before the window's shuffle completes.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    if not by:
        limited = df.orderBy(*order).limit(k)
        return limited.withColumn(rank, F.row_number().over(w).cast("int")).select(rank, *df.columns)
    return (
        df.withColumn(rank, F.row_number().over(w).cast("int"))
        .where(F.col(rank) <= k)
        .select(*by, rank, *[c for c in df.columns if c not in by])
    )
