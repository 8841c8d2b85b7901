"""Connected components of a link table by contraction, and comparisons of all pairs of a group by blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainly.sources.io import written


def _order(node: str, turn: int) -> Column:
    """Even turns prefer small ids, which settles stars at once; odd turns a random order, which halves chains."""
    return F.xxhash64(F.lit(turn), node) if turn % 2 else F.col(node)


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of an undirected link table; component is its smallest node.

    Each turn points every node at its first neighbour in that turn's order, replaces the ends
    of all links by the nodes they point at and drops links that became loops, until none is
    left. Links and labels stay distributed; the driver only learns whether any link is left.
    """
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    links = written(links.unionByName(links.selectExpr("b AS a", "a AS b")).distinct(), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        turn = len(steps)
        step = links.groupBy("a").agg(F.min_by("b", _order("b", turn)).alias("b"))
        step = step.select(F.col("a").alias("node"), F.when(_order("b", turn) < _order("a", turn), F.col("b")).otherwise(F.col("a")).alias("to"))
        steps.append(written(step, "pointers"))
        links = (
            links.join(steps[-1].selectExpr("node AS a", "to AS a2"), "a")
            .join(steps[-1].selectExpr("node AS b", "to AS b2"), "b")
            .where("a2 != b2")
            .selectExpr("a2 AS a", "b2 AS b")
            .distinct()
        )
        links = written(links, "links")
    if not steps:
        return links.selectExpr("a AS node", "b AS component")
    # A node that another one points at and that kept links was pointed on in the next turn.
    labels = steps.pop()
    while steps:
        ahead = labels.selectExpr("node AS to", "to AS end")
        labels = written(steps.pop().join(ahead, "to", "left").select("node", F.coalesce("end", "to").alias("to")), "labels")
    smallest = labels.groupBy("to").agg(F.min("node").alias("component"))
    return labels.join(smallest, "to").select("node", "component")


def paired_blocks(members: DataFrame, keys: list[str], node: str) -> DataFrame:
    """Rows dealt so that every two members of a group meet in one task, however large the group is.

    members has a column blocks: the number of blocks its group is cut into. Each row is repeated
    for every block its own one is compared with; (*keys, one, other) names the comparison, and
    block the row's side in it. Rows of one comparison follow each other.
    """
    members = members.withColumn("block", F.pmod(F.xxhash64(node), "blocks").cast("int")).withColumn("against", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
    members = members.withColumns({"one": F.least("block", "against"), "other": F.greatest("block", "against")}).drop("blocks", "against")
    return members.repartition(*keys, "one", "other").sortWithinPartitions(*keys, "one", "other", node)


def spanning_links(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Ends of links that join all that a symmetric matrix of links joins: fewer than it has rows."""
    ahead, a, b = linked.any(1), [], []
    while ahead.any():
        found = [int(ahead.argmax())]
        ahead[found] = False
        while found:
            at = found.pop()
            new = np.flatnonzero(linked[at] & ahead).tolist()
            ahead[new] = False
            a += [at] * len(new)
            b += new
            found += new
    return a, b
