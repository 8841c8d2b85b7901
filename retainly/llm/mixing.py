"""Mixing of documents to target token shares by iterative proportional fitting.

Every document belongs to a cell: its source, its language and its topic. Raking scales the
cells' token weights to the target shares of one margin after another until all margins hold.
The weights are probabilities: documents are drawn with that of their cell, by a hash of the id,
so a draw can be repeated and needs no shuffle.

Sources get their targets from the corpus: their token shares are tempered, which lowers large
sources and raises small ones. Rare sources are pooled and count as one, so the number of cells is
bounded however many sources there are. Where a value has too few tokens for its target, fewer
tokens are drawn in all, until every target can be reached.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.scoring import with_scores
from retainly.llm.text import word_hashes
from retainly.sources.io import written

OTHER = "other"
TOPICS = 8
SEED = 5
#: Largest part of all tokens to draw, and the smallest one that it is lowered to for rare values.
SHARE, LEAST_SHARE = 1.0, 0.1
#: Values with a smaller part of all tokens are pooled where targets come from the corpus.
RARE = 0.01
#: Target token shares per margin. What a margin leaves over goes to all values it does not name.
#: A number instead is the power that the values' own token shares are raised to: 0 for equal
#: targets, 1 for the shares they have.
TARGETS = {
    "source": 0.5,
    "lang": {"en": 0.58, "fr": 0.15, "de": 0.15, "es": 0.12},
    "topic": {str(topic): 1 / TOPICS for topic in range(TOPICS)},
}


def sizes_and_topics(texts) -> dict[str, np.ndarray]:
    """Tokens (words and one end) and topic of each text.

    The topic is drawn from the word with the smallest hash. Two texts share that word with a
    probability equal to the likeness of their vocabularies, so similar texts get one topic.
    """
    hashes, starts = word_hashes(texts)
    counts = np.diff(starts)
    smallest = np.zeros(len(counts), np.uint64)
    if len(hashes):
        smallest[counts > 0] = np.minimum.reduceat(hashes, starts[:-1][counts > 0])
    return {"tokens": counts + 1, "topic": (smallest >> np.uint64(7)) % np.uint64(TOPICS)}


def rake(tokens: np.ndarray, targets: list[np.ndarray], share: float = SHARE, rounds: int = 1000, tolerance: float = 1e-6) -> np.ndarray:
    """Probability per cell to draw `share` of all tokens with the target shares on every axis.

    No probability exceeds 1. A value with fewer tokens than its target is kept whole, and the
    others stay at their targets; the same holds where targets contradict each other.
    """
    chances = np.where(tokens > 0, share, 0.0)
    for _ in range(rounds):
        before = chances
        for axis, target in enumerate(targets):
            others = tuple(i for i in range(tokens.ndim) if i != axis)
            sums = (chances * tokens).sum(others)
            factor = np.divide(share * tokens.sum() * target, sums, out=np.ones_like(sums), where=sums > 0)
            chances = np.minimum(1.0, chances * np.expand_dims(factor, others))
        if np.abs(chances - before).max() < tolerance:
            break
    return chances


def reachable(tokens: np.ndarray, targets: list[np.ndarray], share: float = SHARE) -> np.ndarray:
    """Probability per cell for the largest part of all tokens, up to `share`, that meets the targets.

    Targets of values without tokens go to the others of their margin. What even LEAST_SHARE does
    not meet, because targets contradict each other or a value is too rare, does not lower the part.
    """
    axes = [tuple(i for i in range(tokens.ndim) if i != axis) for axis in range(tokens.ndim)]
    present = [np.where(tokens.sum(others) > 0, target, 0.0) for others, target in zip(axes, targets)]
    targets = [target / (target.sum() or 1.0) for target in present]

    def drawn(part: float) -> tuple[np.ndarray, float]:
        chances = rake(tokens, targets, part)
        total = part * tokens.sum() or 1.0
        return chances, max(np.abs((chances * tokens).sum(others) / total - target).max() for others, target in zip(axes, targets))

    chances, gap = drawn(share)
    low, high = min(LEAST_SHARE, share), share
    least, unavoidable = drawn(low)
    if gap <= unavoidable + 1e-3:
        return chances
    while high - low > 1e-3:
        middle = (low + high) / 2
        chances, gap = drawn(middle)
        if gap <= unavoidable + 1e-3:
            low, least = middle, chances
        else:
            high = middle
    return least


def tempered(counted: DataFrame, margin: str, power: float) -> dict[str, float]:
    """Targets for the values of a margin that are not rare; the rest is left to all others, as if they were one value."""
    sums = counted.groupBy(F.col(margin).cast("string").alias("value")).agg(F.sum("tokens").alias("tokens"))
    total = sums.agg(F.sum("tokens")).first()[0] or 0
    named = {row.value: row.tokens / total for row in sums.where((F.col("tokens") >= RARE * total) & F.col("value").isNotNull()).orderBy("value").collect()}
    pooled = 1 - sum(named.values())
    weights = {value: part**power for value, part in named.items()}
    norm = sum(weights.values()) + (pooled**power if pooled > 1e-9 else 0.0)
    return {value: weight / norm for value, weight in weights.items()}


def cell(margin: str, named: list[str]) -> Column:
    """Place of a margin's value among the named ones; all others, and null, come last."""
    places = [F.when(F.col(margin).cast("string") == name, F.lit(place)) for place, name in enumerate(named)]
    return F.coalesce(*places, F.lit(len(named)))


def mix(docs: DataFrame, targets: dict[str, dict[str, float] | float] = TARGETS, share: float = SHARE) -> DataFrame:
    """The drawn rows of docs, with tokens, topic and the probability they were drawn with.

    docs needs doc_id, text and the columns named in targets, of which topic is made here. No
    document is repeated. Null texts weigh one token. Rows that share a doc_id are drawn
    together. Columns tokens, topic and probability of docs are replaced. A corpus that meets the
    targets is kept whole, and an empty table gives an empty result.
    """
    sized = with_scores(docs, sizes_and_topics, ["tokens", "topic"])
    sized = sized.withColumns({"tokens": F.col("tokens").cast("long"), "topic": F.col("topic").cast("int")})
    counted = written(sized.groupBy(*targets).agg(F.sum("tokens").alias("tokens")), "margin_tokens")
    targets = {margin: shares if isinstance(shares, dict) else tempered(counted, margin, shares) for margin, shares in targets.items()}
    named = {margin: list(shares) for margin, shares in targets.items()}
    cells = [cell(margin, names).alias(f"cell{i}") for i, (margin, names) in enumerate(named.items())]
    tokens = np.zeros([len(names) + 1 for names in named.values()])
    for *place, total in counted.groupBy(*cells).agg(F.sum("tokens")).collect():  # one row per combination of targets
        tokens[tuple(place)] = total
    chances = reachable(tokens, [np.array([*shares.values(), max(0.0, 1 - sum(shares.values()))]) for shares in targets.values()], share).ravel()

    at = F.lit(0)
    for size, (margin, names) in zip(tokens.shape, named.items()):
        at = at * size + cell(margin, names)
    # Whatever raking leaves just below 1 for a corpus that meets its targets is kept whole.
    chances = np.where(chances > 1 - 1e-6, 1.0, chances)
    drawn = F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(1 << 52)) / float(1 << 52)
    return sized.withColumn("probability", F.element_at(F.lit(chances.tolist()), at + 1)).where(drawn < F.col("probability"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents drawn for the target mix of sources, languages and topics."""
    return mix(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "source", "lang", "topic", "tokens", "probability")
