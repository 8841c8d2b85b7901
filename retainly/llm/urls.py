"""URL filter: written rules first, then the likelihood ratio of two character models.

The URLs that a rule allows and those that a rule blocks each train a smoothed variable-order
Markov model over characters. A URL without a rule is judged by the difference of its two
log-likelihoods per character. The threshold is calibrated on the URLs with a rule: it divides
the distance between both classes' mean differences in proportion to their spreads.

Everything is DataFrame expressions. Characters are mapped to at most SYMBOLS symbols, so a
model over three of them has at most SYMBOLS ** 3 entries however many URLs are read; that is
what makes it safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.sources.io import written

#: Verdict per host and path prefix. A rule holds for its host and all subdomains; the longest that fits wins.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_MARKS = ":/.-_?=&%#+~@"
#: Letters, one symbol for all digits, the marks above, one for any other character and one for the start.
SYMBOLS = len(_LETTERS) + 1 + len(_MARKS) + 2
#: Strength of the shorter context's distribution against the counts of a longer one.
SMOOTHING = 4.0


def lower_ascii(text: Column) -> Column:
    return F.translate(text, _LETTERS.upper(), _LETTERS)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path up to ? or #; both empty for null and for text without ://."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"^(?s).*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rest = rule.partition("/")
        fits.append(F.when(((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _grams(url: Column) -> Column:
    """Every character with the two before it, as three symbols; ^ stands before the start."""
    plain = F.regexp_replace(F.regexp_replace(lower_ascii(F.coalesce(url, F.lit(""))), r"[0-9]", "0"), r"(?s)[^a-z0:/.\-_?=&%#+~@]", "*")
    before = lambda signs, i, n: F.when(i >= n, F.get(signs, i - n)).otherwise("^")
    # The outer transform names the split text, so that it is split once and not for each character.
    grams = F.transform(F.array(F.split(plain, "")), lambda signs: F.transform(signs, lambda sign, i: F.concat(before(signs, i, 2), before(signs, i, 1), sign)))
    return F.when(plain != "", grams[0]).otherwise(F.array().cast("array<string>"))


def log_ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio) from (gram, allowed, blocked) counts: log of the allowed over the blocked model's probability.

    The probability of a symbol after two others is interpolated with that after one, that with
    the plain frequency, and that with the uniform distribution. Grams that occur in neither
    class get their ratio from the shorter contexts, so all combinations of seen parts are listed.
    """
    tables = {}
    for length in (1, 2, 3):
        tables[length] = grams.groupBy(F.substring("gram", 4 - length, length).alias(f"g{length}")).agg(F.sum("allowed").alias(f"a{length}"), F.sum("blocked").alias(f"b{length}"))
        if length > 1:
            context = tables[length].groupBy(F.substring(f"g{length}", 1, length - 1).alias(f"c{length}")).agg(F.sum(f"a{length}").alias(f"ca{length}"), F.sum(f"b{length}").alias(f"cb{length}"))
            tables[length] = tables[length].withColumn(f"c{length}", F.substring(f"g{length}", 1, length - 1)).join(F.broadcast(context), f"c{length}")
    totals = tables[1].agg(F.coalesce(F.sum("a1"), F.lit(0)), F.coalesce(F.sum("b1"), F.lit(0))).first()
    joined = tables[3].withColumn("g2", F.substring("g3", 2, 2)).join(F.broadcast(tables[2]), "g2").withColumn("g1", F.substring("g3", 3, 1))
    joined = joined.join(F.broadcast(tables[1]), "g1").withColumns({"ca1": F.lit(totals[0]), "cb1": F.lit(totals[1])})
    chance = {}
    for side in "ab":
        chance[side] = F.lit(1.0 / SYMBOLS)
        for length in (1, 2, 3):
            chance[side] = (F.col(f"{side}{length}") + SMOOTHING * chance[side]) / (F.col(f"c{side}{length}") + SMOOTHING)
    return joined.select(F.col("g3").alias("gram"), F.log(chance["a"] / chance["b"]).alias("ratio"))


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, ratio) for every row of pages (page_id, url, ...).

    verdict is the rule's; without one it is allow where ratio, the log-likelihood difference
    per character less the threshold, is above 0. A null or empty URL tells nothing and is
    blocked. If no URL has a rule, or all rules say the same, both models are equal and every
    other URL is blocked. Repeated rows stay. An empty table gives an empty result. Other columns are ignored.
    """
    url = F.col("url").cast("string")
    host, path = host_and_path(url)
    rows = pages.select("page_id", url.alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("row", F.monotonically_increasing_id())
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items())) if rules else F.lit(None).cast("string")
    rows = rows.withColumn("by_rule", by_rule)
    spelled = rows.select("row", "page_id", "host", "path", "rule", "by_rule", F.explode_outer(_grams(F.col("url"))).alias("gram"))

    seen = spelled.where("gram IS NOT NULL").groupBy("gram").agg(F.count_if(F.col("by_rule") == "allow").alias("allowed"), F.count_if(F.col("by_rule") == "block").alias("blocked"))
    ratios = written(log_ratios(written(seen, "url_grams")), "url_ratios")
    judged = spelled.join(F.broadcast(ratios), "gram", "left").groupBy("row", "page_id", "host", "path", "rule", "by_rule").agg(F.avg("ratio").alias("ratio"))
    judged = written(judged, "url_scores")

    classes = judged.agg(*(f(F.when(F.col("by_rule") == side, F.col("ratio"))).alias(f"{name}_{side}") for side in ("allow", "block") for name, f in (("mean", F.avg), ("spread", F.stddev_pop)))).first()
    spread = (classes.spread_allow or 0.0) + (classes.spread_block or 0.0)
    means = classes.mean_allow or 0.0, classes.mean_block or 0.0
    threshold = (means[0] * (classes.spread_block or 0.0) + means[1] * (classes.spread_allow or 0.0)) / spread if spread else sum(means) / 2
    ratio = F.col("ratio") - threshold
    verdict = F.coalesce("by_rule", F.when(ratio > 0, "allow").otherwise("block"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), ratio.alias("ratio"))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
