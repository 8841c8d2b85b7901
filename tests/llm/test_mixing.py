import numpy as np
import pytest
from pyspark.sql import functions as F

from retainly.llm.mixing import mix, reachable, rake
from tests.llm.conftest import documents, sentence


def test_raking_meets_all_margins():
    tokens = np.random.default_rng(1).integers(50, 100, (3, 4, 2)).astype(float)
    targets = [np.array([0.5, 0.3, 0.2]), np.full(4, 0.25), np.array([0.4, 0.6])]
    drawn = rake(tokens, targets, share=0.5) * tokens
    for axis, target in enumerate(targets):
        sums = drawn.sum(tuple(i for i in range(3) if i != axis))
        assert sums / tokens.sum() == pytest.approx(0.5 * target, rel=1e-4)


def test_a_rare_value_is_kept_whole():
    chances = rake(np.array([[5.0], [1000.0]]), [np.array([0.5, 0.5]), np.array([1.0])], share=0.8)
    assert chances[0, 0] == 1 and chances[1, 0] < 1


def test_less_is_drawn_where_a_value_is_too_rare_for_its_target():
    tokens = np.array([[50.0, 50.0], [450.0, 450.0]])
    drawn = reachable(tokens, [np.array([0.3, 0.7]), np.array([0.5, 0.5])], share=0.7) * tokens
    assert drawn.sum() == pytest.approx(1000 / 3, rel=0.02)
    assert drawn[0].sum() / drawn.sum() == pytest.approx(0.3, abs=0.005)


def test_every_large_source_is_lowered(spark):
    rng = np.random.default_rng(3)
    docs = documents(spark, [sentence(rng, 30) for _ in range(6000)])
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 2 == 0, "src7").otherwise(F.concat(F.lit("src"), F.col("doc_id") % 20)))
    rows = mix(docs, {"source": 0.5}).collect()
    # src7 holds 0.55 of the tokens and nine others 0.05 each.
    expected = 0.55**0.5 / (0.55**0.5 + 9 * 0.05**0.5)
    assert sum(row.tokens for row in rows if row.source == "src7") / sum(row.tokens for row in rows) == pytest.approx(expected, abs=0.03)


def test_drawn_documents_reach_the_shares(spark, odd_docs, no_docs):
    rng = np.random.default_rng(2)
    docs = documents(spark, [sentence(rng, 30) for _ in range(6000)])
    rows = mix(docs, {"source": {"src0": 0.5}, "lang": {"en": 0.4}}, share=0.5).collect()
    total = sum(row.tokens for row in rows)
    assert total == pytest.approx(0.5 * 31 * 6000, rel=0.1)
    assert sum(row.tokens for row in rows if row.lang == "en") / total == pytest.approx(0.45, abs=0.06)
    kept = {row.doc_id for row in mix(odd_docs, share=1.0, targets={"topic": {}}).collect()}
    assert len(kept) == odd_docs.count()
    assert mix(no_docs).collect() == []


def test_a_corpus_that_meets_its_targets_is_kept_whole(spark):
    docs = documents(spark, ["two words"] * 600).withColumn("source", F.concat(F.lit("src"), F.col("doc_id") % 4))
    assert mix(docs, {"source": {f"src{i}": 0.25 for i in range(4)}}).count() == 600
    assert mix(docs, {"source": 1.0}).count() == 600
