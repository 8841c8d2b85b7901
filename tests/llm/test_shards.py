import numpy as np

from retainly.llm.shards import shard_documents
from tests.llm.conftest import documents, sentence


def check_slots(rows, shards):
    by_shard = {}
    for row in rows:
        assert 0 <= row.shard < shards
        by_shard.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())


def test_even_shards_with_a_third_of_the_rows_equal(spark):
    rng = np.random.default_rng(5)
    texts = [sentence(rng, 20) for _ in range(2000)] + ["the same text in a large group of copies, over and over again"] * 1000
    rows = shard_documents(documents(spark, texts), 7).collect()
    check_slots(rows, 7)
    assert len(rows) == 3000
    size = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert sum(size) == sum(len(text) + 1 for text in texts)
    assert size.max() - size.min() < 0.06 * size.mean()


def test_small_groups_of_equal_texts_stay_together(spark):
    rng = np.random.default_rng(6)
    texts = [sentence(rng, 10) for _ in range(2500)] * 2
    shards = {}
    for row in shard_documents(documents(spark, texts), 4).collect():
        shards.setdefault(row.text, set()).add(row.shard)
    assert all(len(found) == 1 for found in shards.values())


def test_odd_rows_keep_their_columns(spark, odd_docs, odd_texts, no_docs):
    rows = shard_documents(odd_docs, 5).collect()
    check_slots(rows, 5)
    assert sorted(row.doc_id for row in rows) == list(range(len(odd_texts)))
    assert all(row.size == len((row.text or "").encode()) + 1 and row.topic == "x" for row in rows)
    assert shard_documents(no_docs, 5).collect() == []
    check_slots(shard_documents(documents(spark, ["a", "a"], ids=[3, 3]), 5).collect(), 5)
