import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retainly.llm.language_model import BACKOFF_MASS, score_texts
from tests.llm.conftest import documents
from tests.llm.test_text import words_of

END = object()


def expected(texts, held_out):
    """Scores by walking each text token by token over plain dictionaries."""
    tokens = [[*words_of(text), END] for text in texts]
    trained = [t for i, t in enumerate(tokens) if not held_out(i)]
    count = Counter(x for t in trained for x in t)
    pairs = Counter(pair for t in trained for pair in zip([END, *t], t))
    n, types = sum(count.values()), len(count)
    once, twice = (sum(c == k for c in count.values()) for k in (1, 2))
    discount = once / (once + 2 * twice) if once and twice else 0.5
    for t in tokens:
        base = sum(math.log10((count[x] + 1) / (n + types + 1)) for x in t)
        score, state = 0.0, END
        for x in t:
            root = (count[x] - discount if count[x] else discount * types) / n if n else 1.0
            score += math.log10((pairs[state, x] + BACKOFF_MASS * root) / (count[state] + BACKOFF_MASS))
            state = x
        yield len(t), sum(count[x] > 0 for x in t), n, base, score


@pytest.mark.parametrize("held_out", [lambda i: i % 4 == 2, lambda i: i >= 0], ids=["some", "all"])
def test_scores_equal_a_plain_walk(spark, odd_docs, odd_texts, held_out):
    column = (F.col("doc_id") % 4 == 2) if not held_out(0) else F.lit(True)
    found = {row.doc_id: row for row in score_texts(odd_docs, column).collect()}
    assert len(found) == len(odd_texts)
    for i, (n_tokens, n_known, train, base, score) in enumerate(expected(odd_texts, held_out)):
        row = found[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held_out(i), n_tokens, n_known, train)
        assert row.base_score == pytest.approx(base, rel=1e-9) and row.score == pytest.approx(score, rel=1e-9, abs=1e-9)


def test_empty_table_and_repeated_rows(spark, no_docs):
    assert score_texts(no_docs, F.lit(False)).collect() == []
    rows = score_texts(documents(spark, ["a b", "a b"], ids=[1, 1]), F.lit(False)).collect()
    assert len(rows) == 2 and rows[0].train_tokens == 6 and rows[0] == rows[1]
