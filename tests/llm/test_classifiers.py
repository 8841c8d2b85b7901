import numpy as np
import pyarrow as pa
import pytest

from retainly.llm import quality, toxicity
from tests.llm.conftest import documents, sentence


@pytest.fixture(scope="module")
def marked(spark):
    """Texts made up for the test: a third is shouted junk, another third holds words of abuse."""
    rng = np.random.default_rng(12)
    texts, labels = [], []
    for i in range(900):
        text = sentence(rng, 40 + i % 50)
        if i % 3 == 1:
            text = " ".join(word.upper() + "!!" for word in text.split())
        if i % 3 == 2:
            words = text.split()
            for at in rng.integers(0, len(words), 1 + i % 7):
                words[at] = ["fool", "Scum", "trash,"][at % 3]
            text = " ".join(words)
        texts.append(text)
        labels.append((i, int(i % 3 != 1), int(i % 3 == 2)))
    labels += [(5000, 1, None), (3, None, None)]
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_quality(spark, marked, odd_docs, no_docs):
    docs, labels = marked
    model = quality.train(docs, labels, labels["doc_id"] % 2 == 0)
    rows = quality.with_quality(docs, model).where("doc_id % 2 = 1").select("doc_id", "quality_score").collect()
    assert np.mean([(row.quality_score >= 0.5) == (row.doc_id % 3 != 1) for row in rows]) > 0.97
    odd = quality.with_quality(odd_docs, model)
    assert odd.columns.count("quality_score") == 1 and set(odd.columns) == set(odd_docs.columns)
    assert all(0 <= row.quality_score <= 1 for row in odd.collect())
    assert quality.with_quality(no_docs, model).collect() == []


def test_held_out_toxicity_and_severity(spark, marked, odd_docs):
    docs, labels = marked
    model = toxicity.train(docs, labels, labels["doc_id"] % 2 == 0)
    rows = toxicity.with_toxicity(docs, model).where("doc_id % 2 = 1").select("doc_id", "toxicity", "severity").collect()
    assert np.mean([(row.toxicity >= 0.5) == (row.doc_id % 3 == 2) for row in rows]) > 0.97
    mild, severe = ([row.severity for row in rows if row.doc_id % 3 == 2 and row.doc_id % 7 == k] for k in (0, 6))
    assert np.mean(severe) > np.mean(mild) + 0.5
    assert (np.diff(model.thresholds) > 0).all()
    assert all(0 <= row.toxicity <= 1 and row.toxicity <= row.severity <= 3 for row in toxicity.with_toxicity(odd_docs, model).collect())


def test_without_labels_scores_are_constant(spark, odd_docs, marked):
    none = marked[1].where("false")
    assert {row.quality_score for row in quality.with_quality(odd_docs, quality.train(odd_docs, none)).collect()} == {0.5}
    assert len({row.toxicity for row in toxicity.with_toxicity(odd_docs, toxicity.train(odd_docs, none)).collect()}) == 1


def test_thresholds_reach_the_share_of_each_grade():
    grades = np.random.default_rng(4).choice(4, 2000, p=[0.6, 0.2, 0.15, 0.05])
    nothing = np.zeros(0, np.int64)
    weights, thresholds = toxicity.ordinal_fit(nothing, nothing, 0, grades)
    found = toxicity.SeverityModel(np.zeros(0, np.uint64), weights, thresholds).at_least(pa.array(["any text"]))[0]
    assert found == pytest.approx([(grades >= k).mean() for k in (1, 2, 3)], abs=0.01)
