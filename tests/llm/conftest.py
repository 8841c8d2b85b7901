import numpy as np
import pytest

# Columns that operators make or use themselves; documents may carry them too.
CLASHING = "size int, shard string, slot int, tokens int, topic string, probability int, quality_score string, toxicity string, severity int, band int, block string"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}"


def documents(spark, texts, ids=None):
    """A documents table of the given texts, with extra columns whose names clash with results."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, text, ["en", "fr", None][i % 3], ["src0", "src1", None][i % 3], len(text or ""), 1, "x", 1, 1, "x", 1, "x", "x", 1, 1, "x") for i, text in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(rng, words, vocabulary=400):
    """Made-up words of letters only."""
    return " ".join(f"w{x}" for x in rng.integers(0, vocabulary, words)).translate(str.maketrans("0123456789", "abcdefghij"))


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, blank, repeated, very long and with unusual characters."""
    rng = np.random.default_rng(3)
    long = sentence(rng, 30_000, 5000)
    return [None, "", " \n\t ", "one", "one", "Two words", "two WORDS", long, long + " end", "é" * 5000, "  \x1c x", "a\x00b c", *(sentence(rng, 60) for _ in range(20))]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    return documents(spark, odd_texts).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
