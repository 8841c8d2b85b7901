import hashlib

from retainly.llm.fingerprint import combine, encoded, fingerprint_texts, likeness, vectors
from tests.llm.conftest import documents


def mark(text):
    return encoded(*vectors([text]))[0]


def test_order_of_lines_insertion_and_deletion():
    assert mark("a b\nc d\ne") == mark("e\na b\nc d")
    assert mark("a b\nc d") != mark("a b\nc d\nc d") != mark("a b\nc d\nc e")
    assert combine(mark("a b\nc d"), mark("e f g")) == mark("a b\ne f g\nc d")
    assert combine(mark("a b\nc d\nc d"), mark("c d"), delete=True) == mark("a b\nc d")
    assert combine(mark("x y"), mark("")) == mark("x y")


def test_likeness_of_texts_that_repeat_one_word_very_often():
    exact, counts = vectors(["x " * 30_000, "x " * 40_000])
    assert likeness((exact[:1], counts[:1]), (exact[1:], counts[1:]))[0] > 0.99


def test_edits_and_successors_over_many_ranges(spark, odd_docs, odd_texts):
    texts = [text or "" for text in odd_texts]
    found = {row.doc_id: row for row in fingerprint_texts(odd_docs).collect()}
    assert sorted(found) == list(range(len(texts)))
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[(i + 1) % len(texts)][:half]
        row = found[i]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == mark(text) and row.edited_fingerprint == mark(edited)
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
    assert all(found[i].near_edited > found[i].near_next for i in range(12, len(texts) - 1))


def test_one_row_repeated_ids_and_no_rows(spark, no_docs):
    (row,) = fingerprint_texts(documents(spark, ["abcd"])).collect()
    assert row.edited_sha256 == hashlib.sha256(b"abab").hexdigest() and row.near_next == 1
    assert len(fingerprint_texts(documents(spark, ["b", "a", None], ids=[1, 1, 1])).collect()) == 3
    assert fingerprint_texts(no_docs).collect() == []
