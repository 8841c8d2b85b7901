import numpy as np
import pyarrow as pa

from retainly.llm.text import byte_classes, word_hashes


def words_of(text):
    """Words by the definition: runs of bytes that are not space or \\x09-\\x0D, A-Z lower-cased."""
    data = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        data = data.replace(space, " ")
    return [word for word in data.split(" ") if word]


def test_equal_words_have_equal_hashes_wherever_they_stand(odd_texts):
    hashes, starts = word_hashes(pa.array(odd_texts))
    by_word = {}
    for text, begin, end in zip(odd_texts, starts, starts[1:]):
        words = words_of(text)
        assert len(words) == end - begin
        for word, value in zip(words, hashes[begin:end].tolist()):
            assert by_word.setdefault(word, value) == value
    assert len(set(by_word.values())) == len(by_word)


def test_texts_longer_than_a_chunk_and_slices_of_arrays():
    texts = ["abc " * 900_000, "x" * 3_000_000 + " abc", "abc"]
    hashes, starts = word_hashes(pa.array(["skipped", *texts]).slice(1))
    assert np.diff(starts).tolist() == [900_000, 2, 1]
    assert len(set(hashes.tolist())) == 2 and hashes[-1] == hashes[0] == hashes[-2]


def test_runs_of_byte_classes():
    classes = byte_classes(b"abc", b"!")
    hashes, starts = word_hashes(pa.array(["ab!!c ab", "!!"]), classes=classes)
    assert starts.tolist() == [0, 4, 5]
    assert hashes[0] == hashes[3] and hashes[1] == hashes[4] and len(set(hashes.tolist())) == 3
