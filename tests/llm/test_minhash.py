import numpy as np

from retainly.llm.minhash import near_duplicates, super_minhash
from tests.llm.conftest import documents, sentence
from tests.llm.test_text import words_of


def expected_groups(texts):
    """Component of every text by comparing all pairs of full shingle sets."""
    sets = []
    for text in texts:
        words = words_of(text)
        sets.append({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if x == old else x for x in group]
    return [len(s) for s in sets], group


def check(spark, texts):
    found = {row.doc_id: row for row in near_duplicates(documents(spark, texts), width=2).collect()}
    sizes, groups = expected_groups(texts)
    assert len(found) == len(texts)
    assert [found[i].n_shingles for i in range(len(texts))] == sizes
    assert [found[i].component_id for i in range(len(texts))] == groups
    assert all(found[i].kept == (groups[i] == i) for i in range(len(texts)))


def test_groups_equal_a_comparison_of_all_pairs(spark, odd_texts):
    rng = np.random.default_rng(1)
    texts = list(odd_texts)
    for _ in range(12):
        words = sentence(rng, 80).split()
        for edits in (0, 1, 3, 5, 9, 20):
            copy = list(words)
            for at in rng.integers(0, len(copy), edits):
                copy[at] = f"new{rng.integers(1000)}"
            texts.append(" ".join(copy))
    check(spark, [texts[i] for i in rng.permutation(len(texts))])


def test_a_large_group_whose_members_are_alike_only_through_one_text(spark):
    rng = np.random.default_rng(2)
    words = sentence(rng, 120, 10_000).split()
    texts = []
    for _ in range(700):
        copy = list(words)
        for at in rng.choice(len(copy), 6, replace=False):
            copy[at] = f"new{rng.integers(100_000)}"
        texts.append(" ".join(copy))
    texts.insert(650, " ".join(words))
    found = near_duplicates(documents(spark, texts), width=2).collect()
    assert {row.component_id for row in found} == {0}


def test_links_among_many_texts_that_are_almost_alike_enough(spark):
    rng = np.random.default_rng(6)
    words = sentence(rng, 200, 10_000).split()
    texts = []
    for _ in range(300):
        places = rng.permutation(len(words))
        for own in (places[2:7], places[7:12]):
            copy = list(words)
            for at in (*places[:2], *own):
                copy[at] = f"new{at}x{len(texts) if at in own else len(texts) // 2}"
            texts.append(" ".join(copy))
    check(spark, texts)


def test_copies_that_never_meet_the_original_in_a_chunk_are_joined(spark):
    rng = np.random.default_rng(4)
    words = sentence(rng, 120, 10_000).split()
    texts = [" ".join(words)]
    for _ in range(9000):
        copy = list(words)
        for at in rng.choice(len(copy), 6, replace=False):
            copy[at] = f"new{rng.integers(10_000_000)}"
        texts.append(" ".join(copy))
    sets = [set(zip(text.split(), text.split()[1:])) for text in texts]
    near = [i for i, x in enumerate(sets) if 100 * len(x & sets[0]) >= 80 * len(x | sets[0])]
    found = {row.doc_id: row.component_id for row in near_duplicates(documents(spark, texts), width=2).collect()}
    assert len(near) > 8000 and sum(found[i] != 0 for i in near) == 0


def test_shingles_have_five_words_unless_told_otherwise(spark):
    words = sentence(np.random.default_rng(7), 200, 10_000).split()
    docs = documents(spark, [" ".join(words), " ".join("other" + str(i) if i % 20 == 10 else word for i, word in enumerate(words))])
    assert {row.component_id for row in near_duplicates(docs).collect()} == {0, 1}
    assert {row.component_id for row in near_duplicates(docs, width=2).collect()} == {0}


def test_repeated_ids_and_empty_table(spark, no_docs):
    twice = near_duplicates(documents(spark, ["a b c", "a b c", None], ids=[4, 4, 4])).collect()
    assert [row.component_id for row in twice] == [4, 4, 4]
    assert near_duplicates(no_docs).collect() == []


def test_signatures_estimate_likeness_of_small_and_large_sets():
    rng = np.random.default_rng(0)
    for size in (9, 90, 900):
        gaps = []
        for _ in range(60):
            x = rng.integers(0, 2**63, size * 10 // 9, dtype=np.uint64)
            shared = size - size // 9
            a, b = x[:size], x[size // 9 :]
            gaps.append((super_minhash(a) == super_minhash(b)).mean() - (size - size // 9) / len(x))
            assert shared > 0
        assert abs(np.mean(gaps)) < 0.03
