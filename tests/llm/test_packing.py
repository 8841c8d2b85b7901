import os
import zlib
from collections import Counter

import numpy as np
import pytest

from retainly.llm.packing import pack_documents, plan


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_piece_is_placed_once_without_gaps(spark, odd_docs, odd_texts, tokenizer, no_docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    rows = pack_documents(odd_docs, tokenizer, sequence=256, with_ids=True).collect()
    for doc_id, text in enumerate(odd_texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((row for row in rows if row.doc_id == doc_id), key=lambda row: row.piece)
        assert [x for row in pieces for x in row.ids] == ids
        assert [row.start for row in pieces] == list(range(0, len(ids), 256))
        assert all(row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes()) and row.length == len(row.ids) for row in pieces)
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    # No two pieces of more than half a sequence fit together. This bound need not be reachable.
    bound = max(-(-sum(row.length for row in rows) // 256), sum(row.length > 128 for row in rows))
    assert bound <= len(sequences) <= 1.01 * bound
    assert pack_documents(no_docs, tokenizer).collect() == []


@pytest.mark.parametrize("sizes, best", [([6, 5, 5, 4, 4, 3, 3], 3), ([7, 7, 6, 6, 4, 4, 3, 3], 4), ([10] * 5, 5), ([4, 4, 4, 3, 3, 3, 3, 3, 3], 3), ([], 0)])
def test_known_optima(sizes, best):
    found = plan(Counter(sizes), 10)
    assert sum(times for _, times in found) == best
    assert Counter(x for pattern, times in found for x in pattern * times) == Counter(sizes)
    assert all(sum(pattern) <= 10 for pattern, _ in found)


def test_pieces_of_middle_length_are_combined_over_the_whole_table():
    assert sum(times for _, times in plan({1400: 30_000, 1340: 60_000})) == 30_000


def test_many_random_pieces_reach_the_lower_bound():
    rng = np.random.default_rng(9)
    for scale in (300, 900):
        sizes = np.clip(rng.exponential(scale, 30_000), 1, 4096).astype(int).tolist()
        assert sum(times for _, times in plan(Counter(sizes))) == -(-sum(sizes) // 4096)
