"""The jobs over whole tables against plain recomputations of everything that has an exact value."""

import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from retainly.llm import embeddings, fingerprint, language_model, minhash, mixing, packing, quality, shards, toxicity, urls
from tests.llm.test_text import words_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {row.doc_id: row.text or "" for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def remainder(doc_id, by):
    return zlib.crc32(str(doc_id).encode()) % by


def rows_of(df, key):
    found = {row[key]: row for row in df.collect()}
    assert len(found) == df.count()
    return found


def groups(links, nodes):
    """Smallest node that each node reaches."""
    found = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_embedding_groups(spark, folder):
    vectors = [(row.vec_id, row.label, row.embedding) for row in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    usable = [(i, label, np.array(v, float)) for i, label, v in vectors if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    x = np.array([v / np.linalg.norm(v) for _, _, v in usable])
    near = (x @ x.T >= 0.98) & np.equal.outer([label for _, label, _ in usable], [label for _, label, _ in usable])
    links = [(usable[i][0], usable[j][0]) for i, j in np.argwhere(near) if i != j]
    counts, component = Counter(a for a, _ in links), groups(links, [i for i, _, _ in vectors])
    found = rows_of(embeddings.embedding_groups(spark, folder), "vec_id")
    assert {i: (row.n_links, row.component_id, row.kept) for i, row in found.items()} == {i: (counts[i], component[i], component[i] == i) for i in component}


def test_near_duplicate_groups(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        words = words_of(text)
        sets[i] = {tuple(words[at : at + 2]) for at in range(max(len(words) - 1, 1))} if words else set()
    holders = defaultdict(list)
    for i, shingles in sets.items():
        for shingle in shingles:
            holders[shingle].append(i)
    shared = Counter((a, b) for members in holders.values() for a in members for b in members if a < b)
    links = [(a, b) for (a, b), both in shared.items() if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both)]
    component = groups(links, texts)
    found = rows_of(minhash.near_duplicate_groups(spark, folder), "doc_id")
    assert {i: (row.n_shingles, row.component_id, row.kept) for i, row in found.items()} == {i: (len(sets[i]), component[i], component[i] == i) for i in texts}


def test_packed_documents(spark, folder, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {}
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            expected[i, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    found = packing.packed_documents(spark, folder).collect()
    assert {(row.doc_id, row.piece): (row.start, row.length, row.ids_crc32) for row in found} == expected and len(found) == len(expected)
    ends = defaultdict(int)
    for row in sorted(found, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 4096 and len(ends) <= 1.01 * sum(ends.values()) / 4096 + 1


def test_language_model_scores(spark, folder, texts):
    tokens = {i: [*words_of(text), None] for i, text in texts.items()}
    count = Counter(token for i, own in tokens.items() if remainder(i, 7) != 2 for token in own)
    total, types = sum(count.values()), len(count)
    found = rows_of(language_model.language_model_scores(spark, folder), "doc_id")
    assert found.keys() == texts.keys()
    for i, row in found.items():
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (remainder(i, 7) == 2, len(tokens[i]), sum(count[x] > 0 for x in tokens[i]), total)
        assert row.base_score == pytest.approx(sum(math.log10((count[x] + 1) / (total + types + 1)) for x in tokens[i]), rel=1e-9)
    unseen = [row for row in found.values() if row.held_out]
    assert sum(row.score for row in unseen) > sum(row.base_score for row in unseen)


def test_document_fingerprints(spark, folder, texts):
    order = sorted(texts)
    found = rows_of(fingerprint.document_fingerprints(spark, folder), "doc_id")
    assert found.keys() == texts.keys()
    by_text = defaultdict(set)
    for i, following in zip(order, [*order[1:], order[0]]):
        text, half = texts[i], len(texts[i]) // 2
        edited = text[: len(text) - half] + texts[following][:half]
        row = found[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        by_text[text].add(row.fingerprint)
        by_text[edited].add(row.edited_fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values()) and len(set.union(*by_text.values())) == len(by_text)


def test_quality_and_toxicity(spark, folder, texts):
    found = rows_of(quality.document_quality(spark, folder), "doc_id")
    assert found.keys() == texts.keys()
    assert all(row.held_out == (remainder(i, 3) == 1) and 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for i, row in found.items())
    assert rows_of(toxicity.document_toxicity(spark, folder), "doc_id").keys() == texts.keys()


def test_document_shards(spark, folder, texts):
    found = rows_of(shards.document_shards(spark, folder), "doc_id")
    assert found.keys() == texts.keys()
    slots = defaultdict(list)
    for i, row in found.items():
        data = texts[i].encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None) and 0 <= row.shard < 16
        slots[row.shard].append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_mixed_documents(spark, folder, texts):
    found = rows_of(mixing.mixed_documents(spark, folder), "doc_id")
    assert found and found.keys() <= texts.keys()
    assert all(row.tokens == len(words_of(texts[i])) + 1 and 0 < row.probability <= 1 for i, row in found.items())


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def test_page_url_verdicts(spark, folder):
    cut = lambda text, marks: text[: min([len(text), *(text.find(mark) for mark in marks if mark in text)])]
    found = rows_of(urls.page_url_verdicts(spark, folder), "page_id")
    pages = {row.page_id: row.url for row in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()}
    assert found.keys() == pages.keys()
    for i, url in pages.items():
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            host = cut(rest, "/?#")
            path = cut(rest[len(host) :], "?#")
            host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
        fitting = [rule for rule in RULES if (host == rule[0] or host.endswith("." + rule[0])) and path.startswith(rule[1])]
        best = max(fitting, key=lambda rule: len(rule[0] + rule[1]), default=None)
        row = found[i]
        assert (row.host, row.path, row.rule) == (host, path, best and best[0] + best[1])
        assert row.verdict in ("allow", "block") and (not best or row.verdict == best[2])
