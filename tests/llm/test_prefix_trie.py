import hashlib

import numpy as np

from retainly.llm.prefix_trie import SpillingQueue, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, k1 string, last int, count int"


def table(spark, turns):
    return spark.createDataFrame([(*row, "x", "x", 1, 1) for row in turns], SCHEMA)


def plain_trie(talks):
    """All nodes by walking every prefix of every conversation."""
    members, ends = {}, {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
        ends.setdefault(turns, []).append(conv)
    found = set()
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = sum(not any(y[: len(x)] == x and len(y) > len(x) for y in below) for x in below)
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        found.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), leaves, saved, digest))
    return found


def test_nodes_equal_a_plain_walk(spark):
    # Conversations made up for the test: few different turns, so that openings are shared at many depths.
    rng = np.random.default_rng(2)
    talks = {int(i): tuple((["user", "bot"][d % 2], "héé"[: int(rng.integers(0, 3))] + "x" * d) for d in range(int(rng.integers(1, 7)))) for i in rng.choice(30_000, 400, False)}
    rows = [(conv, 10 * d, role, text) for conv, turns in talks.items() for d, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows = [(int(a), int(b), c, d) for a, b, c, d in rows]
    talks |= {70_000: (), 5: ()}
    extra = spark.createDataFrame([(i,) for i in [*talks, 5]], "conv_id long")
    expected = plain_trie(talks)
    for shard in (3, 40, 1000):
        found = [tuple(row) for row in prefix_trie(table(spark, rows), extra, shard).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_odd_turns(spark):
    # Made-up turns: null order, role and text, repeated rows, and a very long text.
    long = "é" * 100_000
    rows = [(1, None, None, None), (1, 2, "u", long), (2, 0, "", ""), (2, 1, "u", long), (3, 5, "a", "b"), (3, 5, "a", "b"), (None, 1, "a", "b")]
    found = {tuple(row)[:7] for row in prefix_trie(table(spark, rows)).collect()}
    assert found == {(1, 0, None, 3, 2, 2, 100_000), (1, 1, 1, 2, 1, 1, 100_000), (1, 2, 1, 2, 0, 1, 100_000), (3, 1, 1, 1, 1, 1, 0), (3, 2, 3, 1, 0, 1, 0)}
    assert prefix_trie(table(spark, [])).collect() == []


def test_queue_returns_entries_in_order_from_memory_and_disk():
    rng = np.random.default_rng(1)
    queue, held = SpillingQueue(50), []
    for place in range(40):
        for _ in range(30):
            entry = (place + 1 + int(rng.integers(0, 9)), int(rng.integers(0, 1 << 60)))
            queue.push(entry)
            held.append(entry)
        assert list(queue.take((place,))) == sorted(entry for entry in held if entry[0] == place)
    assert queue.runs
