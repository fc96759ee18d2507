"""The prefix trie against one built in plain Python, on turns made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from cadenza.llm.prefix_trie import SpillingQueue, coded_turns, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, code string"


def plain_trie(convs):
    """Rows as ``prefix_trie`` returns them, from turn sequences by id."""
    members = defaultdict(set)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].add(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def totals(path):
        below = [totals(p) for p in children[path]]
        words = len(path[-1][1].split()) if path else 0
        return sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[path]) - 1) * words

    out = set()
    for path, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if convs[c] == path)
        out.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children[path]), *totals(path), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up(seed, n):
    rng = random.Random(seed)
    convs = {c: tuple((rng.choice(["user", "bot"]), rng.choice(["", "a", "b c", "word " * 50])) for _ in range(rng.choice([0, 1, 3, 5, 9]))) for c in rng.sample(range(10_000), n)}
    copies = {20_000 + i: convs[min(convs)] for i in range(n // 2)}
    return convs | copies | {30_000: (("user", "x"),) * 300, 30_001: (("user", "x"),) * 299 + (("user", "y"),)}


@pytest.mark.parametrize("shards", [1, 7])
def test_trie_equals_plain_trie(spark, shards):
    convs = made_up(shards, 250)
    rows = [(c, t, *turn, None) for c, turns in convs.items() for t, turn in enumerate(turns)]
    # The first turn has no number, and empty texts and roles may be null.
    rows = [(c, t or None, r, text or None, x) for c, t, r, text, x in rows] + [(None, 1, "user", "lost", None)]
    random.Random(1).shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = prefix_trie(spark, coded_turns(spark.createDataFrame(rows, SCHEMA)), spark.createDataFrame([(c,) for c in convs], "conv_id long")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(out) == len(set(out))
    assert {tuple(r) for r in out} == plain_trie(convs)


def test_no_conversations(spark):
    assert prefix_trie(spark, coded_turns(spark.createDataFrame([], SCHEMA))).count() == 0


def test_queue_spills_in_order():
    queue, rng = SpillingQueue(limit=10), random.Random(2)
    entries = [(rng.randrange(20), i % 3, i) for i in range(300)]
    for entry in entries:
        queue.push(entry)
    assert queue.spilled > 5
    found = [e for key in range(20) for e in queue.take((key,))]
    assert found == sorted(entries)
