"""The conversation trie against one built in memory. All conversations are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from presswork.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node int"


def expected(turns, more=()):
    """The rows of the trie, from plain dictionaries."""
    by_conv = {c: [] for c in more}
    for conv_id, turn, role, text, *_ in turns:
        by_conv.setdefault(conv_id, []).append((-10**9 if turn is None else turn, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, own in by_conv.items():
        path = tuple((r, t) for _, r, t in sorted(own))
        ends[path].append(conv_id)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, who in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(who) - 1) * len(path[-1][1].encode()) if path else 0
    return {(min(who), len(p), min(members[p[:-1]]) if p else None, len(who), children.get(p, 0), leaves[p], saved[p],
             hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, who in members.items()}


def found(spark, turns, conversations=None):
    rows = [tuple(r) for r in trie.prefix_trie(spark.createDataFrame(turns, SCHEMA), conversations).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def conversation(conv_id, texts):
    return [(conv_id, i, ["user", "assistant"][i % 2], t, "x", 1) for i, t in enumerate(texts)]


def test_trie_of_odd_conversations(spark):
    turns = [*conversation(3, ["a", "b", "c"]), *conversation(1, ["a", "b"]), *conversation(12, ["a", "b"]),
             *conversation(2, ["b", "a"]), *conversation(-4, ["é🤖"] * 4),
             (5, None, None, None, "x", 1), (5, 0, "user", "a", "x", 1), (6, 2, "", "", "x", 1),
             (7, 0, "us", "era", "x", 1), (8, 0, "user", "a", "x", 1), (8, 1, "user", "a", "x", 1)]
    assert found(spark, turns) == expected(turns)
    more = spark.createDataFrame([(1,), (99,)], "conv_id long")
    assert found(spark, turns + [(None, 0, "user", "lost", "x", 1)], more) == expected(turns, [99])
    assert found(spark, []) == set()


@pytest.mark.parametrize("band,block", [(16, 1024), (3, 4)])
def test_deep_trie_over_several_bands(spark, monkeypatch, band, block):
    monkeypatch.setattr(trie, "BAND", band)
    monkeypatch.setattr(trie, "TURN_BLOCK", block)
    rng, long = random.Random(5), [f"t{i}" for i in range(70)]
    turns = []
    for conv_id in range(60):
        shared = long[:rng.randrange(70)]
        turns += conversation(conv_id, shared + [rng.choice("xyz") for _ in range(rng.randrange(5))])
    assert found(spark, turns) == expected(turns, {c for c, *_ in turns})
