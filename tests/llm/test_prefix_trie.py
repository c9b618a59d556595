"""The prefix trie against one that is walked turn by turn."""

from __future__ import annotations

import hashlib
import random
import re

from callscope.llm.prefix_trie import described_nodes, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def walked(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node's row, from sets of members."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), set()).add(i)
    below = {node: [other for other in members if other[: len(node)] == node] for node in members}
    rows = set()
    for node, held in members.items():
        ends = sorted(i for i in held if len(conversations[i]) == len(node))
        children = [other for other in below[node] if len(other) == len(node) + 1]
        leaves = [other for other in below[node] if len(below[other]) == 1]
        saved = sum((len(members[other]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", other[-1][1])) for other in below[node] if other)
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        rows.add((min(held), len(node), min(members[node[:-1]]) if node else None, len(held), len(children), len(leaves), saved, digest))
    return rows


def built(spark, conversations, extra=()):
    rows = [(i, at, *turn, "x") for i, turns in conversations.items() for at, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows + list(extra), SCHEMA).repartition(5)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    return [tuple(r) for r in described_nodes(prefix_trie(turns, ids)).collect()]


def drawn(count, seed):
    """Conversations over few turns, so that they share beginnings of any length."""
    draw = random.Random(seed)
    turns = [("user", "a b"), ("assistant", "c"), ("user", ""), ("", "d  e\tf")]
    weights = [9, 1, 1, 1]
    return {i: draw.choices(turns, weights, k=draw.choice([0, 1, 3, 7, 8, 9, 16, 17, 40])) for i in range(count)}


def test_equal_to_a_walked_trie(spark):
    conversations = drawn(150, 6)
    found = built(spark, conversations)
    assert set(found) == walked(conversations) and len(found) == len(set(found))


def test_many_copies_of_one_conversation(spark):
    conversations = {i: [("user", "a"), ("assistant", "b c")] for i in range(11_000)}
    assert set(built(spark, conversations)) == {
        (0, 0, None, 11_000, 1, 1, 3 * 10_999, hashlib.sha256(b"").hexdigest()),
        (0, 1, 0, 11_000, 1, 1, 3 * 10_999, hashlib.sha256(b"").hexdigest()),
        (0, 2, 0, 11_000, 0, 1, 2 * 10_999, hashlib.sha256(",".join(map(str, range(11_000))).encode()).hexdigest()),
    }


def test_odd_turns(spark):
    """Null roles, texts, places and ids; a repeated place; a very long text."""
    extra = [(None, 0, "user", "lost", "x"), (1, None, None, None, "x"), (2, None, "", "", "x"), (3, 5, "user", "w " * 300_000, "x"), (3, 5, "user", "w " * 300_000, "x")]
    asked = {1: [("user", "a")], 2: [("user", "a")], 3: []}
    long = ("user", "w " * 300_000)
    assert set(built(spark, asked, extra)) == walked({1: [("", ""), ("user", "a")], 2: [("", ""), ("user", "a")], 3: [long, long]})


def test_no_conversations_and_none_with_turns(spark):
    assert built(spark, {}) == []
    assert set(built(spark, {4: [], 9: []})) == walked({4: [], 9: []})
