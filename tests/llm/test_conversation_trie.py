"""The prefix trie against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidemark.llm import conversation_trie
from tidemark.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, n int"


def expected(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        below = children[prefix]
        leaves[prefix] = sum(leaves[b] for b in below) or 1
        words = len(prefix[-1][1].split()) if prefix else 0
        saved[prefix] = (len(members[prefix]) - 1) * words + sum(saved[b] for b in below)
    out = []
    for prefix, convs in members.items():
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(conversations[c]) == len(prefix)))
        out.append((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
                    len(children[prefix]), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("task_turns, id_range", [(1 << 18, 100_000), (40, 7)])
def test_equals_a_trie_built_turn_by_turn(spark, monkeypatch, task_turns, id_range):
    monkeypatch.setattr(conversation_trie, "_TASK_TURNS", task_turns)
    monkeypatch.setattr(conversation_trie, "_ID_RANGE", id_range)
    rng = random.Random(2)
    choice = [("user", "a b"), ("user", ""), ("", "user"), ("assistant", "a  b\nc"), ("system", "ü")]
    talks = {c: [rng.choice(choice) for _ in range(rng.randrange(6))] for c in range(200)}
    talks |= {c: [choice[0]] * 50 for c in range(300, 330)}  # many copies of a long one
    talks |= {400: [choice[0]] * 70, 401: [choice[0]] * 49 + [choice[3]], 12345678901: []}
    rows = [(c, i or None, role or None, text or None, "own", 1) for c, turns in talks.items()
            for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "own", 1)], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = prefix_trie(spark, turns, ids)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                           "ends_sha256"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(talks)


def test_no_conversations(spark):
    assert prefix_trie(spark, spark.createDataFrame([], SCHEMA)).collect() == []
