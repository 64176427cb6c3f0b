"""The tree of conversation beginnings against one built from nested lists.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from emberlake.llm import conversation_tree


def tree_by_hand(conversations):
    """``conversations``: id -> list of (role, text)."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:depth])].append(conv_id)
    leaves, saved = {}, {}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1].split()) if node else 0)
    return sorted((ids[0], len(node), members[node[:-1]][0] if node else -1, len(ids), len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in ids if len(conversations[c]) == len(node)).encode()).hexdigest())
                  for node, ids in members.items())


def tree(spark, rows, ids=None, width=conversation_tree.SKETCH_WIDTH):
    turns = spark.createDataFrame([(*r, 5) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    alone = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    got = conversation_tree.conversation_tree(turns.repartition(4), alone, width).collect()
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in got)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(9)
    turns = [("user", "hello there"), ("assistant", "yes"), ("user", ""), ("", "one two  three"), ("user", "a:b"), ("user:a", "b")]
    found = {i: rng.choices(turns[:rng.randint(1, 6)], k=rng.randint(1, 6)) for i in range(1, 120)}
    found |= {i: turns[:3] for i in range(200, 260)}
    found[300] = turns * 60
    found[301] = turns * 50
    return found


# A sketch with few counters takes almost every node for a shared one.
@pytest.mark.parametrize("width", [conversation_tree.SKETCH_WIDTH, 4096])
def test_tree(spark, conversations, width):
    rows = [(c, i * 2, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    assert tree(spark, rows, [400, 401, 5, 5, None], width) == tree_by_hand(conversations | {400: [], 401: []})


def test_missing_values(spark):
    rows = [(1, None, None, "first"), (1, 1, "user", None), (2, 0, "", "first"), (2, 5, "user", ""), (None, 1, "user", "nobody's"),
            (3, 1, "user", "x"), (3, 1, "user", "x")]
    assert tree(spark, rows) == tree_by_hand({1: [("", "first"), ("user", "")], 2: [("", "first"), ("user", "")],
                                              3: [("user", "x"), ("user", "x")]})
    assert tree(spark, [], []) == [] and tree(spark, [(7, 1, "a", "b")]) == tree_by_hand({7: [("a", "b")]})


def test_list_digests_of_a_crowded_node(spark):
    ends = spark.range(3000).selectExpr("id AS conv_id", "CAST(IF(id % 3 = 0, 'a', 'b') AS BINARY) AS node").repartition(5)
    got = {bytes(r.node): r.ids_sha256 for r in conversation_tree.id_list_digests(ends).collect()}
    want = {b"a": range(0, 3000, 3), b"b": [i for i in range(3000) if i % 3]}
    assert got == {node: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for node, ids in want.items()}
