"""The prefix tree against one built in plain Python, from made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from farpoint.llm import prefix_trie


def expected_nodes(conversations):
    """(conv_id, depth, parent, members, children, leaves, saved, digest of those that end here) of each node."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = [c for c in members[node] if len(conversations[c]) == len(node)]
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None
        parent = members[node[:-1]][0] if node else None
        out.add((members[node][0], len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest))
    return out


def found_nodes(spark, conversations, width):
    rows = [(c, i + 1, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rows += [(c, None, "", "") for c, turns in conversations.items() if not turns]
    table = spark.createDataFrame(rows, "conv_id long, position long, role string, text string")
    digests = prefix_trie.id_digests(prefix_trie.endings(table), span=4)
    nodes = prefix_trie.prefix_trie(table, width).join(digests, ["a", "b"], "left").drop("a", "b").collect()
    assert len(set(nodes)) == len(nodes)
    return {tuple(n) for n in nodes}


@pytest.mark.parametrize("width", [1, 3, 8])
def test_equals_a_tree_built_by_hand(spark, width):
    r = random.Random(width)
    turns = [("user", "a"), ("user", "é"), ("assistant", "a"), ("", "")]
    conversations = {c: [r.choice(turns) for _ in range(r.randrange(7))] for c in range(-20, 60)}
    conversations[7] = conversations[8] = [("user", "a")] * 25
    conversations[9] = [("user", "a")] * 24 + [("user", "b")]
    assert found_nodes(spark, conversations, width) == expected_nodes(conversations)


def test_many_copies_of_one_conversation(spark):
    conversations = {c: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello")] for c in range(500)}
    conversations |= {c: [("system", "Be brief."), ("user", str(c))] for c in range(500, 700)}
    assert found_nodes(spark, conversations, 2) == expected_nodes(conversations)


def test_turns_are_numbered_in_order(spark):
    rows = [(1, 5, "user", "b"), (1, None, None, None), (1, 5, "user", "a"), (2, 0, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS position")
    found = {tuple(r) for r in prefix_trie.number_turns(table).collect()}
    assert found == {(1, 1, "", ""), (1, 2, "user", "a"), (1, 3, "user", "b"), (2, 1, "user", "x")}


def test_empty_table(spark):
    assert found_nodes(spark, {5: []}, 3) == {(5, 0, None, 1, 0, 1, 0, hashlib.sha256(b"5").hexdigest())}
    empty = spark.createDataFrame([], "conv_id long, position long, role string, text string")
    assert prefix_trie.prefix_trie(empty).count() == 0
