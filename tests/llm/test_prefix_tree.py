"""The tree of shared turns against one built from whole conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from statlane.llm.prefix_tree import find_close, prefix_tree

KIND = "conv_id long, turn int, role string, text string, depth int, key string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        above = members[node[:-1]][0] if node else None
        if node:
            children[node[:-1]].append(node)
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((members[node][0], len(node), above, len(members[node]), len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


def test_closing_parentheses_are_found():
    rng = random.Random(2)
    for _ in range(40):
        text, depth = [1], 1
        while depth:
            step = 1 if rng.random() < 0.5 and len(text) < 3000 else -1
            text.append(step)
            depth += step
        stack, close = [], {}
        for at, step in enumerate(text):
            if step == 1:
                stack.append(at)
            else:
                close[stack.pop()] = at
        opens = np.array(sorted(close))
        assert find_close(np.cumsum(text), opens).tolist() == [close[a] for a in opens.tolist()]


@pytest.mark.parametrize("shard", [1, 9, 1000])
def test_tree_of_random_conversations(spark, shard):
    """Few different turns, many copies and one long conversation, cut into shards of any size over several tasks."""
    rng = random.Random(shard)
    turns = [("user", "one two"), ("user", "one  two"), ("assistant", ""), ("assistant", "three four five")]  # made up for the test
    found = {conv: [rng.choice(turns) for _ in range(rng.randrange(5))] for conv in range(-3, 90)}
    found |= {200 + k: [turns[0], turns[3]] for k in range(60)} | {300: [turns[0]] * 150, 301: [turns[0]] * 150 + [turns[1]]}
    rows = [(conv, k, *turn, 0, "") for conv, all_turns in found.items() for k, turn in enumerate(all_turns)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ids = spark.createDataFrame([(conv,) for conv in found], "conv_id long")
        tree = prefix_tree(spark.createDataFrame(rows, KIND), ids, shard).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, tree), key=str) == expected(found)


def test_tree_of_odd_rows(spark):
    """Null turns come first, null texts are empty, rows without a conversation are left out."""
    rows = [(1, 1, "user", "a"), (1, None, None, None), (2, 0, "", ""), (2, 0, "", ""), (None, 0, "user", "a")]
    table = spark.createDataFrame([(*r, 0, "") for r in rows], KIND)
    assert sorted(map(tuple, prefix_tree(table).collect()), key=str) == expected({1: [("", ""), ("user", "a")], 2: [("", ""), ("", "")]})
    assert prefix_tree(table.limit(0)).count() == 0
