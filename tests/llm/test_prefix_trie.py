"""Tries of made-up conversations against a plain dictionary of beginnings."""

import hashlib
from collections import defaultdict

from annolytics.llm.prefix_trie import prefix_trie


def expected(conversations):
    """Rows of the trie from ``{id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
             hashlib.sha256(",".join(str(i) for i in sorted(m) if len(conversations[i]) == len(node)).encode()).hexdigest())
            for node, m in members.items()}


def table(spark, conversations):
    rows = [(i, 10 * k, role, text, "x") for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(4)


def test_beginnings_within_and_across_shards(spark):
    def turns(i):
        return [("system", "be kind" * (i % 3)), *[("user" if k % 2 else "assistant", f"é{i % 2**k}") for k in range(i % 7)]]

    conversations = {i * 37 - 900: turns(i) for i in range(300)}
    conversations |= {100_000 + i: [("user", "same"), ("assistant", "answer")] for i in range(2500)}
    conversations |= {5: [("user", f"turn {k}") for k in range(90)], 90_005: [("user", f"turn {k}") for k in range(80)], 7: []}
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = prefix_trie(table(spark, conversations), ids).collect()
    assert {tuple(r) for r in got} == expected(conversations) and len(got) == len(set(got))


def test_odd_rows(spark):
    rows = [(1, None, "user", "b"), (1, 0, None, None), (1, 0, None, None), (2, 1, "user", "b"), (None, 1, "user", "b"), (2, 2, "", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert {tuple(r) for r in prefix_trie(turns).collect()} == expected({1: [("user", "b"), ("", ""), ("", "")], 2: [("user", "b"), ("", "")]})
    assert prefix_trie(turns.limit(0)).count() == 0
