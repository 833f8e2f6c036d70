from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstar.llm import prefix_trie
from shopstar.llm.balanced import Parentheses
from shopstar.llm.prefix_trie import build_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def plain(conversations):
    """Every beginning of every conversation, counted one by one."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    rows = []
    for top, convs in members.items():
        below = [p for p in members if p[: len(top)] == top]
        inner = {p[:-1] for p in members if p}
        rows.append(
            (
                min(convs),
                len(top),
                min(members[top[:-1]]) if top else None,
                len(convs),
                sum(len(p) == len(top) + 1 for p in below),
                sum(p not in inner for p in below),
                sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p),
                hashlib.sha256(",".join(map(str, sorted(ends[top]))).encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


def rows(trie):
    return sorted(map(tuple, trie.collect()), key=str)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 100), max_size=300))
def test_parentheses_know_where_subtrees_end(steps):
    depths = [0]
    for step in steps:
        depths.append(1 + step % (depths[-1] + 1))
    tree = Parentheses(np.array(depths))
    after = [next((j for j in range(i + 1, len(depths)) if depths[j] <= d), len(depths)) for i, d in enumerate(depths)]
    assert tree.subtree_ends().tolist() == after
    childless = [j == i + 1 for i, j in enumerate(after)]
    assert tree.leaves().tolist() == [sum(childless[i:j]) for i, j in enumerate(after)]


@pytest.mark.parametrize("shard_nodes", [1, 6, 1 << 18])
def test_equals_counting_every_beginning(spark, monkeypatch, shard_nodes):
    monkeypatch.setattr(prefix_trie, "SHARD_NODES", shard_nodes)
    rng = np.random.default_rng(5)
    # Made-up turns: two roles and three short texts.
    turns = [("user", "a b"), ("assistant", "c"), ("user", "")]
    conversations = {c: [turns[i] for i in rng.integers(0, 3, rng.integers(1, 6))] for c in range(-3, 60)}
    conversations |= {c: [turns[0]] * 3 for c in range(5000, 7500, 2)}
    conversations[7000] = [turns[1]] * 300
    table = spark.createDataFrame([(c, i, *t) for c, all_ in conversations.items() for i, t in enumerate(all_)], SCHEMA)
    assert rows(build_trie(table)) == plain(conversations)


def test_nulls_ties_long_texts_and_conversations_without_turns(spark):
    long_text = "word " * 200_000
    table = spark.createDataFrame(
        [(1, None, None, None), (1, 1, "user", long_text), (2, 0, "", ""), (2, 1, "user", long_text), (None, 0, "user", "x")], SCHEMA
    ).selectExpr("*", "1 AS depth", "'x' AS path")
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "conv_id long")
    same = [("", ""), ("user", long_text)]
    assert rows(build_trie(table, ids)) == plain({1: same, 2: same, 3: []})
    # Equal turn numbers: the order follows from the content, not from that of the rows.
    tied = spark.createDataFrame([(1, 0, "user", "x"), (1, 0, "user", "y"), (2, 0, "user", "y"), (2, 0, "user", "x")], SCHEMA)
    assert build_trie(tied).filter("n_convs = 2").count() == 3


def test_an_empty_table_has_no_trie(spark):
    assert build_trie(spark.createDataFrame([], SCHEMA)).count() == 0
