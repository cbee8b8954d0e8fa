"""The trie of conversation beginnings against one built with dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest

from pixclass.llm.trie import conversation_trie


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if conversations[c] == node)
        parent = min(members[node[:-1]]) if node else None
        sizes = len(convs), len(children[node]), leaves[node], saved[node]
        yield min(convs), len(node), parent, *sizes, hashlib.sha256(ends.encode()).hexdigest()


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_trie_equals_the_plain_one(spark, ranges):
    random.seed(ranges)
    texts = ["yes", "no", "tell me more", "", "a b  c d"]  # invented chat turns
    conversations = {
        i * 40_000 - 900_000: tuple(("user" if t % 2 else "", random.choice(texts[: 2 + t])) for t in range(random.randrange(7)))
        for i in range(120)
    }
    conversations |= {5 + i: (("user", "hello"),) * 30 for i in range(80)}
    rows = [(c, t or None, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    rows.append((None, 1, "user", "no conversation", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = conversation_trie(turns, ids).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)

    def order(row):
        return tuple(-(10**9) if v is None else v for v in row)

    assert sorted(map(tuple, found), key=order) == sorted(plain_trie(conversations), key=order)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []
