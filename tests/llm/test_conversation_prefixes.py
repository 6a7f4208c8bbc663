import hashlib
import random
from collections import defaultdict

import pytest

from shopflow.llm.conversation_prefixes import conversation_prefixes


def expected(conversations):
    """All nodes, by looking at every beginning of every conversation {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[child] for child in children[node])
    return sorted((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                   len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node in members)


def some_conversations(chance, count):
    """Made-up conversations: a few turns that many share, some copies, and some very long ones."""
    found = {}
    for conv in chance.sample(range(-9000, 9000), count):
        turns = [(chance.choice("ua"), chance.choice(["", "hi", "é"])) for _ in range(chance.choice([0, 1, 3, 5, 8]))]
        if chance.random() < 0.4:
            turns = [("u", "the same"), ("a", "for many")] * chance.choice([1, 1, 1, 40]) + turns[:2]
        found[conv] = turns
    return found


@pytest.mark.parametrize("partitions", [1, 9, 50])
def test_same_tree_as_from_all_beginnings(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        conversations = some_conversations(random.Random(partitions), 400)
        turns = [(conv, i, role, text) for conv, own in conversations.items() for i, (role, text) in enumerate(own)]
        found = conversation_prefixes(
            spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
            spark.createDataFrame([(conv,) for conv in conversations], "conv_id long"))
        assert sorted(map(tuple, found.collect())) == expected(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])


def test_odd_rows(spark):
    rows = [(1, 1, "u", "x"), (1, None, None, None), (2, 0, "", ""), (2, 5, "u", "x"), (3, 0, "u", "y" * 100_000),
            (3, 0, "u", "y" * 100_000), (None, 0, "u", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = conversation_prefixes(turns.selectExpr("*", "1 AS path", "2 AS key"))
    long = ("u", "y" * 100_000)
    assert sorted(map(tuple, found.collect())) == expected({1: [("", ""), ("u", "x")], 2: [("", ""), ("u", "x")], 3: [long] * 2})
    assert conversation_prefixes(turns.limit(0)).count() == 0
