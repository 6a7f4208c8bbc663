"""Shared audiences against sets in plain Python."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopflow.operators import overlaps


@pytest.mark.parametrize("block,whole", [(1, 64), (3, 64), (256, 64), (1, 1), (3, 2), (256, 3)])
def test_shared_members_are_those_of_both_sets(spark, monkeypatch, block, whole):
    monkeypatch.setattr(overlaps, "BLOCK_SETS", block)
    monkeypatch.setattr(overlaps, "WHOLE_SETS", whole)
    chance = random.Random(block)
    names = ["B", "a", "b", "é", "z", "\U0001F600", "￮"]
    rows = [(chance.choice(names), chance.randrange(12)) for _ in range(40)]
    rows += [(name, 99) for name in names] + [("alone", 100), (None, 1), ("a", None)] + rows[:5]
    sets = {}
    for name, member in rows:
        if name is not None and member is not None:
            sets.setdefault(name, set()).add(member)
    expected = {(a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
                for a, b in combinations(sorted(sets, key=str.encode), 2) if sets[a] & sets[b]}
    found = [tuple(r) for r in overlaps.shared_members(
        spark.createDataFrame(rows, "name string, member long"), "name", "member").collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_no_members(spark):
    assert overlaps.shared_members(spark.createDataFrame([], "name string, member long"), "name", "member").count() == 0


def test_memberships_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [("a", 1), ("b", 1), ("b", 1), ("b", 2), ("", 1), (None, 1), ("c", None)]
    frame = spark.createDataFrame(rows, "name string, member long").mapInArrow(counted, "name string, member long")
    found = {tuple(r) for r in overlaps.shared_members(frame, "name", "member").collect()}
    assert found == {("", "a", 1, 1, 1), ("", "b", 1, 1, 2), ("a", "b", 1, 1, 2)}
    assert read.value == len(rows)


def test_pairs_of_long_combinations_are_counted_in_few_partitions(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "BLOCK_SETS", 25)
    rows = [(1, sorted(random.Random(i).sample(range(100), 80))) for i in range(400)] + [(1, [i, i + 1]) for i in range(400)]
    dealt = overlaps._dealt_out(spark.createDataFrame(rows, "n long, ids array<long>"))
    places = dealt.groupBy("block", F.spark_partition_id().alias("partition")).count().collect()
    blocks, partitions = {r.block for r in places}, {r.partition for r in places}
    assert blocks == {-1, 0, 1, 2, 3}
    assert sum(r["count"] for r in places) == 400 * 4 + 400
    assert len(places) < len(blocks) + len(partitions)
