"""Purchase paths, deciding times and product ranks against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from shopflow.operators.asof import latest_before
from shopflow.operators.ranking import damped_rank
from shopflow.operators.sequences import frequent_subsequences
from shopflow.plans import journeys
from shopflow.sources.tables import read_events
from tests.conftest import events_frame

START = datetime(2026, 10, 1, tzinfo=UTC)


def followed(path):
    return {tuple(path[i] for i in places) for n in range(1, len(path) + 1) for places in combinations(range(len(path)), n)}


def test_frequent_subsequences_are_all_that_exist(spark):
    chance = random.Random(1)
    paths = [([chance.randrange(5) for _ in range(chance.randrange(8))], chance.random() < 0.5) for _ in range(300)]
    chosen, total = Counter(), Counter()
    for path, buys in paths:
        for pattern in followed(path):
            total[pattern] += 1
            chosen[pattern] += buys
    frame = spark.createDataFrame([(p, int(b), 1) for p, b in paths], "path array<bigint>, chosen bigint, total bigint")
    for least in (1, 20, 1000):
        found = {tuple(r.path): (r.chosen, r.total) for r in frequent_subsequences(frame, least).collect()}
        assert found == {p: (n, total[p]) for p, n in chosen.items() if n >= least}


def test_paths_end_at_the_first_purchase(spark):
    # Made-up sessions: letters are views of a category, "!" is a purchase, and a minute lies between two rows.
    sessions = {"a": "xxy!z", "b": "xyx", "c": "!x", "d": "", "e": "yx!!y"}
    rows = [(START + timedelta(minutes=i), "purchase" if kind == "!" else "view", 1, ord(kind), None, None, 1.0, 1, name, START)
            for name, kinds in sessions.items() for i, kind in enumerate(kinds)]
    rows += rows[:4] + [(START, "view", 1, 5, None, None, 1.0, 1, session, START) for session in ("", None)]
    found = {"".join(map(chr, r.path)): (r.chosen, r.total) for r in journeys.browsing_paths(events_frame(spark, rows)).collect()}
    assert found == {"xy": (1, 1), "xyx": (0, 1), "": (1, 1), "yx": (1, 1)}
    paths = {"".join(map(chr, r.path)): (r.buying_sessions, r.all_sessions, r.purchase_rate)
             for r in journeys.purchase_paths(events_frame(spark, rows), 0.5, 1).collect()}
    assert paths == {"x": (2, 3, 2 / 3), "y": (2, 3, 2 / 3)}
    assert journeys.purchase_paths(events_frame(spark, [])).count() == 0


@pytest.mark.parametrize("slice_micros", [1, 7_000_000, 10**15])
def test_latest_earlier_time(spark, slice_micros):
    chance = random.Random(2)
    asked, given = ([(chance.randrange(3), START + timedelta(seconds=chance.randrange(60))) for _ in range(n)] for n in (40, 30))
    frames = [spark.createDataFrame(rows, "k int, t timestamp") for rows in (asked, given)]
    found = {(r.k, r.t): r.seen for r in latest_before(*frames, ["k"], "t", "seen", slice_micros).collect()}
    local = {row: max((t for k, t in given if k == row[0] and t <= row[1]), default=None) for row in asked}
    assert found == {(k, t.replace(tzinfo=None)): seen and seen.replace(tzinfo=None) for (k, t), seen in local.items()}


def test_steps_between_products(spark, data_root):
    events = read_events(spark, f"{data_root}/sf0.001")
    views = defaultdict(set)
    for r in events.where("event_type = 'view' AND user_session <> ''").collect():
        views[r.user_session].add((r.event_time, r.product_id))
    steps = Counter()
    for own in views.values():
        products = [product for _, product in sorted(own)]
        steps.update((a, b) for a, b in zip(products, products[1:]) if a != b)
    assert {(r.source, r.target): r.n for r in journeys.product_steps(events).collect()} == steps


def test_ranks_solve_their_equations(spark):
    chance = np.random.default_rng(3)
    edges = {(int(a), int(b)): int(n) for a, b, n in zip(*chance.integers(0, 30, (2, 90)), chance.integers(1, 9, 90))
             if a != b and a > 4}
    size = 32
    moves = np.zeros((size, size))
    for (a, b), n in edges.items():
        moves[a, b] = n
    out = moves.sum(axis=1, keepdims=True)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / size)
    exact = np.linalg.solve(np.eye(size) - 0.85 * moves.T, np.full(size, 0.15 / size))
    found = damped_rank(spark.range(size).withColumnRenamed("id", "node"), spark.createDataFrame(
        [(a, b, n) for (a, b), n in edges.items()], "source bigint, target bigint, n bigint"))
    found = {r.node: r.score for r in found.collect()}
    assert len(found) == size
    assert all(abs(found[i] / exact[i] - 1) < 1e-3 for i in range(size))
