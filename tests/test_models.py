"""Graph components, price bands, purchase propensity and the views forecast."""

from __future__ import annotations

from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shopflow.functions.calendar import utc_date
from shopflow.operators import coview
from shopflow.operators.components import connected_components
from shopflow.plans import models
from shopflow.sources.tables import read_events


def _union_find_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for g, m in pairs:
        by_group.setdefault(g, []).append(m)
        find(m)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for m in parent:
        comps.setdefault(find(m), []).append(m)
    return {m: (min(c), len(c)) for c in comps.values() for m in c}


def test_components_match_union_find(spark, sf001):
    events = read_events(spark, sf001)
    got = {r.product_id: (r.component_id, r.component_size)
           for r in models.co_viewed_product_groups(events).collect()}
    pairs = [(r.user_session, r.product_id) for r in events.where(
        (F.col("event_type") == "view") & (F.col("user_session") != "")).select(
        "user_session", "product_id").collect()]
    assert got == _union_find_components(pairs)


def test_components_on_a_long_chain(spark):
    # A path of 40 products linked by overlapping two-product sessions, plus an isolated product.
    rows = [(f"s{i}", i) for i in range(40)] + [(f"s{i}", i + 1) for i in range(39)] + [("z", 99)]
    edges = spark.createDataFrame(rows, "user_session string, product_id bigint")
    got = {r.product_id: (r.component_id, r.component_size)
           for r in connected_components(edges, "user_session", "product_id").collect()}
    assert got == {**{i: (0, 40) for i in range(40)}, 99: (99, 1)}


def _brute_force_bands(values, weights):
    best, arg = np.inf, None
    d = len(values)
    for i in range(1, d - 1):
        for j in range(i + 1, d):
            cost = 0.0
            for a, b in ((0, i), (i, j), (j, d)):
                w, v = weights[a:b], values[a:b]
                m = (w * v).sum() / w.sum()
                cost += (w * (v - m) ** 2).sum()
            if cost < best - 1e-12:
                best, arg = cost, (i, j)
    return best, arg


def _cost(values, weights, split):
    i, j = split
    total = 0.0
    for a, b in ((0, i), (i, j), (j, len(values))):
        w, v = weights[a:b], values[a:b]
        m = (w * v).sum() / w.sum()
        total += (w * (v - m) ** 2).sum()
    return total


def test_bands_cover_each_brand(spark, sf001):
    events = read_events(spark, sf001)
    null_brand = "<null brand>"
    bands = models.brand_price_bands(events).toPandas().fillna({"brand": null_brand})
    usable = events.where(F.col("price").isNotNull() & ~F.isnan("price")).groupBy("brand").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("price").alias("d")).toPandas()
    usable = usable.fillna({"brand": null_brand})
    expected = usable[usable.d >= 3]
    assert len(bands) == 3 * len(expected)
    totals = bands.groupby("brand")["row_count"].sum()
    for r in expected.itertuples():
        assert totals[r.brand] == r.n
    for _, g in bands.groupby("brand"):
        g = g.sort_values("band")
        assert list(g.band) == [1, 2, 3]
        assert (g.low_price.values[1:] > g.high_price.values[:-1]).all()


def test_propensity_beats_chance_on_held_out_sessions(spark, data_root):
    events = read_events(spark, f"{data_root}/sf0.1")
    scored = models.session_purchase_propensity(events)
    test = scored.where(F.col("split") == "test").select(
        F.col("purchase_score").alias("rawPrediction"), F.col("purchased").cast("double").alias("label"))
    assert BinaryClassificationEvaluator().evaluate(test) > 0.65


def test_forecast_beats_last_day_in_backtest(spark, data_root):
    events = read_events(spark, f"{data_root}/sf0.1")
    views = events.where(F.col("event_type") == "view").withColumn("d", utc_date("event_time"))
    actual = views.groupBy("brand", "d").agg(F.count(F.lit(1)).alias("n")).toPandas()
    days = sorted(actual.d.unique())
    model_err = naive_err = 0.0
    for target in days[-6:]:
        f = models.brand_daily_views_forecast(events, through=str(days[days.index(target) - 1]))
        f = f.toPandas()
        a = actual[actual.d == target].set_index("brand")["n"]
        for r in f.itertuples():
            model_err += abs(r.forecast_views - a.get(r.brand, 0))
            naive_err += abs(r.last_day_views - a.get(r.brand, 0))
    assert model_err < naive_err


def _brute_force_partners(rows, k=5):
    sessions = {}
    for s, p in rows:
        sessions.setdefault(s, set()).add(p)
    shared = {}
    for members in sessions.values():
        for a in members:
            for b in members:
                if a != b:
                    shared[(a, b)] = shared.get((a, b), 0) + 1
    ranked = {}
    for (a, b), c in shared.items():
        ranked.setdefault(a, []).append((-c, b))
    return {(a, i + 1, b, -c) for a, lst in ranked.items()
            for i, (c, b) in enumerate(sorted(lst)[:k])}


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("block", [3, 256])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_top_partners_match_brute_force(spark, monkeypatch, seed, block, ansi):
    monkeypatch.setattr(coview, "BLOCK_MEMBERS", block)
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(40):
        size = int(rng.choice([1, 2, 3, 5, 12, 30]))
        rows += [(f"s{s}", int(rng.integers(1, 40))) for _ in range(size)]
    links = spark.createDataFrame(rows, "user_session string, product_id bigint")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = {tuple(r) for r in coview.top_partners(links, "user_session", "product_id", 5).collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == _brute_force_partners(rows)


def test_partners_of_busy_products_are_counted_in_parts(spark, monkeypatch):
    monkeypatch.setattr(coview, "MEMBER_GROUPS", 4)
    rows = [(f"s{s}", p) for s in range(40) for p in {0, s % 7, s % 11, s % 5 + 20}]
    links = spark.createDataFrame(rows, "user_session string, product_id bigint")
    got = {tuple(r) for r in coview.top_partners(links, "user_session", "product_id", 5).collect()}
    assert got == _brute_force_partners(rows)


def test_pairs_of_products_are_not_shuffled(spark):
    lists = spark.createDataFrame([(1, [1, 2], None), (2, [1, 2], None)], "p bigint, members array<bigint>, parts int")
    pairs = coview._met_pairs(lists)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate explode(members")]
    assert {tuple(r) for r in pairs.collect()} == {(1, 0, 2, 1), (2, 0, 1, 1)}


def test_band_split_is_optimal(spark):
    rows, expected = [], {}
    for b in range(38):
        rng = np.random.default_rng(b)
        d = int(rng.integers(3, 40))
        values = np.sort(rng.choice(np.round(rng.lognormal(3, 1, 500), 2), d, replace=False))
        weights = rng.integers(1, 20, d)
        expected[f"b{b}"] = (values, weights.astype(float))
        for v, w in zip(values, weights):
            rows += [("view", 1, f"b{b}", float(v))] * int(w)
    events = spark.createDataFrame(rows, "event_type string, product_id bigint, brand string, price double")
    got = models.brand_price_bands(events).toPandas()
    for brand, (values, weights) in expected.items():
        g = got[got.brand == brand].sort_values("band")
        assert list(g.band) == [1, 2, 3]
        i = int(np.searchsorted(values, g.high_price.values[0], side="right"))
        j = int(np.searchsorted(values, g.high_price.values[1], side="right"))
        best, _ = _brute_force_bands(values, weights)
        assert _cost(values, weights, (i, j)) <= best * (1 + 1e-9) + 1e-9


def test_one_very_large_session_is_not_paired(spark, monkeypatch):
    # 16,000 products in one session, every eighth of them in a second one with its neighbour.
    met = []
    inner = coview._met_pairs
    monkeypatch.setattr(coview, "_met_pairs", lambda rows: met.append(inner(rows)) or met[0])
    rows = [("big", p) for p in range(16_000)] + [(f"s{p}", q) for p in range(0, 16_000, 8) for q in (p, p + 1)]
    links = spark.createDataFrame(rows, "user_session string, product_id bigint")
    got = {(r.product_id, r.rank): (r.other_product_id, r.shared_sessions)
           for r in coview.top_partners(links, "user_session", "product_id").collect()}
    assert met[0].count() == 4_000
    assert len(got) == 80_000
    assert got[8, 1] == (9, 2) and [got[8, r] for r in range(2, 6)] == [(p, 1) for p in range(4)]
    assert [got[4, r] for r in range(1, 6)] == [(p, 1) for p in (0, 1, 2, 3, 5)]


def test_components_of_an_unordered_long_chain_take_few_rounds(spark, monkeypatch):
    order = [*range(2, 401), 1]
    rows = [(f"s{i}", p) for i, pair in enumerate(zip(order, order[1:])) for p in pair]
    edges = spark.createDataFrame(rows, "user_session string, product_id bigint")
    written = []
    checkpoint = type(edges).checkpoint
    monkeypatch.setattr(type(edges), "checkpoint", lambda frame, *a: written.append(1) or checkpoint(frame, *a))
    got = {tuple(r) for r in connected_components(edges, "user_session", "product_id").collect()}
    assert got == {(p, 1, 400) for p in order}
    assert (len(written) - 2) / 2 < 20  # two of them a round


def test_features_do_not_know_of_purchases(spark):
    start = 1_790_000_000
    early = [("a", "view", 0), ("a", "cart", 100), ("b", "view", 0), ("c", "view", 0), ("c", "purchase", 200)]
    late = [("a", "purchase", 400), ("a", "view", 500), ("a", "remove_from_cart", 4000), ("b", "view", 900)]

    def features(rows):
        events = spark.createDataFrame(
            [(datetime.fromtimestamp(start + t, UTC), kind, 1, 5.0, s) for s, kind, t in rows],
            "event_time timestamp, event_type string, product_id bigint, price double, user_session string")
        return {r.user_session: r.asDict() for r in models.session_features(events).collect()}

    before, after = features(early), features(early + late)
    assert set(before) == set(after) == {"a", "b"}
    assert (before["a"].pop("purchased"), after["a"].pop("purchased")) == (0, 1)
    assert before == after
