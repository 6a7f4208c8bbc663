"""Approximate queries stay within their stated bounds on the test tables."""

from __future__ import annotations

import math

import pytest

from shopflow.plans import approx
from tests.conftest import duck


def acceptable_rank(values, v, q):
    """v is one of values and some rank of v lies within 1% of n (plus one) of q*n."""
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return v in values and any(abs(r - q * n) <= 0.01 * n + 1 for r in range(below + 1, at_most + 1))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _prices(con):
    prices = {}
    for b, p in con.execute(
            "SELECT brand, price FROM shop_events WHERE price IS NOT NULL AND isfinite(price)").fetchall():
        prices.setdefault(b, []).append(p)
    return prices


def test_quantiles_within_rank_bound(spark, tables):
    prices = _prices(duck(tables))
    rows = approx.brand_price_quantiles_approx_from_tables(spark, tables).collect()
    assert {r.brand for r in rows} == set(prices)
    for r in rows:
        vals = prices[r.brand]
        assert r.price_count == len(vals)
        qs = [r.p10, r.p25, r.p50, r.p75, r.p90]
        assert qs == sorted(qs)
        for q, v in zip([0.1, 0.25, 0.5, 0.75, 0.9], qs):
            assert acceptable_rank(vals, v, q)
    for r in approx.brand_price_median_approx_from_tables(spark, tables).collect():
        assert acceptable_rank(prices[r.brand], r.approx_median, 0.5)


def test_distinct_counts_within_five_percent(spark, tables):
    con = duck(tables)
    exact = dict(con.execute(
        "SELECT brand, count(DISTINCT user_id) FROM shop_events GROUP BY brand").fetchall())
    rows = {r.brand: r for r in approx.distinct_users_per_brand_approx_from_tables(spark, tables).collect()}
    assert set(rows) == set(exact)
    for b, n in exact.items():
        assert abs(rows[b].approx_users - n) <= math.ceil(0.05 * n)
    exact = dict(con.execute("SELECT product_id, count(DISTINCT user_id) FROM shop_events "
                             "WHERE event_type = 'view' GROUP BY product_id").fetchall())
    rows = {r.product_id: r.approx_viewers
            for r in approx.distinct_viewers_per_product_approx_from_tables(spark, tables).collect()}
    assert set(rows) == set(exact)
    assert all(abs(rows[p] - n) <= math.ceil(0.05 * n) for p, n in exact.items())


def test_heavy_hitters(spark, tables):
    con = duck(tables)
    total = con.execute("SELECT count(*) FROM shop_events WHERE event_type = 'view'").fetchall()[0][0]
    exact = dict(con.execute("SELECT product_id, count(*) FROM shop_events "
                             "WHERE event_type = 'view' GROUP BY product_id").fetchall())
    got = {r.product_id: r.approx_view_count
           for r in approx.heavy_hitter_products_approx_from_tables(spark, tables).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[p] >= 0.005 * total for p in got)
    assert all(abs(c - exact[p]) <= 0.001 * total for p, c in got.items())
