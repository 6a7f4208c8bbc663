"""Elasticities against a search on the model's likelihood in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from shopflow.plans.pricing import brand_price_elasticity
from shopflow.sources.tables import read_events

SCHEMA = "event_type string, product_id bigint, brand string, price double"


def root(falling, low=-1e3, high=1e3):
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if falling(middle) > 0 else (low, middle)
    return low


def estimates(rows):
    """(elasticity, standard error, purchases) by brand, by bisection on the slope of the likelihood."""
    n, bought = defaultdict(Counter), defaultdict(Counter)
    for kind, product, brand, price in rows:
        if kind in ("view", "purchase") and price is not None and math.isfinite(price) and price > 0:
            n[brand, product][price] += 1
            bought[brand, product][price] += kind == "purchase"

    def slope_and_bend(brand, e):
        slope = bend = 0.0
        for key in (k for k in n if k[0] == brand):
            top = max(e * math.log(p) for p in n[key])
            weights = {p: c * math.exp(e * math.log(p) - top) for p, c in n[key].items()}
            mean = sum(w * math.log(p) for p, w in weights.items()) / sum(weights.values())
            spread = sum(w * (math.log(p) - mean) ** 2 for p, w in weights.items()) / sum(weights.values())
            slope += sum(k * (math.log(p) - mean) for p, k in bought[key].items())
            bend += sum(bought[key].values()) * spread
        return slope, bend

    count = Counter()
    for (brand, _), by_price in bought.items():
        count[brand] += sum(by_price.values())
    brands = [b for b, k in count.items() if k]

    def store_slope(e):
        return sum(slope_and_bend(b, e)[0] for b in brands)

    store = root(store_slope) if store_slope(-1e3) > 1e-9 and store_slope(1e3) < -1e-9 else 0.0
    found = {}
    for b in brands:
        e = root(lambda e: slope_and_bend(b, e)[0] - (e - store))
        found[b] = (e, 1 / math.sqrt(1 + slope_and_bend(b, e)[1]), count[b])
    return found


def check(spark, rows):
    found = {r.brand: tuple(r)[1:] for r in brand_price_elasticity(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = estimates(rows)
    assert found.keys() == expected.keys()
    for brand, values in expected.items():
        assert found[brand] == pytest.approx(values, rel=1e-7, abs=1e-7)
    return found


def test_estimates_follow_the_likelihood(spark):
    chance = random.Random(4)
    rows = []
    # Made-up brands whose shoppers react to prices in different ways; the third has few purchases.
    for brand, reaction, size in (("a", -3.0, 900), (None, 0.5, 600), ("", -1.0, 30), ("c", -8.0, 300)):
        for _ in range(size):
            product = chance.randrange(4)
            price = (10.0 + product) * chance.choice([0.7, 0.9, 1.0, 1.3])
            buys = chance.random() < 0.2 * (price / 10) ** reaction
            rows.append(("purchase" if buys else "view", product, brand, price))
    rows += [("purchase", 50, "one price", 5.0), ("view", 51, "views only", 5.0), ("view", 51, "views only", 6.0),
             ("purchase", 1, "a", 0.0), ("purchase", 1, "a", None), ("purchase", 1, "a", float("nan")),
             ("Purchase", 1, "a", 9.0), ("cart", 1, "a", 9.0), ("purchase", 1, "no price", float("inf"))]
    found = check(spark, rows)
    assert found["one price"][1:] == (1.0, 1) and "views only" not in found and "no price" not in found
    assert found["c"][0] < found["a"][0] < found[None][0]
    # Another currency changes nothing.
    dearer = check(spark, [(k, g, b, p and p * 1e6) for k, g, b, p in rows])
    assert all(dearer[b] == pytest.approx(found[b], rel=1e-6) for b in found)


@pytest.mark.parametrize("rows", [
    [],
    [("purchase", 1, "a", 2.0), ("view", 1, "a", 3.0)],  # always the lowest price: no common elasticity
    [("purchase", 1, "a", 1e300), ("view", 1, "a", 1e-300), ("purchase", 2, "b", 1.0), ("view", 2, "b", 1.5)],
])
def test_extreme_tables(spark, rows):
    check(spark, rows)


def test_whole_table(spark, data_root):
    check(spark, [tuple(r) for r in read_events(spark, f"{data_root}/sf0.001").select(
        "event_type", "product_id", "brand", "price").collect()])
