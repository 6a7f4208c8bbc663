"""Distributed operators against plain Python on generated rows, hot keys included."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from shopflow.operators.changes import value_changes
from shopflow.operators.quantiles import exact_quantiles, order_bucket
from shopflow.operators.sessionize import inactivity_visits

ODD_VALUES = [0.0, -0.0, 1e-310, -1e-310, 5e-324, 1e300, -1e300, 0.1, 0.2, 0.30000000000000004,
              1.0, 2.0, 4.0, 3.999999999999999, 4.000000000000001, -4.0, 1023.9999, 1024.0]


def test_order_bucket_never_decreases(spark):
    rng = random.Random(7)
    values = ODD_VALUES + [rng.uniform(-1e6, 1e6) for _ in range(2000)] + \
        [math.ldexp(rng.random(), rng.randint(-1070, 1000)) * rng.choice([1, -1]) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = sorted((r.v, r.b) for r in df.select("v", order_bucket(F.col("v")).alias("b")).collect())
    buckets = [b for _, b in rows]
    assert buckets == sorted(buckets)


def _type7(values, q):
    v = sorted(values)
    h = (len(v) - 1) * q
    i = math.floor(h)
    f = h - i
    return v[i] if f == 0 else v[i] + f * (v[min(i + 1, len(v) - 1)] - v[i])


@pytest.mark.parametrize("seed", range(3))
def test_exact_quantiles_with_a_hot_group(spark, seed):
    rng = random.Random(seed)
    rows = []
    # One hot group with a third of the rows, many small groups, a null key, odd values.
    for _ in range(3000):
        rows.append(("hot", round(rng.lognormvariate(3, 1), 2)))
    for g in range(200):
        for _ in range(rng.randint(1, 30)):
            rows.append((f"g{g}", rng.choice([rng.uniform(-50, 50), rng.choice(ODD_VALUES)])))
    for _ in range(5):
        rows.append((None, rng.uniform(0, 1)))
    rows.append(("single", 42.0))
    df = spark.createDataFrame(rows, "k string, v double")
    fractions = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", fractions, count_name="n").collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert got[k].n == len(values)
        for name, q in fractions.items():
            expected = _type7(values, q)
            assert math.isclose(got[k][name], expected, rel_tol=1e-12, abs_tol=1e-300), (k, name)


def test_median_of_even_group_is_mean_of_middle(spark):
    from shopflow.operators.quantiles import exact_median
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 0.1), ("b", 0.2)],
                               "k string, v double")
    got = {r.k: r.median_price for r in exact_median(df, ["k"], "v").collect()}
    assert got == {"a": 2.5, "b": (0.1 + 0.2) / 2}


def _visits(times, gap):
    out = {}
    for u, ts in times.items():
        ts = sorted(ts)
        visits = [[ts[0], ts[0], 1]]
        for t in ts[1:]:
            if t - visits[-1][1] > gap:
                visits.append([t, t, 1])
            else:
                visits[-1][1] = t
                visits[-1][2] += 1
        out[u] = visits
    return out


def test_visits_match_a_sequential_scan(spark):
    rng = random.Random(3)
    rows = []
    for u in range(30):
        t = 1_700_000_000_000_000
        for _ in range(rng.randint(1, 80) if u else 3000):
            t += rng.choice([0, 10**6, 60 * 10**6, 29 * 60 * 10**6, 30 * 60 * 10**6,
                             30 * 60 * 10**6 + 1, 5 * 3600 * 10**6])
            rows.append((u, t))
    df = spark.createDataFrame(rows, "user_id long, t long").select(
        "user_id", F.timestamp_micros("t").alias("event_time"))
    got = {(r.user_id, r.visit_no): (r.visit_start, r.visit_end, r.event_count)
           for r in inactivity_visits(df).select(
               "user_id", "visit_no", F.unix_micros("visit_start").alias("visit_start"),
               F.unix_micros("visit_end").alias("visit_end"), "event_count").collect()}
    times = {}
    for u, t in rows:
        times.setdefault(u, []).append(t)
    expected = {(u, i + 1): tuple(v) for u, vs in _visits(times, 30 * 60 * 10**6).items()
                for i, v in enumerate(vs)}
    assert got == expected


def test_value_changes_match_a_sequential_scan(spark):
    rng = random.Random(5)
    rows = []
    for k in range(20):
        t = 1_700_000_000_000_000
        for _ in range(rng.randint(1, 60) if k else 2000):
            t += rng.choice([0, 10**6, 3600 * 10**6, 7200 * 10**6])
            rows.append((k, t, float(rng.choice([1, 1, 1, 2, 3]))))
    df = spark.createDataFrame(rows, "k long, t long, price double").select(
        "k", F.timestamp_micros("t").alias("ts"), "price")
    got = sorted((r.k, r.t, r.old_price, r.new_price) for r in value_changes(df, "k", "ts", "price")
                 .select("k", F.unix_micros("changed_at").alias("t"), "old_price", "new_price").collect())
    expected = []
    by_key = {}
    for k, t, p in rows:
        by_key.setdefault(k, []).append((t, p))
    for k, items in by_key.items():
        items.sort()
        for (t0, p0), (t1, p1) in zip(items, items[1:]):
            if p1 != p0:
                expected.append((k, t1, p0, p1))
    assert got == sorted(expected)
