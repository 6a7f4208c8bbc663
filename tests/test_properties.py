"""Properties of the price reports on generated event sets.

Agreement with Python's statistics module, min <= median <= max, a one-brand
report equal to that brand's rows under 'all', and the same answer however the
rows are partitioned.
"""

from __future__ import annotations

import math
import statistics

from hypothesis import HealthCheck, given, settings, strategies as st

from shopflow.plans import reports

BRANDS = ["a", "b", "B", "", None]
prices = st.one_of(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
                   st.sampled_from([0.0, -0.0, 1.0, 2.5, 1e-300, float("nan"), float("inf")]),
                   st.none())
rows = st.lists(st.tuples(st.sampled_from(["view", "cart", "purchase", "VIEW"]),
                          st.integers(min_value=1, max_value=6),
                          st.sampled_from(BRANDS), prices), min_size=1, max_size=40)


def _usable(p):
    return p is not None and math.isfinite(p)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_reports_agree_with_python(spark, data):
    events = spark.createDataFrame(data, "event_type string, product_id bigint, brand string, price double")
    by_brand: dict = {}
    for _, _, b, p in data:
        if _usable(p):
            by_brand.setdefault(b, []).append(p + 0.0)
    med = {r.brand: r for r in reports.brand_price_median(events.repartition(3)).collect()}
    sd = {r.brand: r for r in reports.brand_price_stddev(events.coalesce(1)).collect()}
    ext = {(r.brand, r.kind): r.price for r in reports.brand_price_extremes(events).collect()}
    assert set(med) == set(by_brand) == set(sd)
    for b, values in by_brand.items():
        assert med[b].price_count == len(values) == sd[b].price_count
        assert math.isclose(med[b].median_price, statistics.median(values), rel_tol=1e-12, abs_tol=1e-300)
        assert ext[(b, "min")] <= med[b].median_price <= ext[(b, "max")]
        assert ext[(b, "min")] == min(values) and ext[(b, "max")] == max(values)
        if len(values) == 1:
            assert sd[b].stddev_price is None
        else:
            assert math.isclose(sd[b].stddev_price, statistics.stdev(values), rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_one_brand_equals_its_rows_under_all(spark, data):
    events = spark.createDataFrame(data, "event_type string, product_id bigint, brand string, price double")
    everything = {r.brand: r for r in reports.brand_price_profile(events).collect()}
    for brand in ["a", "B", ""]:
        one = {r.brand: r.median_price for r in reports.brand_price_median(events, brand).collect()}
        assert one == ({brand: everything[brand].median_price} if brand in everything else {})
        views = {r.product_id: r.view_count for r in reports.product_view_counts(events, brand).collect()}
        expected: dict = {}
        for t, pid, b, _ in data:
            if t == "view" and b == brand:
                expected[pid] = expected.get(pid, 0) + 1
        assert views == expected
