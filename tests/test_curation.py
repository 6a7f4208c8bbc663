"""Rejected events and rules of what is bought together."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from shopflow.plans import curation
from shopflow.sources.tables import read_catalog, read_events


def test_every_event_is_kept_or_rejected(spark, odd, tmp_path):
    events = read_events(spark, odd)
    kept = curation.write_curated_events(events, read_catalog(spark, odd), str(tmp_path))
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert rejected.columns == events.columns
    assert kept.count() + rejected.count() == events.drop("received_at").distinct().count()


@pytest.mark.parametrize("per_mille", [1, 4])
def test_rules_match_counting_all_sets(spark, sf001, per_mille):
    events = read_events(spark, sf001)
    baskets: dict[str, set[int]] = {}
    for r in events.where("event_type = 'purchase' AND user_session != ''").select("user_session", "product_id").collect():
        baskets.setdefault(r.user_session, set()).add(r.product_id)
    counts = Counter(c for b in baskets.values() for n in range(1, len(b) + 1) for c in combinations(sorted(b), n))
    expected = {}
    for products, n in counts.items():
        if 1000 * n >= per_mille * len(baskets):
            for consequent in products if len(products) > 1 else ():
                rest = tuple(p for p in products if p != consequent)
                confidence = n / counts[rest]
                expected[rest, consequent] = (n, n / len(baskets), confidence,
                                              confidence * len(baskets) / counts[consequent,])
    got = {(tuple(r.antecedent), r.consequent): r for r in curation.bought_together_rules(events, per_mille).collect()}
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert got[key][2:] == pytest.approx(values)
