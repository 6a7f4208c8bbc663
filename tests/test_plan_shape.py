"""Physical plans of the reports: pruned, pushed-down scans, partial aggregation, no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from shopflow.operators.dedup import delivery_counts_per_day
from shopflow.plans import analytics, incremental, reports
from shopflow.sources.tables import read_events


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def read_schema(plan: str) -> set[str]:
    fields = set()
    for schema in re.findall(r"ReadSchema: struct<(.*)>", plan):
        fields |= {f.split(":")[0] for f in schema.split(",")}
    return fields


@pytest.mark.parametrize("build,columns,pushed", [
    (lambda ev: reports.product_view_counts(ev, "acme"), {"event_type", "product_id", "brand"},
     ["EqualTo(event_type,view)", "EqualTo(brand,acme)"]),
    (lambda ev: reports.brand_avg_purchase_price(ev), {"event_type", "brand", "price"},
     ["EqualTo(event_type,purchase)", "IsNotNull(price)"]),
    (lambda ev: reports.brand_price_stddev(ev, "acme"), {"brand", "price"},
     ["EqualTo(brand,acme)", "IsNotNull(price)"]),
    (lambda ev: reports.brand_price_extremes(ev), {"brand", "product_id", "price"},
     ["IsNotNull(price)"]),
    (lambda ev: reports.brand_price_median(ev), {"brand", "price"}, ["IsNotNull(price)"]),
    (lambda ev: analytics.top_viewed_products_per_brand(ev), {"event_type", "product_id", "brand"},
     ["EqualTo(event_type,view)"]),
])
def test_scan_is_pruned_and_filtered(spark, sf001, build, columns, pushed):
    plan = plan_text(build(read_events(spark, sf001)))
    assert read_schema(plan) == columns
    for predicate in pushed:
        assert predicate in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


@pytest.mark.parametrize("build", [
    lambda ev: reports.product_view_counts(ev),
    lambda ev: reports.brand_avg_purchase_price(ev),
    lambda ev: reports.brand_price_stddev(ev),
    lambda ev: reports.brand_price_median(ev),
    lambda ev: analytics.session_summary(ev),
])
def test_partial_aggregation_before_the_first_exchange(spark, sf001, build):
    plan = plan_text(build(read_events(spark, sf001)))
    # In the formatted plan the operators are numbered from the scan upwards; the first
    # aggregate above the scan must be a partial one, ahead of the first exchange.
    operators = re.findall(r"^\((\d+)\) (\w+)", plan, re.M)
    kinds = [k for _, k in sorted(operators, key=lambda o: int(o[0]))]
    first_exchange = kinds.index("Exchange")
    assert "HashAggregate" in kinds[:first_exchange]
    assert "partial_" in plan


def test_top_k_limits_each_task_before_the_shuffle(spark, sf001):
    plan = plan_text(analytics.top_viewed_products_per_brand(read_events(spark, sf001)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_outliers_join_small_statistics_without_a_shuffle(spark, sf001):
    plan = plan_text(analytics.price_outliers_per_brand(read_events(spark, sf001)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert not re.search(r"\) Exchange\b", plan)


def test_repeat_deliveries_are_counted_from_one_scan(spark, sf001):
    plan = plan_text(delivery_counts_per_day(read_events(spark, sf001)))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


def test_daily_statistics_read_the_events_once(spark, sf001, tmp_path, monkeypatch):
    scans = []
    events = read_events(spark, sf001)
    with_column = type(events).withColumn
    monkeypatch.setattr(type(events), "withColumn", lambda frame, *a: (
        scans.append(1) if frame is events else None) or with_column(frame, *a))
    incremental.upsert_daily_brand_stats(events, str(tmp_path / "store"))
    assert len(scans) == 1
