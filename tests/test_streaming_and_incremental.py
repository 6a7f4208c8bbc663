"""Streams and incremental stores give the batch answer whatever the batch cuts and restarts.

The streams read arrival files the test writes: the event table split by
arrival day.  Half of the files are streamed, the query stops, the rest
arrive and the query resumes from its checkpoint.
"""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from shopflow.functions.calendar import utc_date
from shopflow.plans import analytics, incremental, reports
from shopflow.sources import landing
from shopflow.sources.batch_ledger import BatchLedger
from shopflow.sources.tables import read_events, read_log_lines
from tests.conftest import assert_same_rows, events_frame


def _split(df, column, folder):
    """Write one Parquet file per value of ``column`` into ``folder``; return the paths in order."""
    values = sorted(r[0] for r in df.select(column).distinct().collect())
    paths = []
    for i, v in enumerate(values):
        path = f"{folder}/part-{i:04d}"
        df.where(F.col(column) == v).drop(column).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def arrivals(spark, sf001, tmp_path_factory):
    events = read_events(spark, sf001)
    staged = tmp_path_factory.mktemp("arrivals")
    week = events.withColumn("__week", F.floor(F.unix_date(utc_date("received_at")) / 7))
    return events, _split(week, "__week", str(staged / "all"))


def test_landing_resumes_and_never_repeats(spark, sf001, tmp_path):
    lines = read_log_lines(spark, sf001)
    files = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    root = str(tmp_path / "landing")
    first = lines.where(F.col("source_file").isin(files[: len(files) // 2]))
    assert landing.land_new_files(first, root) is not None
    assert landing.land_new_files(lines, root) is not None
    assert landing.land_new_files(lines, root) is None
    from shopflow.sources import log_lines
    assert_same_rows(landing.landed_table(spark, root), log_lines.landed_events(lines).toPandas())
    assert_same_rows(landing.quarantine_table(spark, root),
                     log_lines.quarantine_lines(lines).toPandas())


def _first_days(spark, sf001, n=10):
    """The events that arrived in the first ``n`` arrival days: a shorter batch sequence."""
    events = read_events(spark, sf001)
    days = incremental.arrival_batches(events)
    return events.where(utc_date("received_at") <= F.lit(days[n - 1]).cast("date"))


def test_incremental_stores_resume_and_replay(spark, sf001, tmp_path):
    events = _first_days(spark, sf001)
    days = incremental.arrival_batches(events)
    early = events.where(utc_date("received_at") <= F.lit(days[len(days) // 2]).cast("date"))
    root = str(tmp_path / "views")
    incremental.upsert_view_counts(early, root)
    final = incremental.upsert_view_counts(events, root)
    again = incremental.upsert_view_counts(events, root)
    want = (events.where(F.col("event_type") == "view").groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("view_count"),
                 F.max("received_at").alias("last_received_at")))
    assert_same_rows(final, want.toPandas())
    assert_same_rows(again, want.toPandas())

    root = str(tmp_path / "brands")
    incremental.merge_brand_stats(early, root)
    got = incremental.merge_brand_stats(events, root)
    want = reports.brand_price_profile(events).select(
        "brand", "price_count", "min_price", "max_price", "avg_price", "stddev_price")
    assert_same_rows(got, want.toPandas())


def test_daily_stats_upsert_resumes(spark, sf001, tmp_path):
    events = _first_days(spark, sf001)
    days = incremental.arrival_batches(events)
    early = events.where(utc_date("received_at") <= F.lit(days[4]).cast("date"))
    root = str(tmp_path / "daily")
    incremental.upsert_daily_brand_stats(early, root)
    got = incremental.upsert_daily_brand_stats(events, root)
    assert_same_rows(got, analytics.daily_brand_price_stats(events).toPandas())


def test_late_arrival_day_is_kept_after_a_restart(spark, sf001, tmp_path):
    events = read_events(spark, sf001)
    day = utc_date("received_at").cast("string")
    days = sorted(r[0] for r in events.select(day).distinct().collect())[:3]
    views, stats = str(tmp_path / "views"), str(tmp_path / "stats")
    for known in ([days[0], days[2]], days, days):
        rows = events.where(day.isin(known))
        assert_same_rows(incremental.upsert_view_counts(rows, views).select("product_id", "view_count"),
                         reports.product_view_counts(rows).toPandas())
        assert (incremental.merge_brand_stats(rows, stats).agg(F.sum("price_count")).first()
                == reports.brand_price_profile(rows).agg(F.sum("price_count")).first())


def test_view_counts_read_the_events_once_and_record_days_without_views(spark, tmp_path):
    def row(day, event_type, product):
        at = datetime(2026, 10, day, 12, tzinfo=UTC)
        return (at, event_type, product, 1, None, None, 1.0, 7, "s", at)

    # Made-up rows; views without a product are kept apart by day.
    rows = [row(1, "view", 1), row(1, "view", 1), row(1, "View", 2), row(2, "cart", 3), row(2, None, 4),
            row(3, "view", 1), row(3, "view", None), row(4, "view", None), row(4, "view", None)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    events = events_frame(spark, rows)
    root = str(tmp_path / "views")
    got = incremental.upsert_view_counts(events.mapInArrow(counted, events.schema), root)
    assert sorted((r.product_id or 0, r.view_count, r.last_received_at.day) for r in got.collect()) == [
        (0, 1, 3), (0, 2, 4), (1, 3, 3)]
    assert read.value == len(rows)
    assert BatchLedger(spark, f"{root}/_applied").applied() == [f"2026-10-0{day}" for day in range(1, 5)]
