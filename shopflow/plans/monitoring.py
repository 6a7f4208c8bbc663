"""Watching the store's traffic for hours that break their weekly pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.calendar import MICROS_PER_HOUR
from shopflow.operators.dedup import first_deliveries
from shopflow.sources.staging import staged
from shopflow.sources.tables import read_events

EVENT_TYPES = ["view", "cart", "remove_from_cart", "purchase"]
HOURS_PER_WEEK = 168
#: Makes the median absolute deviation of normally distributed values their standard deviation.
DEVIATIONS_PER_MEDIAN = 1.4826


def hourly_traffic(events: DataFrame) -> DataFrame:
    """(hour, event_type, event_count): hours since 1970 from the first to the last event, those without events too.

    Each event counts once, however often it was delivered.
    """
    hour = F.floor(F.unix_micros("event_time") / MICROS_PER_HOUR)
    counts = (first_deliveries(events.where(F.col("event_type").isin(EVENT_TYPES)))
              .groupBy(hour.alias("hour"), "event_type").agg(F.count(F.lit(1)).alias("event_count")))
    span = events.agg(F.min(hour).alias("first"), F.max(hour).alias("last")).where("first IS NOT NULL")
    calendar = (span.select(F.explode(F.sequence("first", "last")).alias("hour"))
                .select("hour", F.explode(F.array(*map(F.lit, EVENT_TYPES))).alias("event_type")))
    return calendar.join(counts, ["hour", "event_type"], "left").fillna(0, ["event_count"])


def hourly_traffic_anomalies(events: DataFrame, limit: float = 3.0) -> DataFrame:
    """Hours whose count of an event type is unusually far from the median of the same hour of the week.

    Medians keep the anomalies themselves from shifting what is usual.  A deviation
    is measured in square roots of the expected count, and compared with the usual
    deviation of its event type, which is at least 1.
    """
    traffic = staged(hourly_traffic(events), "hourly-traffic")  # four rows an hour from here on
    slot = F.pmod("hour", F.lit(HOURS_PER_WEEK))
    expected = traffic.groupBy("event_type", slot.alias("slot")).agg(F.median("event_count").alias("expected_count"))
    deviation = (F.col("event_count") - F.col("expected_count")) / F.sqrt(F.greatest("expected_count", F.lit(1.0)))
    hours = traffic.withColumn("slot", slot).join(expected, ["event_type", "slot"]).withColumn("deviation", deviation)
    usual = hours.groupBy("event_type").agg(
        F.greatest(DEVIATIONS_PER_MEDIAN * F.median(F.abs("deviation")), F.lit(1.0)).alias("usual"))
    return (hours.join(usual, "event_type").where(F.abs("deviation") > limit * F.col("usual"))
            .select(F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour_start"), "event_type", "event_count",
                    "expected_count", "deviation"))


def hourly_traffic_anomalies_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with unusual numbers of views, carts, removals or purchases."""
    return hourly_traffic_anomalies(read_events(spark, tables_dir))


HOURLY_TRAFFIC_ANOMALIES_SQL = """
WITH once AS (
    SELECT DISTINCT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
    FROM shop_events WHERE event_type IN ('view', 'cart', 'remove_from_cart', 'purchase')),
counts AS (SELECT epoch_us(event_time) // 3600000000 AS hour, event_type, count(*) AS n FROM once GROUP BY 1, 2),
span AS (SELECT min(epoch_us(event_time)) // 3600000000 AS a, max(epoch_us(event_time)) // 3600000000 AS b FROM shop_events),
hours AS (
    SELECT h.hour, t.event_type, coalesce(n, 0) AS event_count
    FROM (SELECT unnest(range(a, b + 1)) AS hour FROM span) h
    CROSS JOIN (SELECT unnest(['view', 'cart', 'remove_from_cart', 'purchase']) AS event_type) t
    LEFT JOIN counts c ON c.hour = h.hour AND c.event_type = t.event_type),
expected AS (SELECT *, median(event_count) OVER (PARTITION BY event_type, hour % 168) AS expected_count FROM hours),
measured AS (SELECT *, (event_count - expected_count) / sqrt(greatest(expected_count, 1)) AS deviation FROM expected),
usual AS (SELECT event_type, greatest(1.4826 * median(abs(deviation)), 1) AS usual FROM measured GROUP BY event_type)
SELECT make_timestamp(hour * 3600000000) AS hour_start, event_type, event_count, expected_count, deviation
FROM measured JOIN usual USING (event_type) WHERE abs(deviation) > 3 * usual
"""
