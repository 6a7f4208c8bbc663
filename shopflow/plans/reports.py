"""The five brand and product reports and the combined price profile.

All reports take an event relation with at least ``event_type``,
``product_id``, ``brand`` and ``price``, so they run on the landed table
``shop_events`` as well as on events typed straight from raw log lines.

Semantics shared by all of them:

- brand and event type match exactly; ``brand='all'`` disables the brand filter;
- a null brand is a group of its own, distinct from the empty brand;
- every row counts as often as it occurs (no deduplication);
- a price is usable when it is present and finite; price statistics use
  usable prices only, while view counts count every view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.prices import signed_zero_free, usable_price
from shopflow.operators.extremes import group_extremes
from shopflow.operators.filters import (
    brand_event_filter, brand_filter, event_type_filter, with_usable_price,
)
from shopflow.operators.joins import null_safe_join
from shopflow.operators.quantiles import exact_median
from shopflow.schemas import ALL_BRANDS
from shopflow.sources.tables import read_events


def _priced(events: DataFrame, brand: str) -> DataFrame:
    return (brand_filter(with_usable_price(events), brand)
            .withColumn("price", signed_zero_free("price")))


def product_view_counts(events: DataFrame, brand: str = ALL_BRANDS) -> DataFrame:
    """Views per product: rows with event_type 'view' (and the brand), any price."""
    views = brand_filter(event_type_filter(events, "view"), brand)
    return views.groupBy("product_id").agg(F.count(F.lit(1)).alias("view_count"))


def brand_avg_purchase_price(events: DataFrame, brand: str = ALL_BRANDS) -> DataFrame:
    """Mean usable purchase price per brand, with the number of purchases averaged."""
    purchases = _priced(event_type_filter(events, "purchase"), brand)
    return purchases.groupBy("brand").agg(
        F.avg("price").alias("avg_price"),
        F.count(F.lit(1)).alias("purchase_count"))


def brand_price_extremes(events: DataFrame, brand: str = ALL_BRANDS) -> DataFrame:
    """Cheapest and dearest product per brand over all event types.

    Two rows per brand, 'min' then 'max', even when equal; ties go to the
    lowest product_id; -0.0 and 0.0 are the same price.
    """
    return group_extremes(_priced(events, brand).select("brand", "product_id", "price"),
                          ["brand"], "price", "product_id").select(
        "brand", "kind", "price", "product_id")


def brand_price_stddev(events: DataFrame, brand: str = ALL_BRANDS) -> DataFrame:
    """Sample standard deviation (divisor n-1) of usable prices per brand.

    ``stddev_samp`` merges count, mean and second central moment, so partial
    results combine exactly however the input is split; n = 1 gives null.
    """
    return _priced(events, brand).groupBy("brand").agg(
        F.stddev_samp("price").alias("stddev_price"),
        F.count(F.lit(1)).alias("price_count"))


def brand_price_median(events: DataFrame, brand: str = ALL_BRANDS) -> DataFrame:
    """Exact median of usable prices per brand, with the number of prices."""
    return exact_median(_priced(events, brand).select("brand", "price"), ["brand"], "price").select(
        "brand", "median_price", "price_count")


def brand_price_profile(events: DataFrame) -> DataFrame:
    """Every price statistic of each brand in one row.

    event_count counts all of the brand's rows; the other values use usable
    prices only.  Brands without a usable price get no row.
    """
    ok = usable_price("price")
    price = F.when(ok, signed_zero_free("price"))
    stats = events.groupBy("brand").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(ok).cast("long").alias("price_count"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.avg(price).alias("avg_price"),
        F.stddev_samp(price).alias("stddev_price"),
    ).where(F.col("price_count") > 0)
    medians = exact_median(_priced(events, ALL_BRANDS).select("brand", "price"),
                           ["brand"], "price").select("brand", "median_price")
    return null_safe_join(stats, medians, ["brand"]).select(
        "brand", "event_count", "price_count", "min_price", "max_price",
        "avg_price", "stddev_price", "median_price")


# Adapters over a folder of tables.

def product_view_counts_from_tables(spark: SparkSession, tables_dir: str,
                                    brand: str = ALL_BRANDS) -> DataFrame:
    return product_view_counts(read_events(spark, tables_dir), brand)


def brand_avg_purchase_price_from_tables(spark: SparkSession, tables_dir: str,
                                         brand: str = ALL_BRANDS) -> DataFrame:
    return brand_avg_purchase_price(read_events(spark, tables_dir), brand)


def brand_price_extremes_from_tables(spark: SparkSession, tables_dir: str,
                                     brand: str = ALL_BRANDS) -> DataFrame:
    return brand_price_extremes(read_events(spark, tables_dir), brand)


def brand_price_stddev_from_tables(spark: SparkSession, tables_dir: str,
                                   brand: str = ALL_BRANDS) -> DataFrame:
    return brand_price_stddev(read_events(spark, tables_dir), brand)


def brand_price_median_from_tables(spark: SparkSession, tables_dir: str,
                                   brand: str = ALL_BRANDS) -> DataFrame:
    return brand_price_median(read_events(spark, tables_dir), brand)


def brand_price_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return brand_price_profile(read_events(spark, tables_dir))


def brand_event_filter_from_tables(spark: SparkSession, tables_dir: str,
                                   brand: str = ALL_BRANDS, event_type: str = "view") -> DataFrame:
    return brand_event_filter(read_events(spark, tables_dir), brand, event_type)


# DuckDB statements stating what the reports return over the landed table,
# with brand 'all'.  Tests compare the Spark results with them.
PRODUCT_VIEW_COUNTS_SQL = """
SELECT product_id, count(*) AS view_count
FROM shop_events WHERE event_type = 'view'
GROUP BY product_id
"""

BRAND_AVG_PURCHASE_PRICE_SQL = """
SELECT brand, avg(price) AS avg_price, count(*) AS purchase_count
FROM shop_events
WHERE event_type = 'purchase' AND price IS NOT NULL AND isfinite(price)
GROUP BY brand
"""

BRAND_PRICE_EXTREMES_SQL = """
WITH p AS (
  SELECT brand, product_id, CASE WHEN price = 0 THEN 0.0 ELSE price END AS price
  FROM shop_events WHERE price IS NOT NULL AND isfinite(price)
)
SELECT brand, 'min' AS kind, min(price) AS price,
       arg_min(product_id, (price, product_id)) AS product_id
FROM p GROUP BY brand
UNION ALL
SELECT brand, 'max' AS kind, max(price) AS price,
       arg_min(product_id, (-price, product_id)) AS product_id
FROM p GROUP BY brand
"""

BRAND_PRICE_STDDEV_SQL = """
SELECT brand, stddev_samp(price) AS stddev_price, count(*) AS price_count
FROM shop_events WHERE price IS NOT NULL AND isfinite(price)
GROUP BY brand
"""

BRAND_PRICE_MEDIAN_SQL = """
SELECT brand, median(price) AS median_price, count(*) AS price_count
FROM shop_events WHERE price IS NOT NULL AND isfinite(price)
GROUP BY brand
"""

BRAND_PRICE_PROFILE_SQL = """
SELECT brand,
       count(*) AS event_count,
       count(price) FILTER (WHERE isfinite(price)) AS price_count,
       min(price) FILTER (WHERE isfinite(price)) AS min_price,
       max(price) FILTER (WHERE isfinite(price)) AS max_price,
       avg(price) FILTER (WHERE isfinite(price)) AS avg_price,
       stddev_samp(price) FILTER (WHERE isfinite(price)) AS stddev_price,
       median(price) FILTER (WHERE isfinite(price)) AS median_price
FROM shop_events
GROUP BY brand
HAVING count(price) FILTER (WHERE isfinite(price)) > 0
"""

BRAND_EVENT_FILTER_SQL = """
SELECT * FROM shop_events WHERE event_type = 'view'
"""
