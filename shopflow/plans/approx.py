"""Approximate per-key statistics with stated error bounds.

These use Spark's mergeable sketches, whose partial states combine across
tasks, so a hot brand or product is summarised in every map task and only
the small sketches are shuffled:

- ``percentile_approx`` (Greenwald-Khanna summaries): with accuracy A the
  rank error is at most n / A; A = 10,000 keeps it at 0.01% of a group's rows,
  well inside the one-percent rank bound, and it always returns a value of the
  group;
- ``approx_count_distinct`` (HyperLogLog++): with relative standard deviation
  0.01 every estimate within 5% is a five-sigma event, and small
  cardinalities are counted almost exactly by linear counting.

Heavy hitters use exact per-product counts: the aggregation is partial per
task and spills when memory is short, so memory stays bounded and the
reported counts carry no error at all, which the one-percent rule allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.filters import event_type_filter, with_usable_price
from shopflow.sources.tables import read_events

PERCENTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01
# 2**14 registers hold the relative error of a sketch below one percent.
SKETCH_LG_K = 14
HEAVY_HITTER_SHARE = 0.01


def brand_price_median_approx(events: DataFrame) -> DataFrame:
    """Approximate median price per brand with the exact number of usable prices."""
    return with_usable_price(events).groupBy("brand").agg(
        F.count(F.lit(1)).alias("price_count"),
        F.percentile_approx("price", 0.5, PERCENTILE_ACCURACY).alias("approx_median"))


def brand_price_quantiles_approx(events: DataFrame) -> DataFrame:
    """Approximate 10th, 25th, 50th, 75th and 90th price percentiles per brand."""
    qs = F.percentile_approx("price", [0.1, 0.25, 0.5, 0.75, 0.9], PERCENTILE_ACCURACY)
    return (with_usable_price(events).groupBy("brand")
            .agg(F.count(F.lit(1)).alias("price_count"), qs.alias("__q"))
            .select("brand", "price_count",
                    *[F.col("__q")[i].alias(n) for i, n in enumerate(["p10", "p25", "p50", "p75", "p90"])]))


def distinct_users_per_brand_approx(events: DataFrame) -> DataFrame:
    """Exact rows and approximate distinct shoppers per brand."""
    return events.groupBy("brand").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("approx_users"))


def distinct_viewers_per_product_approx(events: DataFrame) -> DataFrame:
    """Exact view rows and approximate distinct viewers per viewed product.

    There are many products with few viewers; these sketches take little room for
    small sets and are exact there.
    """
    return event_type_filter(events, "view").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("view_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_LG_K)).alias("approx_viewers"))


def heavy_hitter_products_approx(events: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products with at least ``share`` of all views, with their view counts.

    The total number of views is a scalar subquery over the per-product
    counts, computed once and used as a literal in the filter.
    """
    views = event_type_filter(events, "view").select("product_id")
    counts = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_view_count"))
    # The total is summed from the per-product counts, so it reuses their
    # aggregation instead of scanning the views a second time.
    total = counts.agg(F.sum("approx_view_count")).scalar()
    return counts.where(F.col("approx_view_count") >= F.lit(share) * total)


def brand_price_median_approx_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return brand_price_median_approx(read_events(spark, tables_dir))


def brand_price_quantiles_approx_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return brand_price_quantiles_approx(read_events(spark, tables_dir))


def distinct_users_per_brand_approx_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_users_per_brand_approx(read_events(spark, tables_dir))


def distinct_viewers_per_product_approx_from_tables(spark: SparkSession,
                                                    tables_dir: str) -> DataFrame:
    return distinct_viewers_per_product_approx(read_events(spark, tables_dir))


def heavy_hitter_products_approx_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_products_approx(read_events(spark, tables_dir))
