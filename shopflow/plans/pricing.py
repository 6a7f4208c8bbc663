"""How shoppers react to prices, to plan discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.choices import common_exponent, comparable_options, unit_exponents
from shopflow.operators.filters import with_usable_price
from shopflow.operators.joins import null_safe_join
from shopflow.sources.staging import staged
from shopflow.sources.tables import read_events


def brand_price_elasticity(events: DataFrame) -> DataFrame:
    """Per brand with purchases: by how many percent purchases change when prices rise by one percent.

    Each product is compared with itself at its other prices: were shoppers blind to
    prices, its purchases would spread over them like its views and purchases do
    together.  Brands with few purchases stay near the elasticity of the whole store,
    and ``standard_error`` says how far each estimate can be trusted.  Prices of zero
    or less and missing ones are left out; a null brand is a group of its own.
    """
    rows = with_usable_price(events).where("price > 0 AND event_type IN ('view', 'purchase')")
    prices = staged(rows.groupBy("brand", "product_id", "price").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("event_type") == "purchase").alias("chosen")), "product-prices")
    options = staged(comparable_options(prices.select(
        F.col("brand").alias("unit"), F.col("product_id").alias("case"), F.log("price").alias("x"), "n", "chosen")),
        "price-options")
    store = common_exponent(options)
    brands = prices.groupBy("brand").agg(F.sum("chosen").alias("purchase_count")).where("purchase_count > 0")
    found = unit_exponents(options, store).withColumnRenamed("unit", "brand")
    return null_safe_join(brands, found, ["brand"], "left").select(
        "brand", F.coalesce("exponent", F.lit(store)).alias("elasticity"),
        (1 / F.sqrt(F.coalesce("bend", F.lit(1.0)))).alias("standard_error"), "purchase_count")


def brand_price_elasticity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How purchases of each brand react to its prices."""
    return brand_price_elasticity(read_events(spark, tables_dir))
