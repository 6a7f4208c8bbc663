"""The analysts' event table, and rules of what is bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.calendar import utc_date
from shopflow.functions.prices import usable_price
from shopflow.operators.dedup import first_deliveries
from shopflow.operators.filters import event_type_filter, with_session
from shopflow.session import fresh_subdir
from shopflow.sources.staging import staged
from shopflow.sources.tables import read_catalog, read_events

EVENT_TYPES = ("view", "cart", "remove_from_cart", "purchase")


def curated_events(events: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated, rejected): each event once, tidied and completed from the catalog, and those of no known type.

    Spaces around an event type and its letter case are mended.  The catalog's brand
    and list price hold for products that it knows, even where its brand is null.
    """
    once = first_deliveries(events)
    kind = F.lower(F.trim("event_type"))
    known = F.coalesce(kind.isin(*EVENT_TYPES), F.lit(False))
    products = catalog.select(F.col("product_id"), F.col("brand").alias("catalog_brand"), "list_price",
                              F.lit(True).alias("listed"))

    def filled(column: str) -> F.Column:
        return F.nullif(column, F.lit("")).alias(column)

    joined = once.where(known).join(products, "product_id", "left").withColumn(
        "brand", F.when(F.col("listed"), F.col("catalog_brand")).otherwise(F.col("brand")))
    curated = joined.select(
        utc_date("event_time").alias("event_date"), "event_time", kind.alias("event_type"), "product_id", "category_id",
        filled("category_code"), filled("brand"), F.when(usable_price("price"), F.col("price")).alias("price"),
        "list_price", "user_id", filled("user_session"), "received_at")
    return curated, once.where(~known)


def write_curated_events(events: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """Write ``root``/events, by date, and ``root``/rejected; return the events."""
    curated, rejected = curated_events(events, catalog)
    (curated.hint("rebalance", F.col("event_date")).write.mode("overwrite")
     .partitionBy("event_date").parquet(f"{root}/events"))
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    return events.sparkSession.read.schema(curated.schema).parquet(f"{root}/events").select(*curated.columns)


def bought_together_rules(events: DataFrame, per_mille: int = 1) -> DataFrame:
    """Rules from one or more products to another that share at least ``per_mille`` of the baskets.

    A basket holds the products bought in one session.  Frequent sets are grown from
    compressed prefix trees, which Spark spreads by product.
    """
    baskets = staged(with_session(event_type_filter(events, "purchase")).groupBy("user_session")
                     .agg(F.collect_set("product_id").alias("items")).select("items"), "baskets")
    total = baskets.count()
    least = max(1, -(-total * per_mille // 1000))
    # Half a basket below the least count, so that rounding cannot lose a set.
    model = FPGrowth(minSupport=(least - 0.5) / max(total, 1), minConfidence=0.0).fit(baskets)
    return model.associationRules.select(
        F.sort_array("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("long").alias("basket_count"), "support", "confidence", "lift")


def curated_event_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the curated event table and its rejected events; return the table."""
    return write_curated_events(read_events(spark, tables_dir), read_catalog(spark, tables_dir),
                                fresh_subdir(spark, "curated-events"))


def bought_together_rules_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is bought together in at least a thousandth of all baskets."""
    return bought_together_rules(read_events(spark, tables_dir))


CURATED_EVENT_TABLE_SQL = """
WITH once AS (
    SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
           min(received_at) AS received_at
    FROM shop_events GROUP BY ALL)
SELECT e.event_time::date AS event_date, event_time, lower(trim(event_type, ' ')) AS event_type, e.product_id,
       e.category_id, nullif(e.category_code, '') AS category_code,
       nullif(CASE WHEN c.product_id IS NULL THEN e.brand ELSE c.brand END, '') AS brand,
       CASE WHEN isfinite(price) THEN price END AS price, c.list_price, user_id,
       nullif(user_session, '') AS user_session, received_at
FROM once e LEFT JOIN product_catalog c ON e.product_id = c.product_id
WHERE lower(trim(event_type, ' ')) IN ('view', 'cart', 'remove_from_cart', 'purchase')
"""
