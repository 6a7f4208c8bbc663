"""Data-quality queries: delivery repeats, deduplication, brand spellings, quarantine,
visits and price histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.brand_names import normal_brand_column
from shopflow.functions.prices import signed_zero_free
from shopflow.operators.changes import value_changes
from shopflow.operators.dedup import delivery_counts_per_day, first_deliveries
from shopflow.operators.filters import with_usable_price
from shopflow.operators.sessionize import inactivity_visits
from shopflow.session import fresh_subdir
from shopflow.sources import log_lines
from shopflow.sources.tables import read_events, read_log_lines


def brand_name_variants(events: DataFrame) -> DataFrame:
    """Normal forms (NFC, trimmed, lower case) reached by two or more raw brand spellings.

    Rows are first counted per raw brand, so the normalisation UDF sees each
    distinct spelling once.
    """
    per_raw = (events.where(F.col("brand").isNotNull()).groupBy("brand")
               .agg(F.count(F.lit(1)).alias("__rows")))
    normalized = per_raw.withColumn("normalized_brand", normal_brand_column("brand"))
    return (normalized.groupBy("normalized_brand")
            .agg(F.count(F.lit(1)).cast("int").alias("variant_count"),
                 F.sort_array(F.collect_list("brand")).alias("variants"),
                 F.sum("__rows").alias("row_count"))
            .where(F.col("variant_count") >= 2))


def product_price_changes(events: DataFrame) -> DataFrame:
    """Each point where a product's usable price differs from the one seen just before."""
    priced = with_usable_price(events).withColumn("price", signed_zero_free("price"))
    return value_changes(priced, "product_id", "event_time", "price")


def inactivity_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each shopper's visits, split at gaps of more than ``gap_seconds``."""
    return inactivity_visits(events, "user_id", "event_time", gap_seconds)


def write_deduplicated_events(events: DataFrame, path: str) -> DataFrame:
    """Write each distinct event once (earliest received_at) to ``path``; return the table."""
    first_deliveries(events).write.mode("errorifexists").parquet(path)
    return events.sparkSession.read.parquet(path)


def write_quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Write the unusable lines (reason and original text) to their own table at ``path``."""
    log_lines.quarantine_lines(lines).write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.parquet(path)


# Adapters over a folder of tables.

def brand_name_variants_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return brand_name_variants(read_events(spark, tables_dir))


def product_price_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_price_changes(read_events(spark, tables_dir))


def inactivity_sessions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inactivity_sessions(read_events(spark, tables_dir))


def duplicate_delivery_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival day: rows, repeat deliveries and repeats at an equal arrival time."""
    return delivery_counts_per_day(read_events(spark, tables_dir))


def event_dedup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the events once each, with their first arrival time, and return the written table."""
    return write_deduplicated_events(read_events(spark, tables_dir),
                                     fresh_subdir(spark, "events-dedup"))


def bad_line_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the unusable raw lines with their reason to a quarantine table and return it."""
    return write_quarantine(read_log_lines(spark, tables_dir), fresh_subdir(spark, "quarantine"))


# DuckDB statements stating what the queries return.

BRAND_NAME_VARIANTS_SQL = """
WITH r AS (
  SELECT brand, lower(trim(nfc_normalize(brand))) AS normalized_brand, count(*) AS n
  FROM shop_events WHERE brand IS NOT NULL GROUP BY brand
)
SELECT normalized_brand, CAST(count(*) AS INTEGER) AS variant_count,
       list_sort(list(brand)) AS variants, sum(n) AS row_count
FROM r GROUP BY normalized_brand HAVING count(*) >= 2
"""

PRODUCT_PRICE_CHANGES_SQL = """
WITH p AS (
  SELECT product_id, event_time, CASE WHEN price = 0 THEN 0.0 ELSE price END AS price
  FROM shop_events WHERE price IS NOT NULL AND isfinite(price)
), l AS (
  SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY event_time, price) AS prev FROM p
)
SELECT product_id, event_time AS changed_at, prev AS old_price, price AS new_price
FROM l WHERE prev IS NOT NULL AND price <> prev
"""

INACTIVITY_SESSIONS_SQL = """
WITH o AS (
  SELECT user_id, event_time,
         CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000
              THEN 1 ELSE 0 END AS new_visit
  FROM shop_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
), v AS (
  SELECT user_id, event_time,
         sum(new_visit) OVER (PARTITION BY user_id ORDER BY event_time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
  FROM o
)
SELECT user_id, CAST(visit_no AS INTEGER) AS visit_no, min(event_time) AS visit_start,
       max(event_time) AS visit_end, count(*) AS event_count
FROM v GROUP BY user_id, visit_no
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH a AS (
  SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
         user_session, received_at, count(*) AS c
  FROM shop_events GROUP BY ALL
), f AS (
  SELECT *, min(received_at) OVER (PARTITION BY event_time, event_type, product_id, category_id,
                                   category_code, brand, price, user_id, user_session) AS first_at
  FROM a
)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date,
       CAST(sum(c) AS BIGINT) AS row_count,
       CAST(sum(c) - count(*) FILTER (WHERE received_at = first_at) AS BIGINT) AS repeat_count,
       CAST(sum(c - 1) AS BIGINT) AS exact_repeat_count
FROM f GROUP BY 1
"""

EVENT_DEDUP_SQL = """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
       user_session, min(received_at) AS received_at
FROM shop_events GROUP BY ALL
"""
