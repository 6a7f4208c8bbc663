"""Shop analytics over the landed event table (and the product catalog).

Every query is one declarative plan.  Aggregations run with map-side partial
aggregation, so a hot key (one product with a tenth of all rows, one brand
with a third) is reduced inside each map task before the shuffle.  Joins with
the catalog aggregate the events first, so the join sees one row per
(key, product) instead of one per event; adaptive execution then picks
broadcast or sort-merge from the measured size of each side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.calendar import MICROS_PER_HOUR, utc_date, utc_hour_start
from shopflow.functions.prices import signed_zero_free, usable_price
from shopflow.operators.filters import event_type_filter, with_session, with_usable_price
from shopflow.operators.joins import null_safe_join
from shopflow.operators.quantiles import exact_median, exact_quantiles
from shopflow.sources.staging import staged
from shopflow.sources.tables import read_catalog, read_events


def _count_type(event_type: str) -> Column:
    return F.count_if(F.col("event_type") == event_type).cast("long")


def _priced(events: DataFrame) -> DataFrame:
    return with_usable_price(events).withColumn("price", signed_zero_free("price"))


# --- daily and hourly series -------------------------------------------------

def daily_product_views(events: DataFrame) -> DataFrame:
    """Views per (UTC event date, product)."""
    return (event_type_filter(events, "view")
            .groupBy(utc_date("event_time").alias("event_date"), "product_id")
            .agg(F.count(F.lit(1)).alias("view_count")))


def daily_brand_price_stats(events: DataFrame) -> DataFrame:
    """Per (UTC event date, brand): count, extremes, mean, sample deviation, exact median."""
    priced = _priced(events).select(utc_date("event_time").alias("event_date"), "brand", "price")
    stats = priced.groupBy("event_date", "brand").agg(
        F.count(F.lit(1)).alias("price_count"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"), F.stddev_samp("price").alias("stddev_price"))
    medians = exact_median(priced, ["event_date", "brand"], "price").select(
        "event_date", "brand", "median_price")
    return null_safe_join(stats, medians, ["event_date", "brand"]).select(
        "event_date", "brand", "price_count", "min_price", "max_price", "avg_price",
        "stddev_price", "median_price")


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Rows and distinct shoppers per (UTC hour of event_time, raw event_type)."""
    return (events.groupBy(utc_hour_start("event_time").alias("hour_start"), "event_type")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_distinct("user_id").alias("distinct_users")))


# --- rankings ----------------------------------------------------------------

def top_viewed_products_per_brand(events: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed products of each brand (ties by lower product_id).

    The rank filter over a window lets Spark insert a partial per-task limit
    before the shuffle, so a brand with many products sends at most k rows
    per task to the final ranking.
    """
    counts = (event_type_filter(events, "view").groupBy("brand", "product_id")
              .agg(F.count(F.lit(1)).alias("view_count")))
    w = Window.partitionBy("brand").orderBy(F.col("view_count").desc(), F.col("product_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("brand", F.col("rank").cast("int").alias("rank"), "product_id", "view_count"))


def top_brands_by_revenue(events: DataFrame, k: int = 20) -> DataFrame:
    """The k brands with the highest purchase revenue, ranked from 1."""
    per_brand = (_priced(event_type_filter(events, "purchase")).groupBy("brand")
                 .agg(F.sum("price").alias("revenue"),
                      F.count(F.lit(1)).alias("purchase_count"),
                      F.avg("price").alias("avg_price")))
    order = [F.col("revenue").desc(), F.col("brand").asc_nulls_last()]
    top = per_brand.orderBy(*order).limit(k)
    # The window runs over the k rows left after the top-k limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "brand", "revenue", "purchase_count", "avg_price")


# --- per-key statistics --------------------------------------------------------

def category_price_stats(events: DataFrame) -> DataFrame:
    """Usable price count, extremes, mean and sample deviation per category_id."""
    return _priced(events).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("price_count"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"), F.stddev_samp("price").alias("stddev_price"))


def brand_event_type_counts(events: DataFrame) -> DataFrame:
    """Rows per (brand, event_type exactly as stored)."""
    return events.groupBy("brand", "event_type").agg(F.count(F.lit(1)).alias("event_count"))


def product_conversion_rates(events: DataFrame) -> DataFrame:
    """Views, carts, purchases and purchases per view, for products with a view."""
    return (events.groupBy("product_id")
            .agg(_count_type("view").alias("view_count"),
                 _count_type("cart").alias("cart_count"),
                 _count_type("purchase").alias("purchase_count"))
            .where(F.col("view_count") > 0)
            .withColumn("purchase_rate",
                        F.col("purchase_count").cast("double") / F.col("view_count")))


def brand_funnel(events: DataFrame) -> DataFrame:
    """Per brand: view/cart/purchase rows and distinct sessions reaching each stage."""
    counts = events.groupBy("brand").agg(
        _count_type("view").alias("view_count"),
        _count_type("cart").alias("cart_count"),
        _count_type("purchase").alias("purchase_count"))
    stage_sessions = (with_session(events)
                      .where(F.col("event_type").isin("view", "cart", "purchase"))
                      .select("brand", "event_type", "user_session").distinct()
                      .groupBy("brand")
                      .agg(_count_type("view").alias("view_sessions"),
                           _count_type("cart").alias("cart_sessions"),
                           _count_type("purchase").alias("purchase_sessions")))
    joined = counts.join(stage_sessions, counts["brand"].eqNullSafe(stage_sessions["brand"]), "left")
    zero = F.lit(0).cast("long")
    view_sessions = F.coalesce(stage_sessions["view_sessions"], zero)
    return joined.select(
        counts["brand"], "view_count", "cart_count", "purchase_count",
        view_sessions.alias("view_sessions"),
        F.coalesce(stage_sessions["cart_sessions"], zero).alias("cart_sessions"),
        F.coalesce(stage_sessions["purchase_sessions"], zero).alias("purchase_sessions"),
        F.when(view_sessions > 0, F.coalesce(stage_sessions["purchase_sessions"], zero)
               .cast("double") / view_sessions).alias("session_conversion"))


def distinct_viewers_per_product(events: DataFrame) -> DataFrame:
    """Exact distinct viewers and view rows per viewed product."""
    return (event_type_filter(events, "view").groupBy("product_id")
            .agg(F.count_distinct("user_id").alias("distinct_viewers"),
                 F.count(F.lit(1)).alias("view_count")))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session: owner, span, counts by type and purchase revenue."""
    is_purchase = F.col("event_type") == "purchase"
    revenue = F.when(is_purchase & usable_price("price"), F.col("price"))
    first, last = F.min("event_time"), F.max("event_time")
    return (with_session(events).groupBy("user_session")
            .agg(F.min("user_id").alias("user_id"),
                 first.alias("first_event_time"), last.alias("last_event_time"),
                 F.count(F.lit(1)).alias("event_count"),
                 _count_type("view").alias("view_count"),
                 _count_type("cart").alias("cart_count"),
                 _count_type("purchase").alias("purchase_count"),
                 F.coalesce(F.sum(revenue), F.lit(0.0)).alias("revenue"))
            .select("user_session", "user_id", "first_event_time", "last_event_time",
                    ((F.unix_micros("last_event_time") - F.unix_micros("first_event_time"))
                     / 1e6).alias("duration_seconds"),
                    "event_count", "view_count", "cart_count", "purchase_count", "revenue"))


def user_purchase_totals(events: DataFrame) -> DataFrame:
    """Per shopper with purchases: count, revenue, distinct products, first and last time."""
    purchases = event_type_filter(events, "purchase")
    return purchases.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.coalesce(F.sum(F.when(usable_price("price"), F.col("price"))), F.lit(0.0)).alias("revenue"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.min("event_time").alias("first_purchase_time"),
        F.max("event_time").alias("last_purchase_time"))


def price_outliers_per_brand(events: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows whose price is more than ``threshold`` sample deviations from the brand mean.

    The per-brand statistics, one row per brand, are written first.  Spark then
    knows their size before it reads the rows again, and broadcasts them unless
    they are too large; otherwise it joins by shuffle and splits a skewed brand.
    """
    priced = with_usable_price(events)
    stats = (priced.groupBy("brand")
             .agg(F.avg("price").alias("__mean"), F.stddev_samp("price").alias("__sd"),
                  F.count(F.lit(1)).alias("__n"))
             .where((F.col("__n") >= 2) & (F.col("__sd") > 0))
             .withColumnRenamed("brand", "__brand"))
    stats = staged(stats, "brand-price-spread")
    joined = priced.join(stats, priced["brand"].eqNullSafe(stats["__brand"]))
    z = (F.col("price") - F.col("__mean")) / F.col("__sd")
    return (joined.where(F.abs(F.col("price") - F.col("__mean")) > threshold * F.col("__sd"))
            .select(*events.columns, z.alias("z_score")))


def brand_price_quantiles(events: DataFrame) -> DataFrame:
    """Exact interpolated quartiles and 90th percentile of usable prices per brand."""
    priced = _priced(events).select("brand", "price")
    return exact_quantiles(priced, ["brand"], "price",
                           {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9})


def product_price_ranges(events: DataFrame) -> DataFrame:
    """Per product: usable price count, extremes and number of distinct prices."""
    return _priced(events).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("price_count"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.count_distinct("price").alias("distinct_prices"))


# --- sessions and baskets --------------------------------------------------------

def cart_abandonment_by_brand(events: DataFrame) -> DataFrame:
    """Per brand: sessions that carted its products and those that bought none of them."""
    stages = (with_session(events).where(F.col("event_type").isin("cart", "purchase"))
              .groupBy("brand", "user_session")
              .agg(F.max(F.col("event_type") == "cart").alias("carted"),
                   F.max(F.col("event_type") == "purchase").alias("bought")))
    return (stages.where(F.col("carted")).groupBy("brand")
            .agg(F.count(F.lit(1)).alias("carting_sessions"),
                 F.count_if(~F.col("bought")).cast("long").alias("abandoned_sessions"))
            .withColumn("abandonment_rate",
                        F.col("abandoned_sessions").cast("double") / F.col("carting_sessions")))


# --- data quality ------------------------------------------------------------------

def product_brand_conflicts(events: DataFrame) -> DataFrame:
    """Products carrying two or more distinct non-null brand values."""
    pairs = (events.where(F.col("brand").isNotNull()).groupBy("product_id", "brand")
             .agg(F.count(F.lit(1)).alias("__rows")))
    return (pairs.groupBy("product_id")
            .agg(F.count(F.lit(1)).cast("int").alias("brand_count"),
                 F.sort_array(F.collect_list("brand")).alias("brands"),
                 F.sum("__rows").alias("row_count"))
            .where(F.col("brand_count") >= 2))


def catalog_orphan_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products in the events but not in the catalog, with row counts and time span."""
    per_product = events.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"))
    return per_product.join(catalog.select("product_id"), "product_id", "left_anti")


def _missing_brand(c: Column) -> Column:
    return F.when(c != "", c)


def catalog_brand_mismatch(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Event rows whose brand differs from the catalog's, per (product, catalog brand, event brand).

    Null and empty brands both count as missing and print as null.
    """
    per_pair = (events.select("product_id", _missing_brand(F.col("brand")).alias("event_brand"))
                .groupBy("product_id", "event_brand").agg(F.count(F.lit(1)).alias("row_count")))
    cat = catalog.select("product_id", _missing_brand(F.col("brand")).alias("catalog_brand"))
    joined = per_pair.join(cat, "product_id")
    return (joined.where(~F.col("event_brand").eqNullSafe(F.col("catalog_brand")))
            .select("product_id", "catalog_brand", "event_brand", "row_count"))


def brand_price_vs_list_price(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per brand: mean price paid against the mean catalog list price of the same purchases."""
    per_product = (with_usable_price(event_type_filter(events, "purchase"))
                   .groupBy("brand", "product_id")
                   .agg(F.count(F.lit(1)).alias("__n"), F.sum("price").alias("__paid")))
    joined = per_product.join(catalog.select("product_id", "list_price"), "product_id")
    out = joined.groupBy("brand").agg(
        F.sum("__n").alias("purchase_count"),
        (F.sum("__paid") / F.sum("__n")).alias("avg_paid"),
        (F.sum(F.col("list_price") * F.col("__n")) / F.sum("__n")).alias("avg_list"))
    return out.withColumn("discount_ratio", F.when(
        F.col("avg_list") != 0, 1 - F.col("avg_paid") / F.col("avg_list")))


# --- arrival monitoring ---------------------------------------------------------------

def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per UTC event date: rows, rows over an hour late, the longest delay, rows received later."""
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    event_date = utc_date("event_time")
    return (events.select(event_date.alias("event_date"), delay.alias("__delay"),
                          utc_date("received_at").alias("__received_date"))
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("__delay") > MICROS_PER_HOUR).cast("long").alias("late_count"),
                 F.floor(F.max("__delay") / 1_000_000).cast("long").alias("max_delay_seconds"),
                 F.count_if(F.col("__received_date") > F.col("event_date")).cast("long")
                 .alias("rows_after_day")))


# --- price and conversion trends ---------------------------------------------------------

def brand_price_index(events: DataFrame) -> DataFrame:
    """Per brand and UTC week (Monday start): mean usable purchase price and its ratio to
    the brand's first week with purchases, to follow discount weeks.

    The first-week mean comes from a window over the brand's weekly rows, which
    number one per week, however many purchases the brand has.
    """
    purchases = with_usable_price(event_type_filter(events, "purchase"))
    day = utc_date("event_time")
    # dayofweek is 1 for Sunday ... 7 for Saturday; step back to the Monday.
    week = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)).cast("int"))
    weekly = (purchases.groupBy("brand", week.alias("week_start"))
              .agg(F.count(F.lit(1)).alias("purchase_count"), F.avg("price").alias("avg_price")))
    first = Window.partitionBy("brand").orderBy("week_start")
    base = F.first("avg_price").over(first.rowsBetween(Window.unboundedPreceding,
                                                       Window.unboundedFollowing))
    return weekly.withColumn("price_index", F.when(base != 0, F.col("avg_price") / base))


def session_conversion_by_hour(events: DataFrame) -> DataFrame:
    """Per UTC hour of day in which sessions start: sessions, purchasing sessions, conversion."""
    sessions = (with_session(events).groupBy("user_session")
                .agg(F.min("event_time").alias("start"),
                     F.max(F.col("event_type") == "purchase").alias("bought")))
    hour = F.pmod(F.floor(F.unix_micros("start") / MICROS_PER_HOUR), F.lit(24)).cast("int")
    return (sessions.groupBy(hour.alias("start_hour"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.coalesce(F.col("bought"), F.lit(False))).cast("long")
                 .alias("purchasing_sessions"))
            .withColumn("conversion", F.col("purchasing_sessions") / F.col("sessions")))


# --- adapters over a folder of tables ---------------------------------------------------

def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_events(spark, tables_dir)


def daily_product_views_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_product_views(_events(spark, tables_dir))


def daily_brand_price_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_brand_price_stats(_events(spark, tables_dir))


def hourly_event_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_event_counts(_events(spark, tables_dir))


def top_viewed_products_per_brand_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_viewed_products_per_brand(_events(spark, tables_dir))


def top_brands_by_revenue_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_brands_by_revenue(_events(spark, tables_dir))


def category_price_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_price_stats(_events(spark, tables_dir))


def brand_event_type_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return brand_event_type_counts(_events(spark, tables_dir))


def product_conversion_rates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_conversion_rates(_events(spark, tables_dir))


def brand_funnel_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return brand_funnel(_events(spark, tables_dir))


def distinct_viewers_per_product_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_viewers_per_product(_events(spark, tables_dir))


def session_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_summary(_events(spark, tables_dir))


def user_purchase_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_purchase_totals(_events(spark, tables_dir))


def price_outliers_per_brand_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_outliers_per_brand(_events(spark, tables_dir))


def brand_price_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return brand_price_quantiles(_events(spark, tables_dir))


def product_price_ranges_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_price_ranges(_events(spark, tables_dir))


def cart_abandonment_by_brand_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cart_abandonment_by_brand(_events(spark, tables_dir))


def product_brand_conflicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_brand_conflicts(_events(spark, tables_dir))


def catalog_orphan_events_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_orphan_events(_events(spark, tables_dir), read_catalog(spark, tables_dir))


def catalog_brand_mismatch_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_brand_mismatch(_events(spark, tables_dir), read_catalog(spark, tables_dir))


def brand_price_vs_list_price_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return brand_price_vs_list_price(_events(spark, tables_dir), read_catalog(spark, tables_dir))


def brand_price_index_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return brand_price_index(_events(spark, tables_dir))


def session_conversion_by_hour_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_conversion_by_hour(_events(spark, tables_dir))


def late_arrival_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrival_report(_events(spark, tables_dir))


# --- DuckDB statements stating what the queries return ------------------------------
# Timestamps are converted with timezone('UTC', ...) so the dates and hours do
# not depend on the DuckDB session's time zone.

DAILY_PRODUCT_VIEWS_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, product_id,
       count(*) AS view_count
FROM shop_events WHERE event_type = 'view' GROUP BY ALL
"""

DAILY_BRAND_PRICE_STATS_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, brand,
       count(*) AS price_count, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price, stddev_samp(price) AS stddev_price,
       median(price) AS median_price
FROM shop_events WHERE price IS NOT NULL AND isfinite(price) GROUP BY ALL
"""

HOURLY_EVENT_COUNTS_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS hour_start,
       event_type, count(*) AS event_count, count(DISTINCT user_id) AS distinct_users
FROM shop_events GROUP BY ALL
"""

TOP_VIEWED_PRODUCTS_PER_BRAND_SQL = """
WITH c AS (
  SELECT brand, product_id, count(*) AS view_count
  FROM shop_events WHERE event_type = 'view' GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY brand ORDER BY view_count DESC, product_id) AS rank
  FROM c
)
SELECT brand, CAST(rank AS INTEGER) AS rank, product_id, view_count FROM r WHERE rank <= 10
"""

TOP_BRANDS_BY_REVENUE_SQL = """
WITH b AS (
  SELECT brand, sum(price) AS revenue, count(*) AS purchase_count, avg(price) AS avg_price
  FROM shop_events
  WHERE event_type = 'purchase' AND price IS NOT NULL AND isfinite(price) GROUP BY brand
), r AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, brand ASC NULLS LAST) AS rank FROM b
)
SELECT CAST(rank AS INTEGER) AS rank, brand, revenue, purchase_count, avg_price
FROM r WHERE rank <= 20
"""

CATEGORY_PRICE_STATS_SQL = """
SELECT category_id, count(*) AS price_count, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price, stddev_samp(price) AS stddev_price
FROM shop_events WHERE price IS NOT NULL AND isfinite(price) GROUP BY category_id
"""

BRAND_EVENT_TYPE_COUNTS_SQL = """
SELECT brand, event_type, count(*) AS event_count FROM shop_events GROUP BY ALL
"""

PRODUCT_CONVERSION_RATES_SQL = """
WITH c AS (
  SELECT product_id,
         count(*) FILTER (WHERE event_type = 'view') AS view_count,
         count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
  FROM shop_events GROUP BY product_id
)
SELECT *, CAST(purchase_count AS DOUBLE) / view_count AS purchase_rate
FROM c WHERE view_count > 0
"""

BRAND_FUNNEL_SQL = """
WITH s AS (
  SELECT *, user_session IS NOT NULL AND user_session <> '' AS has_session FROM shop_events
), f AS (
  SELECT brand,
    count(*) FILTER (WHERE event_type = 'view') AS view_count,
    count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
    count(DISTINCT user_session) FILTER (WHERE event_type = 'view' AND has_session) AS view_sessions,
    count(DISTINCT user_session) FILTER (WHERE event_type = 'cart' AND has_session) AS cart_sessions,
    count(DISTINCT user_session) FILTER (WHERE event_type = 'purchase' AND has_session) AS purchase_sessions
  FROM s GROUP BY brand
)
SELECT *, CASE WHEN view_sessions > 0 THEN CAST(purchase_sessions AS DOUBLE) / view_sessions END
          AS session_conversion
FROM f
"""

DISTINCT_VIEWERS_PER_PRODUCT_SQL = """
SELECT product_id, count(DISTINCT user_id) AS distinct_viewers, count(*) AS view_count
FROM shop_events WHERE event_type = 'view' GROUP BY product_id
"""

SESSION_SUMMARY_SQL = """
SELECT user_session, min(user_id) AS user_id,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS duration_seconds,
       count(*) AS event_count,
       count(*) FILTER (WHERE event_type = 'view') AS view_count,
       count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
       coalesce(sum(price) FILTER (WHERE event_type = 'purchase' AND isfinite(price)), 0.0)
         AS revenue
FROM shop_events WHERE user_session IS NOT NULL AND user_session <> ''
GROUP BY user_session
"""

USER_PURCHASE_TOTALS_SQL = """
SELECT user_id, count(*) AS purchase_count,
       coalesce(sum(price) FILTER (WHERE isfinite(price)), 0.0) AS revenue,
       count(DISTINCT product_id) AS distinct_products,
       min(event_time) AS first_purchase_time, max(event_time) AS last_purchase_time
FROM shop_events WHERE event_type = 'purchase' GROUP BY user_id
"""

PRICE_OUTLIERS_PER_BRAND_SQL = """
WITH p AS (SELECT * FROM shop_events WHERE price IS NOT NULL AND isfinite(price)),
s AS (
  SELECT brand, avg(price) AS m, stddev_samp(price) AS sd, count(*) AS n FROM p GROUP BY brand
)
SELECT p.*, (p.price - s.m) / s.sd AS z_score
FROM p JOIN s ON p.brand IS NOT DISTINCT FROM s.brand
WHERE s.n >= 2 AND s.sd > 0 AND abs(p.price - s.m) > 3 * s.sd
"""

BRAND_PRICE_QUANTILES_SQL = """
SELECT brand, count(*) AS price_count,
       quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50,
       quantile_cont(price, 0.75) AS p75, quantile_cont(price, 0.9) AS p90
FROM shop_events WHERE price IS NOT NULL AND isfinite(price) GROUP BY brand
"""

PRODUCT_PRICE_RANGES_SQL = """
SELECT product_id, count(*) AS price_count, min(price) AS min_price, max(price) AS max_price,
       count(DISTINCT CASE WHEN price = 0 THEN 0.0 ELSE price END) AS distinct_prices
FROM shop_events WHERE price IS NOT NULL AND isfinite(price) GROUP BY product_id
"""

CART_ABANDONMENT_BY_BRAND_SQL = """
WITH s AS (
  SELECT brand, user_session,
         bool_or(event_type = 'cart') AS carted, bool_or(event_type = 'purchase') AS bought
  FROM shop_events
  WHERE user_session IS NOT NULL AND user_session <> '' AND event_type IN ('cart', 'purchase')
  GROUP BY ALL
)
SELECT brand, count(*) AS carting_sessions, count(*) FILTER (WHERE NOT bought) AS abandoned_sessions,
       CAST(count(*) FILTER (WHERE NOT bought) AS DOUBLE) / count(*) AS abandonment_rate
FROM s WHERE carted GROUP BY brand
"""

PRODUCT_BRAND_CONFLICTS_SQL = """
SELECT product_id, CAST(count(DISTINCT brand) AS INTEGER) AS brand_count,
       list_sort(list_distinct(list(brand))) AS brands, count(*) AS row_count
FROM shop_events WHERE brand IS NOT NULL GROUP BY product_id
HAVING count(DISTINCT brand) >= 2
"""

CATALOG_ORPHAN_EVENTS_SQL = """
SELECT product_id, count(*) AS row_count, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time
FROM shop_events e
WHERE NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product_id = e.product_id)
GROUP BY product_id
"""

CATALOG_BRAND_MISMATCH_SQL = """
SELECT e.product_id, nullif(c.brand, '') AS catalog_brand, nullif(e.brand, '') AS event_brand,
       count(*) AS row_count
FROM shop_events e JOIN product_catalog c ON c.product_id = e.product_id
WHERE nullif(e.brand, '') IS DISTINCT FROM nullif(c.brand, '')
GROUP BY ALL
"""

BRAND_PRICE_VS_LIST_PRICE_SQL = """
SELECT e.brand, count(*) AS purchase_count, avg(e.price) AS avg_paid, avg(c.list_price) AS avg_list,
       CASE WHEN avg(c.list_price) <> 0 THEN 1 - avg(e.price) / avg(c.list_price) END
         AS discount_ratio
FROM shop_events e JOIN product_catalog c ON c.product_id = e.product_id
WHERE e.event_type = 'purchase' AND e.price IS NOT NULL AND isfinite(e.price)
GROUP BY e.brand
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(*) AS row_count,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000)
         AS late_count,
       CAST(floor(max(epoch_us(received_at) - epoch_us(event_time)) / 1e6) AS BIGINT)
         AS max_delay_seconds,
       count(*) FILTER (WHERE CAST(timezone('UTC', received_at) AS DATE)
                              > CAST(timezone('UTC', event_time) AS DATE)) AS rows_after_day
FROM shop_events GROUP BY 1
"""

BRAND_PRICE_INDEX_SQL = """
WITH w AS (
  SELECT brand, date_trunc('week', CAST(timezone('UTC', event_time) AS DATE)) AS week_start,
         count(*) AS purchase_count, avg(price) AS avg_price
  FROM shop_events
  WHERE event_type = 'purchase' AND price IS NOT NULL AND isfinite(price)
  GROUP BY ALL
)
SELECT brand, CAST(week_start AS DATE) AS week_start, purchase_count, avg_price,
       CASE WHEN first(avg_price) OVER (PARTITION BY brand ORDER BY week_start
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) <> 0
            THEN avg_price / first(avg_price) OVER (PARTITION BY brand ORDER BY week_start
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) END AS price_index
FROM w
"""

SESSION_CONVERSION_BY_HOUR_SQL = """
WITH s AS (
  SELECT user_session, min(event_time) AS start, bool_or(event_type = 'purchase') AS bought
  FROM shop_events WHERE user_session IS NOT NULL AND user_session <> ''
  GROUP BY user_session
)
SELECT CAST(hour(timezone('UTC', start)) AS INTEGER) AS start_hour, count(*) AS sessions,
       count(*) FILTER (WHERE coalesce(bought, false)) AS purchasing_sessions,
       CAST(count(*) FILTER (WHERE coalesce(bought, false)) AS DOUBLE) / count(*) AS conversion
FROM s GROUP BY 1
"""
