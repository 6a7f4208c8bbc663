"""How shoppers browse before they buy, and where browsing leads.

- purchase paths: sequences of categories that many buying sessions follow;
- last view before purchase: how long shoppers take to decide;
- product transition rank: products that browsing keeps leading to.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.calendar import MICROS_PER_HOUR
from shopflow.operators.asof import latest_before
from shopflow.operators.filters import event_type_filter, with_session
from shopflow.operators.ranking import damped_rank
from shopflow.operators.sequences import frequent_subsequences
from shopflow.sources.staging import staged
from shopflow.sources.tables import read_events


def browsing_paths(events: DataFrame) -> DataFrame:
    """(path, chosen, total): the category sequences of sessions, how many buy, and how many there are.

    A buying session's path ends at its first purchase.  Equal neighbours are one step.
    """
    rows = with_session(events).where(F.col("event_type").isin("view", "purchase"))
    bought_at = F.min(F.when(F.col("event_type") == "purchase", F.col("event_time")))
    sessions = rows.groupBy("user_session").agg(bought_at.alias("bought_at"), F.sort_array(F.collect_set(
        F.when(F.col("event_type") == "view", F.struct("event_time", "category_id")))).alias("views"))
    views = F.filter("views", lambda v: F.col("bought_at").isNull() | (v["event_time"] <= F.col("bought_at")))
    steps = sessions.select("bought_at", F.transform(views, lambda v: v["category_id"]).alias("steps"))
    path = F.filter("steps", lambda item, i: (i == 0) | (item != F.element_at("steps", F.greatest(i, F.lit(1)))))
    return (steps.select(path.alias("path"), F.col("bought_at").isNotNull().cast("long").alias("buys"))
            .groupBy("path").agg(F.sum("buys").alias("chosen"), F.count(F.lit(1)).alias("total")))


def purchase_paths(events: DataFrame, least_share: float = 0.01, least_sessions: int = 20) -> DataFrame:
    """Category sequences that at least ``least_share`` of the buying sessions follow, and ``least_sessions`` of them."""
    paths = staged(browsing_paths(events), "browsing-paths")
    buying = paths.agg(F.sum("chosen")).first()[0] or 0
    least = max(least_sessions, ceil(round(buying * least_share, 6)))
    return frequent_subsequences(paths, least).select(
        "path", F.col("chosen").alias("buying_sessions"), F.col("total").alias("all_sessions"),
        (F.col("chosen") / F.col("total")).alias("purchase_rate"))


def last_view_before_purchase(events: DataFrame) -> DataFrame:
    """Per purchase: the shopper's latest view of the product up to then, and the seconds in between."""
    keys = ["user_id", "product_id"]
    found = latest_before(event_type_filter(events, "purchase"), event_type_filter(events, "view"), keys,
                          "event_time", "viewed_at")
    delay = (F.unix_micros("event_time") - F.unix_micros("viewed_at")) / 1e6
    return found.select(*keys, F.col("event_time").alias("purchased_at"), "viewed_at", delay.alias("delay_seconds"))


def product_steps(events: DataFrame) -> DataFrame:
    """(source, target, n): how often a view of one product was followed by one of another in the same session.

    Views are compared inside hours; the first one of an hour follows the last one of
    the session's previous hour with views.
    """
    views = (with_session(event_type_filter(events, "view"))
             .select("user_session", F.floor(F.unix_micros("event_time") / MICROS_PER_HOUR).alias("hour"),
                     F.struct("event_time", "product_id").alias("view")).distinct())
    inside = Window.partitionBy("user_session", "hour").orderBy("view")
    hours = views.groupBy("user_session", "hour").agg(F.min("view").alias("first"), F.max("view").alias("last"))
    across = hours.select(F.lag("last").over(Window.partitionBy("user_session").orderBy("hour")).alias("a"),
                          F.col("first").alias("b"))
    steps = views.select(F.lag("view").over(inside).alias("a"), F.col("view").alias("b")).union(across)
    return (steps.select(F.col("a.product_id").alias("source"), F.col("b.product_id").alias("target"))
            .where("source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))


def product_transition_rank(events: DataFrame) -> DataFrame:
    """The share of endless browsing that each viewed product gets.

    A shopper goes on to a next product as often as the sessions do, and starts
    anew at any product in 15% of the steps or where no session went on.
    """
    products = with_session(event_type_filter(events, "view")).select(F.col("product_id").alias("node")).distinct()
    return damped_rank(products, product_steps(events)).select(F.col("node").alias("product_id"), "score")


def purchase_paths_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category sequences that lead to purchases."""
    return purchase_paths(read_events(spark, tables_dir))


def last_view_before_purchase_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The view that each purchase followed."""
    return last_view_before_purchase(read_events(spark, tables_dir))


def product_transition_rank_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products by how much browsing leads to them."""
    return product_transition_rank(read_events(spark, tables_dir))


LAST_VIEW_BEFORE_PURCHASE_SQL = """
WITH purchases AS (SELECT DISTINCT user_id, product_id, event_time FROM shop_events WHERE event_type = 'purchase'),
views AS (SELECT DISTINCT user_id, product_id, event_time FROM shop_events WHERE event_type = 'view')
SELECT p.user_id, p.product_id, p.event_time AS purchased_at, v.event_time AS viewed_at,
       (epoch_us(p.event_time) - epoch_us(v.event_time)) / 1e6 AS delay_seconds
FROM purchases p ASOF LEFT JOIN views v
  ON p.user_id = v.user_id AND p.product_id = v.product_id AND p.event_time >= v.event_time
"""
