"""Graph, segmentation and learning queries over the event table.

- co-view recommendations: each product's top partners by shared sessions,
  exact, without expanding a large session into all of its pairs;
- product groups: connected components of the co-view graph, found on the
  session--product graph without expanding sessions into product pairs;
- price bands: exact three-band split of each brand's prices;
- purchase propensity: a logistic regression over the first minutes of sessions
  that are still undecided, trained on earlier sessions and scored on later ones;
- daily view forecast: next-day views per brand from an exponentially
  weighted level and a shrunk weekday factor, computed in closed form by
  aggregation (no per-brand loop and no dense brand x day grid).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.calendar import utc_date
from shopflow.functions.prices import signed_zero_free, usable_price
from shopflow.operators.bands import distributed_three_bands
from shopflow.operators.components import connected_components
from shopflow.operators.coview import top_partners
from shopflow.operators.filters import event_type_filter, with_session, with_usable_price
from shopflow.operators.joins import null_safe_join
from shopflow.sources.staging import staged
from shopflow.sources.tables import read_events


def co_viewed_product_groups(events: DataFrame) -> DataFrame:
    """Components of the graph linking products viewed in the same session."""
    edges = with_session(event_type_filter(events, "view")).select("user_session", "product_id")
    return connected_components(edges, "user_session", "product_id")


def co_view_recommendations(events: DataFrame, k: int = 5) -> DataFrame:
    """For each viewed product, the k other products viewed in the most common sessions."""
    links = with_session(event_type_filter(events, "view")).select("user_session", "product_id")
    return top_partners(links, "user_session", "product_id", k)


def brand_price_bands(events: DataFrame) -> DataFrame:
    """Budget, mid and premium bands per brand minimising within-band squared deviation.

    Rows are first reduced to distinct (brand, price) with counts; the split is then
    found by divide and conquer over all brands at once, which never puts a brand in
    one task.  Brands with fewer than three distinct prices get no bands.
    """
    prices = (with_usable_price(events).withColumn("price", signed_zero_free("price"))
              .groupBy("brand", "price").agg(F.count(F.lit(1)).alias("n")))
    enough = prices.groupBy("brand").agg(F.count(F.lit(1)).alias("d")).where(F.col("d") >= 3).select("brand")
    prices = staged(null_safe_join(prices, enough, ["brand"]), "brand-prices")
    splits, prefix = distributed_three_bands(prices)
    ranked = null_safe_join(prefix.select("brand", "price", "idx"), splits, ["brand"])
    ranked = null_safe_join(ranked, prices, ["brand", "price"])
    band = F.when(F.col("idx") <= F.col("i"), 1).when(F.col("idx") <= F.col("j"), 2).otherwise(3)
    return (ranked.groupBy("brand", band.alias("band"))
            .agg(F.min("price").alias("low_price"), F.max("price").alias("high_price"),
                 F.sum("n").alias("row_count"),
                 (F.sum(F.col("n") * F.col("price")) / F.sum("n")).alias("mean_price"))
            .select("brand", F.col("band").cast("int"), "low_price", "high_price",
                    F.col("row_count").cast("long"), "mean_price"))


# --- purchase propensity -----------------------------------------------------------------

EARLY_SECONDS = 300
FEATURES = ["early_events", "early_views", "early_carts", "early_removals",
            "early_products", "early_span_seconds", "early_mean_price", "start_hour"]


def session_features(events: DataFrame, early_seconds: int = EARLY_SECONDS) -> DataFrame:
    """Features of the first minutes of each session that has bought nothing by then, and its label.

    The session start is a grouped minimum joined back on the session key, so
    no window has to hold a whole session.  Label: the session has a purchase
    later on.  Sessions that buy within the first minutes are decided and left out,
    so no feature can tell of a purchase.
    """
    sessions = with_session(events)
    bought_at = F.min(F.when(F.col("event_type") == "purchase", F.col("event_time")))
    after_start = (F.unix_micros("event_time") - F.unix_micros("session_start")) / 1e6
    spans = (sessions.groupBy("user_session")
             .agg(F.min("event_time").alias("session_start"), bought_at.alias("bought_at"))
             .where(F.col("bought_at").isNull()
                    | ((F.unix_micros("bought_at") - F.unix_micros("session_start")) / 1e6 > early_seconds))
             .select("user_session", "session_start", F.col("bought_at").isNotNull().cast("int").alias("purchased")))
    early = sessions.join(spans, "user_session").where(after_start <= early_seconds)
    typ = F.col("event_type")
    feats = early.groupBy("user_session", "session_start", "purchased").agg(
        F.count(F.lit(1)).alias("early_events"),
        F.count_if(typ == "view").alias("early_views"),
        F.count_if(typ == "cart").alias("early_carts"),
        F.count_if(typ == "remove_from_cart").alias("early_removals"),
        F.count_distinct("product_id").alias("early_products"),
        F.max(after_start).alias("early_span_seconds"),
        F.avg(F.when(usable_price("price"), F.col("price"))).alias("early_mean_price"))
    out = feats.withColumn(
        "start_hour", F.pmod(F.floor(F.unix_micros("session_start") / 3_600_000_000), F.lit(24)))
    return out.select("user_session", "session_start", "purchased",
                      *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def session_purchase_propensity(events: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Purchase scores for undecided sessions from a model trained on earlier sessions.

    Sessions starting before the (1 - test_share) quantile of start times train
    a logistic regression; every session of ``session_features`` is scored and
    tagged 'train' or 'test', so the held-out rows measure the model.  The features
    are written once, for the cutoff, the fit and the scores.
    """
    feats = staged(session_features(events), "session-features")
    cutoff = feats.select(F.percentile_approx(F.unix_micros("session_start"),
                                              1 - test_share, 10_000)).scalar()
    tagged = feats.withColumn("split", F.when(F.unix_micros("session_start") < cutoff, "train")
                              .otherwise("test"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="purchased", maxIter=50,
                           regParam=0.01),
    ])
    model = pipeline.fit(tagged.where(F.col("split") == "train"))
    scored = model.transform(tagged)
    return scored.select("user_session", "session_start", "split",
                         F.col("purchased").cast("int").alias("purchased"),
                         vector_to_array("probability")[1].alias("purchase_score"))


# --- daily views forecast -------------------------------------------------------------------

def brand_daily_views_forecast(events: DataFrame, alpha: float = 0.05,
                               through: str | None = None) -> DataFrame:
    """Next-day view forecast per brand from its daily view history.

    The history runs over the calendar from the first to the last view date of
    the whole table (``through`` cuts it earlier, for back-testing); days
    without views count as zero.  level = sum_d x_d * b^(T-d) / sum_d b^(T-d)
    with b = 1 - alpha, which needs only grouped sums.  The weekday factor is
    the brand's mean views on the forecast weekday over its mean daily views,
    shrunk towards 1 by the number of such weekdays seen.
    """
    views = event_type_filter(events, "view").withColumn("d", utc_date("event_time"))
    if through is not None:
        views = views.where(F.col("d") <= F.lit(through).cast("date"))
    daily = views.groupBy("brand", "d").agg(F.count(F.lit(1)).alias("x"))
    # The calendar bounds are scalar subqueries, evaluated once.
    first_day = daily.select(F.min("d")).scalar()
    last_day = daily.select(F.max("d")).scalar()
    beta = 1.0 - alpha
    dated = daily.withColumn("d0", first_day).withColumn("t", last_day)
    age = F.datediff("t", "d")
    target = F.date_add("t", 1)
    per_brand = dated.groupBy("brand", "d0", "t").agg(
        F.sum(F.col("x") * F.pow(F.lit(beta), age)).alias("weighted"),
        F.sum("x").alias("total"),
        F.sum(F.when(F.dayofweek("d") == F.dayofweek(target), F.col("x")).otherwise(0))
        .alias("same_weekday_total"),
        F.max(F.when(F.col("d") == F.col("t"), F.col("x")).otherwise(0)).alias("last_day_views"))
    n_days = F.datediff("t", "d0") + 1
    # Days in [d0, t] on the forecast weekday: t - 6, t - 13, ... down to d0.
    same_days = F.floor(n_days / 7)
    level = F.col("weighted") * (1 - beta) / (1 - F.pow(F.lit(beta), n_days))
    mean_daily = F.col("total") / n_days
    weekday_mean = F.col("same_weekday_total") / F.greatest(same_days, F.lit(1))
    shrink = same_days / (same_days + 2)
    factor = F.when(mean_daily > 0, 1 + shrink * (weekday_mean / mean_daily - 1)).otherwise(1.0)
    return per_brand.select(
        "brand", target.alias("forecast_date"),
        (level * factor).alias("forecast_views"),
        n_days.alias("history_days"), "last_day_views")


# --- adapters -----------------------------------------------------------------------------------

def co_viewed_product_groups_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co_viewed_product_groups(read_events(spark, tables_dir))


def co_view_recommendations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co_view_recommendations(read_events(spark, tables_dir))


def brand_price_bands_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return brand_price_bands(read_events(spark, tables_dir))


def session_purchase_propensity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_purchase_propensity(read_events(spark, tables_dir))


def brand_daily_views_forecast_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return brand_daily_views_forecast(read_events(spark, tables_dir))


CO_VIEW_RECOMMENDATIONS_SQL = """
WITH v AS (
  SELECT DISTINCT user_session, product_id FROM shop_events
  WHERE event_type = 'view' AND user_session IS NOT NULL AND user_session <> ''
), p AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_sessions
  FROM v a JOIN v b ON a.user_session = b.user_session AND a.product_id <> b.product_id
  GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY shared_sessions DESC, other_product_id) AS rank
  FROM p
)
SELECT product_id, CAST(rank AS INTEGER) AS rank, other_product_id, shared_sessions
FROM r WHERE rank <= 5
"""
