"""Queries about shoppers over time, and about what the store's categories earn.

They serve campaigns: when shoppers buy again, how many come back, who is worth
most, and where in the category tree the revenue is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.calendar import MICROS_PER_DAY, utc_date
from shopflow.operators.filters import event_type_filter, with_usable_price
from shopflow.operators.ordering import with_line_numbers
from shopflow.plans.analytics import user_purchase_totals
from shopflow.sources.staging import staged
from shopflow.sources.tables import read_events


def shopper_purchases(events: DataFrame) -> DataFrame:
    """(user_id, at) of each purchase.

    What is bought in one session is one purchase, made at its earliest row; rows
    without a session are one purchase for each time.
    """
    rows = event_type_filter(events, "purchase").select(
        "user_id", "event_time", F.nullif("user_session", F.lit("")).alias("session"))
    alone = F.when(F.col("session").isNull(), F.col("event_time"))
    return (rows.groupBy("user_id", "session", alone.alias("alone")).agg(F.min("event_time").alias("at"))
            .select("user_id", "at"))


def repeat_purchase_interval(events: DataFrame) -> DataFrame:
    """Median days between a shopper's purchases, for shoppers with two or more."""
    by_time = Window.partitionBy("user_id").orderBy("at")
    gap = (F.unix_micros("at") - F.unix_micros(F.lag("at").over(by_time))) / 86_400e6
    return (shopper_purchases(events).select("user_id", gap.alias("gap")).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("purchase_count"), F.median("gap").alias("median_days"))
            .where("purchase_count > 1"))


def second_purchase_survival(events: DataFrame) -> DataFrame:
    """Per day after the first purchase: the share of buying shoppers who have yet to buy again.

    Shoppers who have not bought again are followed up to the latest event and leave
    the count then (Kaplan-Meier), so recent first purchases don't lower the share.
    """
    # Only the first two purchases of a shopper leave the tasks that read them.
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("at"))
    first_two = shopper_purchases(events).withColumn("place", place).where("place <= 2")
    spans = first_two.groupBy("user_id").agg(F.min("at").alias("first"), F.max("at").alias("second"),
                                             (F.count(F.lit(1)) == 2).alias("again"))
    latest = events.select(F.max("event_time")).scalar()
    until = F.when(F.col("again"), F.col("second")).otherwise(latest)
    day = F.floor((F.unix_micros(until) - F.unix_micros("first")) / MICROS_PER_DAY).cast("int")
    ended = staged(spans.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("ended"), F.count_if("again").alias("bought_again")), "purchase-spans")
    days = ended.agg(F.max("day").alias("last")).where("last IS NOT NULL").select(
        F.explode(F.sequence(F.lit(0), F.col("last"))).alias("day"))
    # From here on there is one row a day.
    onward = Window.orderBy(F.desc("day"))
    table = (days.join(ended, "day", "left").fillna(0)
             .select("day", F.sum("ended").over(onward).alias("at_risk"), "bought_again"))
    waiting = F.product(1 - F.col("bought_again") / F.col("at_risk")).over(Window.orderBy("day"))
    return table.select("day", "at_risk", "bought_again", waiting.alias("share_waiting"))


def shopper_retention_cohorts(events: DataFrame) -> DataFrame:
    """Per week in which shoppers first came, how many of them are active in each later week."""
    days = F.unix_date(utc_date("event_time"))
    week = F.date_from_unix_date((days - F.pmod(days + 3, F.lit(7))).cast("int"))  # day 0 was a Thursday
    active = events.select("user_id", week.alias("week")).distinct()
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    weeks = (active.join(first, "user_id")
             .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"))
             .agg(F.count(F.lit(1)).alias("active_shoppers")))
    sizes = weeks.where("week_no = 0").select("cohort_week", F.col("active_shoppers").alias("cohort_size"))
    return (weeks.join(sizes, "cohort_week")
            .select("cohort_week", "week_no", "cohort_size", "active_shoppers",
                    (F.col("active_shoppers") / F.col("cohort_size")).alias("retention_rate")))


def _fifths(values: DataFrame, value: str, score: str) -> DataFrame:
    """(value, score): 1 for the lowest fifth of the rows, up to 5; equal values score alike.

    The different values are numbered over a parallel sort, so no task has to hold
    all shoppers.
    """
    counts = values.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    numbered = with_line_numbers(counts, [F.col(value)], "at").withColumn("part", F.floor(F.col("at") / 10_000))
    before = Window.orderBy("part")  # one row for every ten thousand values
    parts = (numbered.groupBy("part").agg(F.sum("n").alias("size"))
             .select("part", (F.sum("size").over(before) - F.col("size")).alias("earlier")))
    inside = F.sum("n").over(Window.partitionBy("part").orderBy("at")) - F.col("n")
    lower = numbered.withColumn("inside", inside).join(parts, "part")
    total = values.count()
    return lower.select(value, (1 + F.floor(5 * (F.col("earlier") + F.col("inside")) / total)).cast("int").alias(score))


def shopper_value_scores(events: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each shopper bought."""
    totals = user_purchase_totals(events).select(
        "user_id", "last_purchase_time", "purchase_count", F.round("revenue", 2).alias("revenue"))
    scores = {"last_purchase_time": "recency_score", "purchase_count": "frequency_score", "revenue": "monetary_score"}
    result = totals
    for value, score in scores.items():
        ranked = _fifths(totals, value, score).withColumnRenamed(value, "__value")
        result = result.join(ranked, F.col(value).eqNullSafe(F.col("__value"))).drop("__value")
    return result.select("user_id", *scores.values())


def category_revenue_rollup(events: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue of the whole store and of every category at every level."""
    steps = F.split(F.nullif("category_code", F.lit("")), "[.]")
    levels = F.sequence(F.lit(0), F.coalesce(F.size(steps), F.lit(0)))
    rows = (with_usable_price(event_type_filter(events, "purchase"))
            .select("user_id", "price", steps.alias("steps"), F.explode(
                F.when(steps.isNull(), F.array(F.lit(0))).otherwise(levels)).alias("level")))
    path = F.when(F.col("level") > 0, F.array_join(F.slice("steps", F.lit(1), F.col("level")), "."))
    # Shoppers are reduced to one row per category first, which spreads the whole store over many tasks.
    per_buyer = (rows.groupBy("level", path.alias("category_path"), "user_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("spent")))
    return per_buyer.groupBy("level", "category_path").agg(
        F.sum("n").alias("purchase_count"), F.count(F.lit(1)).alias("buyers"), F.sum("spent").alias("revenue"))


def repeat_purchase_interval_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median days between purchases of every shopper who bought twice or more."""
    return repeat_purchase_interval(read_events(spark, tables_dir))


def second_purchase_survival_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long buying shoppers take to buy again."""
    return second_purchase_survival(read_events(spark, tables_dir))


def shopper_retention_cohorts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly retention of all shoppers by the week in which they first came."""
    return shopper_retention_cohorts(read_events(spark, tables_dir))


def shopper_value_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores of every buying shopper."""
    return shopper_value_scores(read_events(spark, tables_dir))


def category_revenue_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue at every level of the category tree."""
    return category_revenue_rollup(read_events(spark, tables_dir))


REPEAT_PURCHASE_INTERVAL_SQL = """
WITH purchases AS (
    SELECT user_id, min(event_time) AS bought_at FROM shop_events WHERE event_type = 'purchase'
    GROUP BY user_id, nullif(user_session, ''), CASE WHEN nullif(user_session, '') IS NULL THEN event_time END),
gaps AS (SELECT user_id, epoch_us(bought_at) - lag(epoch_us(bought_at)) OVER (PARTITION BY user_id ORDER BY bought_at) AS gap FROM purchases)
SELECT user_id, count(*) AS purchase_count, median(gap) / 86400e6 AS median_days
FROM gaps GROUP BY user_id HAVING count(*) > 1
"""

SECOND_PURCHASE_SURVIVAL_SQL = """
WITH purchases AS (
    SELECT user_id, min(event_time) AS bought_at FROM shop_events WHERE event_type = 'purchase'
    GROUP BY user_id, nullif(user_session, ''), CASE WHEN nullif(user_session, '') IS NULL THEN event_time END),
spans AS (SELECT user_id, list_sort(list(epoch_us(bought_at))) AS times FROM purchases GROUP BY user_id),
days AS (
    SELECT (coalesce(times[2], (SELECT epoch_us(max(event_time)) FROM shop_events)) - times[1]) // 86400000000 AS last_day,
           len(times) > 1 AS again FROM spans),
numbered AS (SELECT unnest(range(0, (SELECT max(last_day) FROM days) + 1)) AS day),
counts AS (
    SELECT day, (SELECT count(*) FROM days WHERE last_day >= day) AS at_risk,
           (SELECT count(*) FROM days WHERE last_day = day AND again) AS bought_again FROM numbered)
SELECT day::int AS day, at_risk, bought_again, product(1 - bought_again / at_risk) OVER (ORDER BY day) AS share_waiting
FROM counts
"""

SHOPPER_RETENTION_COHORTS_SQL = """
WITH active AS (SELECT DISTINCT user_id, date_trunc('week', event_time)::date AS week FROM shop_events),
first AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM first GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::int AS week_no, any_value(cohort_size) AS cohort_size,
       count(*) AS active_shoppers, count(*) / any_value(cohort_size) AS retention_rate
FROM active JOIN first USING (user_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week_no
"""

SHOPPER_VALUE_SCORES_SQL = """
WITH totals AS (
    SELECT user_id, max(event_time) AS last_time, count(*) AS purchases,
           round(coalesce(sum(price) FILTER (isfinite(price)), 0), 2) AS revenue
    FROM shop_events WHERE event_type = 'purchase' GROUP BY user_id)
SELECT user_id,
       1 + (5 * (rank() OVER (ORDER BY last_time) - 1)) // count(*) OVER () AS recency_score,
       1 + (5 * (rank() OVER (ORDER BY purchases) - 1)) // count(*) OVER () AS frequency_score,
       1 + (5 * (rank() OVER (ORDER BY revenue) - 1)) // count(*) OVER () AS monetary_score
FROM totals
"""

CATEGORY_REVENUE_ROLLUP_SQL = """
WITH rows AS (
    SELECT user_id, price, string_split(nullif(category_code, ''), '.') AS steps
    FROM shop_events WHERE event_type = 'purchase' AND isfinite(price)),
levels AS (SELECT *, unnest(range(0, coalesce(len(steps), 0) + 1)) AS level FROM rows)
SELECT level::int AS level, CASE WHEN level > 0 THEN array_to_string(steps[1:level], '.') END AS category_path,
       count(*) AS purchase_count, count(DISTINCT user_id) AS buyers, sum(price) AS revenue
FROM levels GROUP BY 1, 2
"""
