"""Incremental maintenance of stored tables as arrival batches come in.

Batches are the rows of ``shop_events`` grouped by the UTC day of
``received_at`` and applied in day order.  Each store keeps a ledger of
applied batches (see ``sources.batch_ledger``): replaying a recorded batch is
a no-op and a stopped run resumes with the first unrecorded batch.

- view counts: each batch's per-product counts are merged into the previous
  version of the table with a full outer join (the table has one row per
  product, so a merge costs the batch plus the product count);
- brand statistics: the stored state is mergeable (count, mean, sum of
  squared deviations, min, max), combined with the parallel-variance formula,
  so the result equals a single pass over all rows whatever the batch cuts;
- daily brand statistics: the rows of all new batches are appended to a staging
  table partitioned by event date, and only the event dates they touch are
  recomputed (exact medians included) and replaced by dynamic partition
  overwrite.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.calendar import utc_date
from shopflow.functions.prices import signed_zero_free
from shopflow.operators.filters import event_type_filter, with_usable_price
from shopflow.plans.analytics import daily_brand_price_stats
from shopflow.session import fresh_subdir
from shopflow.sources.batch_ledger import BatchLedger
from shopflow.sources.staging import is_missing
from shopflow.sources.tables import read_events


def arrival_batches(events: DataFrame) -> list[str]:
    """The UTC arrival days present, in order (one short string per day)."""
    days = events.select(utc_date("received_at").alias("d")).distinct().collect()
    return sorted(str(r.d) for r in days)


class _VersionedStore:
    """Versions of a small keyed table, one folder per applied batch.

    The ledger numbers the versions in the order in which they were written, which
    differs from the order of the batches when one is delivered late.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.ledger = BatchLedger(spark, f"{self.root}/_applied")
        # A short list: one entry per batch.
        self.applied = {r.batch: int(r.detail or 0) for r in self.ledger.entries().collect()}

    def current(self) -> DataFrame:
        if not self.applied:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.root}/versions/{max(self.applied, key=lambda b: (self.applied[b], b))}")

    def commit(self, batch: str, table: DataFrame) -> None:
        table.write.mode("overwrite").parquet(f"{self.root}/versions/{batch}")
        number = max(self.applied.values(), default=0) + 1
        self.ledger.record(batch, str(number))
        self.applied[batch] = number


def _per_batch(events: DataFrame, keys: list[str | Column], aggs: list) -> DataFrame:
    """Aggregates of every arrival batch at once, one pass over the events.

    The result has one row per (batch, key), far smaller than the events; it
    is persisted so the batch loop reads slices of it instead of the events.
    """
    return (events.groupBy(utc_date("received_at").cast("string").alias("__batch"), *keys)
            .agg(*aggs).persist())


VIEW_COUNTS_SCHEMA = "product_id bigint, view_count bigint, last_received_at timestamp"


def upsert_view_counts(events: DataFrame, store_root: str) -> DataFrame:
    """Apply every unapplied arrival batch to the stored per-product view counts."""
    spark = events.sparkSession
    store = _VersionedStore(spark, store_root, VIEW_COUNTS_SCHEMA)
    applied = F.coalesce(utc_date("received_at").cast("string").isin(list(store.applied)), F.lit(False))
    # Rows of other types only show which days have arrived: one row per day and type.
    viewed = F.when(F.col("event_type") == "view", F.col("product_id")).alias("product_id")
    deltas = _per_batch(events.where(~applied), ["event_type", viewed],
                        [F.count(F.lit(1)).alias("__n"), F.max("received_at").alias("__last")])
    views = event_type_filter(deltas, "view").drop("event_type")
    try:
        for day in arrival_batches(deltas.select(F.col("__last").alias("received_at"))):
            if day in store.applied:
                continue
            delta = views.where(F.col("__batch") == day).drop("__batch")
            merged = store.current().join(delta, "product_id", "full_outer").select(
                "product_id",
                (F.coalesce(F.col("view_count"), F.lit(0)) + F.coalesce(F.col("__n"), F.lit(0)))
                .alias("view_count"),
                F.greatest(F.col("last_received_at"), F.col("__last")).alias("last_received_at"))
            store.commit(day, merged)
    finally:
        deltas.unpersist()
    return store.current()


BRAND_STATE_SCHEMA = ("brand string, n bigint, mean double, m2 double, "
                      "min_price double, max_price double")


def merge_brand_state(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Combine two mergeable per-brand price states (parallel-variance formula)."""
    a = state.select(*[F.col(c).alias(f"a_{c}") for c in state.columns])
    b = delta.select(*[F.col(c).alias(f"b_{c}") for c in delta.columns])
    joined = a.join(b, F.col("a_brand").eqNullSafe(F.col("b_brand")), "full_outer")
    na, nb = F.coalesce(F.col("a_n"), F.lit(0)), F.coalesce(F.col("b_n"), F.lit(0))
    n = na + nb
    ma, mb = F.coalesce(F.col("a_mean"), F.lit(0.0)), F.coalesce(F.col("b_mean"), F.lit(0.0))
    delta_mean = mb - ma
    return joined.select(
        F.when(F.col("a_n").isNotNull(), F.col("a_brand")).otherwise(F.col("b_brand")).alias("brand"),
        n.alias("n"),
        (ma + delta_mean * nb / n).alias("mean"),
        (F.coalesce(F.col("a_m2"), F.lit(0.0)) + F.coalesce(F.col("b_m2"), F.lit(0.0))
         + delta_mean * delta_mean * na * nb / n).alias("m2"),
        F.least(F.col("a_min_price"), F.col("b_min_price")).alias("min_price"),
        F.greatest(F.col("a_max_price"), F.col("b_max_price")).alias("max_price"))


def brand_state(events: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Mergeable per-brand price state of a set of rows (optionally per extra keys)."""
    priced = with_usable_price(events).withColumn("price", signed_zero_free("price"))
    return priced.groupBy(*keys, "brand").agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean"),
        (F.var_pop("price") * F.count(F.lit(1))).alias("m2"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def brand_stats_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        "brand", F.col("n").alias("price_count"), "min_price", "max_price",
        F.col("mean").alias("avg_price"),
        F.when(F.col("n") > 1, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (F.col("n") - 1)))
        .alias("stddev_price"))


def merge_brand_stats(events: DataFrame, store_root: str) -> DataFrame:
    """Apply every unapplied arrival batch to the stored per-brand price state."""
    spark = events.sparkSession
    store = _VersionedStore(spark, store_root, BRAND_STATE_SCHEMA)
    batches = arrival_batches(events)
    deltas = brand_state(events.withColumn("__batch", utc_date("received_at").cast("string")),
                         ("__batch",)).persist()
    try:
        for day in batches:
            if day in store.applied:
                continue
            delta = deltas.where(F.col("__batch") == day).drop("__batch")
            store.commit(day, merge_brand_state(store.current(), delta))
    finally:
        deltas.unpersist()
    return brand_stats_from_state(store.current())


STAGING_SCHEMA = (
    "event_time timestamp, event_type string, product_id bigint, category_id bigint, "
    "category_code string, brand string, price double, user_id bigint, user_session string, "
    "received_at timestamp, event_date date, batch string")

DAILY_STATS_COLUMNS = ["event_date", "brand", "price_count", "min_price", "max_price",
                       "avg_price", "stddev_price", "median_price"]


def upsert_daily_brand_stats(events: DataFrame, store_root: str) -> DataFrame:
    """Keep a per-(event date, brand) price table current, recomputing touched dates only.

    The rows of all unapplied arrival batches are staged in one pass over the events,
    then the event dates that they touch are recomputed and replaced.
    """
    spark = events.sparkSession
    root = store_root.rstrip("/")
    ledger = BatchLedger(spark, f"{root}/_applied")
    done = ledger.applied()
    staging, table = f"{root}/rows", f"{root}/daily_brand_price_stats"
    new_rows = (events.withColumn("event_date", utc_date("event_time"))
                .withColumn("batch", utc_date("received_at").cast("string")).where(~F.col("batch").isin(done)))
    # Partitions (event_date, batch) are replaced on a retry, never duplicated.
    (new_rows.hint("rebalance", F.col("event_date"), F.col("batch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date", "batch").parquet(staging))
    staged_rows = spark.read.schema(STAGING_SCHEMA).parquet(staging)
    # One short row per (event date, batch), read from the partition names.
    touches = staged_rows.where(~F.col("batch").isin(done)).select("event_date", "batch").distinct().collect()
    if touches:
        touched = F.col("event_date").isin([r.event_date for r in touches if r.event_date is not None])
        if any(r.event_date is None for r in touches):
            touched = touched | F.col("event_date").isNull()
        stats = daily_brand_price_stats(staged_rows.where(touched).drop("event_date"))
        (stats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date").parquet(table))
    for batch in sorted({r.batch for r in touches}):
        ledger.record(batch)
    try:
        return spark.read.parquet(table).select(*DAILY_STATS_COLUMNS)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], "event_date date, brand string, price_count bigint, "
                                         "min_price double, max_price double, avg_price double, "
                                         "stddev_price double, median_price double")


def incremental_view_count_upsert_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the arrival days in order to a stored per-product view-count table; return it."""
    return upsert_view_counts(read_events(spark, tables_dir), fresh_subdir(spark, "view-counts"))


def incremental_brand_stats_merge_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the arrival days in order into stored per-brand price state; return the statistics."""
    return merge_brand_stats(read_events(spark, tables_dir), fresh_subdir(spark, "brand-stats"))


def brand_daily_stats_upsert_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the per-(event date, brand) price table through the arrival days; return it."""
    return upsert_daily_brand_stats(read_events(spark, tables_dir),
                                    fresh_subdir(spark, "daily-brand-stats"))


INCREMENTAL_VIEW_COUNT_UPSERT_SQL = """
SELECT product_id, count(*) AS view_count, max(received_at) AS last_received_at
FROM shop_events WHERE event_type = 'view' GROUP BY product_id
"""

INCREMENTAL_BRAND_STATS_MERGE_SQL = """
SELECT brand, count(*) AS price_count, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price, stddev_samp(price) AS stddev_price
FROM shop_events WHERE price IS NOT NULL AND isfinite(price) GROUP BY brand
"""
