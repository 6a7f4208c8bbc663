"""Inactivity-gap sessionization that stays parallel for very active users.

A visit ends when the next row of the same user comes more than ``gap``
after the previous one.  Sorting all rows of a user in one window would put
a user with a third of all rows into one task.  Instead:

1. rows are cut into (user, time bucket) slices and sessionized locally with
   a window over each slice;
2. each slice yields its local visits (start, end, rows): at most one per
   gap-separated burst, so their number per user is bounded by the time span
   covered, not by the number of rows;
3. a second window over a user's local visits, in time order, joins
   neighbours whose gap is within ``gap`` (only bucket-boundary visits can
   join) and numbers the visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.calendar import MICROS_PER_HOUR


def joined_visits(local: DataFrame, user: str = "user_id", gap_seconds: int = 1800) -> DataFrame:
    """The visits of each user from parts of them, which may overlap.

    Parts are (__u, __b, __s, __e, __n): user, slice, first and last time in microseconds, rows.
    """
    gap = gap_seconds * 1_000_000
    per_user = Window.partitionBy("__u").orderBy("__s", "__b")
    reach = F.max("__e").over(per_user.rowsBetween(Window.unboundedPreceding, -1))
    joins = F.coalesce((F.col("__s") - reach) > gap, F.lit(True))
    numbered = (local.withColumn("__new", joins.cast("int"))
                .withColumn("__visit", F.sum("__new").over(per_user.rowsBetween(
                    Window.unboundedPreceding, Window.currentRow))))
    return (numbered.groupBy("__u", "__visit")
            .agg(F.min("__s").alias("__s"), F.max("__e").alias("__e"), F.sum("__n").alias("__n"))
            .select(F.col("__u").alias(user),
                    F.col("__visit").cast("int").alias("visit_no"),
                    F.timestamp_micros("__s").alias("visit_start"),
                    F.timestamp_micros("__e").alias("visit_end"),
                    F.col("__n").cast("long").alias("event_count")))


def inactivity_visits(events: DataFrame, user: str = "user_id", ts: str = "event_time",
                      gap_seconds: int = 1800, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """One row per visit: user, visit_no from 1, visit_start, visit_end, event_count."""
    gap = gap_seconds * 1_000_000
    rows = events.select(F.col(user).alias("__u"), F.unix_micros(ts).alias("__t"))
    rows = rows.withColumn("__b", F.floor(F.col("__t") / bucket_micros))
    in_slice = Window.partitionBy("__u", "__b").orderBy("__t")
    starts = F.coalesce((F.col("__t") - F.lag("__t").over(in_slice)) > gap, F.lit(True))
    local = (rows.withColumn("__new", starts.cast("int"))
             .withColumn("__lv", F.sum("__new").over(in_slice.rowsBetween(
                 Window.unboundedPreceding, Window.currentRow)))
             .groupBy("__u", "__b", "__lv")
             .agg(F.min("__t").alias("__s"), F.max("__t").alias("__e"),
                  F.count(F.lit(1)).alias("__n")))
    return joined_visits(local, user, gap_seconds)
