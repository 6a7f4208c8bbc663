"""Value changes along time per key, parallel even for a very hot key.

Rows of a key are cut into (key, time bucket) slices.  Inside a slice a
window compares each row with the previous one.  The first row of a slice
is compared with the last row of the key's previous non-empty slice, taken
from a per-slice summary (one row per key and bucket, so bounded by the
time span, not by the row count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.calendar import MICROS_PER_HOUR


def value_changes(df: DataFrame, key: str, ts: str, value: str,
                  bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """(key, changed_at, old_value, new_value) for each row whose value differs from the previous.

    Rows are ordered by ``ts`` then ``value``; the first row of a key is not a
    change.  ``value`` must hold no null or NaN; -0.0 should be normalised.
    """
    rows = (df.select(F.col(key).alias("__k"), F.col(ts).alias("__ts"), F.col(value).alias("__v"))
            .withColumn("__b", F.floor(F.unix_micros("__ts") / bucket_micros)))
    in_slice = Window.partitionBy("__k", "__b").orderBy("__ts", "__v")
    whole_slice = in_slice.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Both windows share the slice's sort; the slice's last value rides along.
    with_prev = (rows.withColumn("__prev", F.lag("__v").over(in_slice))
                 .withColumn("__slice_last", F.last("__v").over(whole_slice)))
    slice_last = (with_prev.groupBy("__k", "__b").agg(F.first("__slice_last").alias("__last"))
                  .withColumn("__carry", F.lag("__last").over(
                      Window.partitionBy("__k").orderBy("__b")))
                  .select("__k", "__b", "__carry"))
    joined = with_prev.join(slice_last, ["__k", "__b"])
    prev = F.coalesce(F.col("__prev"), F.col("__carry"))
    return (joined.where(prev.isNotNull() & (F.col("__v") != prev))
            .select(F.col("__k").alias(key), F.col("__ts").alias("changed_at"),
                    prev.alias(f"old_{value}"), F.col("__v").alias(f"new_{value}")))
