"""Exact order statistics per group, without holding a group in one task.

``percentile``/``median`` keep every distinct value of a group in one
aggregation buffer.  A brand with a third of all rows would put all of its
distinct prices into one task's memory.  Here the work is split instead:

1. count rows per (group, value): a hash aggregate with map-side combining,
   so repeated values collapse before the shuffle;
2. give each value an order-preserving bucket (binary exponent plus the top
   mantissa bits), so a group's values spread over thousands of buckets;
3. take per-(group, bucket) totals, and a running sum over the buckets of each
   group (a group has at most a few thousand buckets, however many rows);
4. take a running sum over the values inside each (group, bucket), which
   holds only a narrow slice of the group's distinct values;
5. keep the values whose rank range covers a wanted rank and pivot them into
   one row per group.

Every window partition is bounded by bucket width, not by group size, and no
step needs the group's values in one place.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.joins import null_safe_join

MANTISSA_BITS = 8
_EXPONENT_OFFSET = 1100  # keeps bucket numbers positive down to subnormal doubles


def order_bucket(value: Column, mantissa_bits: int = MANTISSA_BITS) -> Column:
    """A long that never decreases as ``value`` grows (finite values only)."""
    a = F.abs(value)
    e0 = F.floor(F.log2(a))
    # Correct the floating-point log so that 2^e <= a < 2^(e+1) holds exactly.
    e = (F.when(F.pow(F.lit(2.0), e0) > a, e0 - 1)
         .when(F.pow(F.lit(2.0), e0 + 1) <= a, e0 + 1)
         .otherwise(e0))
    sub = F.floor((a / F.pow(F.lit(2.0), e) - 1.0) * (1 << mantissa_bits))
    magnitude = (e + _EXPONENT_OFFSET) * (1 << mantissa_bits) + sub
    return (F.when(value > 0, magnitude).when(value < 0, -magnitude)
            .otherwise(F.lit(0)).cast("long"))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    fractions: dict[str, float], count_name: str = "price_count",
                    midpoint: bool = False) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys``.

    For each output column ``name -> q`` the quantile is
    ``v(i) + f * (v(i+1) - v(i))`` over the sorted values with repeats, where
    ``h = (n - 1) * q``, ``i = floor(h) + 1`` and ``f = h - floor(h)``.  With
    ``midpoint=True`` an interpolation at f = 0.5 is taken as ``(v(i) + v(i+1)) / 2``,
    the mean of the two middle values of a median.  ``value`` must hold no
    null or NaN.  Groups with no rows get no output row.
    """
    keys = list(keys)
    v = F.col(value)
    weighted = (df.select(*keys, v.alias("__v"))
                .groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__w"))
                .withColumn("__b", order_bucket(F.col("__v"))))

    by_group = Window.partitionBy(*keys)
    bucket_totals = (weighted.groupBy(*keys, "__b").agg(F.sum("__w").alias("__bw"))
                     .withColumn("__boff", F.coalesce(
                         F.sum("__bw").over(by_group.orderBy("__b").rowsBetween(
                             Window.unboundedPreceding, -1)), F.lit(0)))
                     .withColumn("__n", F.sum("__bw").over(by_group))
                     .drop("__bw"))

    in_bucket = Window.partitionBy(*keys, "__b").orderBy("__v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (weighted.withColumn("__cum", F.sum("__w").over(in_bucket)))
    ranked = null_safe_join(ranked, bucket_totals, keys + ["__b"])
    hi = F.col("__boff") + F.col("__cum")
    lo = hi - F.col("__w")

    n = F.col("__n")
    targets: list[tuple[str, Column, Column, Column]] = []
    for name, q in fractions.items():
        h = (n - 1) * F.lit(float(q))
        first = F.floor(h) + 1
        second = F.least(first + 1, n)
        targets.append((name, first, second, h - F.floor(h)))

    covers = [((lo < r) & (r <= hi)) for _, r1, r2, _ in targets for r in (r1, r2)]
    picked = ranked.where(reduce(lambda a, b: a | b, covers))
    aggs = [F.first(n).alias("__n")]
    for name, r1, r2, frac in targets:
        aggs.append(F.max(F.when((lo < r1) & (r1 <= hi), F.col("__v"))).alias(f"__{name}_a"))
        aggs.append(F.max(F.when((lo < r2) & (r2 <= hi), F.col("__v"))).alias(f"__{name}_b"))
        aggs.append(F.first(frac).alias(f"__{name}_f"))
    grouped = picked.groupBy(*keys).agg(*aggs)

    outputs = []
    for name, _, _, _ in targets:
        a, b, f = F.col(f"__{name}_a"), F.col(f"__{name}_b"), F.col(f"__{name}_f")
        if midpoint:
            result = F.when(f == 0.5, (a + b) / 2).otherwise(a + f * (b - a))
        else:
            result = F.when(f == 0, a).otherwise(a + f * (b - a))
        outputs.append(result.alias(name))
    return grouped.select(*keys, F.col("__n").cast("long").alias(count_name), *outputs)


def exact_median(df: DataFrame, keys: Sequence[str], value: str,
                 name: str = "median_price", count_name: str = "price_count") -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two middle values."""
    return exact_quantiles(df, keys, value, {name: 0.5}, count_name=count_name, midpoint=True)
