"""Optimal split of sorted values into three contiguous bands (least squared deviation).

This is one-dimensional k-means with k = 3, solved exactly.  Values arrive
as distinct values with weights (row counts), so equal prices always share a
band and the work depends on the number of distinct prices, not on rows.
With prefix sums of w, w*x and w*x^2 the squared deviation of any band is
O(1); the best two-band split of each prefix has split points that never
decrease as the prefix grows, so divide and conquer finds all of them with
O(D log D) cost evaluations, and the third band closes the minimum.

The divide and conquer runs as Spark jobs over all keys at once, so a key with very
many distinct values is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.joins import null_safe_join
from shopflow.operators.quantiles import order_bucket
from shopflow.session import shared_dir


def _prefix_sums(distinct: DataFrame, key: str, value: str, weight: str) -> DataFrame:
    """(key, idx, W, S1, S2): inclusive prefix sums of weight, weight*x, weight*x^2 over the
    key's distinct values in ascending order, x centred on the key's mean; idx = 1..D.

    Built like the exact quantiles: per-bucket totals, per-key bucket offsets, and running
    sums inside each bucket, so no window holds a whole key.
    """

    means = distinct.groupBy(key).agg(
        (F.sum(F.col(weight) * F.col(value)) / F.sum(weight)).alias("__mean"))
    rows = (null_safe_join(distinct, means, [key])
            .withColumn("__x", F.col(value) - F.col("__mean"))
            .withColumn("__b", order_bucket(F.col(value)))
            .withColumn("__w", F.col(weight).cast("double"))
            .withColumn("__s1", F.col("__w") * F.col("__x"))
            .withColumn("__s2", F.col("__w") * F.col("__x") * F.col("__x")))
    sums = ["__c", "__w", "__s1", "__s2"]
    rows = rows.withColumn("__c", F.lit(1).cast("long"))
    by_bucket = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, "__b").agg(*[F.sum(c).alias(c) for c in sums])
    offsets = totals.select(key, "__b", *[F.coalesce(F.sum(c).over(by_bucket), F.lit(0)).alias(f"{c}_off")
                                         for c in sums])
    in_bucket = Window.partitionBy(key, "__b").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = rows.select(key, "__b", value, *[F.sum(c).over(in_bucket).alias(f"{c}_run") for c in sums])
    joined = null_safe_join(running, offsets, [key, "__b"])
    return joined.select(
        key, value,
        (F.col("__c_off") + F.col("__c_run")).alias("idx"),
        (F.col("__w_off") + F.col("__w_run")).alias("W"),
        (F.col("__s1_off") + F.col("__s1_run")).alias("S1"),
        (F.col("__s2_off") + F.col("__s2_run")).alias("S2"))


def distributed_three_bands(distinct: DataFrame, key: str = "brand", value: str = "price",
                            weight: str = "n") -> tuple[DataFrame, DataFrame]:
    """(key, i, j) of the optimal three-band split for every key, and the prefix table.

    Computed level by level.

    Each level
    explodes every open subproblem's candidate splits (O(D) rows per key per level),
    joins their prefix sums, keeps the cheapest per subproblem and opens the two
    halves.  About log2(D) levels; each level's state is checkpointed.  Keys need at
    least three distinct values.
    """

    shared_dir(distinct.sparkSession)
    prefix = _prefix_sums(distinct, key, value, weight).checkpoint()
    sizes = prefix.groupBy(key).agg(F.max("idx").alias("D"))

    def at(alias: str):
        return prefix.select(F.col(key).alias(f"{alias}_k"), F.col("idx").alias(f"{alias}_idx"),
                             *[F.col(c).alias(f"{alias}_{c}") for c in ("W", "S1", "S2")])

    def sse(w, s1, s2):
        return s2 - s1 * s1 / w

    tasks = sizes.select(key, F.lit(2).cast("long").alias("lo"), (F.col("D") - 1).alias("hi"),
                         F.lit(1).cast("long").alias("olo"), (F.col("D") - 2).alias("ohi"))
    best_parts = []
    while True:
        tasks = tasks.where(F.col("lo") <= F.col("hi")).checkpoint()
        if tasks.isEmpty():
            break
        mids = tasks.withColumn("mid", F.floor((F.col("lo") + F.col("hi")) / 2).cast("long"))
        cands = mids.withColumn("i", F.explode(F.sequence("olo", F.least("ohi", F.col("mid") - 1))))
        pi, pm = at("pi"), at("pm")
        c = cands.join(pi, F.col(key).eqNullSafe(F.col("pi_k")) & (F.col("i") == F.col("pi_idx")))
        c = c.join(pm, F.col(key).eqNullSafe(F.col("pm_k")) & (F.col("mid") == F.col("pm_idx")))
        cost = (sse(F.col("pi_W"), F.col("pi_S1"), F.col("pi_S2"))
                + sse(F.col("pm_W") - F.col("pi_W"), F.col("pm_S1") - F.col("pi_S1"),
                      F.col("pm_S2") - F.col("pi_S2")))
        solved = (c.groupBy(key, "lo", "hi", "mid", "olo", "ohi")
                  .agg(F.min(F.struct(cost.alias("cost"), F.col("i").alias("i"))).alias("m"))
                  .select(key, "lo", "hi", "mid", "olo", "ohi",
                          F.col("m.cost").alias("cost"), F.col("m.i").alias("i"))
                  .checkpoint())
        best_parts.append(solved.select(key, F.col("mid").alias("j"), "cost", "i"))
        left = solved.select(key, "lo", (F.col("mid") - 1).alias("hi"), "olo", F.col("i").alias("ohi"))
        right = solved.select(key, (F.col("mid") + 1).alias("lo"), "hi", F.col("i").alias("olo"), "ohi")
        tasks = left.unionByName(right)
    best = best_parts[0]
    for part in best_parts[1:]:
        best = best.unionByName(part)
    pj, pd_ = at("pj"), at("pd")
    ends = null_safe_join(best, sizes, [key])
    t = ends.join(pj, F.col(key).eqNullSafe(F.col("pj_k")) & (F.col("j") == F.col("pj_idx")))
    t = t.join(pd_, F.col(key).eqNullSafe(F.col("pd_k")) & (F.col("D") == F.col("pd_idx")))
    total = F.col("cost") + sse(F.col("pd_W") - F.col("pj_W"), F.col("pd_S1") - F.col("pj_S1"),
                                F.col("pd_S2") - F.col("pj_S2"))
    return (t.groupBy(key).agg(F.min(F.struct(total.alias("total"), F.col("j").alias("j"),
                                              F.col("i").alias("i"))).alias("m"))
            .select(key, F.col("m.i").alias("i"), F.col("m.j").alias("j")), prefix)
