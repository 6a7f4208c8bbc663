"""Frequent subsequences, grown item by item over all sequences at once.

Each round extends every frequent pattern by one item.  What is left of a
sequence behind the earliest place of a pattern is all that later rounds need.
Items that do not make a frequent extension now never will, so they are taken
out of it, and sequences with the same remainder are one row with a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.sources.staging import staged


def frequent_subsequences(sequences: DataFrame, least: int) -> DataFrame:
    """(path, chosen, total) of all patterns that at least ``least`` chosen sequences follow.

    ``sequences`` has ``path``, an array, and ``chosen`` and ``total``, the numbers of
    sequences with this path.  A sequence follows a pattern that it holds in order,
    with or without other items in between.
    """
    counts = [F.sum(name).alias(name) for name in ("chosen", "total")]
    left = sequences.select(F.slice("path", F.lit(1), F.lit(0)).alias("pattern"), F.col("path").alias("rest"),
                            "chosen", "total")
    found = []
    while True:
        items = left.select("pattern", F.explode(F.array_distinct("rest")).alias("item"), "chosen", "total")
        frequent = staged(items.groupBy("pattern", "item").agg(*counts).where(F.col("chosen") >= least), "frequent-patterns")
        found.append(frequent.select(F.array_append("pattern", F.col("item")).alias("path"), "chosen", "total"))
        if frequent.isEmpty():
            break
        useful = frequent.groupBy("pattern").agg(F.collect_list("item").alias("items"))
        rest = F.filter("rest", lambda item: F.array_contains("items", item))
        behind = F.slice("rest", F.array_position("rest", F.col("item")).cast("int") + 1, F.size("rest"))
        left = staged(left.join(useful, "pattern").select("pattern", rest.alias("rest"), "chosen", "total")
                      .select("*", F.explode(F.array_distinct("rest")).alias("item"))
                      .select(F.array_append("pattern", F.col("item")).alias("pattern"), behind.alias("rest"),
                              "chosen", "total").where(F.size("rest") > 0)
                      .groupBy("pattern", "rest").agg(*counts), "remainders")
    result = found[0]
    for patterns in found[1:]:
        result = result.union(patterns)
    return result
