"""Ranking of a directed graph's nodes by damped power iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.sources.staging import staged


def damped_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """(node, score) for ``nodes`` (node) and weighted ``edges`` (source, target, n); scores add up to 1.

    A node passes ``damping`` of its score on to its targets by weight, or to all
    nodes if it has none; the rest goes to all nodes.  Rounds end when no score
    changes by more than a share of ``tolerance`` that bounds its remaining error.
    Each round is written, so none is computed twice.
    """
    totals = edges.groupBy("source").agg(F.sum("n").alias("all"))
    shares = staged(edges.join(totals, "source").select("source", "target", (F.col("n") / F.col("all")).alias("share")),
                    "step-shares")
    nodes = staged(nodes.join(totals.select(F.col("source").alias("node"), F.lit(True).alias("leads_on")), "node", "left"),
                   "ranked-nodes")
    count = nodes.count()
    if not count:
        return nodes.select("node", F.lit(0.0).alias("score"))
    scores, change = nodes.withColumn("score", F.lit(1.0 / count)), 1.0
    while change > tolerance * (1 - damping) / damping:
        # What nodes without targets pass on, and with it what every node gets.
        stuck = scores.agg(F.sum(F.when(F.col("leads_on").isNull(), F.col("score")))).first()[0] or 0.0
        base = (1 - damping + damping * stuck) / count
        passed = (shares.join(scores.select(F.col("node").alias("source"), "score"), "source")
                  .groupBy(F.col("target").alias("node")).agg(F.sum(F.col("score") * F.col("share")).alias("passed")))
        renewed = staged(scores.withColumnRenamed("score", "before").join(passed, "node", "left").select(
            "node", "leads_on", "before", (base + damping * F.coalesce("passed", F.lit(0.0))).alias("score")), "scores")
        change = renewed.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0]
        scores = renewed.drop("before")
    return scores.select("node", "score")
