"""Top co-occurring partners per member, exact, for groups of every size.

shared(p, q) is the number of groups (sessions) containing both p and q.  Most
groups are small: each is collected once, and every member gets the list of all
members, so that its partners are counted and ranked where they arrive.

A group with k members holds k*(k-1) ordered pairs, so a group with a third of all
rows must not be expanded.  Two facts keep the work for large groups small:

- Members that share two or more groups share one that is the largest group of
  neither.  So each member's row in its own largest group is left out of the
  pairing, if that group is large, and all such pairs are still met.  What a largest
  group adds to a pair's count is looked up for the pairs met.
- Members that share a single group all score 1, so of those only the lowest ids
  can rank.  A member with fewer than ``k`` better partners finds its others among
  the first 2 * k members of its groups.

Pairs that really share several large groups have to be counted; the members of such
a group are listed in blocks, so that no task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.sources.staging import staged

#: Members of a group that are listed together, about; larger groups are large.
BLOCK_MEMBERS = 256
#: Groups of a member whose partners one task counts, about.
MEMBER_GROUPS = 500_000


def _member_lists(rows: DataFrame) -> DataFrame:
    """(p, members): each of the distinct ``rows`` of large groups with the members of its group, in blocks."""
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).cast("int")
    sized = rows.join(rows.groupBy("s").agg(blocks.alias("blocks")), "s")
    lists = (sized.groupBy("s", F.pmod(F.xxhash64("p"), F.col("blocks")).cast("int").alias("block"))
             .agg(F.collect_list("p").alias("members")))
    each = sized.select("s", "p", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return each.join(lists, ["s", "block"]).select("p", "members")


def _met_pairs(lists: DataFrame) -> DataFrame:
    """(p, part, q, met): ordered pairs of different members with the number of ``lists`` (p, members, parts) holding both.

    All pairs of a member are in one partition, unless ``parts`` says to how many parts its partners are dealt out.
    """
    dealt = lists.select("p", "members", "parts",
                         F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"))
    own = F.filter("members", lambda q: F.pmod(F.xxhash64(q), F.col("parts")) == F.col("part"))
    return (dealt.select("p", "part", F.when(F.col("parts").isNull(), F.col("members")).otherwise(own).alias("members"))
            .repartition("p", "part")
            .select("p", "part", F.explode("members").alias("q")).where("p != q")
            .groupBy("p", "part", "q").agg(F.count(F.lit(1)).alias("met")))


def top_partners(links: DataFrame, group: str, member: str, k: int = 5) -> DataFrame:
    """(member, rank, other, shared) for the k partners sharing most groups, ties to the lower id."""
    links = links.select(F.col(group).alias("s"), F.col(member).alias("p")).dropna()
    large = staged(links.groupBy("s").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK_MEMBERS).select("s"),
                   "large-groups")
    parts = F.ceil(F.count(F.lit(1)) / MEMBER_GROUPS).cast("int")
    busy = staged(links.groupBy("p").agg(parts.alias("parts")).where(F.col("parts") > 1), "busy-members")
    small = (links.join(large, "s", "left_anti").groupBy("s").agg(F.collect_set("p").alias("members"))
             .select(F.explode("members").alias("p"), "members"))

    rows = links.join(large, "s", "left_semi").distinct()
    sizes = rows.groupBy("s").agg(F.count(F.lit(1)).alias("n"))
    rows = staged(rows.join(sizes, "s"), "group-members")
    largest = rows.groupBy("p").agg(F.max(F.struct("n", "s")).alias("top")).select("p", F.col("top.s").alias("top"))
    largest = staged(largest, "largest-groups")
    others = rows.select("s", "p").join(largest.select("p", F.col("top").alias("s")), ["s", "p"], "left_anti")

    lists = small.union(_member_lists(others)).join(F.broadcast(busy), "p", "left")
    pairs = _met_pairs(lists)
    for side, other in (("p", "q"), ("q", "p")):
        # Is the other member in this one's largest group?
        top = largest.select(F.col("p").alias(side), F.col("top").alias(f"top_{side}"))
        inside = rows.select(F.col("s").alias(f"top_{side}"), F.col("p").alias(other), F.lit(1).alias(f"in_{side}"))
        pairs = pairs.join(top, side, "left").join(inside, [f"top_{side}", other], "left")
    both = F.when(F.col("top_p") == F.col("top_q"), 1).otherwise(0)
    shared = F.col("met") + F.coalesce("in_p", F.lit(0)) + F.coalesce("in_q", F.lit(0)) - both
    first = Window.partitionBy("p", "part").orderBy(F.desc("shared"), "q")
    counted = (pairs.select("p", "part", "q", shared.alias("shared"))
               .withColumn("at", F.row_number().over(first)).where(F.col("at") <= k).select("p", "q", "shared"))

    by_id = Window.partitionBy("s").orderBy("p")
    lowest = (rows.select("s", "p", F.row_number().over(by_id).alias("at")).where(F.col("at") <= 2 * k)
              .select("s", F.col("p").alias("q")))
    single = rows.select("s", "p").join(lowest, "s").where("p != q").select("p", "q", F.lit(1).cast("long").alias("shared"))
    first = Window.partitionBy("p").orderBy("q")
    single = (single.distinct().withColumn("at", F.row_number().over(first)).where(F.col("at") <= 2 * k).drop("at"))

    best = counted.union(single).groupBy("p", "q").agg(F.max("shared").alias("shared"))
    order = Window.partitionBy("p").orderBy(F.col("shared").desc(), F.col("q").asc())
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("p").alias(member), F.col("rank").cast("int").alias("rank"),
                    F.col("q").alias(f"other_{member}"), F.col("shared").alias("shared_sessions")))
