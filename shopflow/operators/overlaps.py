"""How many members any two sets share, exact.

Members of the same sets are counted together, and only then is each combination
of sets taken apart into pairs.  Long combinations make most pairs.  Theirs are dealt
out by the first set, so that few tasks count the same pair, and tasks add pairs up
before they pass them on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.sources.staging import staged

#: Sets with neighbouring numbers whose pairs with the later ones are dealt out together.
BLOCK_SETS = 256
#: Sets of a combination that is not dealt out: its few pairs don't outweigh copies of it.
WHOLE_SETS = 64


def _block(number: Column) -> Column:
    return F.floor(number / BLOCK_SETS)


def _dealt_out(combinations: DataFrame) -> DataFrame:
    """(n, ids, block): ``combinations`` once for each block of their sets, without earlier sets.

    Short ones come whole and once, as block -1.  A block is in neighbouring
    partitions, in as many as its rows need.
    """
    blocks = F.when(F.size("ids") > WHOLE_SETS, F.array_distinct(F.transform("ids", _block))).otherwise(F.array(F.lit(-1)))
    return (combinations.select("n", "ids", F.explode(blocks).alias("block"))
            .select("n", F.filter("ids", lambda number: _block(number) >= F.col("block")).alias("ids"), "block")
            .repartitionByRange("block", F.xxhash64("ids")))


def shared_members(memberships: DataFrame, name: str, member: str) -> DataFrame:
    """(first, second, shared, first_size, second_size) for sets ``name`` with a common ``member``, in order of name.

    Repeated rows count once; rows without a name or a member are left out.
    """
    rows = memberships.select(F.col(name).alias("name"), F.col(member).alias("member")).dropna().distinct()
    rows = staged(rows, "memberships")  # read twice below: for the sizes and for the combinations
    # Numbers in the order of the names stand for them until the pairs are counted.
    sets = staged(rows.groupBy("name").agg(F.count(F.lit(1)).alias("size")).orderBy("name")
                  .withColumn("id", F.monotonically_increasing_id()), "numbered-sets")
    combinations = (rows.join(sets.select("name", "id"), "name")
                    .groupBy("member").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                    .where(F.size("ids") > 1).groupBy("ids").agg(F.count(F.lit(1)).alias("n")))
    own = F.filter("ids", lambda number: _block(number) == F.col("block"))
    firsts = F.when(F.col("block") == -1, F.size("ids") - 1).otherwise(F.size(own))
    place = F.explode(F.sequence(F.lit(1), firsts)).alias("place")
    later = F.slice("ids", F.col("place") + 1, F.size("ids") - F.col("place"))
    pairs = (_dealt_out(combinations).select("n", "ids", place)
             .select("n", F.element_at("ids", F.col("place")).alias("a"), F.explode(later).alias("b"))
             .groupBy("a", "b").agg(F.sum("n").alias("shared")))
    first = sets.select(F.col("id").alias("a"), F.col("name").alias("first"), F.col("size").alias("first_size"))
    second = sets.select(F.col("id").alias("b"), F.col("name").alias("second"), F.col("size").alias("second_size"))
    return pairs.join(first, "a").join(second, "b").select("first", "second", "shared", "first_size", "second_size")
