"""Connected components of a bipartite graph (groups linked through shared members).

Products are linked when some session viewed both.  Expanding each session
into all its product pairs grows with the square of the session size, so a
session with a third of all rows would explode.  The components are instead
found on the bipartite graph itself (session -- product edges):

1. every product starts with its own id as label;
2. each session takes the least label among its products, and each product
   the least label among its sessions (two grouped minimums, partial
   aggregation on both sides);
3. a product also passes the least label it found on to the product whose id
   is its old label, so everything that hangs there learns of it;
4. pointer jumping: a product adopts the label of its label, which halves
   long label chains per round;
5. repeat until no label changes; each round's labels are checkpointed to the
   shared checkpoint folder, cutting lineage and surviving executor loss.

Labels only fall, so the rounds end by themselves.  Step 3 keeps them few on
long chains whatever the order of the ids.  At the end every product's label is
the least product id of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import shared_dir


def connected_components(edges: DataFrame, group: str, member: str) -> DataFrame:
    """(member, component_id, component_size) for every member appearing in ``edges``.

    ``edges`` holds (group, member) pairs; members sharing a group are linked.
    """
    shared_dir(edges.sparkSession)  # makes sure a reliable checkpoint folder is configured
    links = edges.select(F.col(group).alias("g"), F.col(member).alias("m")).distinct().checkpoint()
    labels = links.select("m").distinct().select("m", F.col("m").alias("label")).checkpoint()
    changed = True
    while changed:
        group_min = links.join(labels, "m").groupBy("g").agg(F.min("label").alias("gl"))
        found = links.join(group_min, "g").groupBy("m").agg(F.min("gl").alias("nl"))
        lower = labels.join(found, "m").where("nl < label")
        # A found label goes to its finder and to the product that the finder's old label names.
        news = (lower.select("m", "nl").union(lower.select(F.col("label").alias("m"), "nl"))
                .groupBy("m").agg(F.min("nl").alias("nl")))
        hooked = (labels.join(news, "m", "left")
                  .select("m", F.least("label", F.coalesce("nl", "label")).alias("label"))).checkpoint()
        parent = hooked.select(F.col("m").alias("label"), F.col("label").alias("pl"))
        jumped = hooked.join(parent, "label").select("m", F.col("pl").alias("label")).checkpoint()
        changed = not jumped.join(labels.withColumnRenamed("label", "old"), "m").where("label < old").isEmpty()
        labels = jumped
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("m").alias(member), F.col("label").alias("component_id"),
                    "component_size"))
