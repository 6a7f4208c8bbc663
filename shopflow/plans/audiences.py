"""Which brands reach the same shoppers, to plan joint campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.overlaps import shared_members
from shopflow.sources.tables import read_events


def audience_overlap(events: DataFrame) -> DataFrame:
    """Per pair of brands with a common shopper: how many they share, and how many each has.

    Any event of a brand makes a shopper part of its audience.  Events without a
    brand are left out.
    """
    pairs = shared_members(events.select(F.nullif("brand", F.lit("")).alias("brand"), "user_id"), "brand", "user_id")
    return pairs.select(F.col("first").alias("brand"), F.col("second").alias("other_brand"),
                        F.col("shared").alias("shared_shoppers"), F.col("first_size").alias("brand_shoppers"),
                        F.col("second_size").alias("other_brand_shoppers"))


def audience_overlap_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many shoppers any two brands share."""
    return audience_overlap(read_events(spark, tables_dir))


AUDIENCE_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT brand, user_id FROM shop_events WHERE brand <> '' AND user_id IS NOT NULL),
s AS (SELECT brand, count(*) AS n FROM m GROUP BY brand)
SELECT a.brand, b.brand AS other_brand, count(*) AS shared_shoppers, any_value(x.n) AS brand_shoppers,
       any_value(y.n) AS other_brand_shoppers
FROM m a JOIN m b ON a.user_id = b.user_id AND encode(a.brand) < encode(b.brand)
JOIN s x ON x.brand = a.brand JOIN s y ON y.brand = b.brand
GROUP BY a.brand, b.brand
"""
