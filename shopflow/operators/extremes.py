"""Lowest and highest value per group, each with a deterministic owner id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_extremes(df: DataFrame, keys: Sequence[str], value: str, owner: str) -> DataFrame:
    """Two rows per group: kind 'min' and 'max' with the value and its owner.

    Ties go to the lowest owner id for both kinds.  The first aggregate
    reduces the rows to one per (group, owner) in a hash aggregate with map-side
    combining, so the struct comparison that settles ties runs only over the
    small reduced relation.  The highest value is found as the least negative one,
    because an owner id may be the least number of its type, which has no negative.
    ``value`` must hold no null or NaN.
    """
    keys = list(keys)
    per_owner = (df.groupBy(*keys, owner)
                 .agg(F.min(value).alias("__lo"), F.max(value).alias("__hi")))
    per_group = per_owner.groupBy(*keys).agg(
        F.min(F.struct(F.col("__lo"), F.col(owner))).alias("__min"),
        F.min(F.struct((-F.col("__hi")).alias("__neg"), F.col(owner))).alias("__max"),
    )
    owner_type = dict(df.dtypes)[owner]
    return per_group.select(*keys, F.inline(F.array(
        F.struct(F.lit("min").alias("kind"), F.col("__min.__lo").alias(value),
                 F.col(f"__min.{owner}").cast(owner_type).alias(owner)),
        F.struct(F.lit("max").alias("kind"), (-F.col("__max.__neg")).alias(value),
                 F.col(f"__max.{owner}").cast(owner_type).alias(owner)),
    )))
