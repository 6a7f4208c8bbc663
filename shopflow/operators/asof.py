"""The latest earlier time per key, parallel even for a very hot key.

A key's times are cut into slices of a day.  A window over each slice finds the
latest earlier time inside it; what lies before the slice comes from a summary
with one row for each key and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.calendar import MICROS_PER_DAY


def latest_before(asked: DataFrame, given: DataFrame, keys: Sequence[str], ts: str, name: str,
                  slice_micros: int = MICROS_PER_DAY) -> DataFrame:
    """``asked`` (keys, ts), each row once, with ``name``: the latest ``ts`` of ``given`` with the same keys.

    A time equal to the asked one counts.  Without any, ``name`` is null.
    """
    asked, given = asked.select(*keys, ts).distinct(), given.select(*keys, ts)
    # Only keys that are asked for matter; each time is needed once.
    given = given.join(asked.select(*keys).distinct(), list(keys), "left_semi").distinct()
    rows = (asked.withColumn("__given", F.lit(None).cast("timestamp"))
            .union(given.withColumn("__given", F.col(ts)))
            .withColumn("__slice", F.floor(F.unix_micros(ts) / slice_micros)))
    # Rows of the same time are peers, so a given time reaches the one asked for at that moment.
    inside = Window.partitionBy(*keys, "__slice").orderBy(ts)
    found = rows.withColumn("__latest", F.max("__given").over(inside)).where("__given IS NULL")
    before = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (rows.groupBy(*keys, "__slice").agg(F.max("__given").alias("__last"))
              .select(*keys, "__slice", F.max("__last").over(before).alias("__carried")))
    return (found.join(slices, [*keys, "__slice"])
            .select(*keys, ts, F.coalesce("__latest", "__carried").alias(name)))
