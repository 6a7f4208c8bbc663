"""Delivery deduplication of events.

An event is identified by every column except ``received_at``.  Grouping on
those columns compares nulls as equal and NaN as equal to NaN (Spark
normalises floating-point grouping and join keys), and text byte for byte.
Copies collapse in map-side partial aggregation, so even one event delivered
millions of times is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.calendar import utc_date
from shopflow.schemas import EVENT_IDENTITY


def first_deliveries(events: DataFrame, identity: Sequence[str] = EVENT_IDENTITY) -> DataFrame:
    """Each distinct event once, with the earliest received_at among its copies."""
    return (events.groupBy(*identity).agg(F.min("received_at").alias("received_at"))
            .select(*events.columns))


def delivery_counts_per_day(events: DataFrame, identity: Sequence[str] = EVENT_IDENTITY) -> DataFrame:
    """Per UTC arrival day: rows, repeats of an earlier delivery, and repeats at an equal time.

    Copies are ordered by received_at; the first is the original.  One pass groups
    the rows by event and arrival time, and each group knows its event's earliest
    arrival.  Then, per day,

    - repeats = rows - events that first arrived then;
    - exact repeats = rows - groups, since among the copies sharing one arrival
      time all but the first repeat an earlier copy.
    """
    identity = list(identity)
    arrivals = events.groupBy(*identity, "received_at").agg(F.count(F.lit(1)).alias("n"))
    is_first = F.col("received_at") == F.min("received_at").over(Window.partitionBy(*identity))
    return (arrivals.select("received_at", "n", is_first.alias("is_first"))
            .groupBy(utc_date("received_at").alias("received_date"))
            .agg(F.sum("n").alias("row_count"), (F.sum("n") - F.count_if("is_first")).alias("repeat_count"),
                 (F.sum("n") - F.count(F.lit(1))).alias("exact_repeat_count")))
