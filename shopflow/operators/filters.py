"""Row selections every report applies first.

Matches are exact: case-sensitive, no trimming, no Unicode normalisation.
The brand argument ``all`` turns the brand filter off (so a brand literally
named ``all`` cannot be selected alone); a null brand equals no argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.prices import usable_price
from shopflow.schemas import ALL_BRANDS


def brand_filter(events: DataFrame, brand: str = ALL_BRANDS) -> DataFrame:
    """Keep one brand by exact match; ``all`` keeps every row, null brands included."""
    if brand == ALL_BRANDS:
        return events
    return events.where(F.col("brand") == F.lit(brand))


def event_type_filter(events: DataFrame, event_type: str) -> DataFrame:
    """Keep one event type by exact match (``VIEW`` or ``view `` are not ``view``)."""
    return events.where(F.col("event_type") == F.lit(event_type))


def with_usable_price(events: DataFrame) -> DataFrame:
    """Keep rows whose price is present and finite."""
    return events.where(usable_price("price"))


def with_session(events: DataFrame) -> DataFrame:
    """Keep rows that carry a session: a non-null, non-empty user_session."""
    return events.where(F.col("user_session").isNotNull() & (F.col("user_session") != ""))


def brand_event_filter(events: DataFrame, brand: str = ALL_BRANDS,
                       event_type: str = "view") -> DataFrame:
    """The events of one brand and one event type, unchanged and with repeats."""
    return brand_filter(event_type_filter(events, event_type), brand)
