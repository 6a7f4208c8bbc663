"""Price predicates and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable_price(price: str | Column = "price") -> Column:
    """True when the price is present and finite (not null, NaN or infinite)."""
    p = F.col(price) if isinstance(price, str) else price
    return (p.isNotNull() & ~F.isnan(p)
            & (p != F.lit(float("inf"))) & (p != F.lit(float("-inf"))))


def signed_zero_free(price: str | Column = "price") -> Column:
    """The price with -0.0 turned into 0.0, so equal prices compare equal everywhere."""
    p = F.col(price) if isinstance(price, str) else price
    return F.when(p == 0.0, F.lit(0.0)).otherwise(p)
