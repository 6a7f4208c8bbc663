"""Formatting of report values as text.

Report files print doubles the way the JVM's ``Double.toString`` documents
them: the shortest decimal that reads back to the same double, at least one
digit after the point, and scientific form ``d.dddE±n`` when the magnitude is
at least 10^7 or below 10^-3.  Spark's own cast follows the older JDK digit
generation, which is sometimes longer than the shortest form, so the digits
come from Python's shortest round-trip ``repr`` inside an Arrow-batched UDF.
Only report lines (one per brand or product) go through it.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def java_double_text(x: float | None) -> str | None:
    """Format one double like ``Double.toString`` with shortest digits."""
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign, digit_tuple, exponent = Decimal(repr(x)).as_tuple()
    digits = "".join(map(str, digit_tuple)).rstrip("0") or "0"
    # Power of ten of the first significant digit.
    point = exponent + len(digit_tuple) - 1
    prefix = "-" if sign else ""
    magnitude = abs(x)
    if 1e-3 <= magnitude < 1e7:
        if point >= 0:
            whole = digits[:point + 1].ljust(point + 1, "0")
            fraction = digits[point + 1:] or "0"
        else:
            whole = "0"
            fraction = "0" * (-point - 1) + digits
        return f"{prefix}{whole}.{fraction}"
    return f"{prefix}{digits[0]}.{digits[1:] or '0'}E{point}"


def _format_batch(values: pd.Series) -> pd.Series:
    # Arrow hands nulls over as NaN; double_text() puts the nulls back.
    return values.map(lambda v: java_double_text(float(v)))


_udf_cache: list = []


def _java_double_udf(col: Column) -> Column:
    if not _udf_cache:
        _udf_cache.append(F.pandas_udf(_format_batch, "string"))
    return _udf_cache[0](col)


def double_text(col: str | Column, null_text: str | None = None) -> Column:
    """Column of doubles rendered as report text; nulls become ``null_text``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(null_text)).otherwise(_java_double_udf(c))
