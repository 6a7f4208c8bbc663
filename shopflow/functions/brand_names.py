"""Normal form of brand names, used to find spellings the exact-match reports split."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_brand(name: str) -> str:
    """Unicode NFC, surrounding white space removed, then Unicode lower case."""
    return unicodedata.normalize("NFC", name).strip().lower()


def _normalize_batch(names: pd.Series) -> pd.Series:
    return names.map(lambda v: None if v is None else normal_brand(v))


_udf_cache: list = []


def normal_brand_column(col: str | Column) -> Column:
    """Spark has no Unicode normalisation function, so NFC runs in an Arrow-batched UDF.

    Callers apply it to distinct brand values only, a relation far smaller
    than the events.
    """
    if not _udf_cache:
        _udf_cache.append(F.pandas_udf(_normalize_batch, "string"))
    return _udf_cache[0](F.col(col) if isinstance(col, str) else col)
