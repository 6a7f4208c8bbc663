"""Validation and typing of raw comma-separated log lines.

A line is split the way the report jobs have always read it: trailing commas
are removed, then every comma splits, with no quoting, escaping or trimming.
Each line gets the first status that applies:

``bad_field_count``  not exactly nine pieces (blank line, empty session,
                     extra field, quoted comma, truncated line)
``bad_product_id``   piece 3, without surrounding spaces, is not a signed
                     32-bit integer (this includes header lines)
``bad_price``        piece 7, without surrounding spaces, is not a finite
                     decimal number; such lines still count as views
``ok``               everything else

All of it is expressed with built-in column functions, so validation runs in
the scan's whole-stage generated code with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.calendar import parse_log_time, utc_date
from shopflow.schemas import (
    LOG_FIELDS, STATUS_BAD_FIELD_COUNT, STATUS_BAD_PRICE, STATUS_BAD_PRODUCT_ID, STATUS_OK,
)

# Anchored with \z: in Java regular expressions "$" also matches before a final
# line terminator, and lines may end in a carriage return.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"

_PIECES = "__pieces"


def _pieces(line: Column) -> Column:
    # rtrim with a character set removes trailing commas only (a final "\r" stays).
    return F.split(F.rtrim(line, F.lit(",")), ",", -1)


def _piece(i: int) -> Column:
    """The i-th piece (1-based), null when the line has fewer pieces."""
    return F.get(F.col(_PIECES), i - 1)


def _product_id_value() -> Column:
    text = F.trim(_piece(3))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def _price_value() -> Column:
    text = F.trim(_piece(7))
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def classify_lines(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Add field_count, status, the typed product id and price, and the raw pieces.

    Internal columns: ``__pieces`` (array of text pieces), ``__product_id``
    and ``__price`` (typed values, null when unusable).

    The result passes through a one-row ``inline`` generator.  Filters on the
    status or price are then applied above it instead of being pushed down
    and inlined into the scan, which would evaluate the split and the number
    parsing once per mention in the filter instead of once per line.
    """
    field_count = F.size(F.col(_PIECES)).cast("int")
    product_id = F.col("__product_id")
    price = F.col("__price")
    status = (F.when(F.col("field_count") != 9, F.lit(STATUS_BAD_FIELD_COUNT))
              .when(product_id.isNull(), F.lit(STATUS_BAD_PRODUCT_ID))
              .when(price.isNull(), F.lit(STATUS_BAD_PRICE))
              .otherwise(F.lit(STATUS_OK)))
    parsed = (lines.select(*keep, "line", _pieces(F.col("line")).alias(_PIECES))
              .withColumn("field_count", field_count)
              .withColumn("__product_id", _product_id_value())
              .withColumn("__price", _price_value())
              .withColumn("status", status))
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def line_status(lines: DataFrame) -> DataFrame:
    """(source_file, line_no, field_count, status) for every line, repeats included."""
    return classify_lines(lines).select("source_file", "line_no", "field_count", "status")


def scan_event_log(lines: DataFrame) -> DataFrame:
    """The nine text fields of every line plus its field count.

    Missing pieces are null, extra pieces are dropped, text is unchanged.
    """
    scanned = lines.select("source_file", "line_no", _pieces(F.col("line")).alias(_PIECES))
    return scanned.select(
        "source_file", "line_no",
        *[_piece(i + 1).alias(name) for i, name in enumerate(LOG_FIELDS)],
        F.size(F.col(_PIECES)).cast("int").alias("field_count"),
    )


def typed_events(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Usable lines ('ok' and 'bad_price') as events with int product_id and double price.

    The price is null on 'bad_price' lines.  Other fields stay text.
    """
    classified = classify_lines(lines, keep)
    fields = []
    for i, name in enumerate(LOG_FIELDS):
        if name == "product_id":
            fields.append(F.col("__product_id").alias(name))
        elif name == "price":
            fields.append(F.col("__price").alias(name))
        else:
            fields.append(_piece(i + 1).alias(name))
    return (classified.where(F.col("status").isin(STATUS_OK, STATUS_BAD_PRICE))
            .select(*keep, *fields, "status"))


def invalid_record_summary(lines: DataFrame) -> DataFrame:
    """One row of status counts over the whole input, before any report filter."""
    status = F.col("status")
    return classify_lines(lines, keep=()).agg(
        F.count_if(status == STATUS_BAD_FIELD_COUNT).cast("long").alias("invalid_record_count"),
        F.count_if(status == STATUS_BAD_PRODUCT_ID).cast("long").alias("bad_product_id_count"),
        F.count_if(status == STATUS_BAD_PRICE).cast("long").alias("bad_price_count"),
        F.count_if(status == STATUS_OK).cast("long").alias("ok_count"),
        F.count(F.lit(1)).cast("long").alias("total_count"),
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines no report can use, with the original text and the reason."""
    return (classify_lines(lines)
            .where(F.col("status").isin(STATUS_BAD_FIELD_COUNT, STATUS_BAD_PRODUCT_ID))
            .select("source_file", "line_no", "line", F.col("status").alias("reason")))


def landed_events(lines: DataFrame) -> DataFrame:
    """Typed events ready to land: timestamps, dates and 64-bit ids parsed from text.

    event_time must read 'YYYY-MM-DD HH:MM:SS UTC' (else null); category_id and
    user_id are null unless they are 64-bit integers; empty category_code and
    user_session become null; the brand stays as text with '' kept.
    """
    typed = typed_events(lines)

    def long_or_null(c: str) -> Column:
        text = F.col(c)
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))

    def empty_to_null(c: str) -> Column:
        return F.when(F.col(c) != "", F.col(c))

    event_time = parse_log_time(F.col("event_time"))
    return typed.select(
        "source_file", "line_no",
        event_time.alias("event_time"),
        utc_date(event_time).alias("event_date"),
        "event_type", "product_id",
        long_or_null("category_id").alias("category_id"),
        empty_to_null("category_code").alias("category_code"),
        "brand", "price",
        long_or_null("user_id").alias("user_id"),
        empty_to_null("user_session").alias("user_session"),
    )
