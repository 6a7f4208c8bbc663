"""Rendering and writing reports as headerless text lines.

Formats, one line per result row, no quoting:

- views:     ``product_id,view_count``, by product_id
- average:   ``brand,avg_price``
- extremes:  ``brand,price<TAB>product_id``, the min line before the max line
- stddev:    ``brand,stddev_price``, a null deviation printed as ``NaN``
- median:    ``brand,median_price``

Brand reports are ordered by the brand's UTF-8 bytes (Spark's binary string
order), a null brand first and written empty.  Doubles print in the JVM's
``Double.toString`` layout with shortest round-trip digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text_format import double_text
from shopflow.operators.ordering import with_line_numbers

REPORT_KINDS = ("views", "average", "extremes", "stddev", "median")


def _brand_text() -> Column:
    return F.coalesce(F.col("brand"), F.lit(""))


def report_text(report: DataFrame, kind: str) -> tuple[DataFrame, list[Column]]:
    """The text of each report row and the columns giving file order."""
    if kind == "views":
        text = F.concat_ws(",", F.col("product_id").cast("string"),
                           F.col("view_count").cast("string"))
        order = [F.col("product_id").asc()]
    elif kind == "average":
        text = F.concat(_brand_text(), F.lit(","), double_text("avg_price"))
        order = [F.col("brand").asc_nulls_first()]
    elif kind == "extremes":
        text = F.concat(_brand_text(), F.lit(","), double_text("price"), F.lit("\t"),
                        F.col("product_id").cast("string"))
        # 'min' sorts after 'max', so descending puts the min line first.
        order = [F.col("brand").asc_nulls_first(), F.col("kind").desc()]
    elif kind == "stddev":
        text = F.concat(_brand_text(), F.lit(","), double_text("stddev_price", "NaN"))
        order = [F.col("brand").asc_nulls_first()]
    elif kind == "median":
        text = F.concat(_brand_text(), F.lit(","), double_text("median_price"))
        order = [F.col("brand").asc_nulls_first()]
    else:
        raise ValueError(f"unknown report {kind!r}; expected one of {REPORT_KINDS}")
    sort_cols = [o for o in report.columns if o in ("product_id", "brand", "kind")]
    return report.select(*sort_cols, text.alias("text")), order


def numbered_report_lines(report: DataFrame, kind: str) -> DataFrame:
    """(line_no, text) in file order, numbered from 1."""
    lines, order = report_text(report, kind)
    return with_line_numbers(lines, order).select("line_no", "text")


def write_report_text(report: DataFrame, kind: str, path: str) -> None:
    """Write the report's lines under ``path``; fails if ``path`` already exists.

    The range-sorted partitions become part files in order, so reading the
    part files by name gives the lines in report order.
    """
    lines, order = report_text(report, kind)
    lines.orderBy(*order).select("text").write.mode("errorifexists").text(path)
