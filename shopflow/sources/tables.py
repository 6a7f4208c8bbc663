"""Readers for the shop tables.

Each table is one Parquet dataset below a tables folder.  Readers return the
full relation; callers select columns and filter, and Catalyst pushes both
into the Parquet scan (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed event table ``shop_events``."""
    return read_table(spark, tables_dir, "shop_events")


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log lines table ``shop_log_lines`` (source_file, line_no, line)."""
    return read_table(spark, tables_dir, "shop_log_lines")


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product catalog ``product_catalog``."""
    return read_table(spark, tables_dir, "product_catalog")


def read_raw_log_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read every text file below ``path`` as (source_file, line).

    Lines are split on ``\\n`` only, so a trailing carriage return stays part of
    the line, as the log format defines.  The text source splits large files
    across tasks, so a folder of any size is read in parallel.
    """
    return (spark.read.option("recursiveFileLookup", "true")
            .option("lineSep", "\n")
            .text(path)
            .select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")))


def numbered_file_lines(files: DataFrame) -> DataFrame:
    """(source_file, line_no, line) from rows of (source_file, whole file text).

    Lines end at ``\n``; a final line break does not start an extra line, and a
    carriage return stays part of its line.
    """
    text = F.col("value")
    body = F.when(text.endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(text)
    return (files.select("source_file", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"))
            .select("source_file", (F.col("pos") + 1).cast("long").alias("line_no"), "line"))


def read_raw_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Every text file below ``path`` as numbered lines (source_file, line_no, line).

    Each file is read whole (one task per file) so its lines can be numbered;
    delivered log files are small (tens of thousands of lines), and large
    folders still spread over many tasks, one per file.
    """
    files = (spark.read.option("recursiveFileLookup", "true")
             .text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("source_file"), "value"))
    return numbered_file_lines(files)
