"""Queries over the raw log lines: statuses, fields, typed events, counts, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.session import fresh_subdir
from shopflow.sources import landing, log_lines
from shopflow.sources.tables import read_log_lines


def line_status_classification_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with its field count and first defect (or 'ok')."""
    return log_lines.line_status(read_log_lines(spark, tables_dir))


def event_log_scan_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line split into the nine text fields plus its field count."""
    return log_lines.scan_event_log(read_log_lines(spark, tables_dir))


def typed_event_projection_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable lines as typed events (int product id, finite double price or null)."""
    return log_lines.typed_events(read_log_lines(spark, tables_dir))


def invalid_record_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of line status counts over all raw lines."""
    return log_lines.invalid_record_summary(read_log_lines(spark, tables_dir))


def bad_line_quarantine_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines no report can use, with their reason (not written anywhere)."""
    return log_lines.quarantine_lines(read_log_lines(spark, tables_dir))


# DuckDB statements over the raw line table.  They split lines the same way:
# trailing commas removed, then every comma splits.  LINE_CLASSIFICATION_CTE
# ends in relation k: the pieces p, field_count, trimmed id and price text, status.
LINE_CLASSIFICATION_CTE = """
WITH s AS (
  SELECT source_file, line_no, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS p
  FROM shop_log_lines
), c AS (
  SELECT *, CAST(len(p) AS INTEGER) AS field_count,
         trim(p[3], ' ') AS pid_text, trim(p[7], ' ') AS price_text
  FROM s
), k AS (
  SELECT *,
    CASE WHEN field_count <> 9 THEN 'bad_field_count'
         WHEN NOT regexp_full_match(pid_text, '[+-]?[0-9]+')
              OR TRY_CAST(pid_text AS INTEGER) IS NULL THEN 'bad_product_id'
         WHEN NOT regexp_full_match(price_text, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
              OR TRY_CAST(price_text AS DOUBLE) IS NULL
              OR NOT isfinite(TRY_CAST(price_text AS DOUBLE)) THEN 'bad_price'
         ELSE 'ok' END AS status
  FROM c
)
"""

LINE_STATUS_SQL = LINE_CLASSIFICATION_CTE + """
SELECT source_file, line_no, field_count, status FROM k
"""

EVENT_LOG_SCAN_SQL = """
WITH s AS (
  SELECT source_file, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS p
  FROM shop_log_lines
)
SELECT source_file, line_no,
       p[1] AS event_time, p[2] AS event_type, p[3] AS product_id, p[4] AS category_id,
       p[5] AS category_code, p[6] AS brand, p[7] AS price, p[8] AS user_id,
       p[9] AS user_session, CAST(len(p) AS INTEGER) AS field_count
FROM s
"""

TYPED_EVENT_PROJECTION_SQL = LINE_CLASSIFICATION_CTE + """
SELECT source_file, line_no, p[1] AS event_time, p[2] AS event_type,
       CAST(pid_text AS INTEGER) AS product_id, p[4] AS category_id, p[5] AS category_code,
       p[6] AS brand,
       CASE WHEN status = 'ok' THEN CAST(price_text AS DOUBLE) END AS price,
       p[8] AS user_id, p[9] AS user_session, status
FROM k WHERE status IN ('ok', 'bad_price')
"""

INVALID_RECORD_SUMMARY_SQL = LINE_CLASSIFICATION_CTE + """
SELECT CAST(count(*) FILTER (WHERE status = 'bad_field_count') AS BIGINT) AS invalid_record_count,
       CAST(count(*) FILTER (WHERE status = 'bad_product_id') AS BIGINT) AS bad_product_id_count,
       CAST(count(*) FILTER (WHERE status = 'bad_price') AS BIGINT) AS bad_price_count,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS ok_count,
       CAST(count(*) AS BIGINT) AS total_count
FROM k
"""

BAD_LINE_QUARANTINE_SQL = LINE_CLASSIFICATION_CTE + """
SELECT source_file, line_no, line, status AS reason
FROM k WHERE status IN ('bad_field_count', 'bad_product_id')
"""


def event_log_landing_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw lines (files not landed before) and return the landed event table."""
    root = fresh_subdir(spark, "landing")
    landing.land_new_files(read_log_lines(spark, tables_dir), root)
    return landing.landed_table(spark, root)


EVENT_LOG_LANDING_SQL = LINE_CLASSIFICATION_CTE + """
SELECT source_file, line_no,
       CASE WHEN regexp_full_match(p[1], '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} UTC')
            THEN TRY_CAST(substr(p[1], 1, 19) || '+00' AS TIMESTAMPTZ) END AS event_time,
       CASE WHEN regexp_full_match(p[1], '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} UTC')
            THEN TRY_CAST(substr(p[1], 1, 10) AS DATE) END AS event_date,
       p[2] AS event_type, CAST(pid_text AS INTEGER) AS product_id,
       CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END
         AS category_id,
       nullif(p[5], '') AS category_code, p[6] AS brand,
       CASE WHEN status = 'ok' THEN CAST(price_text AS DOUBLE) END AS price,
       CASE WHEN regexp_full_match(p[8], '[+-]?[0-9]+') THEN TRY_CAST(p[8] AS BIGINT) END
         AS user_id,
       nullif(p[9], '') AS user_session
FROM k WHERE status IN ('ok', 'bad_price')
"""
