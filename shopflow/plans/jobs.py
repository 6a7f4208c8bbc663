"""File-to-file report jobs: raw log lines in, sorted text reports out.

A job classifies every line, writes the invalid-record counts next to the
report, computes one report for one brand (or ``all``) and writes it as
headerless text lines in report order.  An existing output folder is an
error, so a job never overwrites an earlier result.

A job reads its lines once: the five narrow columns the reports need are
classified in one pass and persisted, then the status counts and the report
are computed from them.  The (small) report result is written to the shared
working folder as well, so the caller gets its rows without another pass.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.plans import reports
from shopflow.plans.ingest import LINE_CLASSIFICATION_CTE
from shopflow.schemas import (
    ALL_BRANDS, STATUS_BAD_FIELD_COUNT, STATUS_BAD_PRICE, STATUS_BAD_PRODUCT_ID, STATUS_OK,
)
from shopflow.session import fresh_subdir
from shopflow.sources import log_lines
from shopflow.sources.report_text import REPORT_KINDS, numbered_report_lines, write_report_text
from shopflow.sources.staging import path_exists, staged
from shopflow.sources.tables import read_events, read_log_lines, read_raw_log_folder

# Result columns of each report as the jobs return them.
JOB_COLUMNS = {
    "views": ["product_id", "view_count"],
    "average": ["brand", "avg_price"],
    "extremes": ["brand", "kind", "price", "product_id"],
    "stddev": ["brand", "stddev_price"],
    "median": ["brand", "median_price"],
}

_COMPUTE = {
    "views": reports.product_view_counts,
    "average": reports.brand_avg_purchase_price,
    "extremes": reports.brand_price_extremes,
    "stddev": reports.brand_price_stddev,
    "median": reports.brand_price_median,
}


def classified_events(lines: DataFrame) -> DataFrame:
    """The columns every report and the status counts need, for every line."""
    typed = log_lines.classify_lines(lines, keep=())
    return typed.select(
        "status",
        F.get(F.col("__pieces"), 1).alias("event_type"),
        F.col("__product_id").alias("product_id"),
        F.get(F.col("__pieces"), 5).alias("brand"),
        F.col("__price").alias("price"),
    )


def status_counts(classified: DataFrame) -> DataFrame:
    """One row of line status counts over classified lines."""
    s = F.col("status")
    return classified.agg(
        F.count_if(s == STATUS_BAD_FIELD_COUNT).cast("long").alias("invalid_record_count"),
        F.count_if(s == STATUS_BAD_PRODUCT_ID).cast("long").alias("bad_product_id_count"),
        F.count_if(s == STATUS_BAD_PRICE).cast("long").alias("bad_price_count"),
        F.count_if(s == STATUS_OK).cast("long").alias("ok_count"),
        F.count(F.lit(1)).cast("long").alias("total_count"),
    )


def compute_report(classified: DataFrame, kind: str, brand: str = ALL_BRANDS) -> DataFrame:
    """One report over classified lines: views use 'ok' and 'bad_price' lines, the rest 'ok'."""
    if kind not in REPORT_KINDS:
        raise ValueError(f"unknown report {kind!r}; expected one of {REPORT_KINDS}")
    wanted = (STATUS_OK, STATUS_BAD_PRICE) if kind == "views" else (STATUS_OK,)
    events = classified.where(F.col("status").isin(*wanted))
    return _COMPUTE[kind](events, brand).select(*JOB_COLUMNS[kind])


def _require_new(spark: SparkSession, *paths: str) -> None:
    """Refuse to start when any output folder exists, before anything is written."""
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(f"output folder exists: {path}")


def write_status_counts(classified: DataFrame, path: str) -> None:
    """Write the one-row status counts as JSON; fails if ``path`` exists."""
    status_counts(classified).coalesce(1).write.mode("errorifexists").json(path)


def run_report_job(lines: DataFrame, kind: str, out_dir: str, brand: str = ALL_BRANDS,
                   counts_dir: str | None = None) -> DataFrame:
    """Write report ``kind`` for ``brand`` to ``out_dir`` and return its rows.

    The status counts go to ``counts_dir`` (default: ``out_dir`` plus
    ``.invalid_records``).
    """
    counts_dir = counts_dir or f"{out_dir}.invalid_records"
    _require_new(lines.sparkSession, out_dir, counts_dir)
    # The narrow classified projection feeds both the counts and the report,
    # so the raw lines are read once; lost blocks are recomputed from the lines.
    classified = classified_events(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_status_counts(classified, counts_dir)
        report = staged(compute_report(classified, kind, brand), f"{kind}-report-rows")
        write_report_text(report, kind, out_dir)
    finally:
        classified.unpersist()
    return report


def run_report_job_on_folder(spark: SparkSession, input_dir: str, kind: str, out_dir: str,
                             brand: str = ALL_BRANDS) -> DataFrame:
    """The report job over every text file below ``input_dir``."""
    return run_report_job(read_raw_log_folder(spark, input_dir), kind, out_dir, brand)


def run_all_reports(lines: DataFrame, out_root: str, brand: str = ALL_BRANDS) -> DataFrame:
    """All five reports and the status counts from one read of the lines.

    The narrow classified projection is persisted once and every report reads
    it; lost blocks are recomputed from the lines.  Writes ``out_root``/<report>
    and ``out_root``/invalid_records; fails if any of them exists.
    Returns (report, lines_written).
    """
    spark = lines.sparkSession
    _require_new(spark, f"{out_root}/invalid_records", *[f"{out_root}/{kind}" for kind in REPORT_KINDS])
    classified = classified_events(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_status_counts(classified, f"{out_root}/invalid_records")
        written = []
        for kind in REPORT_KINDS:
            path = f"{out_root}/{kind}"
            write_report_text(compute_report(classified, kind, brand), kind, path)
            written.append((kind, spark.read.text(path).count()))
    finally:
        classified.unpersist()
    return spark.createDataFrame(written, "report string, lines_written bigint")


# Adapters over a folder of tables: the raw lines come from shop_log_lines and
# outputs go to a fresh folder below the session's shared working folder.

def _job(spark: SparkSession, tables_dir: str, kind: str, brand: str) -> DataFrame:
    out_dir = fresh_subdir(spark, f"{kind}-report")
    return run_report_job(read_log_lines(spark, tables_dir), kind, out_dir, brand)


def view_count_report_job_from_tables(spark: SparkSession, tables_dir: str,
                                      brand: str = ALL_BRANDS) -> DataFrame:
    """Raw lines to the sorted text report of views per product; returns its rows."""
    return _job(spark, tables_dir, "views", brand)


def avg_purchase_price_report_job_from_tables(spark: SparkSession, tables_dir: str,
                                              brand: str = ALL_BRANDS) -> DataFrame:
    """Raw lines to the text report of the mean purchase price per brand; returns its rows."""
    return _job(spark, tables_dir, "average", brand)


def price_extremes_report_job_from_tables(spark: SparkSession, tables_dir: str,
                                          brand: str = ALL_BRANDS) -> DataFrame:
    """Raw lines to the text report of each brand's cheapest and dearest product; returns its rows."""
    return _job(spark, tables_dir, "extremes", brand)


def price_stddev_report_job_from_tables(spark: SparkSession, tables_dir: str,
                                        brand: str = ALL_BRANDS) -> DataFrame:
    """Raw lines to the text report of the sample price deviation per brand; returns its rows."""
    return _job(spark, tables_dir, "stddev", brand)


def price_median_report_job_from_tables(spark: SparkSession, tables_dir: str,
                                        brand: str = ALL_BRANDS) -> DataFrame:
    """Raw lines to the text report of the exact median price per brand; returns its rows."""
    return _job(spark, tables_dir, "median", brand)


def all_reports_job_from_tables(spark: SparkSession, tables_dir: str,
                                brand: str = ALL_BRANDS) -> DataFrame:
    """All five text reports and the status counts from one read of the raw lines; returns lines written per report."""
    return run_all_reports(read_log_lines(spark, tables_dir),
                           fresh_subdir(spark, "all-reports"), brand)


def report_text_lines_from_tables(spark: SparkSession, tables_dir: str, report: str = "views",
                                  brand: str = ALL_BRANDS) -> DataFrame:
    """A report over the landed table rendered as numbered text lines in file order."""
    events = read_events(spark, tables_dir)
    return numbered_report_lines(_COMPUTE[report](events, brand), report)


# DuckDB statements for the job results over the raw line table (brand 'all'),
# on top of the line classification statement of the ingest queries.
_TYPED_CTE = LINE_CLASSIFICATION_CTE + """
, t AS (
  SELECT p[2] AS event_type, TRY_CAST(pid_text AS INTEGER) AS product_id, p[6] AS brand,
         TRY_CAST(price_text AS DOUBLE) AS price, status
  FROM k
)
"""

VIEW_COUNT_REPORT_SQL = _TYPED_CTE + """
SELECT product_id, count(*) AS view_count FROM t
WHERE status IN ('ok', 'bad_price') AND event_type = 'view' GROUP BY product_id
"""

AVG_PURCHASE_PRICE_REPORT_SQL = _TYPED_CTE + """
SELECT brand, avg(price) AS avg_price FROM t
WHERE status = 'ok' AND event_type = 'purchase' GROUP BY brand
"""

PRICE_EXTREMES_REPORT_SQL = _TYPED_CTE + """
, p AS (SELECT brand, product_id, CASE WHEN price = 0 THEN 0.0 ELSE price END AS price
        FROM t WHERE status = 'ok')
SELECT brand, 'min' AS kind, min(price) AS price,
       arg_min(product_id, (price, product_id)) AS product_id FROM p GROUP BY brand
UNION ALL
SELECT brand, 'max' AS kind, max(price) AS price,
       arg_min(product_id, (-price, product_id)) AS product_id FROM p GROUP BY brand
"""

PRICE_STDDEV_REPORT_SQL = _TYPED_CTE + """
SELECT brand, stddev_samp(price) AS stddev_price FROM t WHERE status = 'ok' GROUP BY brand
"""

PRICE_MEDIAN_REPORT_SQL = _TYPED_CTE + """
SELECT brand, median(price) AS median_price FROM t WHERE status = 'ok' GROUP BY brand
"""
