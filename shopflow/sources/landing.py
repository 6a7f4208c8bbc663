"""Landing raw log lines as a typed, date-partitioned event table with a quarantine.

Layout below a landing root:

``events/event_date=<d>/load_id=<l>/``   typed events (statuses 'ok' and 'bad_price')
``quarantine/load_id=<l>/``             unusable lines with reason and original text
``files/load_id=<l>/``                  the source files a load covered
``_loads/``                             ledger of committed loads

A load writes its partitions with dynamic partition overwrite, so a retried
load replaces its own partitions, then records itself in the ledger.
Readers keep committed loads only, so a load interrupted before its ledger
entry is invisible and its files are picked up again by the next run.  A
line therefore lands exactly once however often a run is stopped or repeated.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.schemas import LANDED_SCHEMA
from shopflow.sources import log_lines
from shopflow.sources.batch_ledger import BatchLedger
from shopflow.sources.staging import is_missing

LANDED_COLUMNS = [f.split()[0] for f in LANDED_SCHEMA.split(",")]
QUARANTINE_SCHEMA = "source_file string, line_no bigint, line string, reason string, load_id string"


def _ledger(spark: SparkSession, root: str) -> BatchLedger:
    return BatchLedger(spark, f"{root.rstrip('/')}/_loads")


def write_load(lines: DataFrame, root: str, load_id: str) -> None:
    """Land one load of lines under ``load_id`` and commit it."""
    root = root.rstrip("/")
    spark = lines.sparkSession
    # Rows of one date come together before the write, so a date gets few files; a date
    # with very many rows is split again.
    landed = log_lines.landed_events(lines).withColumn("load_id", F.lit(load_id)).hint("rebalance", F.col("event_date"))
    quarantined = log_lines.quarantine_lines(lines).withColumn("load_id", F.lit(load_id))
    files = lines.select("source_file").distinct().withColumn("load_id", F.lit(load_id))
    for table, rows, partitions in (("events", landed, ["event_date", "load_id"]),
                                    ("quarantine", quarantined, ["load_id"]), ("files", files, ["load_id"])):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).parquet(f"{root}/{table}"))
    _ledger(spark, root).record(load_id)


def _committed(spark: SparkSession, root: str, relative: str, schema: str) -> DataFrame:
    loads = _ledger(spark, root).entries().select(F.col("batch").alias("load_id")).distinct()
    try:
        table = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{relative}")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)
    return table.join(loads, "load_id", "left_semi")


def landed_table(spark: SparkSession, root: str) -> DataFrame:
    """The committed landed events (columns of the typed event table)."""
    schema = LANDED_SCHEMA + ", load_id string"
    return _committed(spark, root, "events", schema).select(*LANDED_COLUMNS)


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    """The committed quarantined lines."""
    return _committed(spark, root, "quarantine", QUARANTINE_SCHEMA).select(
        "source_file", "line_no", "line", "reason")


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return _committed(spark, root, "files", "source_file string, load_id string").select(
        "source_file")


def land_new_files(lines: DataFrame, root: str) -> str | None:
    """Land the lines of every source file not landed before; return the load id or None.

    Files already covered by a committed load are skipped, so rerunning after a
    complete run lands nothing and rerunning after a stop lands only the rest.
    """
    spark = lines.sparkSession
    new_lines = lines.join(landed_files(spark, root), "source_file", "left_anti")
    if new_lines.isEmpty():
        return None
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    load_id = f"load-{stamp}-{uuid.uuid4().hex[:8]}"
    write_load(new_lines, root, load_id)
    return load_id
