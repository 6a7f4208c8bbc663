"""A ledger of applied batches, kept as a small table next to the data it guards.

Incremental jobs write a batch's data first (to a folder or partitions named
after the batch, overwritten on a retry) and record the batch in the ledger
last.  Readers and restarts trust only recorded batches, so a job that stops
between the two steps redoes that batch, and a replayed batch that is already
recorded is skipped.  Everything goes through Spark's file sources, so the
ledger lives on whatever shared storage the data uses.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.staging import is_missing

LEDGER_SCHEMA = "batch string, detail string, recorded_at timestamp"


class BatchLedger:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def entries(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).json(self.path)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def applied(self) -> list[str]:
        """The recorded batch keys, sorted (a short list: one entry per batch)."""
        return sorted({r.batch for r in self.entries().select("batch").distinct().collect()})

    def record(self, batch: str, detail: str = "") -> None:
        row = self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(detail).alias("detail"),
                                         F.current_timestamp().alias("recorded_at"))
        row.write.mode("append").json(self.path)
