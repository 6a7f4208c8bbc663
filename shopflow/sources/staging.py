"""Intermediate tables in the cluster's shared folder.

A table that several steps read is written once and read back.  The files
survive lost executors, and Spark knows their size, so it broadcasts such a
table in a join only when it is below the session's broadcast threshold.
"""

from __future__ import annotations

import gc

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shopflow.session import fresh_subdir


def staged(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written to a new folder of the shared working folder and read from there."""
    path = fresh_subdir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of steps whose results are written.

    Spark deletes them once the driver's garbage collector finds that no query needs
    them, which may be long after the next step needs the disk.
    """
    spark.range(1).count()  # the session holds on to its latest query until another one has run
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written to its path yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if is_missing(error):
            return False
        raise
    return True
