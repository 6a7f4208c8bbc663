"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept.  Between stages the
documents lie as Parquet in the cluster's shared folder, so a lost executor
costs the tasks it was running, not the stages before.

Run it with ``spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.decontamination import benchmark_overlaps, is_contaminated
from shopflow.llm.language_id import document_languages
from shopflow.llm.near_duplicates import near_duplicates
from shopflow.llm.packing import pack_documents
from shopflow.llm.secret_scan import REMOVED, document_secrets, without_secrets
from shopflow.session import build_session, fresh_subdir
from shopflow.sources.staging import staged


def _without(docs: DataFrame, dropped: DataFrame, purpose: str) -> DataFrame:
    """``docs`` but for the doc_ids in ``dropped``; those are written first, so that Spark knows how few they are."""
    return docs.join(staged(dropped.select("doc_id"), purpose), "doc_id", "left_anti").select(*docs.columns)


def _once(docs: DataFrame) -> DataFrame:
    """``docs`` with one of the rows that agree in doc_id and text."""
    repeated = staged(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-documents")
    if repeated.isEmpty():
        return docs
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(
        docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def certain_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return _without(docs, document_languages(docs).where("NOT accepted"), "uncertain-languages")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, once if it was delivered repeatedly."""
    return _without(_once(docs), near_duplicates(docs).where("NOT kept"), "near-duplicates")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark text in at least a twentieth of their words."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, benchmark_overlaps(docs, items).where(is_contaminated()), "contaminated-documents")


def secrets_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents and replace the secrets in their texts."""
    found = staged(document_secrets(docs, fresh_subdir(spark, "secret-ledger"), REMOVED).where(F.size("findings") > 0)
                   .select(F.col("doc_id").alias("leaking")).distinct(), "leaking-documents")
    text = without_secrets(F.col("docs.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.alias("docs").join(found.alias("found"), F.col("docs.doc_id") == F.col("found.leaking"), "left").select(*[
        F.when(F.col("found.leaking").isNotNull(), changed[name]).otherwise(F.col(f"docs.{name}")).alias(name)
        if name in changed else F.col(f"docs.`{name}`") for name in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048; each piece of a document comes with its token ids."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("language", certain_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("secrets", secrets_removed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
