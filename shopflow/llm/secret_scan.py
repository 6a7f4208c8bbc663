"""Secrets in every version of every document, found once for each distinct content.

A *blob* is a text under its SHA-256.  A ledger in a shared folder records
which rule versions have scanned which blobs, and what they found:

* ``scans`` has a row for each scanned (blob, rule, version);
* ``findings`` has a row for each secret, with its place in the blob.

A run scans only pairs that the ledger lacks, however many paths or versions
carry the blob, and joins the findings back to all of them.  Findings are
written before the scans that produced them, so a run that stops in between is
repeated in full and the repeated findings count once.

All work is done by built-in functions.  ``split`` gives the text between the
matches and ``regexp_extract_all`` the matches; their lengths add up to places.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import fresh_subdir
from shopflow.sources.staging import staged


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``measured`` has ``least`` characters.

    Shorter matches are no secrets, but the search goes on behind them.  A new
    ``version`` makes the ledger scan every blob again for this rule.
    """

    kind: str
    pattern: str
    measured: int
    least: int
    version: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: For removal, a name whose value is too short may itself be the value of another one.
REMOVED = (Rule("assign", RULES[0].pattern.removesuffix("+)") + "{6,})", 2, 6, version=2), *RULES[1:])
#: What removal leaves in a secret's place.
MARK = "[secret]"

_SCANS = "blob string, kind string, version int"
_FINDINGS = "blob string, kind string, version int, start long, end long"


def _recorded(spark, path: str, schema: str) -> DataFrame:
    """A ledger table, empty before the first run."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _lengths(rule: Rule) -> Column:
    """For each match: the lengths of the text since the last one, of the match, and of its measured group."""
    pattern = F.lit(rule.pattern)
    return F.arrays_zip(
        F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.measured)), F.length).alias("measured"))


def _places(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The places of all rules' secrets, each text read and its patterns tried once."""
    found = F.array(*[
        F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), F.lit(r.least).alias("least"),
                 F.when(F.array_contains("kinds", r.kind) & F.col("text").rlike(r.pattern), _lengths(r)).alias("parts"))
        for r in rules])
    matches = (blobs.select("blob", F.explode(found).alias("rule")).select("blob", "rule.*")
               .where("parts IS NOT NULL")
               .select("blob", "kind", "version", "least", F.posexplode("parts").alias("at", "part"))
               .select("blob", "kind", "version", "least", "at", "part.*").where("size IS NOT NULL").distinct())
    passed = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("blob", "kind").orderBy("at"))
    return (matches.withColumn("end", passed.cast("long")).where("measured >= least")
            .select("blob", "kind", "version", (F.col("end") - F.col("size")).alias("start"), "end"))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of ``versions`` (path, text): path, blob and ``findings``, after bringing ``ledger`` up to date.

    ``findings`` lists (start, rank, end, kind) by start, then by the order of
    ``rules``, which ``rank`` gives.  A null text counts as empty.  The same path
    may come with many texts, and the same text under many paths.
    """
    spark = versions.sparkSession
    contents = versions.select("path", F.coalesce("text", F.lit("")).alias("text"))
    contents = contents.withColumn("blob", F.sha2("text", 256))
    paths = staged(contents.select("path", "blob"), "blob-paths")

    wanted = F.explode(F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"))
                                 for r in rules]))
    unseen = (paths.groupBy("blob").agg(F.min("path").alias("path"))
              .select("blob", "path", wanted.alias("rule")).select("blob", "path", "rule.*")
              .join(_recorded(spark, f"{ledger}/scans", _SCANS), ["blob", "kind", "version"], "left_anti"))
    unseen = staged(unseen, "unseen-blobs")
    todo = unseen.groupBy("blob", "path").agg(F.collect_set("kind").alias("kinds"))
    blobs = (contents.alias("c").join(todo.alias("t"), F.col("c.path").eqNullSafe(F.col("t.path"))
                                      & (F.col("c.blob") == F.col("t.blob")))
             .select("c.blob", "c.text", "t.kinds"))
    _places(blobs, rules).write.mode("append").parquet(f"{ledger}/findings")
    unseen.select("blob", "kind", "version").write.mode("append").parquet(f"{ledger}/scans")

    ranks = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    current = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.version)])
    known = (_recorded(spark, f"{ledger}/findings", _FINDINGS).where(current[F.col("kind")] == F.col("version"))
             .distinct().groupBy("blob")
             .agg(F.sort_array(F.collect_list(F.struct("start", ranks[F.col("kind")].alias("rank"), "end", "kind")))
                  .alias("findings")))
    none = F.array().cast(known.schema["findings"].dataType)
    return paths.join(known, "blob", "left").select("path", "blob", F.coalesce("findings", none).alias("findings"))


def without_secrets(text: Column) -> Column:
    """``text`` with the values of secrets replaced by MARK; names such as ``token =`` stay."""
    assigned = r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9+/_.=-]{6,}"""
    text = F.regexp_replace(text, assigned, f"$1{MARK}")
    return F.regexp_replace(text, r"AKIA[A-Z0-9]{16,}|[0-9a-f]{24,}", MARK)


def document_secrets(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``scan_versions`` for documents (doc_id, text)."""
    return scan_versions(documents.select(F.col("doc_id").alias("path"), "text"), ledger, rules).withColumnRenamed(
        "path", "doc_id")


def document_secrets_from_tables(spark, tables_dir: str) -> DataFrame:
    """The secrets in every document: counts by kind, all places, and a digest of them."""
    found = document_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"), fresh_subdir(spark, "secret-ledger"))
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    kinds = F.transform("findings", lambda f: f["kind"])
    counts = [F.size(F.filter(kinds, F.lit(r.kind).eqNullSafe)).cast("long").alias(f"n_{r.kind}") for r in RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
