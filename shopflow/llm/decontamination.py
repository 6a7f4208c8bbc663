"""Benchmark passages in documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of ``window`` consecutive words (an item
with fewer is one window).  A document holds a window when all of the window's
word shingles stand in it, in order and without gaps, so:

1. One pass over the documents keeps only stretches whose shingles all occur
   somewhere in the benchmark.  The pass tests a bit table of fixed size that
   holds the benchmark's shingles; a needless bit costs time, never a result.
2. The shingles are ordered by how rare they are in those stretches.  Because
   every shingle of a window must occur, its rarest one is the whole prefix
   that has to be joined.
3. A joined pair is held against the stretch's bounds, and then all shingles of
   the window are compared at their places.

The benchmark is never broadcast by order, only where Spark finds it small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.texts import LETTER_WORDS, map_texts, shingle_hashes, text_slices, word_hashes
from shopflow.operators.joins import null_safe_join
from shopflow.sources.staging import staged

WINDOW_WORDS = 13
#: Words of a shingle; shorter windows are one shingle of their own length.
SHINGLE_WORDS = 4
#: The bit table's size as a power of two: one megabyte.
TABLE_BITS = 23
#: Window starts that one row of a stretch answers for.
STRETCH_STARTS = 48


def _rows_of_words(texts: pa.Array) -> Iterator[np.ndarray]:
    for low, high, data, bounds in text_slices(texts):
        words, ends = word_hashes(data, bounds, LETTER_WORDS)
        for i in range(high - low):
            yield words[ends[i]:ends[i + 1]]


def benchmark_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, size, width, shingles) of each window; ``width`` is the words of a shingle."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, words in zip(batch.column(0).to_pylist(), _rows_of_words(batch.column(1))):
                size = min(window, len(words))
                width = min(SHINGLE_WORDS, size)
                shingles = shingle_hashes(words, width).view(np.int64) if size else []
                rows += [(item, size, width, shingles[at:at + size - width + 1])
                         for at in range(len(words) - size + 1 if size else 0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32()),
                 pa.array([r[2] for r in rows], pa.int32()), pa.array([r[3] for r in rows], pa.list_(pa.int64()))],
                ["item_id", "size", "width", "shingles"])

    return map_texts(items.select(F.col("item_id").cast("string"), "text"), cut,
                     "item_id string, size int, width int, shingles array<long>").distinct()


def _bit_table(windows: DataFrame) -> np.ndarray:
    """One bit for each slot that a benchmark shingle falls in."""
    slot = F.shiftrightunsigned("shingle", 64 - TABLE_BITS)
    parts = (windows.select(F.explode("shingles").alias("shingle"))
             .groupBy(F.shiftright(slot, 5).alias("part"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(shingle, {64 - TABLE_BITS}) % 32 AS INT))"))
                  .alias("bits"))).toArrow()  # at most 2 ** (TABLE_BITS - 5) rows
    table = np.zeros(2 ** (TABLE_BITS - 5), np.uint32)
    table[parts["part"].to_numpy()] = parts["bits"].to_numpy().astype(np.uint32)
    return table


def _stretches(documents: DataFrame, table: np.ndarray, shapes: dict[int, tuple[int, int]]) -> DataFrame:
    """A row with ``n_words`` for each document, and rows of its stretches of benchmark shingles.

    ``shapes`` has, by shingle width, the fewest and the most shingles of a window.
    """
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            ids, counts, widths, firsts, kept = [], [], [], [], []
            for doc, words in zip(batch.column(0).to_pylist(), _rows_of_words(batch.column(1))):
                ids.append(doc)
                counts.append(len(words))
                widths.append(None)
                firsts.append(None)
                kept.append(None)
                for width, (fewest, most) in shapes.items():
                    shingles = shingle_hashes(words, width)
                    slots = (shingles >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
                    known = np.concatenate(([0], (bits[slots >> 5] >> (slots & 31).astype(np.uint32)) & 1, [0]))
                    edges = np.flatnonzero(np.diff(known.astype(np.int8)))
                    for begin, end in edges.reshape(-1, 2):
                        for first in range(begin, end - fewest + 1, STRETCH_STARTS):
                            ids.append(doc)
                            counts.append(None)
                            widths.append(width)
                            firsts.append(first)
                            kept.append(shingles[first:min(end, first + STRETCH_STARTS + most - 1)].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(widths, pa.int32()),
                 pa.array(firsts, pa.int64()), pa.array(kept, pa.list_(pa.int64()))],
                ["doc_id", "n_words", "width", "first", "stretch"])

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), scan,
                     "doc_id long, n_words long, width int, first long, stretch array<long>")


def benchmark_overlaps(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): n_words, n_hit and item_ids.

    ``n_hit`` counts the document's words that lie inside an occurrence of a
    window of ``items`` (item_id, text); ``item_ids`` lists, sorted as strings,
    the items with such a window.  Words are runs of ASCII letters, digits and
    characters beyond ASCII, with A-Z taken as a-z.  Null texts have no words.
    Items without words match nothing; rows of one doc_id share their hits.
    """
    windows = staged(benchmark_windows(items, window), "benchmark-windows")
    count = F.size("shingles")
    shapes = {r["width"]: (r["fewest"], r["most"]) for r in
              windows.groupBy("width").agg(F.min(count).alias("fewest"), F.max(count).alias("most")).collect()}
    scanned = staged(_stretches(documents, _bit_table(windows), shapes), "benchmark-stretches")

    entries = scanned.where("stretch IS NOT NULL").select(
        "doc_id", "width", "first", "stretch", F.posexplode("stretch").alias("at", "shingle"))
    rarity = entries.groupBy("width", "shingle").agg(F.count("*").alias("seen"))
    patterns = windows.select("size", "width", "shingles").distinct()
    prefixes = (patterns.select("*", F.posexplode("shingles").alias("offset", "shingle"))
                .join(rarity, ["width", "shingle"])
                .groupBy("size", "width", "shingles")
                .agg(F.min(F.struct("seen", "shingle", "offset")).alias("rarest"))
                .select("size", "width", "shingles", "rarest.shingle", "rarest.offset"))
    begin = F.col("at") - F.col("offset")
    places = F.slice("stretch", F.greatest(begin, F.lit(0)) + 1, F.size("shingles"))
    found = (entries.join(prefixes, ["width", "shingle"])
             .where((begin >= 0) & (begin < STRETCH_STARTS) & (places == F.col("shingles")))
             .select("doc_id", (F.col("first") + begin).alias("start"), "size", "shingles"))
    found = staged(found, "benchmark-occurrences")

    end = F.col("start") + F.col("size")
    before = Window.partitionBy("doc_id").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    hits = (found.select("doc_id", "start", "size").distinct().select("doc_id", covered.alias("new"))
            .groupBy("doc_id").agg(F.sum("new").alias("n_hit")))
    named = (found.select("doc_id", "size", "shingles").distinct()
             .join(windows.select("item_id", "size", "shingles"), ["size", "shingles"])
             .groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    rows = scanned.where("stretch IS NULL").select("doc_id", "n_words")
    return (null_safe_join(rows, null_safe_join(hits, named, ["doc_id"], "left"), ["doc_id"], "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def is_contaminated() -> F.Column:
    """At least a twentieth of the words are benchmark text."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlaps_from_tables(spark, tables_dir: str) -> DataFrame:
    """Benchmark overlap of every document, with a digest of the items found in it."""
    overlaps = benchmark_overlaps(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                  spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return overlaps.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                           F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                           is_contaminated().alias("contaminated"))
