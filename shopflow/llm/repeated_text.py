"""Passages that an earlier document already holds, found with suffix arrays over shards of the corpus.

A byte is repeated when it lies in a run of ``length`` bytes that also stands in
a document with a smaller doc_id.

1. Winnowing marks places in every document so that two equal runs of ``length``
   bytes always carry the same mark at the same place.  Only marks that different
   texts share are followed up.
2. The bytes around a shared mark, which hold every run that it stands for, go to
   the shard of that mark.  Equal surroundings are one from here on: all documents
   but the first repeat them in full.
3. Different surroundings of one mark may still agree in part.  A suffix array by
   induced sorting puts their equal runs side by side, and common prefixes in text
   order tell where they begin.
4. A document's repeated stretches are joined and can be cut from its text.

A mark with more different surroundings than one task should hold is settled run
by run instead, spread over all tasks.  Copies of a whole text are settled first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.suffix_arrays import repeated_prefixes, suffix_array
from shopflow.llm.texts import map_texts, mix, text_slices
from shopflow.sources.staging import release_shuffles, staged

LENGTH = 50
#: Marks are chosen by the hashes of so many bytes.
GRAM = 19
#: Bytes of surroundings that one suffix array covers, about.
SHARD_BYTES = 2 << 20
#: Bytes of one mark's surroundings that a task holds at most.
HELD_BYTES = 16 << 20

_BASE = 0x9E3779B97F4A7C15
_SPANS = "doc_id long, start long, end long, run binary"


def _marks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of each mark in the texts of one slice: the rightmost least hash of each window."""
    count = len(data) - GRAM + 1
    if count < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    values, hashes = data.astype(np.uint64) + np.uint64(1), np.zeros(max(count, 0), np.uint64)
    for i in range(GRAM):
        hashes *= np.uint64(_BASE)
        hashes += values[i:i + count]
    hashes = mix(hashes)
    least, place, width, window = hashes, np.arange(count), 1, LENGTH - GRAM + 1
    while width < window:
        step = min(width, window - width)
        if len(least) <= step:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        right = least[step:] <= least[:-step]
        least, place = np.where(right, least[step:], least[:-step]), np.where(right, place[step:], place[:-step])
        width += step
    begins = np.arange(len(place))  # windows that reach into the next text don't count
    inside = bounds[np.searchsorted(bounds, begins, "right")] >= begins + LENGTH
    place = np.unique(place[inside])
    return hashes[place], place


def text_marks(documents: DataFrame) -> DataFrame:
    """(mark, doc_id, content, place): ``content`` is the same for equal texts."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, contents = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2).to_numpy()
            for low, _, data, bounds in text_slices(batch.column(1)):
                hashes, places = _marks(data, bounds)
                text = np.searchsorted(bounds, places, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(ids[low + text], pa.int64()),
                     pa.array(contents[low + text]), pa.array((places - bounds[text]).astype(np.int32))],
                    ["mark", "doc_id", "content", "place"])

    return map_texts(documents, mark, "mark long, doc_id long, content long, place int")


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(mark, run, doc_id, starts): the bytes around each shared mark, once for each document."""
    for batch in batches:
        found: dict[tuple[int, int, bytes], list[int]] = {}
        for doc, text, marks in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            data = text.as_py().encode()
            for mark in marks:
                start = max(0, mark["place"] - (LENGTH - GRAM))
                key = mark["mark"], doc, data[start:mark["place"] + LENGTH]
                found.setdefault(key, []).append(start)
        yield pa.RecordBatch.from_arrays(
            [pa.array([m for m, _, _ in found], pa.int64()), pa.array([r for _, _, r in found], pa.binary()),
             pa.array([d for _, d, _ in found], pa.int64()), pa.array(list(found.values()), pa.list_(pa.int64()))],
            ["mark", "run", "doc_id", "starts"])


def _settle(runs: list[tuple[bytes, int, list[int]]]) -> Iterator[tuple[int, int, int]]:
    """(doc_id, start, end) of what each run's document repeats from one with a smaller doc_id in ``runs``."""
    sizes = np.array([len(run) for run, _, _ in runs])
    text = np.frombuffer(b"".join(run + b"\0" for run, _, _ in runs), np.uint8).astype(np.uint16) + 1
    begins = np.cumsum(sizes + 1) - sizes - 1
    text[begins + sizes] = 0
    owner = np.repeat(np.arange(len(runs)), sizes + 1)
    order = suffix_array(text, LENGTH)
    fits = np.arange(len(text)) + LENGTH <= (begins + sizes)[owner]
    order = order[fits[order]]
    same = repeated_prefixes(text, order, LENGTH)[order]
    group = np.cumsum(~same) - 1
    docs = np.array([doc for _, doc, _ in runs], np.int64)[owner[order]]
    least = np.full(group[-1] + 1 if len(group) else 0, np.iinfo(np.int64).max)
    np.minimum.at(least, group, docs)
    repeated = np.sort(order[docs > least[group]])
    for part in np.split(repeated, np.flatnonzero(np.diff(repeated) > 1) + 1) if len(repeated) else []:
        # Neighbouring starts within one run are one stretch; a gap between runs is at least LENGTH wide.
        run = owner[part[0]]
        low, high = int(part[0] - begins[run]), int(part[-1] - begins[run]) + LENGTH
        for start in runs[run][2]:
            yield runs[run][1], start + low, start + high


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches from rows in the order of mark, run and doc_id.

    Runs of a mark that are too many to hold come back unsettled, with their bytes.
    """
    rows: list[tuple[int, int, int, bytes | None]] = []
    waiting: list[tuple[bytes, int, list[int]]] = []  # runs of finished marks
    own: list[tuple[bytes, int, list[int]]] = []  # different runs of the present mark
    mark, run, first, held, crowded, waiting_bytes = None, None, None, 0, False, 0

    def out() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * 4
        rows.clear()
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]),
                                           pa.array(columns[3], pa.binary())], ["doc_id", "start", "end", "run"])

    for batch in batches:
        for next_mark, next_run, doc, starts in zip(*(c.to_pylist() for c in batch.columns)):
            if next_mark != mark:
                if len(own) > 1 and not crowded:
                    waiting += own
                    waiting_bytes += held
                    if waiting_bytes >= SHARD_BYTES:
                        rows += [(*span, None) for span in _settle(waiting)]
                        waiting, waiting_bytes = [], 0
                mark, run, own, held, crowded = next_mark, None, [], 0, False
            if next_run == run:
                if first < doc:
                    rows += [(doc, start, start + len(run), None) for start in starts]
                continue
            run, first = next_run, doc
            if not crowded:
                own.append((run, doc, starts))
                held += len(run) + 100
                if held > HELD_BYTES:
                    rows += [(d, start, start + len(r), r) for r, d, all_starts in own for start in all_starts]
                    own, crowded = [], True
            else:
                rows += [(doc, start, start + len(run), run) for start in starts]
            if len(rows) > 50_000:
                yield out()
    if len(own) > 1:
        waiting += own
    if waiting:
        rows += [(*span, None) for span in _settle(waiting)]
    yield out()


def _run_by_run(crowded: DataFrame) -> DataFrame:
    """(doc_id, start, end) of repeated runs among unsettled surroundings, by grouping each single run."""
    runs = crowded.select("doc_id", "start", "run", F.explode(
        F.sequence(F.lit(0), F.length("run") - LENGTH)).alias("at"))
    runs = runs.select("doc_id", (F.col("start") + F.col("at")).alias("start"),
                       F.substring("run", F.col("at") + 1, F.lit(LENGTH)).alias("run"))
    first = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return (runs.join(first.select("run", "first"), "run").where("first < doc_id")
            .select("doc_id", "start", (F.col("start") + LENGTH).alias("end")))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, spans) of documents (doc_id, text) with repeated bytes.

    ``spans`` lists the (start, end) of the repeated stretches in the text's UTF-8
    bytes, joined where they meet.  What is repeated is judged on the texts as they
    are, not on what is left of earlier ones.  Null texts are empty.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sizes = documents.select("doc_id", F.sha2("text", 256).alias("hash"), F.octet_length("text").alias("size"))
    texts = staged(sizes.where(F.col("size") >= LENGTH), "text-hashes")
    copies = texts.join(texts.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                        .where("first < last").select("hash", "first"), "hash").where("first < doc_id")
    copies = staged(copies.select("doc_id", "size"), "text-copies")

    marks = text_marks(documents.select("doc_id", "text", F.xxhash64("text").alias("content")))
    same = Window.partitionBy("mark")
    shared = staged(
        marks.withColumn("least", F.min("content").over(same)).withColumn("most", F.max("content").over(same))
        .where("least < most").groupBy("doc_id").agg(F.collect_set(F.struct("mark", "place")).alias("marks"))
        .join(copies, "doc_id", "left_anti"), "shared-marks")
    del marks
    release_shuffles(documents.sparkSession)
    around = map_texts(documents.join(shared, "doc_id"), _surroundings,
                       "mark long, run binary, doc_id long, starts array<long>")
    found = staged(map_texts(around.repartition("mark").sortWithinPartitions("mark", "run", "doc_id"), _repeats, _SPANS),
                   "repeated-runs")
    del around
    release_shuffles(documents.sparkSession)
    spans = (found.where("run IS NULL").select("doc_id", "start", "end")
             .union(_run_by_run(found.where("run IS NOT NULL")))
             .union(copies.select("doc_id", F.lit(0).cast("long"), F.col("size").cast("long"))))

    before = Window.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    stretch = F.sum(F.when(F.col("start") <= F.col("reach"), 0).otherwise(1)).over(before)
    return (spans.distinct().withColumn("reach", reach).withColumn("stretch", stretch)
            .groupBy("doc_id", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))


def _cut(text: bytes, spans: list[dict] | None) -> bytes:
    left, at = [], 0
    for span in spans or []:
        left.append(text[at:span["start"]])
        at = span["end"]
    return b"".join([*left, text[at:]])


def without_repeated_text(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): ``spans``, null for none, and ``kept``, the bytes outside of them.

    A cut may part the bytes of one character, so ``kept`` is binary.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_cut((text.as_py() or "").encode(), spans)
                    for text, spans in zip(batch.column(1), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(kept, pa.binary())],
                                             ["doc_id", "spans", "kept"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        repeated_spans(documents), "doc_id", "left")
    return map_texts(rows, cut, "doc_id long, spans array<struct<start: long, end: long>>, kept binary")


def repeated_text_from_tables(spark, tables_dir: str) -> DataFrame:
    """How much of every document earlier ones already hold, and a digest of what is left."""
    rows = without_repeated_text(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    removed = F.aggregate(F.coalesce("spans", F.array().cast(rows.schema["spans"].dataType)), F.lit(0).cast("long"),
                          lambda total, span: total + span["end"] - span["start"])
    return rows.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                       F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
