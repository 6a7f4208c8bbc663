"""Lines that many documents share, kept in one document only.

1. Each document's lines are keyed by 128-bit hashes; equal lines of a document
   are one row with all their places.
2. The rows are dealt out by ranges of hash and document and sorted that way, the
   largest doc_id first.  A task reads them as a stream: the first document of a
   hash keeps its lines, the others lose them as soon as a third one has come.  A
   hash of very many documents lies in several ranges, so it is worked on by as
   many tasks.
3. What a range cannot tell by itself, whether its first or last hash goes on
   next door, concerns a handful of documents a range and is settled by joining those.
4. The result is a bitmap of kept lines for each document that loses some, so no
   text is moved until someone applies it.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from hashlib import md5
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.texts import map_texts
from shopflow.sources.staging import staged

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3

_KEYS = "high long, low long, doc_id long, version long, places binary"


def _content() -> F.Column:
    """Tells apart rows that share a doc_id but not their text."""
    return F.crc32(F.coalesce("text", F.lit("")).cast("binary"))


def line_keys(documents: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Per document and key of at least ``least_chars``: the key's hash and the places of its lines."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows, places = [], [], []
            for row, text in enumerate(batch.column(2).cast(pa.binary()).to_pylist()):
                found = defaultdict(list)
                for place, line in enumerate((text or b"").split(b"\n")):
                    key = line.strip().lower()
                    if len(key) >= least_chars and (key.isascii() or len(key.decode()) >= least_chars):
                        found[md5(key, usedforsecurity=False).digest()].append(place)
                hashes += found
                rows += [row] * len(found)
                places += [np.array(p, np.int32).tobytes() for p in found.values()]
            halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            own = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()), own.column(0), own.column(1),
                 pa.array(places, pa.binary())], ["high", "low", "doc_id", "version", "places"])

    return map_texts(documents.select(F.col("doc_id").cast("long"), _content().alias("version"), "text"), keys, _KEYS)


def _stream(least_documents: int):
    """Reads sorted keys; gives the lines to drop, and with ``n_documents`` those that depend on the neighbouring ranges."""

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        key = doc = None
        held: list[tuple] = []  # rows of the key's first documents, while these are too few
        n, first_key, latest = 0, True, None

        def close(at_edge: bool) -> None:
            """Rows still held stay, unless the key may go on in the range before or after."""
            if at_edge:
                out.extend((*row, 0 if i else n) for i, row in enumerate(held))

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[:2] != key:
                    close(first_key)
                    first_key, key, doc, held, n = key is None, row[:2], None, [], 0
                elif row[:4] == latest:
                    continue  # a repeated row
                latest = row[:4]
                if row[2] != doc:
                    doc, n = row[2], n + 1
                    if n == least_documents:
                        out += [(*other, None) for other in held if other[2] != held[0][2]]
                        held = [other for other in held if other[2] == held[0][2]]
                if n < least_documents:
                    held.append(row)
                else:
                    out.append((*row, None))
            yield _rows(out)
            out.clear()
        close(True)
        yield _rows(out)

    return decide


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 4 + [pa.binary(), pa.int64()]
    columns = zip(*rows) if rows else [()] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["high", "low", "doc_id", "version", "places", "n_documents"])


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, kept = [], []
        for lists in batch.column(2).to_pylist():
            places = np.frombuffer(b"".join(lists), np.int32)
            keep = np.ones(int(places.max()) // 8 * 8 + 8, bool)
            keep[places] = False
            counts.append(len(places))
            kept.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                                          pa.array(kept, pa.binary())], ["doc_id", "version", "n_dropped", "kept"])


def repeated_line_bitmaps(documents: DataFrame, least_chars: int = LEAST_CHARS,
                          least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Per document that loses lines: their number and a bitmap of the lines that it keeps.

    Lines end at line feeds.  They are compared without ASCII white space at both
    ends and with A-Z taken as a-z.  A line of at least ``least_chars`` characters
    that stands in at least ``least_documents`` documents stays only in that with
    the largest doc_id, there as often as it stands.  ``kept`` has a bit for each
    line at least up to the last one lost, packed and compressed.  ``version`` is a
    checksum of the text: rows that share a doc_id count as one document, and each
    text gets its own bitmap.  Rows without a doc_id count for nothing.
    """
    keys = staged(line_keys(documents.where("doc_id IS NOT NULL"), least_chars), "line-keys")
    order = ["high", "low", F.desc("doc_id"), "version"]
    told = staged(keys.repartitionByRange("high", "low", F.desc("doc_id")).sortWithinPartitions(*order)
                  .mapInArrow(_stream(least_documents), f"{_KEYS}, n_documents long"), "repeated-lines")
    edges = told.where("n_documents IS NOT NULL")
    shared = (edges.groupBy("high", "low").agg(F.sum("n_documents").alias("n"), F.max("doc_id").alias("largest"))
              .where(F.col("n") >= least_documents).select("high", "low", "largest"))
    dropped = (told.where("n_documents IS NULL").select("doc_id", "version", "places")
               .union(edges.join(shared, ["high", "low"]).where("doc_id < largest").select("doc_id", "version", "places")))
    return (dropped.groupBy("doc_id", "version").agg(F.collect_list("places").alias("places"))
            .mapInArrow(_bitmaps, "doc_id long, version long, n_dropped long, kept binary"))


def without_repeated_lines(documents: DataFrame, least_chars: int = LEAST_CHARS,
                           least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): the text without lines kept elsewhere, n_lines before and n_dropped.

    See ``repeated_line_bitmaps`` for which lines go.  A null text counts as an
    empty one, which has one empty line.  Repeated rows give repeated results;
    other columns are ignored.
    """
    bitmaps = staged(repeated_line_bitmaps(documents, least_chars, least_documents), "kept-lines")
    rows = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                             _content().alias("version"))
            .join(bitmaps, ["doc_id", "version"], "left").select("doc_id", "text", "n_dropped", "kept"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines = [], []
            for text, kept in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(3).to_pylist()):
                lines.append(text.count(b"\n") + 1)
                if kept is not None:
                    keep = np.ones(lines[-1], np.uint8)
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(kept), np.uint8))[:lines[-1]]
                    keep[:len(bits)] = bits
                    text = b"\n".join(compress(text.split(b"\n"), keep.tolist()))
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()),
                 batch.column(2).fill_null(0)], ["doc_id", "text", "n_lines", "n_dropped"])

    return map_texts(rows, apply, "doc_id long, text string, n_lines long, n_dropped long")


def repeated_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses, and a digest of what it keeps."""
    kept = without_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
