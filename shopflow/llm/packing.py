"""Packing documents into fixed-length training sequences with the least slack.

1. Each document's tokens, closed by an end token, are cut into full sequences
   and one remainder.
2. Only the number of remainders of each length matters for the plan, at most
   ``capacity`` counters whatever the size of the corpus.  For one sequence after
   the other, subset sums over bit sets find the lengths that come closest to the
   capacity, starting from the longest remainder; tracing the sums back gives how
   many of each length go in.  The same choice is repeated as long as the counts
   last, so the plan has few entries.
3. The remainders of each length are numbered in parallel, and a remainder's
   number decides its sequence and its place there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.texts import map_texts
from shopflow.llm.tokens import END_ID, encoding, ranks_path, token_ids
from shopflow.sources.staging import staged

CAPACITY = 2048
#: Remainders of one length that are numbered by one task, about; fewer when they carry their ids.
NUMBERED_TOGETHER, NUMBERED_WITH_IDS = 50_000, 10_000


def _document_ids(text: str | None, encoder) -> np.ndarray:
    return np.array([*token_ids(text or "", encoder), END_ID], "<u4")


def token_pieces(documents: DataFrame, capacity: int = CAPACITY, ranks_file: str | None = None,
                 with_ids: bool = False) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens) of each piece that a document is cut into, and its ids if asked."""
    path = ranks_path(ranks_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(path)
        for batch in batches:
            rows, tokens = [], [np.zeros(0, "<u4")]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = _document_ids(text.as_py(), encoder)
                rows += [(doc, at, len(piece), zlib.crc32(piece.tobytes()), len(ids))
                         for at in range(0, len(ids), capacity) for piece in [ids[at:at + capacity]]]
                if with_ids:
                    tokens.append(ids)
            columns = [pa.array(x, pa.int64()) for x in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                bounds = np.cumsum([0, *(row[2] for row in rows)])
                columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                                        pa.array(np.concatenate(tokens).astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), cut,
                     "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
                     + ", ids array<int>" * with_ids)


def _fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length come closest to ``capacity``, the longest one included."""
    longest = max(counts)
    sums, steps = 1 << longest, []
    within = (1 << capacity + 1) - 1
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), (capacity - longest) // length)
        take = 1
        while left and not sums >> capacity:
            take = min(take, left)  # 1, 2, 4 ... of this length at once reach every number up to the count
            steps.append((length, take, sums))
            sums |= sums << length * take & within
            left, take = left - take, take * 2
        if sums >> capacity:
            break
    total, chosen = sums.bit_length() - 1, {longest: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """(length, first number, first sequence, pieces in a sequence, offset there) of each choice.

    ``counts`` has the number of pieces of each length.  Pieces of one length are
    numbered from 0; those from ``first number`` on fill sequences from
    ``first sequence`` on, so many side by side in each.
    """
    counts, used, sequence, plan = dict(counts), {}, 0, []
    while counts:
        chosen = _fullest(counts, capacity)
        times = min(counts[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            plan.append((length, used.get(length, 0), sequence, n, offset))
            used[length] = used.get(length, 0) + n * times
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
            offset += n * length
        sequence += times
    return sorted(plan)


def _numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``number``, which counts from 0 within each length, made by many tasks a length."""
    parts = 1 + pieces.count() // (NUMBERED_WITH_IDS if "ids" in pieces.columns else NUMBERED_TOGETHER)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy("length").orderBy("part")) - F.col("size")
    inside = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")) - 1
    return (pieces.withColumn("inside", inside)
            .join(sizes.select("length", "part", before.alias("before")), ["length", "part"])
            .withColumn("number", F.col("before") + F.col("inside")).drop("part", "inside", "before"))


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, ranks_file: str | None = None,
                   with_ids: bool = False) -> DataFrame:
    """Place every token of ``documents`` (doc_id, text) in a sequence of at most ``capacity`` tokens.

    Per piece: doc_id, start (its document's tokens before it), length, ids_crc32
    (of its ids as little-endian 32-bit integers), doc_tokens, sequence_id and
    offset (its place in the sequence); ``with_ids`` adds its token ids.  A null text is an
    empty document of one end token.  Repeated rows are packed as often as they come.
    """
    pieces = staged(token_pieces(documents, capacity, ranks_file, with_ids), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    plan = np.array(plan_sequences(counts, capacity), np.int64).reshape(-1, 5)
    shared = documents.sparkSession.sparkContext.broadcast(plan)
    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            _, first, sequence, side, offset = plan[np.searchsorted(keys, (length << 48) + number, "right") - 1].T
            turn, slot = np.divmod(number - first, side)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(sequence + turn), pa.array(offset + slot * length)],
                [*columns, "sequence_id", "offset"])

    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return map_texts(_numbered(pieces).select(*columns, "number"), place, f"{schema}, sequence_id long, offset long")


def sequence_ids(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of whole sequences, from what ``pack_documents`` returns ``with_ids``."""
    return packed.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])).alias("ids"))


def packed_documents_from_tables(spark, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
