"""Passages that repeat themselves: words that recur with a fixed period.

A run is a stretch of words in which every word equals the one ``period`` words
before it.  It is as long as it can be, holds its period at least twice and has
``least`` words at least.  Loops of a broken template or of generated text look
like that.

Within a run, some stretch of ``least / 2`` words occurs twice.  A pass over the
hashed words leaves the parts of a text where that is so; a text without such
repeats is done.  On the parts that are left:

1. Suffix trees of the part and of its reversal tell in constant time how far two
   places agree to the right and to the left.
2. Every run holds a Lyndon word of its period, which is the longest one that
   begins at its place, for letters in rising or in falling order.  So the
   longest Lyndon words are the only candidates, two for each place.
3. A candidate is extended both ways as far as the text agrees with itself one
   period further on.

A task takes one text at a time.  The trees need about 500 bytes for each word of
the part that they cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.suffix_trees import Agreement, SuffixTree
from shopflow.llm.texts import SPACED_WORDS, map_texts, mix, shingle_hashes, text_slices, word_hashes

LEAST_WORDS = 12

_RUNS = "runs array<struct<start: long, length: long, period: long>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeating_parts(words: np.ndarray, bounds: np.ndarray, stretch: int) -> Iterator[tuple[int, int, int]]:
    """(text, first word, end word) of all parts that can hold a run, from the hashed words of several texts.

    Each word of such a part lies in a stretch of ``stretch`` words that the part holds twice.
    """
    grams = shingle_hashes(words, stretch)
    at = np.arange(len(grams))
    text = np.searchsorted(bounds, at, "right") - 1
    inside = at + stretch <= bounds[text + 1] if len(at) else np.zeros(0, bool)
    at, part = at[inside], text[inside]
    while len(at):
        keys = grams[at] + mix(part.astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        same = np.diff(keys[order]) == 0
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        settled = twice.all()
        at, text_of = at[twice], part[twice]
        # Stretches that overlap or touch make one part, unless a text ends between them.
        begins = np.ones(len(at), bool)
        begins[1:] = (np.diff(at) > stretch) | (np.diff(text_of) != 0)
        part = np.cumsum(begins)
        if settled:
            firsts = np.flatnonzero(begins)
            lasts = np.append(firsts[1:], len(at)) - 1
            texts = np.searchsorted(bounds, at[firsts], "right") - 1
            yield from zip(texts.tolist(), at[firsts].tolist(), (at[lasts] + stretch).tolist())
            return


def _next_smaller(ranks: np.ndarray) -> np.ndarray:
    """Per place but the last, which holds the least rank, the next place with a smaller one."""
    ranks = ranks.tolist()
    following = [*range(1, len(ranks) + 1)]
    for i in range(len(ranks) - 2, -1, -1):
        own, j = ranks[i], i + 1
        while ranks[j] > own:
            j = following[j]
        following[i] = j
    return np.array(following[:-1])


def runs_of(words: np.ndarray, least: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence, by start, then period."""
    letters = np.unique(words, return_inverse=True)[1] + 1
    size = len(letters)
    tree = SuffixTree(letters)
    walks = [tree.walk(), tree.walk(descending=True)]
    del tree
    onward, backward = Agreement(*walks[0]), Agreement(*SuffixTree(letters[::-1]).walk())
    place, found = np.arange(size), []
    for suffixes, _ in walks:
        ranks = np.empty(size + 1, np.int64)
        ranks[suffixes] = np.arange(size + 1)
        end = _next_smaller(ranks)
        start = place - backward(size - place, size - end)
        stop = end + np.where(end < size, onward(place, end), 0)
        long = stop - start >= np.maximum(least, 2 * (end - place))
        found.append(np.stack([start, stop - start, end - place], axis=1)[long])
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _without_repeats(text: bytes, runs: np.ndarray) -> bytes:
    words = text.split()
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = compress(words, (np.cumsum(change[:-1]) == 0).tolist())
    return b" ".join(words)


def periodic_runs(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): its runs and the text without their repeats.

    Words are what stands between ASCII white space, and compared exactly.
    ``runs`` lists (start, length, period) in words from 0, by start, then
    period.  ``collapsed`` holds the words joined by one space, but for those
    that lie in a run behind its first period.  A null or empty text has no runs
    and an empty ``collapsed``.  Repeated rows give repeated results; other
    columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [np.zeros((0, 3), np.int64)] * len(batch)
            for low, _, data, bounds in text_slices(batch.column(1)):
                words, ends = word_hashes(data, bounds, SPACED_WORDS, fold=False)
                for text, first, end in repeating_parts(words, ends, -(-least // 2)):
                    own = runs_of(words[first:end], least)
                    own[:, 0] += first - ends[text]
                    runs[low + text] = np.concatenate([runs[low + text], own])
            collapsed = [_without_repeats(text or b"", own)
                         for text, own in zip(batch.column(1).cast(pa.binary()).to_pylist(), runs)]
            offsets = np.cumsum([0, *map(len, runs)])
            columns = np.concatenate(runs).T if runs else np.zeros((3, 0), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
                     [pa.array(np.ascontiguousarray(c)) for c in columns], fields=list(_RUN))),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), find,
                     f"doc_id long, {_RUNS}, collapsed string")


def run_summaries(runs: DataFrame) -> DataFrame:
    """One row of figures and digests for each row of ``periodic_runs``; the longest run is described in full."""
    longest = F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"),
                       lambda best, run: F.when(best.isNull() | (run["length"] > best["length"]), run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda run: F.concat_ws(
        ",", run["start"], run["length"], run["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return (runs.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "longest.*", F.expr("1000 * longest.length div longest.period").alias(
                "exponent_milli"), "runs_sha256", "collapsed_sha256"))
