"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What a line looks like, and what its neighbours look
like, speaks for either; so does the label of the line before it.  The
forward-backward algorithm turns that into the probability that each line is
good.  A document's quality is the mean of these, weighted by the lines' lengths
and scaled so that it is the probability of a good label.

Labels are known for documents, not for lines.  Training therefore starts from
lines that carry their document's label, finds the lines of bad documents that
look like those of good ones, and trains the chain on the lines' own labels.

The model is fitted by the driver on a sample whose size has a fixed bound;
scoring runs over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.texts import SPACED_WORDS, map_texts, text_slices, word_hashes
from shopflow.sources.staging import staged

#: Labelled documents that a model is fitted on at most, those with the least hashed ids.
TRAINING_DOCUMENTS = 4000
#: Lines that these have together at most.  Documents are taken whole or not at all.
TRAINING_LINES = 200_000
#: From this score on a document is predicted to be good.
GOOD_SCORE = 0.3


def _bytes(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: What the bytes of a line are counted by.
_BYTE_KINDS = (
    _bytes((0x41, 0x5A)),  # capitals
    _bytes((0x61, 0x7A), (0x80, 0xFF)),  # other letters
    _bytes((0x30, 0x39)),  # digits
    _bytes((0x2C, 0x2C), (0x2E, 0x2E)),  # commas and full stops
    _bytes((0x21, 0x2B), (0x2D, 0x2D), (0x2F, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)),  # other marks
)
_OWN_FEATURES = 2 * len(_BYTE_KINDS) + 6
FEATURES = 1 + 3 * _OWN_FEATURES


@dataclass(frozen=True)
class LineModel:
    """Weights of the line features, log-potentials of label pairs, and the scale of the document score."""

    weights: np.ndarray
    pairs: np.ndarray
    scale: tuple[float, float]


def _lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of lines that hold a word, and each text's bounds among them.

    A text without such lines has one empty line.
    """
    starts = np.union1d(np.flatnonzero(data == 0x0A) + 1, bounds[:-1])
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[:len(starts)]
    ends = ends - (data[ends - 1] == 0x0A)
    filled = np.concatenate(([0], np.cumsum(SPACED_WORDS[data])))
    used = filled[ends] > filled[starts]
    starts, ends = starts[used], ends[used]
    firsts = np.searchsorted(starts, bounds)
    bare = np.flatnonzero(np.diff(firsts) == 0)
    starts, ends = np.insert(starts, firsts[bare], bounds[bare]), np.insert(ends, firsts[bare], bounds[bare])
    return starts, ends, firsts + np.searchsorted(bare, np.arange(len(bounds)))


def line_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line with those of its neighbours, line lengths, and texts' bounds among the lines."""
    starts, ends, firsts = _lines(data, bounds)
    size = (ends - starts).astype(float)
    own = np.zeros((len(starts), _OWN_FEATURES))
    for k, kind in enumerate(_BYTE_KINDS):
        running = np.concatenate(([0], np.cumsum(kind[data])))
        own[:, k] = (running[ends] - running[starts]) / np.maximum(size, 1)
    own[:, len(_BYTE_KINDS):2 * len(_BYTE_KINDS)] = np.sqrt(own[:, :len(_BYTE_KINDS)])

    inside = SPACED_WORDS[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[bounds[:-1][bounds[:-1] < len(data)]] = inside[bounds[:-1][bounds[:-1] < len(data)]]
    at = np.flatnonzero(begins)
    words, _ = word_hashes(data, bounds, SPACED_WORDS)
    low, high = np.searchsorted(at, starts), np.searchsorted(at, ends)
    count = np.maximum(high - low, 1)
    for k, back in enumerate((1, 2)):
        same = np.zeros(len(words) + 1, np.int64)
        same[back + 1:] = np.cumsum(words[back:] == words[:-back]) if len(words) > back else 0
        after = np.minimum(low + back, high)
        own[:, -6 + k] = (same[high] - same[after]) / count
    own[:, -4] = size / count / 10
    own[:, -3] = np.log1p(size) / 5
    own[:, -2] = np.log1p(high - low) / 5
    own[:, -1] = size == 0

    last = np.zeros(len(starts) + 1, bool)
    last[firsts] = True
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[last[:-1]] = after[last[1:]] = 0
    return np.hstack([np.ones((len(own), 1)), own, before, after]), size, firsts


def line_marginals(scores: np.ndarray, pairs: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each line is good, and the expected number of each pair of labels.

    ``scores`` has each line's log-odds by itself, ``pairs`` the log-potential of
    (label before, label), and ``firsts`` the bounds of the chains.
    """
    lengths = np.diff(firsts)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = firsts[:-1][order], lengths[order]
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths, -np.arange(longest), "left")  # chains with more than so many lines
    odds = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    own, step = np.stack([1 - odds, odds], axis=1), np.exp(pairs)
    forward, backward = np.ones_like(own), np.ones_like(own)
    for t in range(longest):
        at = begins[:active[t]] + t
        reached = own[at] if t == 0 else own[at] * (forward[at - 1] @ step)
        forward[at] = reached / reached.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(longest - 2, -1, -1):
        at = begins[:active[t + 1]] + t
        ahead = own[at + 1] * backward[at + 1]
        both = forward[at][:, :, None] * step * ahead[:, None, :]
        expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        reached = ahead @ step.T
        backward[at] = reached / reached.sum(axis=1, keepdims=True)
    joint = forward * backward
    return joint[:, 1] / joint.sum(axis=1), expected


def _fit_chain(features: np.ndarray, good: np.ndarray, firsts: np.ndarray, chained: bool,
               steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Weights and label-pair potentials of the greatest penalised likelihood, by Adam."""
    inner = np.ones(len(good), bool)
    inner[firsts[:-1]] = False
    observed = np.zeros((2, 2))
    follow = np.flatnonzero(inner)
    np.add.at(observed, (good[follow - 1], good[follow]), 1)
    values = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, pairs = values[:-4], values[-4:].reshape(2, 2)
        likely, expected = line_marginals(features @ weights, pairs, firsts)
        slope = np.append(features.T @ (good - likely), (observed - expected).ravel() * chained) / len(good)
        slope -= 1e-4 * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return values[:-4], values[-4:].reshape(2, 2)


def _document_means(likely: np.ndarray, size: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    weight = np.maximum(size, 1)
    return np.add.reduceat(likely * weight, firsts[:-1]) / np.add.reduceat(weight, firsts[:-1])


def _fit_scale(means: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic regression of document labels on their mean line quality."""
    inputs, values = np.stack([means, np.ones_like(means)], axis=1), np.zeros(2)
    for _ in range(50):
        likely = 1 / (1 + np.exp(-np.clip(inputs @ values, -30, 30)))
        slope = inputs.T @ (good - likely) - 0.01 * values
        values = values + np.linalg.solve((inputs.T * (likely * (1 - likely))) @ inputs + 0.01 * np.eye(2), slope)
    return float(values[0]), float(values[1])


def fit_line_model(labelled: DataFrame) -> LineModel:
    """Fit a model on ``labelled`` (doc_id, text, quality); the driver holds about 200 bytes for each line of it.

    ``quality`` is 1 for good documents and 0 for bad ones.  Without any row the
    model gives every document 0.5.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = batch.column(1).to_numpy()
            for low, high, data, bounds in text_slices(batch.column(0)):
                values, size, firsts = line_features(data, bounds)
                for i in range(high - low):
                    lines = slice(firsts[i], firsts[i + 1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([values[lines].astype("<f4").tobytes()], pa.binary()),
                         pa.array([size[lines].astype("<f4").tobytes()], pa.binary()),
                         pa.array([int(good[low + i])], pa.int32())], ["features", "size", "good"])

    rows = map_texts(labelled.select("text", F.col("quality").cast("int")), features,
                     "features binary, size binary, good int").toArrow().to_pylist()
    if not rows:
        return LineModel(np.zeros(FEATURES), np.zeros((2, 2)), (0.0, 0.0))
    values = np.concatenate([np.frombuffer(r["features"], "<f4") for r in rows]).reshape(-1, FEATURES).astype(float)
    sizes = [np.frombuffer(r["size"], "<f4") for r in rows]
    firsts = np.cumsum([0, *map(len, sizes)])
    labels = np.array([r["good"] for r in rows])

    good = np.repeat(labels, np.diff(firsts))
    weights, pairs = _fit_chain(values, good, firsts, chained=False)
    likely, _ = line_marginals(values @ weights, pairs, firsts)
    worst = np.repeat(np.minimum.reduceat(likely, firsts[:-1]), np.diff(firsts))
    good = np.where((good == 0) & (likely > 0.5) & (likely > worst), 1, good)
    weights, pairs = _fit_chain(values, good, firsts, chained=True)
    likely, _ = line_marginals(values @ weights, pairs, firsts)
    return LineModel(weights, pairs, _fit_scale(_document_means(likely, np.concatenate(sizes), firsts), labels))


def score_documents(documents: DataFrame, model: LineModel) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): score from 0 to 1, n_lines and n_bad_lines.

    Lines without a word do not count; a text without any, or null, is scored as
    one empty line.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, counts, bad = [], [], []
            for _, _, data, bounds in text_slices(batch.column(1)):
                values, size, firsts = line_features(data, bounds)
                likely, _ = line_marginals(values @ model.weights, model.pairs, firsts)
                slope, level = model.scale
                means = _document_means(likely, size, firsts)
                scores.append(1 / (1 + np.exp(-np.clip(slope * means + level, -30, 30))))
                counts.append(np.diff(firsts))
                bad.append(np.add.reduceat((likely < 0.5).astype(np.int64), firsts[:-1]))
            columns = [np.concatenate(x) if x else np.zeros(0) for x in (scores, counts, bad)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.float64()), pa.array(columns[1].astype(np.int64)),
                 pa.array(columns[2].astype(np.int64))], ["doc_id", "score", "n_lines", "n_bad_lines"])

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), score,
                     "doc_id long, score double, n_lines long, n_bad_lines long")


def is_held_out() -> Column:
    """A fifth of the documents, chosen by id, whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, quality) of a bounded sample of labelled documents that are not held out."""
    chosen = (labels.where(~is_held_out() & F.col("quality").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    texts = documents.select("doc_id", "text")
    lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    sizes = (texts.join(staged(chosen, "quality-labels"), "doc_id").groupBy("doc_id", "quality")
             .agg(F.sum(F.coalesce(lines, F.lit(1))).alias("lines")).where(F.col("lines") <= TRAINING_LINES))
    # One row for each chosen document.
    together = F.sum("lines").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    fitting = sizes.withColumn("together", together).where(F.col("together") <= TRAINING_LINES)
    return texts.join(staged(fitting.select("doc_id", "quality"), "training-labels"), "doc_id")


def document_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labels (doc_id, quality) that are not held out, and score all ``documents``.

    Repeated rows of ``documents`` give repeated results; other columns are ignored.
    """
    return (score_documents(documents, fit_line_model(training_documents(documents, labels)))
            .select("doc_id", is_held_out().alias("held_out"), "score",
                    (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"), "n_lines", "n_bad_lines"))


def document_quality_from_tables(spark, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return document_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                            spark.read.parquet(f"{tables_dir}/labels.parquet"))
