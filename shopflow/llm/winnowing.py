"""Document fingerprints by winnowing.

Every run of ``GRAM`` bytes is hashed.  Of each ``WINDOW`` neighbouring hashes
the least is chosen, the rightmost of equal ones, and kept with its position.
Two texts that share GRAM + WINDOW - 1 bytes in a row therefore share a chosen
hash, wherever the passage stands, and no run shorter than GRAM can match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopflow.llm.texts import map_texts, mix

#: Both are powers of two, so hashes and minima are built by doubling.
GRAM, WINDOW = 16, 32

_BASE = 0x9E3779B97F4A7C15


def winnow(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The chosen hashes and their byte positions; a text under GRAM bytes is one run, an empty one has none."""
    hashes = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    width, factor = 1, _BASE
    while width < GRAM and len(hashes) > width:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = width * 2, factor * factor % 2**64
    if width < GRAM:  # too short: the whole text is one run
        hashes = np.array([int.from_bytes(text, "little") % (2**64 - 59)][:len(text)], np.uint64)
    hashes = mix(hashes)
    least, place, width = hashes, np.arange(len(hashes)), 1
    while width < WINDOW and len(least) > width:
        right = least[width:] <= least[:-width]
        least = np.where(right, least[width:], least[:-width])
        place = np.where(right, place[width:], place[:-width])
        width *= 2
    if width < WINDOW and len(least) > 1:  # fewer hashes than a window: all of them are one
        place = place[[len(least) - 1 - int(np.argmin(least[::-1]))]]
    place = np.unique(place)
    return hashes[place], place


def fingerprint_text(hashes: np.ndarray, places: np.ndarray) -> str:
    """Ten hexadecimal digits for each choice: 32 bits of its hash, and its distance from the last one."""
    rows = np.empty((len(hashes), 5), np.uint8)
    rows[:, :4] = (hashes >> np.uint64(32)).astype(">u4").view(np.uint8).reshape(-1, 4)
    rows[:, 4] = np.diff(places, prepend=0)
    return rows.tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of distinct chosen hashes that two texts have in common, from 0 to 1; 1 for two empty texts."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) + len(b):
        return 1.0
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b))


def compare_fingerprints(rows: DataFrame, key: str, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprint ``text`` of each row and measure how like it the texts in other columns are.

    ``others`` names those columns, by the name to return them under.  The result
    has the ``key``, ``fingerprint``, and for each other text ``<name>_fingerprint``
    and ``near_<name>``.  A null text counts as empty.
    """
    names = list(others)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, near = [], []
            for values in zip(*batch.columns[1:]):
                chosen = [winnow((v.as_py() or "").encode()) for v in values]
                prints.append([fingerprint_text(*c) for c in chosen])
                near.append([likeness(chosen[0][0], c[0]) for c in chosen[1:]])
            columns = [batch.column(0)]
            columns += [pa.array([p[i] for p in prints], pa.string()) for i in range(len(names) + 1)]
            columns += [pa.array([n[i] for n in near], pa.float64()) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays(columns, labels)

    labels = [key, "fingerprint", *(f"{n}_fingerprint" for n in names), *(f"near_{n}" for n in names)]
    kinds = [rows.schema[key].dataType.simpleString(), *["string"] * (len(names) + 1), *["double"] * len(names)]
    return map_texts(rows.select(key, text, *others.values()), compare, ", ".join(map(" ".join, zip(labels, kinds))))


def document_fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id and fingerprint of each row of ``documents`` (doc_id, text)."""
    return compare_fingerprints(documents, "doc_id", "text", {})
