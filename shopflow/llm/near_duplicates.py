"""Near-duplicate documents: MinHash signatures, banding, exact checks and connected components.

Two documents are linked when their sets of distinct word shingles have a
Jaccard similarity of at least ``similarity``.

1. One pass over the texts gives each document ``bands * rows`` minima of
   universal hashes over its shingles.  Documents with equal sets are one class
   from here on, so thousands of copies cost as much as one.
2. Documents whose ``rows`` minima of a band agree meet in a bucket.  Each
   member is paired with the bucket's least document, which settles nearly all.
3. A pair whose signatures agree too little to reach the similarity goes; the
   others are checked on the full shingle sets.
4. Links become components by alternating large-star and small-star steps.
5. Some buckets still hold several components, which another pair of members may
   link.  Their members are compared in blocks, first by signature and then by the
   full sets.  Only links that join two components leave a block.

With 48 bands of 6 minima, a pair at similarity 0.75 meets in some bucket with
a probability of 0.9999.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.texts import SPACED_WORDS, map_texts, mix, shingle_hashes, text_slices, word_hashes
from shopflow.session import shared_dir
from shopflow.sources.staging import staged

SHINGLE_WORDS = 5
SIMILARITY = 0.75
BANDS, ROWS = 48, 6
#: Members of a bucket which one task compares with as many others.
BLOCK_MEMBERS = 500
#: Signature bits kept for estimates, in 64-bit parts.
SKETCH_PARTS = 4

_SIGNATURES = "doc_id long, n_shingles long, set_key string, bands array<long>, sketch array<long>, minima binary"
_LONGS = pa.list_(pa.int64())


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for low, high, data, bounds in text_slices(texts):
        hashes, ends = word_hashes(data, bounds, SPACED_WORDS)
        for i in range(high - low):
            own = hashes[ends[i]:ends[i + 1]]
            yield np.unique(shingle_hashes(own, min(words, len(own)))) if len(own) else own


def _universal_minima(shingles: np.ndarray, factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    for at in range(0, len(values), 1024):
        np.minimum(least, (factors * values[at:at + 1024] + terms).min(axis=1), out=least)
    return least


def _lists(rows: list[np.ndarray]) -> pa.Array:
    bounds = np.cumsum([0, *map(len, rows)])
    values = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64), pa.int64()))


def minhash_signatures(documents: DataFrame, words: int = SHINGLE_WORDS, bands: int = BANDS,
                       rows: int = ROWS) -> DataFrame:
    """Per document: its number of distinct shingles, a key of the whole set, band keys and signature.

    ``minima`` has a byte of each minimum, ``sketch`` a bit.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(7)
        factors = random.integers(0, 2**32, (bands * rows, 1), dtype=np.uint32) | np.uint32(1)
        terms = random.integers(0, 2**32, (bands * rows, 1), dtype=np.uint32)
        weights = random.integers(0, 2**63, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            sizes, keys, band_keys, sketches, minima = [], [], [], [], []
            for shingles in _shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None)
                    band_keys.append(np.zeros(0, np.uint64))
                    sketches.append(np.zeros(0, np.uint64))
                    minima.append(None)
                    continue
                keys.append(f"{int(shingles.sum()):016x}{int(mix(shingles).sum()):016x}")
                least = _universal_minima(shingles, factors, terms)
                in_band = (least.astype(np.uint64).reshape(bands, rows) * weights).sum(axis=1)
                band_keys.append(mix(in_band + np.arange(bands, dtype=np.uint64)))
                mixed = mix(least.astype(np.uint64)).astype(np.uint8)
                minima.append(mixed.tobytes())
                bits = np.packbits(mixed & 1)
                sketches.append(np.resize(bits, SKETCH_PARTS * 8).view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.string()),
                 _lists(band_keys), _lists(sketches), pa.array(minima, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "bands", "sketch", "minima"])

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), sign, _SIGNATURES)


def _shingle_table(documents: DataFrame, words: int, packed: bool = False) -> DataFrame:
    """The sorted shingle hashes of each document, as an array or ``packed`` into bytes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_shingle_sets(batch.column(1), words))
            column = pa.array([f.tobytes() for f in found], pa.binary()) if packed else _lists(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), column], ["doc_id", "shingles"])

    return map_texts(documents, sets, f"doc_id long, shingles {'binary' if packed else 'array<long>'}")


def shared_buckets(signatures: DataFrame) -> DataFrame:
    """(bucket, doc_id, first, n): members of all buckets that hold several, with the least one and their number."""
    entries = signatures.select(F.explode("bands").alias("bucket"), "doc_id")
    shared = entries.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return staged(entries.join(shared, "bucket"), "shared-buckets")


def _with_both(pairs: DataFrame, rows: DataFrame, value: str) -> DataFrame:
    """``value`` of both documents of each pair, as ``<value>_a`` and ``<value>_b``."""
    for side in ("b", "a"):
        pairs = pairs.join(rows.select(F.col("doc_id").alias(side), F.col(value).alias(f"{value}_{side}")), side)
    return pairs


def promising_pairs(signatures: DataFrame, buckets: DataFrame, similarity: float) -> DataFrame:
    """(a, b): each bucket's least document with its other members, but for pairs whose sketches rule out ``similarity``."""
    bits = SKETCH_PARTS * 64
    # At the similarity, a bit of both sketches agrees with this probability; five deviations below is safe.
    agree = (1 + similarity) / 2
    most = int(bits * (1 - agree) + 5 * (bits * agree * (1 - agree)) ** 0.5)
    differing = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_PARTS))
    pairs = buckets.where("first < doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    return _with_both(pairs, signatures, "sketch").where(differing <= most).select("a", "b")


def checked_links(pairs: DataFrame, documents: DataFrame, words: int, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets reach ``similarity``."""
    pairs = staged(pairs, "near-duplicate-pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = staged(_shingle_table(documents.join(involved, "doc_id", "left_semi"), words), "shingle-sets")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return staged(_with_both(pairs, sets, "shingles")
                  .where(common >= F.lit(similarity) * union).select("a", "b"), "near-duplicate-links")


def links_between_components(signatures: DataFrame, buckets: DataFrame, components: DataFrame, documents: DataFrame,
                             words: int, similarity: float) -> DataFrame:
    """(a, b): links of members of one bucket that join different components.

    A block compares its members' whole sets and returns at most one link less
    than it has components.  A pair is compared in the first band that it shares.
    """
    # With two members, the pair has been checked.
    entries = staged(buckets.where("n > 2").join(components, "doc_id", "left")
                     .select("bucket", "n", "doc_id", F.coalesce("component", "doc_id").alias("component")),
                     "bucket-components")
    split = (entries.groupBy("bucket").agg(F.max("n").alias("n"), F.min("component").alias("low"),
                                           F.max("component").alias("high"))
             .where("low < high").select("bucket", F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int").alias("blocks")))
    members = staged(entries.join(split, "bucket").withColumn(
        "own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")), "unsettled-buckets")
    involved = staged(members.select("doc_id").distinct(), "unsettled-documents")
    sets = staged(_shingle_table(documents.join(involved, "doc_id", "left_semi"), words, packed=True), "unsettled-sets")
    sets = signatures.join(involved, "doc_id", "left_semi").select("doc_id", "bands", "minima").join(sets, "doc_id")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = (members.withColumn("other", other)
              .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
              .join(sets, "doc_id")
              .select("bucket", "low", "high", "own", "doc_id", "component", "bands", "minima", "shingles"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            for bucket, low, high, *member in zip(*(c.to_pylist() for c in batch.columns)):
                if (bucket, low, high) != key:
                    yield _joining_links(key, held, similarity)
                    key, held = (bucket, low, high), []
                held.append(member)
        yield _joining_links(key, held, similarity)

    sorted_blocks = blocks.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    return staged(map_texts(sorted_blocks, compare, "a long, b long"), "joining-links")


def _joining_links(key: tuple[int, int, int] | None, members: list[list], similarity: float) -> pa.RecordBatch:
    """Links of a block that leave the fewest components."""
    links = []
    if members:
        own, docs, components, bands, minima, shingles = zip(*members)
        own, groups, bands = np.array(own), np.array(components), np.array(bands)
        minima = np.array([np.frombuffer(m, np.uint8) for m in minima])
        shingles = [np.frombuffer(s, np.uint64) for s in shingles]
        sizes, count = np.array([len(s) for s in shingles]), minima.shape[1]
        # Five deviations below the similarity; bytes that agree by chance only add to the pairs.
        least = similarity - 5 * (similarity * (1 - similarity) / count) ** 0.5
        bucket, low, high = key
        for i in range(len(docs) - 1):
            others = np.flatnonzero(groups[i + 1:] != groups[i]) + i + 1
            if low != high:
                others = others[own[others] != own[i]]
            others = others[bands[i][(bands[others] == bands[i]).argmax(axis=1)] == bucket]
            others = others[(minima[others] == minima[i]).mean(axis=1) >= least]
            if not len(others):
                continue
            theirs = np.concatenate([shingles[o] for o in others])
            place = np.minimum(np.searchsorted(shingles[i], theirs), sizes[i] - 1)
            common = np.add.reduceat((shingles[i][place] == theirs).astype(np.int64),
                                     np.cumsum(sizes[others]) - sizes[others])
            for o in others[common >= similarity * (sizes[i] + sizes[others] - common)]:
                if groups[o] != groups[i]:
                    groups[groups == groups[o]] = groups[i]
                    links.append(sorted((docs[i], docs[o])))
    return pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links)] or [pa.array([], pa.int64())] * 2,
                                      ["a", "b"])


def star_components(links: DataFrame) -> DataFrame:
    """(doc_id, component): each linked document with the least document it can reach.

    ``links`` holds pairs (a, b).  A large-star step hangs each document's larger
    neighbours on its least one, a small-star step does so with the smaller
    neighbours; both keep components whole.  The links change until every
    document hangs on its component's least one.
    """
    shared_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    links, state = links.checkpoint(), None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least).where("u > v").distinct())
        links = small.checkpoint()
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 2**40)).first()
        if before == state:
            return links.select(F.col("u").alias("doc_id"), F.col("v").alias("component"))


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): n_shingles, component_id and kept.

    Words are runs without ASCII white space, with A-Z taken as a-z.  A text of
    fewer than ``words`` words is one shingle; a text without words, or null, has
    none and is linked with nothing.  ``component_id`` is the least doc_id that
    can be reached over links, and ``kept`` marks that document.  Repeated rows
    give repeated results; other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = staged(minhash_signatures(documents, words), "minhash-signatures")
    # Written first, the few sets and documents that repeat can be looked up without moving the others.
    classes = staged(signatures.where("n_shingles > 0").groupBy("set_key")
                     .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                     .where("first_id < last_id").select("set_key", "first_id"), "repeated-sets")
    members = staged(signatures.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
                     .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")),
                     "shingle-set-classes")
    copies = staged(members.where("doc_id > first_id").select("doc_id").distinct(), "copied-documents")
    signatures = signatures.where("n_shingles > 0").join(copies, "doc_id", "left_anti")
    buckets = shared_buckets(signatures)
    links = checked_links(promising_pairs(signatures, buckets, similarity), documents, words, similarity)
    further = links_between_components(signatures, buckets, star_components(links), documents, words, similarity)
    components = star_components(links.union(further)).withColumnRenamed("doc_id", "first_id")
    component = F.coalesce("component", "first_id")
    return (members.join(components, "first_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def near_duplicates_from_tables(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
