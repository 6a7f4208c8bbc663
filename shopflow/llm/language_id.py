"""Language identification that weighs a text against what is claimed about it.

Four kinds of evidence meet in one posterior probability per language:

* the text itself, through letter-trigram likelihoods;
* the language that the markup or the metadata declares, as reliable as such
  declarations prove over all rows;
* the address suffix (``.fr``), and
* the host, each with a prior taken from all of its rows.  A host's counts are
  smoothed towards its suffix, and the suffix's towards the whole corpus, so a
  host with few pages says little.

Every language that some text declares takes part, however rare it is.  The less
text declares it, the closer its model stays to trigrams at large, so a text with a
mistaken code still fits its real language better.  One more choice stands for all
other languages: its likelihood is that of trigrams at large, which a text in no
known language fits better than any of the known ones.

All counts come from grouped aggregation over every row.  Only the trigrams of
known languages and how these declare each other reach the driver; the model that
tasks share has 128 KB for each language, of which two letters can name 676.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.texts import map_texts, text_slices
from shopflow.operators.joins import null_safe_join
from shopflow.sources.staging import staged

#: Trigram counts are kept in two to this power slots.
SLOT_BITS = 14
#: Declared codes that name a language: those of two letters, as in ISO 639-1.
LANGUAGE_CODE = "^[a-z]{2}$"
#: Trigrams at large that a language's model starts from, in trigrams of text.
PRIOR_TRIGRAMS = 20_000
#: Languages whose trigrams a task counts before it passes the counts on, about.
COUNTED_TOGETHER = 200
#: Texts whose trigrams are looked up at once.
SCORED_TOGETHER = 64
#: Flattens the shares of the known languages' trigrams into those of any language; 0 would make all equal.
BACKGROUND_POWER = 0.25
#: Pseudo-rows that a host takes from its suffix, and a suffix from the corpus.
HOST_WEIGHT, SUFFIX_WEIGHT = 20.0, 50.0
#: Neighbouring trigrams share letters, so each counts for less than a whole observation.
TRIGRAM_WEIGHT = 0.3
#: A text's language is accepted from this posterior probability on.
LEAST_CONFIDENCE = 0.5

_FOLD = np.full(256, 0, np.uint32)
_FOLD[0x41:0x5B] = _FOLD[0x61:0x7B] = np.arange(1, 27)
_FOLD[0x80:] = np.arange(27, 155)


def _trigram_slots(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of the letters at each byte and the two after it, and each text's bounds among them.

    Bytes that are no letter count as one gap; a trigram with two gaps in a row is left out.
    """
    padded = np.zeros(len(data) + 2 * len(bounds), np.uint32)
    starts = bounds + 2 * np.arange(len(bounds))
    place = np.arange(len(data)) + 2 * np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
    padded[place] = _FOLD[data]
    a, b, c = padded[:-2], padded[1:-1], padded[2:]
    good = np.flatnonzero((b > 0) | ((a > 0) & (c > 0)))
    code = (a * np.uint32(155) + b) * np.uint32(155) + c
    slots = (code * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)
    return slots[good], np.searchsorted(good, starts)


def _declared_trigrams(rows: DataFrame) -> DataFrame:
    """(declared, slot, n): how often each trigram slot occurs in the texts that declare a code."""
    size = 2**SLOT_BITS

    def counted(totals: dict[str, np.ndarray]) -> pa.RecordBatch:
        slots = [np.flatnonzero(n) for n in totals.values()]
        codes = np.repeat(np.arange(len(totals)), [len(x) for x in slots])
        return pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.string()).take(pa.array(codes, pa.int64())),
             pa.array(np.concatenate([*slots, []]), pa.int32()),
             pa.array(np.concatenate([*(n[x] for n, x in zip(totals.values(), slots)), []]), pa.int64())],
            ["declared", "slot", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            declared = np.array(batch.column(1).to_pylist(), object)
            for low, high, data, bounds in text_slices(batch.column(0)):
                slots, ends = _trigram_slots(data, bounds)
                codes, order = np.unique(declared[low:high], return_inverse=True)
                key = np.repeat(order, np.diff(ends)) * size + slots[:ends[-1]]
                for code, n in zip(codes, np.bincount(key, minlength=len(codes) * size).reshape(-1, size)):
                    totals[code] = totals[code] + n if code in totals else n.copy()
                if len(totals) > COUNTED_TOGETHER:
                    yield counted(totals)
                    totals = {}
        yield counted(totals)

    return (map_texts(rows.where(F.col("declared").rlike(LANGUAGE_CODE)).select("text", "declared"), count,
                      "declared string, slot int, n long")
            .groupBy("declared", "slot").agg(F.sum("n").alias("n")))


def _trigram_model(rows: DataFrame) -> tuple[list[str], np.ndarray]:
    """The known languages, and the log-likelihood of each slot (row) in each of them (column).

    The last column is for texts in no known language.
    """
    found = _declared_trigrams(rows).toArrow()
    codes = found["declared"].combine_chunks().dictionary_encode()
    languages = sorted(codes.dictionary.to_pylist())
    if not languages:
        return [], np.zeros((2**SLOT_BITS, 1))
    place = np.array([languages.index(x) for x in codes.dictionary.to_pylist()])
    counts = np.zeros((2**SLOT_BITS, len(languages)))
    counts[found["slot"].to_numpy(), place[codes.indices.to_numpy()]] = found["n"].to_numpy()
    shares, total = (counts + 0.5) / (counts + 0.5).sum(axis=0), counts.sum(axis=0)
    background = (shares**BACKGROUND_POWER @ (total / (total + PRIOR_TRIGRAMS)))[:, None]
    background /= background.sum()
    known_to = (counts + PRIOR_TRIGRAMS * background) / (total + PRIOR_TRIGRAMS)
    return languages, np.log(np.hstack([known_to, background]))


def _text_likelihoods(rows: DataFrame, model: np.ndarray) -> DataFrame:
    """Replace the text by ``letters``, its number of trigrams, and ``likelihoods`` by language."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    others = [c for c in rows.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        size, n = table.shape
        for batch in batches:
            counts, scores = [], [np.zeros((0, n))]
            for _, _, data, bounds in text_slices(batch.column("text")):
                slots, ends = _trigram_slots(data, bounds)
                counts.append(np.diff(ends))
                for low in range(0, len(counts[-1]), SCORED_TOGETHER):
                    lengths = counts[-1][low:low + SCORED_TOGETHER]
                    key = np.repeat(np.arange(len(lengths)), lengths) * size
                    key += slots[ends[low]:ends[low + len(lengths)]]
                    scores.append(np.bincount(key, minlength=len(lengths) * size).reshape(-1, size)
                                  .astype(np.float64) @ table)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(scores).ravel()), n)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(np.concatenate(counts or [[]]), pa.int64()),
                 lists.cast(pa.list_(pa.float64()))], [*others, "letters", "likelihoods"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return map_texts(rows, score, f"{schema}, letters long, likelihoods array<double>")


def _best(values: str) -> Column:
    """The index of the largest value, the first of equal ones."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def _shares(counts: DataFrame, key: str, n: int, weight: float) -> DataFrame:
    """``counts`` (key, counts by language, prior) with ``shares``: the counts, smoothed by ``weight`` rows of prior."""
    each = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.coalesce(F.element_at("counts", i), F.lit(0)))
    return (counts.select(key, F.zip_with(each, "prior", lambda c, p: c + F.lit(weight) * p).alias("sums"))
            .select(key, F.transform("sums", lambda s: s / F.aggregate("sums", F.lit(0.0), lambda a, b: a + b))
                    .alias("shares")))


def _host_shares(shown: DataFrame, corpus: Column, n: int) -> DataFrame:
    """(host, shares): the languages that each host's texts show, smoothed towards its suffix and the corpus."""
    tallies = staged(shown.groupBy("host", "suffix", "shown").agg(F.count("*").alias("n")), "language-tallies")
    by_language = F.map_from_entries(F.collect_list(F.struct("shown", "n"))).alias("counts")
    suffixes = _shares(tallies.groupBy("suffix", "shown").agg(F.sum("n").alias("n")).groupBy("suffix")
                       .agg(by_language).withColumn("prior", corpus), "suffix", n, SUFFIX_WEIGHT)
    hosts = (tallies.groupBy("host", "shown").agg(F.sum("n").alias("n"), F.min("suffix").alias("suffix"))
             .groupBy("host").agg(by_language, F.min("suffix").alias("suffix")))
    return staged(_shares(null_safe_join(hosts, suffixes, ["suffix"]).withColumnRenamed("shares", "prior"),
                          "host", n, HOST_WEIGHT), "host-languages")


def identify_languages(rows: DataFrame) -> DataFrame:
    """Per row of ``rows`` (id, text, declared, suffix, host): language, confidence, text_language, accepted.

    ``declared``, ``suffix`` and ``host`` may be null, which says nothing.
    ``language`` is null for a text in none of the known languages, those whose
    two-letter codes are declared for some text with letters; a longer code names no
    language, but what follows a hyphen is ignored.  ``text_language`` is what the text
    alone shows, null also for a text without letters.  Repeated rows each get a result.  A row is accepted when its
    text has letters and a known language has a posterior probability of
    LEAST_CONFIDENCE.  Without any known language no row is accepted.
    """
    rows = rows.select("id", "text", F.lower(F.regexp_extract(F.trim("declared"), "^[A-Za-z]+", 0)).alias("declared"),
                       "suffix", "host").withColumn("declared", F.expr("nullif(declared, '')"))
    languages, model = _trigram_model(rows)
    if not languages:
        return rows.select("id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"),
                           F.lit(None).cast("string").alias("text_language"), F.lit(False).alias("accepted"))
    # The last choice is no known language, and the last code any that names none.
    n, names = len(languages) + 1, F.array(*map(F.lit, languages), F.lit(None).cast("string"))
    place = F.array_position(F.array(*map(F.lit, languages)), F.col("declared")).cast("int")
    code = F.when(place > 0, place - 1).when(place == 0, n - 1)
    scored = staged(_text_likelihoods(rows, model).withColumn("code", code).drop("declared")
                    .withColumn("shown", F.when(F.col("letters") > 0, _best("likelihoods"))), "language-likelihoods")
    shown = scored.where("shown IS NOT NULL")

    totals = {r["shown"]: r["n"] for r in shown.groupBy("shown").agg(F.count("*").alias("n")).collect()}
    whole = np.array([totals.get(i, 0) + 1.0 for i in range(n)])
    corpus = F.array(*map(F.lit, (whole / whole.sum()).tolist()))
    hosts = _host_shares(shown, corpus, n)

    # How often texts of each language declare each code.
    claims = np.ones((n, n)) + 4 * np.eye(n)
    for r in shown.where("code IS NOT NULL").groupBy("shown", "code").count().collect():
        claims[r["shown"], r["code"]] += r["count"]
    claims = np.log(claims / claims.sum(axis=1, keepdims=True))
    says = rows.sparkSession.createDataFrame([(c, claims[:, c].tolist()) for c in range(n)],
                                             "code int, says array<double>")

    joined = null_safe_join(scored.join(F.broadcast(says), "code", "left"), hosts, ["host"], "left")
    silent = F.array_repeat(F.lit(0.0), n)
    logs = F.zip_with(F.zip_with(F.transform("likelihoods", lambda x: x * TRIGRAM_WEIGHT),
                                 F.coalesce("says", silent), lambda a, b: a + b),
                      F.coalesce("shares", corpus), lambda a, p: a + F.log(p))
    best = F.aggregate(F.transform("logs", lambda x: F.exp(x - F.array_max("logs"))), F.lit(0.0), lambda a, b: a + b)
    return (joined.select("id", "letters", "shown", logs.alias("logs"))
            .select("id", F.element_at(names, _best("logs") + 1).alias("language"), (1 / best).alias("confidence"),
                    F.element_at(names, F.col("shown") + 1).alias("text_language"), "letters")
            .select("id", "language", "confidence", "text_language",
                    (F.col("language").isNotNull() & (F.col("letters") > 0)
                     & (F.col("confidence") >= LEAST_CONFIDENCE)).alias("accepted")))


def document_languages(documents: DataFrame) -> DataFrame:
    """``identify_languages`` for documents (doc_id, text, lang, source): the source acts as the host.

    A source such as ``news.example.fr`` also has an address suffix.
    """
    suffix = F.expr("nullif(lower(regexp_extract(source, '[.]([A-Za-z]+)$', 1)), '')")
    return (identify_languages(documents.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"),
                                                suffix.alias("suffix"), F.col("source").alias("host")))
            .withColumnRenamed("id", "doc_id"))


def page_languages(pages: DataFrame) -> DataFrame:
    """``identify_languages`` for web pages (page_id, url, html).

    The declared language is the ``lang`` attribute of the page's html element;
    scripts, styles and tags are no text.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    return (identify_languages(pages.select(
        F.col("page_id").alias("id"),
        F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ").alias("text"),
        F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1).alias("declared"),
        F.nullif(F.substring_index(host, ".", -1), F.lit("")).alias("suffix"),
        F.nullif(host, F.lit("")).alias("host"))).withColumnRenamed("id", "page_id"))


def document_languages_from_tables(spark, tables_dir: str) -> DataFrame:
    """The language of every document, and whether it is certain enough to keep the document."""
    return document_languages(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def page_languages_from_tables(spark, tables_dir: str) -> DataFrame:
    """The language of every web page from its text, markup, address suffix and host."""
    return page_languages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
