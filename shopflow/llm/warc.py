"""Web archives (WARC) written and read by many tasks.

Writing: one record per page.  Of pages with equal payloads, one is stored in
full as a response and the others as revisits that refer to it.

Reading: a large archive is read by several tasks, and none but the first begins
at a record.  The bytes that open a record, ``WARC/1.0``, may also stand inside a
payload.  So each task reports every place where a record could begin and, from
the length given there, where the next one would.  Only places on the chain from
the start of the file are records.  Pointer jumping follows all chains at once:
after each round every pointer leads twice as far, and the places reached from
the start double.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.texts import map_texts
from shopflow.session import fresh_subdir, shared_dir
from shopflow.sources.staging import staged

OPENING = b"WARC/1.0\r\n"
#: Smaller payloads are stored again each time.
LEAST_REVISITED_BYTES = 1000
#: Places in archives that one task follows, about.
PLACES_TOGETHER = 500_000

_BREAK = "\r\n"
_HTTP = _BREAK.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "", ""])
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = {"type": "warc-type", "record_id": "warc-record-id", "refers_to": "warc-refers-to",
           "uri": "warc-target-uri", "stated_digest": "warc-payload-digest"}
_RECORD_SCHEMA = ", ".join(f"{c} string" for c in _RECORD) + ", payload_bytes long, payload_digest string"


def _urn(page: Column | str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(page) if isinstance(page, str) else page, F.lit(">"))


def revisited_pages(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of pages whose payload an other page with a larger id stores, each once."""
    sizes = pages.select("page_id", F.octet_length("html").alias("size"), F.sha1(F.col("html").cast("binary"))
                         .alias("digest")).where(F.col("size") >= LEAST_REVISITED_BYTES)
    stored = (sizes.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
              .where("first < refers_to").select("digest", "refers_to"))
    return sizes.join(stored, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, captured: datetime | None = None) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives in ``folder``.

    The payload is the html in UTF-8, empty for null.  Control characters and
    spaces in an address are left out.
    """
    date = (captured or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    revisits = staged(revisited_pages(pages), "revisited-pages")
    payload = F.when(F.col("refers_to").isNull(), F.col("html")).otherwise(F.lit(""))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    header = F.concat_ws(
        _BREAK,
        line("WARC-Type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
        line("WARC-Record-ID", _urn("page_id")),
        F.lit(f"WARC-Date: {date}"),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(F.col("refers_to").isNotNull(), F.concat_ws(
            _BREAK, line("WARC-Refers-To", _urn("refers_to")), F.lit(f"WARC-Profile: {_PROFILE}"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        line("Content-Length", (F.octet_length(payload) + len(_HTTP)).cast("string")))
    record = F.concat(F.lit(OPENING.decode()), header, F.lit(_BREAK * 2), F.lit(_HTTP), payload)
    # Two line breaks close a record, which is what this writer puts after each row.
    (pages.join(revisits, ["page_id", "digest"], "left").select(record.alias("value"))
     .write.option("lineSep", _BREAK * 2).text(folder))


def _parse(record: bytes) -> tuple[dict[str, str], int, int] | None:
    """Headers, where the block begins and its length, if ``record`` (without its opening) has them."""
    end = record.find(b"\r\n\r\n")
    if end < 0:
        return None
    lines = (line.partition(":") for line in record[:end].decode("utf-8", "replace").split(_BREAK))
    headers = {name.strip().lower(): value.strip() for name, _, value in lines}
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit() and "warc-type" in headers):
        return None
    return headers, end + 4, int(length)


def _described(headers: dict[str, str], block: bytes) -> tuple:
    """The columns of _RECORD_SCHEMA; the payload of an HTTP block comes after the HTTP headers."""
    if headers.get("content-type", "").startswith("application/http"):
        block = block[block.find(b"\r\n\r\n") + 4:]
    return (*map(headers.get, _RECORD.values()), len(block), hashlib.sha1(block).hexdigest())


def _chunks(spark: SparkSession, folder: str) -> DataFrame:
    """What stands between openings, in file order within each part of a file that one task reads."""
    return (spark.read.option("lineSep", OPENING.decode()).text(folder)
            .select(F.col("value").cast("binary").alias("chunk"), F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("part")))


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """(file, part, place, chunk): ``place`` counts the bytes since the part's first chunk."""
    last, place = None, 0
    for batch in batches:
        for chunk, file, part in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            if last != (file, part):
                last, place = (file, part), 0
            chunk = chunk.as_py()
            yield file, part, place, chunk
            place += len(chunk) + len(OPENING)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("file", pa.string()), ("part", pa.int64()), ("place", pa.int64()), ("size", pa.int64()),
                        ("span", pa.int64()), *((c, pa.string()) for c in _RECORD), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string())])
    rows = []
    for file, part, place, chunk in _placed(batches):
        parsed = _parse(chunk)
        if parsed:
            headers, begin, length = parsed
            span = len(OPENING) + begin + length + 4
            rows.append((file, part, place, len(chunk), span, *_described(headers, chunk[begin:begin + length])))
        else:
            rows.append((file, part, place, len(chunk), None, *[None] * (len(_RECORD) + 2)))
        if len(rows) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file, part, place, chunk in _placed(batches):
        yield pa.RecordBatch.from_arrays(
            [pa.array([file]), pa.array([part], pa.int64()), pa.array([place], pa.int64()), pa.array([chunk])],
            ["file", "part", "place", "chunk"])


def _joined_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, begin, pieces in zip(*(c.to_pylist() for c in batch.columns)):
            record = OPENING.join(p["chunk"] for p in pieces)
            headers, at, length = _parse(record)
            row = (file, begin, *_described(headers, record[at:at + length]))
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64() if i in (1, len(row) - 2) else pa.string())
                                              for i, x in enumerate(row)],
                                             ["file", "begin", *_RECORD, "payload_bytes", "payload_digest"])


def chained_places(links: DataFrame) -> DataFrame:
    """(file, begin) of the places that can be reached from place 0 of their file.

    ``links`` (file, begin, next) leads from each place to a later one.
    """
    shared_dir(links.sparkSession)
    jumps = links.select("file", "begin", "next").checkpoint()
    tasks = 1 + jumps.count() // PLACES_TOGETHER  # these rows are short, and each round writes them again
    reached = jumps.where("begin = 0").select("file", "begin").coalesce(tasks).checkpoint()
    while not jumps.isEmpty():
        further = reached.join(jumps, ["file", "begin"]).select("file", F.col("next").alias("begin"))
        reached = reached.union(further).coalesce(tasks).checkpoint()
        ahead = jumps.select("file", F.col("begin").alias("next"), F.col("next").alias("after"))
        jumps = (jumps.join(ahead, ["file", "next"]).select("file", "begin", F.col("after").alias("next"))
                 .coalesce(tasks).checkpoint())
    return reached.join(links, ["file", "begin"], "left_semi")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``: file, begin, and the columns of their headers and payload.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) are taken from the bytes that
    were read.  After a damaged record the rest of its file is left out.
    """
    found = staged(map_texts(
        _chunks(spark, folder), _candidates,
        f"file string, part long, place long, size long, span long, {_RECORD_SCHEMA}"), "record-places")
    sizes = found.groupBy("file", "part").agg(F.sum(F.col("size") + len(OPENING)).alias("bytes"))
    before = F.sum("bytes").over(Window.partitionBy("file").orderBy("part")) - F.col("bytes")
    parts = staged(sizes.select("file", "part", before.alias("before")), "archive-parts")
    begin = (F.col("before") + F.col("place") - len(OPENING)).alias("begin")

    places = found.join(parts, ["file", "part"]).select("*", begin).where("begin >= 0")
    chained = chained_places(places.where("span IS NOT NULL").select(
        "file", "begin", (F.col("begin") + F.col("span")).alias("next"))).withColumn("is_record", F.lit(True))
    places = places.join(chained, ["file", "begin"], "left")
    whole = F.col("span") == F.col("size") + len(OPENING)
    columns = ["file", "begin", *_RECORD, "payload_bytes", "payload_digest"]

    # Records whose payload holds an opening were cut there; their pieces are read again and joined.
    owner = F.last(F.when(F.col("is_record"), F.struct("begin", whole.alias("whole"))), True).over(
        Window.partitionBy("file").orderBy("begin"))
    cut = staged(places.select("file", "begin", owner.alias("owner")).where("NOT owner.whole")
                 .select("file", "begin", F.col("owner.begin").alias("record")), "cut-records")
    pieces = (map_texts(_chunks(spark, folder), _pieces, "file string, part long, place long, chunk binary")
              .join(parts, ["file", "part"]).select("file", begin, "chunk").join(cut, ["file", "begin"])
              .groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("begin", "chunk"))).alias("pieces")))
    joined = map_texts(pieces, _joined_pieces, f"file string, begin long, {_RECORD_SCHEMA}")
    return places.where(F.col("is_record") & whole).select(columns).union(joined.select(columns))


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to archives in ``folder``, read these back, and return a row for each page.

    page_id, payload_bytes and payload_digest (of the full payload, for revisits
    that of the response), record_type, and refers_to, which is null for responses.
    Repeated rows are archived as often as they come; other columns are ignored.
    """
    write_archives(pages, folder)
    records = staged(read_archives(pages.sparkSession, folder).select(
        *[F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long").alias(n)
          for c, n in (("record_id", "page_id"), ("refers_to", "refers_to"))],
        F.col("type").alias("record_type"), "payload_bytes", "payload_digest",
        F.regexp_replace("stated_digest", "^sha1:", "").alias("full_digest")), "archive-records")
    stored = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("full_digest"),
        F.col("payload_bytes").alias("full_bytes")).distinct()
    revisits = records.where("record_type = 'revisit'").join(stored, ["refers_to", "full_digest"])
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (records.where("record_type = 'response'").select(columns)
            .union(revisits.select("page_id", "full_bytes", "full_digest", "record_type", "refers_to")))


def archived_pages_from_tables(spark, tables_dir: str) -> DataFrame:
    """All pages as records of web archives."""
    return archived_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), fresh_subdir(spark, "archives"))
