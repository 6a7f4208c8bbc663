import re

from shopflow.llm import decontamination
from tests.llm.frames import by_id, table_rows

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def expected(documents, items, window=13):
    places = {}
    for item, text in items:
        w = words(text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            places.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    sizes = {len(p) for p in places}
    result = {}
    for doc, text in documents:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if own := places.get(tuple(w[i:i + size])):
                    found |= own
                    hit.update(range(i, i + size))
        result[doc] = (len(w), len(hit), sorted(found))
    return result


def check(spark, documents, items):
    rows = by_id(decontamination.benchmark_overlaps(
        spark.createDataFrame(documents, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")))
    assert {k: (v["n_words"], v["n_hit"], v["item_ids"]) for k, v in rows.items()} == expected(documents, items)


def test_same_as_plain_search(spark, data_root):
    check(spark, table_rows(data_root, "sf0.01", "documents", "doc_id, text"),
          table_rows(data_root, "sf0.01", "benchmark", "item_id, text"))


def test_short_items_bounds_and_repetition(spark):
    long = " ".join(f"w{i}" for i in range(400))
    items = [(1, "one"), (2, "Two words"), (3, "a b c d e"), (4, long), (5, None), (6, "?!"), (7, "a b c d e"),
             (8, "the the the the the the the the the the the the the the the"), (10, "été à la mer bleue")]
    documents = [(1, None), (2, ""), (3, "ONE two, words!"), (4, "x " + long.upper() + " y"), (5, "a b c d"),
                 (6, "the " * 500), (7, long[:60]), (8, long[len(long) // 2:] + " " + long), (9, "a b c d e " * 70),
                 (10, "Été\nà la mer bleue été à LA mer bleue")]
    check(spark, documents, items)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_overlaps(documents, items).collect()[0].asDict() == {
        "doc_id": 1, "n_words": 2, "n_hit": 0, "item_ids": []}
    assert decontamination.benchmark_overlaps(documents.limit(0), items).count() == 0
