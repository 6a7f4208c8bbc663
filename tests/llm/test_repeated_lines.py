import hashlib
import random
from collections import defaultdict

import pytest

from shopflow.llm.repeated_lines import repeated_lines_from_tables, without_repeated_lines
from tests.llm.frames import by_id, table_rows


def expected(documents, least_chars=20, least_documents=3):
    holders = defaultdict(set)

    def key(line):
        return line.encode().strip().lower().decode()

    texts = {doc: (text or "").split("\n") for doc, text in documents}
    for doc, lines in texts.items():
        for line in lines:
            holders[key(line)].add(doc)
    found = {}
    for doc, lines in texts.items():
        kept = [line for line in lines if len(key(line)) < least_chars or len(holders[key(line)]) < least_documents
                or max(holders[key(line)]) == doc]
        found[doc] = {"doc_id": doc, "text": "\n".join(kept), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)}
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_same_lines_as_counting_their_documents(spark, data_root, scale):
    found = expected(table_rows(data_root, scale, "documents", "doc_id, text"))
    assert any(row["n_dropped"] for row in found.values())
    rows = repeated_lines_from_tables(spark, f"{data_root}/{scale}").collect()
    assert len(rows) == len(found)
    for row in rows:
        own = found[row.doc_id]
        assert (row.n_lines, row.n_dropped) == (own["n_lines"], own["n_dropped"])
        assert row.kept_sha256 == hashlib.sha256(own["text"].encode()).hexdigest()


@pytest.mark.parametrize("partitions", [1, 7, 60])
def test_lines_of_very_many_documents_over_several_ranges(spark, partitions):
    chance = random.Random(6)
    lines = [*["x"] * 8, *["é" * 20, "É" * 20, "y" * 19, " Z\t", "", "w"]]
    documents = [(i, "\n".join(chance.choices(lines, k=chance.randrange(5)))) for i in range(-100, 100)]
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        for least in (2, 3, 5):
            found = without_repeated_lines(spark.createDataFrame(documents, "doc_id long, text string"), 1, least)
            assert by_id(found) == expected(documents, 1, least)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])


def test_odd_rows(spark):
    line = "a line of more than twenty characters"
    rows = [(1, line), (2, None), (3, ""), (4, f"\t{line.upper()} \r\nb"), (5, line), (5, line), (5, f"b\n{line}"),
            (None, line), (6, "\n".join([line] * 30_000))]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS kept", "'v' AS version")
    found = sorted(map(tuple, without_repeated_lines(documents).collect()), key=str)
    assert found == sorted([(1, "", 1, 1), (2, "", 1, 0), (3, "", 1, 0), (4, "b", 2, 1), (5, "", 1, 1), (5, "", 1, 1),
                            (5, "b", 2, 1), (None, line, 1, 0), (6, rows[-1][1], 30_000, 0)], key=str)
    assert without_repeated_lines(documents.limit(0)).count() == 0
