import numpy as np

from shopflow.llm import line_quality
from shopflow.llm.texts import text_slices
from tests.llm.frames import table_rows

import pyarrow as pa


def test_marginals_match_enumeration():
    rng = np.random.default_rng(2)
    firsts = np.array([0, 1, 5, 8])
    scores, pairs = rng.normal(size=8), rng.normal(size=(2, 2))
    good, expected = np.zeros(8), np.zeros((2, 2))
    for low, high in zip(firsts, firsts[1:]):
        total, n = 0.0, high - low
        marginal, counts = np.zeros(n), np.zeros((2, 2))
        for code in range(2**n):
            labels = [code >> i & 1 for i in range(n)]
            weight = np.exp(sum(s * y for s, y in zip(scores[low:high], labels))
                            + sum(pairs[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            marginal += weight * np.array(labels)
            for a, b in zip(labels, labels[1:]):
                counts[a, b] += weight
        good[low:high] = marginal / total
        expected += counts / total
    found = line_quality.line_marginals(scores, pairs, firsts)
    assert np.allclose(found[0], good) and np.allclose(found[1], expected)


def test_lines_are_those_with_words():
    texts = ["", "one", "\n\none two\n \n three\n", None, "a\nb", "\n"]
    for _, _, data, bounds in text_slices(pa.array(texts)):
        _, size, firsts = line_quality.line_features(data, bounds)
        assert [size[a:b].tolist() for a, b in zip(firsts, firsts[1:])] == [[0], [3], [7, 6], [0], [1, 1], [0]]


def test_held_out_documents_are_told_apart(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = dict(table_rows(data_root, "sf0.1", "labels", "doc_id, quality"))
    rows = [r for r in line_quality.document_quality_from_tables(spark, tables).collect()]
    assert len(rows) == len(table_rows(data_root, "sf0.1", "documents", "doc_id"))
    held = [(r.score, labels[r.doc_id], r.predicted) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    good, bad = ([s for s, y, _ in held if y == k] for k in (1, 0))
    assert np.mean([(g > b) + (g == b) / 2 for g in good for b in bad]) > 0.97
    assert np.mean([p == y for _, y, p in held]) > 0.95


def test_no_labels_and_odd_texts(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (3, "\n" * 20_000), (4, "x " * 50_000), (4, "again")],
                                      "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (9, 1)], "doc_id long, quality int")
    rows = line_quality.document_quality(documents, labels).collect()
    assert len(rows) == 5 and all(r.score == 0.5 and r.predicted == 1 for r in rows)
    some = labels.unionByName(spark.createDataFrame([(i, i % 2) for i in range(1, 5)], labels.schema))
    assert all(0 <= r.score <= 1 for r in line_quality.document_quality(documents, some).collect())
    assert line_quality.document_quality(documents.limit(0), labels).count() == 0


def test_training_takes_whole_documents_up_to_a_number_of_lines(spark, monkeypatch):
    documents = spark.createDataFrame([(i, "a line\n" * (i % 50)) for i in range(200)] + [(500, None), (501, "x\n" * 900)],
                                      "doc_id long, text string")
    labels = documents.selectExpr("doc_id", "1 AS quality")
    everything = {r.doc_id for r in line_quality.training_documents(documents, labels).collect()}
    assert everything == {r.doc_id for r in documents.where(~line_quality.is_held_out()).collect()}
    monkeypatch.setattr(line_quality, "TRAINING_LINES", 700)
    rows = line_quality.training_documents(documents, labels).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert 600 < sum((r.text or "").count("\n") + 1 for r in rows) <= 700
    assert all(r.text == texts[r.doc_id] for r in rows)
