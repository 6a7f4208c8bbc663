import hashlib
import random

import numpy as np
import pytest

from shopflow.llm import repeated_text
from shopflow.llm.suffix_arrays import suffix_array
from tests.llm.frames import by_id, table_rows

LENGTH = repeated_text.LENGTH


def expected(documents):
    first = {}
    for doc, text in sorted(documents):
        data = (text or "").encode()
        for i in range(len(data) - LENGTH + 1):
            first.setdefault(data[i:i + LENGTH], doc)
    result = {}
    for doc, text in documents:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - LENGTH + 1):
            if first[data[i:i + LENGTH]] < doc:
                gone[i:i + LENGTH] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        result[doc] = (int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), hashlib.sha256(kept).hexdigest())
    return result


def check(spark, documents):
    rows = by_id(repeated_text.without_repeated_text(spark.createDataFrame(documents, "doc_id long, text string")))
    found = {doc: (sum(s["end"] - s["start"] for s in r["spans"] or []), len(r["spans"] or []),
                   hashlib.sha256(r["kept"]).hexdigest()) for doc, r in rows.items()}
    assert found == expected(documents)


def test_suffix_order():
    rng = np.random.default_rng(4)
    for k in range(400):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(1, 40)).astype(np.uint16)
        text = np.tile(text, 1 + k % 3)
        data = bytes(text.astype(np.uint8))
        assert suffix_array(text).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def odd_documents():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(30)) for _ in range(6)]
    documents = [(1000 - i, " ".join([word(), rng.choice(passages)[rng.randint(0, 60):], word() * 3,
                                      rng.choice(passages)[:rng.randint(40, 120)], word()])) for i in range(120)]
    return documents + [(1, None), (2, ""), (3, "a" * 49), (4, "a" * 49), (5, "a" * 50), (6, "a" * 400), (7, "ab" * 90),
                        (8, "x" + "ab" * 90), (9, passages[0]), (10, passages[0]), (11, "é" * 60), (12, "a" + "é" * 80)]


def test_same_as_comparing_every_run(spark, data_root):
    check(spark, table_rows(data_root, "sf0.001", "documents", "doc_id, text"))
    check(spark, odd_documents())


@pytest.mark.parametrize("held", [0, 3000])
def test_crowded_marks_give_the_same(spark, monkeypatch, held):
    # The lower limit only holds in this process, so that step runs here.
    rows = []
    documents = odd_documents()
    monkeypatch.setattr(repeated_text, "HELD_BYTES", held)
    around = repeated_text.map_texts
    monkeypatch.setattr(repeated_text, "map_texts", lambda frame, function, schema: (
        spark.createDataFrame(_in_process(frame, function), schema) if function is repeated_text._repeats
        else around(frame, function, schema)))

    def _in_process(frame, function):
        for batch in function(frame.toArrow().to_batches()):
            rows.extend(tuple(r.values()) for r in batch.to_pylist())
        return rows

    check(spark, documents)
    assert any(r[3] is not None for r in rows)


def test_empty_table(spark):
    assert repeated_text.without_repeated_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0
