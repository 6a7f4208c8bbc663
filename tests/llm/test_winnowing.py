import random

from shopflow.llm import winnowing
from shopflow.llm.winnowing import GRAM, WINDOW, winnow
from tests.llm.frames import by_id, table_rows


def test_rightmost_least_hash_of_every_window(data_root):
    texts = [b"", b"x", b"ab" * 7, b"a" * 15, b"a" * 16, b"a" * 300, bytes(range(60)), b"ab" * 200]
    texts += [r[0].encode() for r in table_rows(data_root, "sf0.001", "documents", "text")[:20]]
    for text in texts:
        grams = [winnow(text[i:i + GRAM])[0][0] for i in range(max(1, len(text) - GRAM + 1))] if text else []
        windows = [range(i, min(i + WINDOW, len(grams))) for i in range(max(1, len(grams) - WINDOW + 1))] if grams else []
        places = sorted({min(w, key=lambda j: (grams[j], -j)) for w in windows})
        hashes, found = winnow(text)
        assert found.tolist() == places and hashes.tolist() == [grams[p] for p in places]


def test_shared_passages_are_always_noticed():
    rng = random.Random(1)
    passage = rng.randbytes(GRAM + WINDOW - 1)
    for _ in range(50):
        a, b = (rng.randbytes(rng.randint(0, 90)) + passage + rng.randbytes(rng.randint(0, 90)) for _ in range(2))
        assert set(winnow(a)[0].tolist()) & set(winnow(b)[0].tolist())


def test_rows(spark):
    rows = spark.createDataFrame([(1, "one text that is long enough to have some runs of bytes", None), (2, None, ""),
                                  (3, "same", "same")], "doc_id long, text string, other string")
    found = by_id(winnowing.compare_fingerprints(rows, "doc_id", "text", {"other": "other"}))
    assert found[1]["near_other"] == 0 and found[2]["near_other"] == found[3]["near_other"] == 1
    assert found[2]["fingerprint"] == "" and found[3]["fingerprint"] == found[3]["other_fingerprint"]
    assert winnowing.document_fingerprints(rows.limit(0)).count() == 0
