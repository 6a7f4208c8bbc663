import random

import numpy as np

from shopflow.llm.periodic_runs import periodic_runs, run_summaries, runs_of
from shopflow.llm.suffix_trees import Agreement, SuffixTree
from tests.llm.frames import by_id


def runs_by_comparing(words, least=12):
    """All runs (start, length, period), found by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def some_words(chance):
    """Made-up words of a small vocabulary, with a loop in most sequences."""
    words = [chance.choice("abcd") for _ in range(chance.randrange(30))]
    loop = [chance.choice("abcAB") for _ in range(chance.randrange(1, 15))]
    return words + (loop * 9)[:chance.randrange(60)] + words[:5]


def test_suffixes_in_order_and_their_agreement():
    chance = random.Random(3)
    for _ in range(200):
        letters = [chance.randrange(1, 4) for _ in range(chance.randrange(1, 40))]
        suffixes, agreed = SuffixTree(np.array(letters)).walk()
        assert suffixes.tolist() == sorted(range(len(letters) + 1), key=lambda i: letters[i:])
        falling, _ = SuffixTree(np.array(letters)).walk(descending=True)
        assert falling.tolist() == sorted(range(len(letters) + 1), key=lambda i: [-x for x in letters[i:]])
        a, b = np.triu_indices(len(letters) + 1, 1)
        for i, j, same in zip(a, b, Agreement(suffixes, agreed)(a, b)):
            assert letters[i:i + same] == letters[j:j + same] and letters[i:i + same + 1] != letters[j:j + same + 1]


def test_same_runs_as_comparing_at_every_distance():
    chance = random.Random(4)
    for _ in range(500):
        words = some_words(chance) or ["a"]
        letters = np.array([ord(word) for word in words])
        assert [tuple(run) for run in runs_of(letters, 4).tolist()] == runs_by_comparing(words, 4)


def test_documents(spark):
    chance = random.Random(5)
    texts = {i: some_words(chance) for i in range(300)}
    rows = [(i, chance.choice([" ", "\n", "\t "]).join(words)) for i, words in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS collapsed")
    found = by_id(periodic_runs(documents))
    assert len(found) == len(texts)
    for i, words in texts.items():
        runs = runs_by_comparing(words)
        assert [tuple(run.values()) for run in found[i]["runs"]] == runs
        assert found[i]["collapsed"] == collapsed(words, runs)


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a " * 50_000), (5, "x"), (5, "x"), (6, "no break " * 6)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, run_summaries(periodic_runs(documents)).drop("runs_sha256", "collapsed_sha256").collect()))
    none = (None,) * 4
    assert found == [(1, 0, *none), (2, 0, *none), (3, 0, *none), (4, 1, 0, 50_000, 1, 50_000_000), (5, 0, *none),
                     (5, 0, *none), (6, 0, *none)]
    assert periodic_runs(documents.limit(0)).count() == 0
