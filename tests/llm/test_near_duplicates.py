from collections import defaultdict

import pytest

from shopflow.llm import near_duplicates
from tests.llm.frames import by_id, table_rows


def shingles(text, n=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(nodes, links):
    root = {x: x for x in nodes}

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in nodes}


def expected(documents):
    sets = {d: shingles(t) for d, t in documents}
    holders = defaultdict(set)
    links = []
    for d, own in sets.items():
        common = defaultdict(int)
        for s in own:
            for other in holders[s]:
                common[other] += 1
            holders[s].add(d)
        links += [(d, o) for o, n in common.items() if 100 * n >= 75 * (len(own) + len(sets[o]) - n)]
    found = components(sets, links)
    return {d: {"doc_id": d, "n_shingles": len(sets[d]), "component_id": found[d], "kept": found[d] == d} for d in sets}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_same_groups_as_comparing_all_sets(spark, data_root, scale):
    documents = table_rows(data_root, scale, "documents", "doc_id, text")
    found = near_duplicates.near_duplicates(spark.createDataFrame(documents, "doc_id long, text string"))
    assert by_id(found) == expected(documents)


def test_odd_texts(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    documents = [(9, None), (8, ""), (7, " \n\t"), (6, "One two"), (5, "one  TWO\n"), (4, "two one"), (3, long),
                 (2, long + " end"), (1, "É a"), (0, "é a")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(documents, "doc_id long, text string")
                                            .selectExpr("*", "1 AS component", "2 AS bands"))
    assert by_id(found) == expected(documents)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_links_of_a_bucket_though_bytes_agree_in_an_earlier_band(spark):
    # Made-up signatures: all bytes are equal, but only the second band's minima are.
    rows = [(i, [i, 100], bytes(12)) for i in range(3)]
    signatures = spark.createDataFrame(rows, "doc_id long, bands array<long>, minima binary")
    documents = spark.createDataFrame([(i, "all the same words here") for i in range(3)], "doc_id long, text string")
    alone = spark.createDataFrame([], "doc_id long, component long")
    found = near_duplicates.links_between_components(
        signatures, near_duplicates.shared_buckets(signatures), alone, documents, words=5, similarity=0.75)
    assert components(range(3), map(tuple, found.collect())) == {0: 0, 1: 0, 2: 0}


@pytest.mark.parametrize("members", [3, 500])
def test_near_misses_return_no_pairs(spark, monkeypatch, members):
    # Made-up texts that all share about 0.71 of their shingles, so no two of them are linked.
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", members)
    common = " ".join(f"w{i}" for i in range(420))
    documents = [(i, common + " " + " ".join(f"d{i}x{j}" for j in range(83))) for i in range(60)]
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    signatures = near_duplicates.minhash_signatures(frame).cache()
    alone = spark.createDataFrame([], "doc_id long, component long")
    buckets = near_duplicates.shared_buckets(signatures)
    assert near_duplicates.links_between_components(signatures, buckets, alone, frame, 5, similarity=0.75).count() == 0
    joined = near_duplicates.links_between_components(signatures, buckets, alone, frame, 5, similarity=0.7)
    assert set(components(range(60), map(tuple, joined.collect())).values()) == {0}


def test_long_chain_becomes_one_component(spark):
    order = [*range(2, 401), 1]
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    found = {r.doc_id: r.component for r in near_duplicates.star_components(links).collect()}
    assert found == {i: 1 for i in range(2, 401)}
