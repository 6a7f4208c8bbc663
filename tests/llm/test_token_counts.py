import random

from shopflow.llm import token_counts, tokens
from tests.llm.frames import by_id, table_rows

ENCODER = tokens.encoding(tokens.ranks_path())


def test_counts_stay_those_of_the_whole_text(data_root):
    rng = random.Random(5)
    texts = ["", " ", "a", "x" * 5000, "a  b   c " * 300, "it's \n\n we'll " * 200, "é 😀 " * 400]
    texts += [r[0] for r in table_rows(data_root, "sf0.001", "documents", "text")[:40]]
    inserts = ["", " ", "  ", "\n", "x", " word", "word ", "'s", "two  spaces", "long text with many words " * 60]
    for text in texts:
        tree = token_counts.TokenTree.of(text, ENCODER)
        for _ in range(25):
            start, removed = rng.randint(0, len(text) + 3), rng.choice([0, 1, 2, 30, 700])
            new = rng.choice(inserts)
            tree.edit(start, removed, new, ENCODER)
            text = text[:start] + new + text[start + removed:]
            assert "".join(tree.leaves) == text
            assert tree.count == len(ENCODER.encode_ordinary(text)), (start, removed, new)


def test_leaves_stay_small_after_a_large_insertion():
    text, new = "some words of a document " * 200, " more and more words" * 25_000
    tree = token_counts.TokenTree.of(text, ENCODER)
    tree.edit(1000, 3, new, ENCODER)
    before = tree.encoded_chars
    tree.edit(250_000, 1, "x", ENCODER)
    assert tree.encoded_chars - before < 3 * token_counts.LEAF_CHARS
    text = text[:1000] + new + text[1003:]
    assert tree.count == len(ENCODER.encode_ordinary(text[:250_000] + "x" + text[250_001:]))


def test_small_edits_encode_little(spark):
    text = "some words of a long document " * 2000
    rows = token_counts.token_trees(spark.createDataFrame(
        [(1, text), (2, None), (3, "")], "doc_id long, text string"))
    edits = "IF(doc_id < 3, array(named_struct('start', 30000L, 'removed', 5L, 'inserted', 'new')), null) AS edits"
    edited = by_id(token_counts.edit_documents(rows.selectExpr("*", edits)))
    changed = text[:30000] + "new" + text[30005:]
    assert edited[1]["text"] == changed
    assert edited[1]["n_tokens"] == len(ENCODER.encode_ordinary(changed))
    assert edited[1]["added_tokens"] == edited[1]["n_tokens"] - len(ENCODER.encode_ordinary(text))
    assert 0 < edited[1]["encoded_chars"] < 3 * token_counts.LEAF_CHARS
    assert edited[2]["text"] == "new" and edited[3]["n_tokens"] == 0
    assert token_counts.token_trees(rows.limit(0)).count() == 0
