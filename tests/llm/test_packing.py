import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shopflow.llm import packing, tokens
from tests.llm.frames import table_rows


def library_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_ids_equal_the_tokenizers_library(data_root):
    odd = ["", " ", "a  b   c\n d \n e\n\nf", " lead", "trail ", "it's 's 12é3", "<|endoftext|> x", "\0a \0b", "😀　ü", "a" * 3000]
    texts = odd + [r[0] for r in table_rows(data_root, "sf0.001", "documents", "text")]
    encoder = tokens.encoding(tokens.ranks_path())
    assert [encoder.encode_ordinary(t) for t in texts] == library_ids(texts)


def test_very_long_white_space():
    encoder = tokens.encoding(tokens.ranks_path())
    for space in (" ", "\n", "\u2003"):
        texts = [f"a{space * n}{end}" for n in (99_999, 100_000, 2_000_000) for end in ("", "b", "!\n" + space * 150_000)]
        assert [tokens.token_ids(t, encoder) for t in texts] == library_ids(texts)


def check_packing(rows, texts, capacity=packing.CAPACITY):
    ids = [np.array([*x, 1], "<u4") for x in library_ids([t or "" for _, t in texts])]
    ids = dict(zip([d for d, _ in texts], ids))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(ids)
    for kind, total in ((pieces, {d: len(x) for d, x in ids.items()}), (sequences, None)):
        for key, spans in kind.items():
            at = 0
            for start, length in sorted(spans):
                assert start == at and length > 0
                at += length
            assert at == total[key] if total else at <= capacity
    return len(sequences), sum(map(len, ids.values()))


def test_every_token_lies_in_one_piece(spark, data_root):
    texts = table_rows(data_root, "sf0.01", "documents", "doc_id, text")
    texts += [(10**6, None), (10**6 + 1, ""), (10**6 + 2, "word " * 2047), (10**6 + 3, "word " * 30_000)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    packed = packing.pack_documents(documents, with_ids=True)
    used, total = check_packing(packed.collect(), texts)
    assert used <= -(-total // packing.CAPACITY) + 1
    sequences = {r.sequence_id: r.ids for r in packing.sequence_ids(packed).collect()}
    assert len(sequences) == used and sum(map(len, sequences.values())) == total


def test_choices_fill_as_well_as_any():
    rng = random.Random(3)
    for _ in range(200):
        capacity = rng.randint(5, 40)
        counts = {rng.randint(1, capacity): rng.randint(1, 4) for _ in range(rng.randint(1, 6))}
        chosen, longest = packing._fullest(counts, capacity), max(counts)
        assert chosen[longest] >= 1 and all(n <= counts[length] for length, n in chosen.items())
        sums = {longest}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1 - (length == longest)) if s + length * k <= capacity}
        assert sum(length * n for length, n in chosen.items()) == max(sums)


def test_repeated_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(1, "same"), (1, "same"), (None, "x")], "doc_id long, text string")
    packed = packing.pack_documents(rows).collect()
    assert len(packed) == 3 and len({(r.sequence_id, r.offset) for r in packed}) == 3
    assert packing.pack_documents(rows.limit(0)).count() == 0
