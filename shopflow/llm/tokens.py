"""Token ids of whole texts under a public byte-level BPE vocabulary.

``tiktoken`` encodes the vocabulary file with the same ids as the ``tokenizers``
library does from its own file, in a quarter of the time.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How this vocabulary's texts are cut before bytes are merged.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer runs of white space are encoded apart, because the search for pre-tokens gives up on them.
LONG_SPACE = 100_000
_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_SPACE)
#: Ends each document in a packed sequence.
END_ID = 1


def ranks_path(path: str | None = None) -> str:
    """``path``, or the usual file in the folder that the variable TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_ids(text: str, encoder) -> list[int]:
    """The ids of ``text``, in which the strings of special tokens are ordinary text.

    White space is one pre-token, but for its last character if something follows.
    """
    if len(text) < LONG_SPACE:
        return encoder.encode_ordinary(text)
    ids, at = [], 0
    for spaces in _SPACES.finditer(text):
        end = spaces.end() - (spaces.end() < len(text))
        ids += encoder.encode_ordinary(text[at:spaces.start()])
        ids += encoder._encode_single_piece(text[spaces.start():end])
        at = end
    return ids + encoder.encode_ordinary(text[at:])


@lru_cache(maxsize=2)
def encoding(path: str):
    """The encoding of a rank file; a Python worker reads the file once."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte-bpe", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
