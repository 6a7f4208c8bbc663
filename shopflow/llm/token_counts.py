"""Token counts that follow edits without encoding whole documents again.

A document is cut before lone spaces, where the tokenizer always begins a new
pre-token, into leaves of about LEAF_CHARS characters.  Each leaf's tokens are
counted, and a segment tree over the leaves holds their sums; its root is the
document's count.

An edit changes the leaves that it touches.  Those are encoded again, with a
neighbour where the edit leaves no clean cut at their edge, and only the sums
above them are renewed.  An insertion of more than the touched leaves hold adds
leaves; the sums are then built anew from the counts at hand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.texts import map_texts
from shopflow.llm.tokens import encoding, ranks_path, token_ids

LEAF_CHARS = 512
#: Where one leaf may end and the next begin.
_CUT = re.compile(r"(?<=\S) (?=\S)")

_TREES = ("doc_id long, text string, leaf_chars array<int>, sums array<int>, n_tokens long, added_tokens long, "
          "encoded_chars long")


def _leaves(text: str) -> list[str]:
    """``text`` in pieces whose tokens are those that they have in the whole text."""
    leaves, begin = [], 0
    while cut := _CUT.search(text, begin + LEAF_CHARS):
        leaves.append(text[begin:cut.start()])
        begin = cut.start()
    return [*leaves, text[begin:]]


def _summed(counts: list[int]) -> list[int]:
    """The sums over the leaves' ``counts``, which come last."""
    sums = [0] * len(counts) + counts
    for node in range(len(counts) - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


@dataclass
class TokenTree:
    """A document's leaves and, for n leaves, the sums: node i over nodes 2i and 2i + 1, leaf k at n + k."""

    leaves: list[str]
    sums: list[int]
    encoded_chars: int = 0

    @classmethod
    def of(cls, text: str, encoder) -> TokenTree:
        leaves = _leaves(text)
        return cls(leaves, _summed([len(token_ids(leaf, encoder)) for leaf in leaves]), len(text))

    @classmethod
    def stored(cls, text: str, leaf_chars: list[int], sums: list[int]) -> TokenTree:
        leaves, at = [], 0
        for size in leaf_chars:
            leaves.append(text[at:at + size])
            at += size
        return cls(leaves, list(sums))

    @property
    def count(self) -> int:
        return self.sums[1]

    def edit(self, start: int, removed: int, inserted: str, encoder) -> None:
        """Replace ``removed`` characters from ``start`` on; places beyond the end count as the end."""
        first, at = 0, 0
        while first < len(self.leaves) - 1 and at + len(self.leaves[first]) <= start:
            at += len(self.leaves[first])
            first += 1
        last, end = first, at + len(self.leaves[first])
        while last < len(self.leaves) - 1 and end < start + removed:
            last += 1
            end += len(self.leaves[last])
        text = "".join(self.leaves[first:last + 1])
        text = text[:start - at] + inserted + text[start - at + removed:]
        while first and not _clean_cut(self.leaves[first - 1], text):
            first -= 1
            text = self.leaves[first] + text
        while last < len(self.leaves) - 1 and not _clean_cut(text, self.leaves[last + 1]):
            last += 1
            text += self.leaves[last]
        self._renew(first, last, text, encoder)

    def _renew(self, first: int, last: int, text: str, encoder) -> None:
        """Put ``text`` in the leaves from ``first`` to ``last``.

        Leaves that it doesn't need stay empty; if it needs more, the tree grows.
        """
        pieces, places = _leaves(text), last - first + 1
        pieces += [""] * (places - len(pieces))
        counts = [len(token_ids(piece, encoder)) for piece in pieces]
        self.encoded_chars += len(text)
        size = len(self.leaves)
        self.leaves[first:last + 1] = pieces
        if len(pieces) > places:
            self.sums = _summed([*self.sums[size:size + first], *counts, *self.sums[size + last + 1:]])
            return
        changed = range(size + first, size + last + 1)
        self.sums[changed.start:changed.stop] = counts
        while changed := {node // 2 for node in changed} - {0}:
            for node in changed:
                self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]


def _clean_cut(before: str, after: str) -> bool:
    """Whether tokens cannot reach over the border; at an empty leaf this is left to the leaf beyond."""
    return before[-1:].strip() != "" and after[:1] == " " and after[1:2].strip() != ""


def _tree_rows(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of (doc_id, tokens before any edit, tree)."""
    columns = [("doc_id", pa.int64(), [doc for doc, _, _ in rows]),
               ("text", pa.string(), ["".join(tree.leaves) for _, _, tree in rows]),
               ("leaf_chars", pa.list_(pa.int32()), [[*map(len, tree.leaves)] for _, _, tree in rows]),
               ("sums", pa.list_(pa.int32()), [tree.sums for _, _, tree in rows]),
               ("n_tokens", pa.int64(), [tree.count for _, _, tree in rows]),
               ("added_tokens", pa.int64(), [tree.count - before for _, before, tree in rows]),
               ("encoded_chars", pa.int64(), [tree.encoded_chars for _, _, tree in rows])]
    return pa.RecordBatch.from_arrays([pa.array(v, kind) for _, kind, v in columns], [c for c, _, _ in columns])


def token_trees(documents: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): the text, its tree and n_tokens; a null text is empty."""
    path = ranks_path(ranks_file)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                tree = TokenTree.of(text or "", encoding(path))
                rows.append((doc, 0, tree))
            yield _tree_rows(rows)

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), build, _TREES)


def edit_documents(trees: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Apply ``edits`` to the rows of ``trees``, which have the columns of ``token_trees`` besides.

    ``edits`` lists (start, removed, inserted), done in that order: each replaces
    ``removed`` characters from ``start`` on, as the text then stands.  The result
    is like that of ``token_trees``; ``added_tokens`` is the change of n_tokens and
    ``encoded_chars`` the number of characters encoded for it.  Null edits change nothing.
    """
    path = ranks_path(ranks_file)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, leaf_chars, sums, edits in zip(*(c.to_pylist() for c in batch.columns)):
                tree = TokenTree.stored(text, leaf_chars, sums)
                before = tree.count
                for edit in edits or []:
                    tree.edit(edit["start"], edit["removed"], edit["inserted"], encoding(path))
                rows.append((doc, before, tree))
            yield _tree_rows(rows)

    return map_texts(trees.select("doc_id", "text", "leaf_chars", "sums", "edits"), apply, _TREES)
