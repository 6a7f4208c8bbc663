"""Suffix arrays by induced sorting, with numpy handling whole character buckets at a time."""

from __future__ import annotations

import numpy as np


def _suffix_types(text: np.ndarray) -> np.ndarray:
    """True for suffixes that are smaller than the one after them; the last one counts as larger."""
    step = np.sign(np.diff(text.astype(np.int32)))
    turns = np.flatnonzero(step)
    smaller = np.zeros(len(text), bool)
    if len(turns):
        follow = np.searchsorted(turns, np.arange(turns[-1] + 1))
        smaller[:turns[-1] + 1] = step[turns[follow]] > 0
    return smaller


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order (or in the order of their first letters)."""
    letters = int(text.max()) + 1
    larger_in: list[list[np.ndarray]] = [[] for _ in range(letters)]
    smaller_in: list[list[np.ndarray]] = [[] for _ in range(letters)]

    def deal(suffixes: np.ndarray, buckets: list[list[np.ndarray]], kind: bool, own: int) -> np.ndarray:
        """Put the suffixes that begin one place before into their buckets; return those of bucket ``own``."""
        before = suffixes[suffixes > 0] - 1
        before = before[smaller[before] == kind]
        if not len(before):
            return before
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        same = before[:0]
        for letter, part in zip(first[np.concatenate(([0], cuts))].tolist(), np.split(before, cuts)):
            if letter == own:
                same = part
            else:
                buckets[letter].append(part)
        return same

    starts = np.searchsorted(text[leftmost], np.arange(letters + 1))
    larger_in[int(text[-1])].append(np.array([len(text) - 1]))  # what follows the end is less than anything
    for letter in range(letters):
        wave, at = np.concatenate([*larger_in[letter], leftmost[:0]]), []
        while len(wave):  # suffixes of one letter can lead to more of the same bucket
            at.append(wave)
            wave = deal(wave, larger_in, False, letter)
        larger_in[letter] = at
        deal(leftmost[starts[letter]:starts[letter + 1]], larger_in, False, -1)
    for letter in range(letters - 1, -1, -1):
        # From here on everything is dealt from the largest suffix down, so parts are held in reverse.
        wave, at = np.concatenate([*smaller_in[letter], leftmost[:0]]), []
        while len(wave):
            at.append(wave)
            wave = deal(wave, smaller_in, True, letter)
        smaller_in[letter] = at
        deal(np.concatenate([*larger_in[letter], leftmost[:0]])[::-1], smaller_in, True, -1)
    return np.concatenate([part for letter in range(letters)
                           for part in (*larger_in[letter], *(p[::-1] for p in smaller_in[letter][::-1]))])


def _order_names(names: np.ndarray, depth: int) -> np.ndarray:
    """The order of the suffixes of ``names`` by their first ``depth`` names, found by doubling."""
    rank, width = names.astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-width] = rank[width:] + 1
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key)
        ranked = np.concatenate(([0], np.cumsum(np.diff(key[order]) > 0)))
        rank = np.empty_like(ranked)
        rank[order] = ranked
        width *= 2
        if ranked[-1] == len(rank) - 1 or width >= min(depth, len(rank)):
            return order


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """The starts of all suffixes of ``text`` (small whole numbers) in order.

    With ``depth``, suffixes that agree in so many places may stand in any order.
    """
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _suffix_types(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return _induce(text, smaller, leftmost)
    # One round of inducing sorts the pieces between leftmost-smaller places; equal pieces get one name.
    rough = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
    index = np.full(len(text), -1)
    index[leftmost] = np.arange(len(leftmost))
    order = index[rough]
    order = order[order >= 0]
    size = np.diff(leftmost, append=len(text) - 1) + 1
    new = np.ones(len(order), bool)
    a, b = leftmost[order[:-1]], leftmost[order[1:]]
    same = np.flatnonzero(size[order[:-1]] == size[order[1:]])
    left = size[order[same]]
    place = 0
    while len(same):
        equal = text[a[same] + place] == text[b[same] + place]
        same, left = same[equal], left[equal]
        place += 1
        done = left == place
        new[same[done] + 1] = False
        same, left = same[~done], left[~done]
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(new) - 1
    if not new.all():
        # Leftmost-smaller places are two letters apart at least.
        order = _order_names(names, len(names) if depth is None else depth // 2 + 1)
    return _induce(text, smaller, leftmost[order])


def repeated_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place of ``text``, whether the suffix before it in ``order`` begins with the same ``length`` letters.

    This is the array of common prefixes in text order, cut down to the one length that matters.
    """
    padded = np.concatenate((text, np.zeros(8, text.dtype))).astype(np.uint64)
    eight = np.zeros(len(text), np.uint64)
    for i in range(8):
        eight = eight << np.uint64(8) | (padded[i:i + len(text)] & np.uint64(255))
    same = np.zeros(len(text), bool)
    a, b = order[:-1], order[1:]
    fits = np.flatnonzero(np.maximum(a, b) + length <= len(text))
    a, b = a[fits], b[fits]
    for place in [*range(0, length - 7, 8), length - 8]:
        equal = eight[a + place] == eight[b + place]
        a, b = a[equal], b[equal]
    same[b] = True
    return same
