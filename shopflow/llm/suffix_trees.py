"""Suffix trees of one sequence, and how far any two of its suffixes agree.

A tree is built letter by letter (Ukkonen).  Walking around it passes the leaves
in the order of the suffixes; the shallowest node on the way from one leaf to
another is their lowest common ancestor, whose depth is the number of letters
on which both suffixes agree.  Least depths of any stretch of the walk come from
a table in constant time, for all questions at once.
"""

from __future__ import annotations

from array import array

import numpy as np

_BLOCK = 16


class LeastOf:
    """The least of ``values[low..high]``, both included, for arrays of bounds."""

    def __init__(self, values: np.ndarray):
        most = np.iinfo(values.dtype).max
        blocks = np.full(-(-max(len(values), 1) // _BLOCK) * _BLOCK, most, values.dtype)
        blocks[:len(values)] = values
        blocks = blocks.reshape(-1, _BLOCK)
        self.values = blocks.ravel()
        self.up_to = np.minimum.accumulate(blocks, axis=1).ravel()
        self.onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        self.table, width = [blocks.min(axis=1)], 1
        while 2 * width <= len(blocks):
            last = self.table[-1]
            self.table.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def __call__(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        first, last = low // _BLOCK, high // _BLOCK
        least = np.minimum(self.onward[low], self.up_to[high])
        near = np.flatnonzero(first == last)
        if len(near):
            at, end = low[near], high[near]
            found = self.values[at]
            for step in range(1, _BLOCK):
                np.minimum(found, self.values[np.minimum(at + step, end)], out=found)
            least[near] = found
        between = last - first - 1
        level = np.frexp(np.maximum(between, 1))[1] - 1
        for k in np.unique(level[between > 0]):
            far = np.flatnonzero((level == k) & (between > 0))
            row = self.table[k]
            least[far] = np.minimum(least[far], np.minimum(row[first[far] + 1], row[last[far] - (1 << int(k))]))
        return least


class SuffixTree:
    """The suffix tree of ``letters``, numbers from 1 on; 0 is put behind them and ends every suffix."""

    def __init__(self, letters: np.ndarray):
        self.size = len(letters)
        self.width = int(letters.max(initial=0)) + 1
        edges, begins, ends = _grow([*letters.tolist(), 0], self.width)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        child = np.fromiter(edges.values(), np.int64, len(edges))
        del edges
        spans = np.asarray(ends, np.int64) - np.asarray(begins, np.int64)
        self._parents, self._letters, self._children, self._spans = keys // self.width, keys % self.width, child, spans

    def walk(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order, and on how many letters each agrees with the one before.

        Letters rise, or fall where ``descending``; a suffix always precedes those that it begins.
        """
        letters = np.where(self._letters > 0, self.width - self._letters, 0) if descending else self._letters
        # Children lie on a stack, so the last one comes first.
        order = np.lexsort((-letters, self._parents))
        parents, children = self._parents[order], self._children[order]
        bounds = np.searchsorted(parents, np.arange(len(self._spans) + 1)).tolist()
        leading = np.zeros(len(self._spans), bool)
        leading[children[np.flatnonzero(np.diff(parents, append=-1))]] = True
        leading, children, spans = leading.tolist(), children.tolist(), self._spans.tolist()
        suffixes, agreed = array("q"), array("q")
        stack, depths, turn, total = [0], [0], 0, self.size + 1
        while stack:
            node, above = stack.pop(), depths.pop()
            if not leading[node]:
                turn = above
            depth = above + spans[node]
            low, high = bounds[node], bounds[node + 1]
            if low == high:
                suffixes.append(total - depth)
                agreed.append(turn)
            else:
                stack += children[low:high]
                depths += [depth] * (high - low)
        return np.array(suffixes), np.array(agreed)


def _grow(letters: list[int], width: int) -> tuple[dict[int, int], array, array]:
    """Edges (node * width + first letter -> child) and where each node's incoming letters begin and end."""
    size = len(letters)
    edges: dict[int, int] = {}
    begins, ends, links = array("q", [0]), array("q", [0]), array("q", [0])
    node = edge = length = pending = 0
    for at, letter in enumerate(letters):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                edge = at
            key = node * width + letters[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(begins)
                begins.append(at)
                ends.append(size)
                links.append(0)
                if unlinked:
                    links[unlinked] = node
                    unlinked = 0
            else:
                begin = begins[child]
                span = ends[child] - begin
                if length >= span:
                    edge += span
                    length -= span
                    node = child
                    continue
                if letters[begin + length] == letter:
                    length += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                split = len(begins)
                edges[key] = split
                begins.extend((begin, at))
                ends.extend((begin + length, size))
                links.extend((0, 0))
                begins[child] = begin + length
                edges[split * width + letters[begin + length]] = child
                edges[split * width + letter] = split + 1
                if unlinked:
                    links[unlinked] = split
                unlinked = split
            pending -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = at - pending + 1
    return edges, begins, ends


class Agreement:
    """On how many letters two suffixes agree."""

    def __init__(self, suffixes: np.ndarray, agreed: np.ndarray):
        self.ranks = np.empty(len(suffixes), np.int64)
        self.ranks[suffixes] = np.arange(len(suffixes))
        self.least = LeastOf(agreed)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For different suffixes ``a`` and ``b``, by where they begin."""
        a, b = self.ranks[a], self.ranks[b]
        return self.least(np.minimum(a, b) + 1, np.maximum(a, b))
