"""How far the suffixes of a sequence agree, answered in constant time from its suffix tree."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def build_tree(text: Sequence[int]) -> tuple[dict[int, int], list[int], list[int], int]:
    """Ukkonen's suffix tree of ``text``, whose last value must occur nowhere else.

    Returns the children by ``node * width + first value``, where each node's edge begins and ends
    in ``text``, and ``width``. Node 0 is the root. Steps and memory are linear in the length.
    """
    size, width = len(text), max(text) + 1
    child: dict[int, int] = {}
    begin, end, link = [0], [0], [0]
    node = length = at = waiting = 0
    for i, value in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                at = i
            key = node * width + text[at]
            below = child.get(key)
            if below is None:
                child[key] = len(begin)
                begin.append(i)
                end.append(size)
                link.append(0)
                link[unlinked] = node if unlinked else 0
                unlinked = 0
            else:
                first = begin[below]
                span = min(end[below], i + 1) - first
                if length >= span:
                    at, length, node = at + span, length - span, below
                    continue
                other = text[first + length]
                if other == value:
                    length += 1
                    link[unlinked] = node if unlinked else 0
                    break
                fork = len(begin)
                begin += (first, i)
                end += (first + length, size)
                link += (0, 0)
                begin[below] = first + length
                child[key] = fork
                child[fork * width + value] = fork + 1
                child[fork * width + other] = below
                link[unlinked] = fork if unlinked else 0
                unlinked = fork
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                at = i - waiting + 1
    return child, begin, end, width


class CommonStarts:
    """The length of the longest common start of any two suffixes of a sequence of numbers above 0.

    A tour around the suffix tree meets the suffixes in their order. Between two of them it climbs
    to their lowest common ancestor, so of the tour only the lowest depth since the last leaf is
    kept. Lowest depths of stretches of 1, 2, 4, ... leaves then answer any question in two looks.
    """

    def __init__(self, values: Sequence[int]):
        text = [*values, 0]
        child, begin, end, width = build_tree(text)
        keys = np.fromiter(child.keys(), np.int64, len(child))
        order = np.argsort(keys)
        kids = np.fromiter(child.values(), np.int64, len(child))[order][::-1].tolist()
        last = len(kids) - np.searchsorted(keys[order] // width, np.arange(len(begin) + 1))
        last = last.tolist()
        depth, up = [0] * len(begin), [0] * len(begin)
        suffixes, climbs = [], []
        stack, lowest = [0], 0
        while stack:
            node = stack.pop()
            if lowest < 0:
                lowest = up[node]
            here = depth[node]
            below = kids[last[node + 1]:last[node]]
            if below:
                for kid in below:
                    up[kid] = here
                    depth[kid] = here + end[kid] - begin[kid]
                stack += below
            else:
                suffixes.append(len(text) - here)
                climbs.append(lowest)
                lowest = -1
        #: Place of each suffix in their order; the empty one, at ``len(values)``, comes first.
        self.rank = np.empty(len(text), np.int64)
        self.rank[suffixes] = np.arange(len(text))
        self._lowest = [np.array(climbs, np.int32)]
        step = 1
        while 2 * step <= len(text):
            row = self._lowest[-1]
            self._lowest.append(np.minimum(row[:-step], row[step:]))
            step *= 2

    def lengths(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For each pair of different positions, how many values the suffixes there share."""
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            row, at = self._lowest[k], level == k
            out[at] = np.minimum(row[low[at]], row[high[at] - (1 << int(k))])
        return out
