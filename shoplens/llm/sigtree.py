"""A signature tree over token sets, joined by dual traversal.

Each node holds the OR of its sets' token bitmaps and the range of their sizes. From
two nodes follows the most tokens that any two sets below them can share; if that is
too few, the pair of nodes is left, and with it all pairs of sets below.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

FANOUT = 8


def needed(a: int, b: int, percent: int) -> int:
    """Shared tokens at which 100 * intersection >= percent * union, for sets of sizes a and b."""
    return -(-percent * (a + b) // (100 + percent))


@dataclass
class Node:
    """``spare`` is the most tokens that one set below has beyond its bits, as some tokens share a bit."""

    bits: np.ndarray
    low: int
    high: int
    spare: int
    leaf: int = -1
    below: list[Node] = field(default_factory=list)


def build(sets: list[np.ndarray], width: int) -> Node:
    """The tree of non-empty sets with bitmaps of 2 ** width bits; neighbours are alike in size and in least token."""
    level = []
    for i in sorted(range(len(sets)), key=lambda i: (len(sets[i]) // 8, int(sets[i][0]))):
        mark = np.zeros(1 << width, bool)
        mark[(sets[i] >> np.uint64(64 - width)).astype(np.int64)] = True
        size = len(sets[i])
        level.append(Node(np.packbits(mark).view(np.uint64), size, size, size - int(np.count_nonzero(mark)), i))
    while len(level) > 1:
        groups = [level[i:i + FANOUT] for i in range(0, len(level), FANOUT)]
        level = [Node(np.bitwise_or.reduce([n.bits for n in g]), min(n.low for n in g), max(n.high for n in g),
                      max(n.spare for n in g), -1, g) for g in groups]
    return level[0]


def may_link(a: Node, b: Node, percent: int) -> bool:
    """Whether some set below ``a`` can share enough tokens with some set below ``b``."""
    if 100 * a.high < percent * b.low or 100 * b.high < percent * a.low:
        return False
    most = int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.spare, b.spare)
    return most >= needed(max(a.low, -(-percent * b.low // 100)), max(b.low, -(-percent * a.low // 100)), percent)


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """The exact test on two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return int(np.count_nonzero(b[at] == a)) >= needed(len(a), len(b), percent)


def spanning_links(a: list[np.ndarray], b: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that join the same sets as all links would: within ``a``, or from ``a`` to ``b``.

    A pair that earlier links already join is not compared.
    """
    width = max(8, int(max(map(len, a + (b or []))) * 4 - 1).bit_length())
    one, other = build(a, width), build(b, width) if b is not None else None
    shift = len(a) if b is not None else 0
    root = list(range(len(a) + len(b or [])))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links, stack = [], [(one, other if other is not None else one)]
    second = b if b is not None else a
    while stack:
        x, y = stack.pop()
        if x is not y and not may_link(x, y, percent):
            continue
        if x.leaf >= 0 and y.leaf >= 0:
            i, j = find(x.leaf), find(y.leaf + shift)
            if i != j and linked(a[x.leaf], second[y.leaf], percent):
                root[i] = j
                links.append((x.leaf, y.leaf))
        elif x is y:
            stack += [(p, q) for i, p in enumerate(x.below) for q in x.below[i:]]
        elif y.leaf >= 0 or (x.leaf < 0 and x.high - x.low >= y.high - y.low):
            stack += [(p, y) for p in x.below]
        else:
            stack += [(x, q) for q in y.below]
    return links
