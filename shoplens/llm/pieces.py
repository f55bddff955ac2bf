"""Encode texts piece by piece, so that each distinct piece is tokenised once.

Byte-level BPE splits a text into words before it merges, and a single space between
two visible characters always starts a new word. Texts are cut there; most pieces
repeat, and their ids come from a table that each worker keeps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

LIMIT = 400_000


class PieceTable:
    """Maps pieces of text to their ids as little-endian 32-bit bytes; when full it keeps what the latest texts use.

    ``encode`` gives the ids of many strings at once, each on its own.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = LIMIT) -> None:
        self._encode, self._limit = encode, limit
        self._known: dict[str, bytes | None] = {}

    def _learn(self, used: set[str]) -> None:
        if len(self._known) > self._limit:
            self._known = {p: self._known[p] for p in used if p in self._known}
        new = used.difference(self._known)
        # A piece that is empty or has white space at an edge stood beside more than one space.
        plain = [p for p in new if p and p.strip() == p]
        self._known.update(dict.fromkeys(new.difference(plain)))
        self._known.update(zip(plain, self._encode([" " + p for p in plain])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text."""
        cut = [text.split(" ") for text in texts]
        firsts = [pieces.pop(0) for pieces in cut]
        self._learn(set().union(*cut))
        known, rest = self._known.__getitem__, []
        for i, pieces in enumerate(cut):
            try:
                rest.append(b"".join(map(known, pieces)))
                apart = not firsts[i][-1:].isspace()
            except TypeError:  # a piece without ids of its own
                rest.append(b"")
                apart = False
            if not apart:
                firsts[i], rest[i] = texts[i], b""
        distinct = list(dict.fromkeys(firsts))
        heads = dict(zip(distinct, self._encode(distinct)))
        return [heads[first] + ids for first, ids in zip(firsts, rest)]
