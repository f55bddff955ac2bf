"""Byte-level BPE encoding and decoding by replaying the merges over a whole vocabulary of words.

Words are not merged one by one. An index from pairs of neighbouring tokens to the
places where they stand serves all distinct words of a batch at once: merges are
applied in rank order, each to all its places, and only the touched neighbours are
indexed anew. Most words are short; for them the index has one entry for a span of
ranks, so that whole arrays of places are merged together.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.kept import kept
from shoplens.llm.pieces import LIMIT, PieceTable

# The split pattern that comes with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_CHARS = 1_000_000
MERGED_AT_ONCE = 50_000
# Words of up to so many bytes are merged by spans of ranks, each span twice as wide as the one before.
SHORT = 64
FIRST_SPAN = 512
NONE = 1 << 40
Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Token bytes and their ids from a rank file: base64 and a number on each line. Read by the caller, not by tasks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class Merges:
    """The merges of a vocabulary: ``pairs`` maps two ids to the id of their joined bytes, which is also its rank."""

    def __init__(self, ranks: Ranks) -> None:
        self.ranks = ranks
        self.bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)])
        self.pairs: dict[int, int] = {}
        self.first = np.full((256, 256), NONE)
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    self.pairs[left << 32 | right] = rank
            if len(token) == 2:
                self.first[token[0], token[1]] = rank
        made = np.array(sorted(self.pairs.items()), np.int64).reshape(-1, 2)
        self.keys, self.made = np.append(made[:, 0], np.iinfo(np.int64).max), np.append(made[:, 1], NONE)
        widths = FIRST_SPAN << np.arange(max(1, (max(ranks.values(), default=0) // FIRST_SPAN + 1).bit_length()))
        self.spans = np.cumsum(widths)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The ids of each distinct word as 32-bit bytes, as if each were merged alone, lowest rank and leftmost place first."""
        found = [b"" if not w else None if (known := self.ranks.get(w)) is None else known.to_bytes(4, "little") for w in words]
        open_words = [i for i, ids in enumerate(found) if ids is None]
        short = [i for i in open_words if len(words[i]) <= SHORT]
        long = [i for i in open_words if len(words[i]) > SHORT]
        for some, merge in ((short, self._merge_spans), (long, self._merge)):
            if some:
                ends = np.cumsum([len(words[i]) for i in some], dtype=np.int64)
                for i, ids in zip(some, merge(b"".join([words[i] for i in some]), ends)):
                    found[i] = ids
        return found

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.made[at], NONE)

    def _merge_spans(self, data: bytes, ends: np.ndarray) -> Iterator[bytes]:
        """Merges all words together, one span of ranks after the other; in each word the lowest rank goes first."""
        codes = np.frombuffer(data, np.uint8)
        size, starts = len(codes), np.concatenate(([0], ends[:-1]))
        # One place more stands for what lies outside a word; it pairs with nothing.
        ids = np.append(self.bytes[codes], 0xFFFFFFFF)
        word = np.repeat(np.arange(len(ends)), ends - starts)
        ahead, behind = np.arange(1, size + 2), np.arange(-1, size)
        ahead[ends - 1], behind[starts] = size, size
        now = np.concatenate((self.first[codes[:-1], codes[1:]], [NONE, NONE]))
        now[ends - 1] = NONE
        places: list[list[np.ndarray]] = [[] for _ in self.spans]

        def index(at: np.ndarray, first: int) -> None:
            span = np.maximum(np.searchsorted(self.spans, now[at], "right"), first)
            for i in range(first, len(places)):
                places[i].append(at[span == i])

        index(np.arange(size), 0)
        for span, end in enumerate(self.spans):
            while places[span]:
                at = np.sort(np.concatenate(places[span]))
                places[span] = []
                at = at[now[at] < end]
                if not len(at):
                    break
                # Of each word the leftmost place of its lowest rank; the others wait, since the merge may make a lower pair.
                begin = np.flatnonzero(np.diff(word[at], prepend=-1))
                left = np.minimum.reduceat(now[at] << 32 | at, begin) & 0xFFFFFFFF
                places[span].append(at)
                right = ahead[left]
                ids[left], ids[right], now[right] = now[left], -1, NONE
                ahead[left] = after = ahead[right]
                behind[after] = left
                before = behind[left]
                now[left] = self._rank_of(ids[left], ids[after])
                now[before] = self._rank_of(ids[before], ids[left])
                now[size] = NONE
                index(np.concatenate((left, before)), span)
        return _split_ids(ids[:-1], word, len(ends))

    def _merge(self, data: bytes, ends: np.ndarray) -> Iterator[bytes]:
        codes = np.frombuffer(data, np.uint8)
        size, starts = len(codes), np.concatenate(([0], ends[:-1]))
        ids = self.bytes[codes].tolist()
        owner = np.repeat(np.arange(len(ends)), ends - starts)
        ahead, behind = np.arange(1, size + 1), np.arange(-1, size - 1)
        ahead[ends - 1], behind[starts] = -1, -1
        rank_at = np.append(self.first[codes[:-1], codes[1:]], NONE)
        rank_at[ends - 1] = NONE
        order = np.argsort(rank_at, kind="stable")
        found, begin = np.unique(rank_at[order], return_index=True)
        places = {r: p.tolist() for r, p in zip(found.tolist(), np.split(order, begin[1:])) if r != NONE}
        queue = sorted(places)
        ahead, behind, now, word = ahead.tolist(), behind.tolist(), rank_at.tolist(), owner.tolist()
        pairs = self.pairs

        def index(left: int, rank: int) -> None:
            if rank in places:
                places[rank].append(left)
            else:
                places[rank] = [left]
                heapq.heappush(queue, rank)

        while queue:
            rank = heapq.heappop(queue)
            waiting: set[int] = set()
            again = []
            for left in sorted(places.pop(rank)):
                if now[left] != rank:
                    continue
                if waiting and word[left] in waiting:
                    again.append(left)
                    continue
                right = ahead[left]
                ids[left], ids[right], now[right] = rank, -1, NONE
                ahead[left] = after = ahead[right]
                new = old = NONE
                if after >= 0:
                    behind[after] = left
                    new = pairs.get(rank << 32 | ids[after], NONE)
                    if new != NONE:
                        index(left, new)
                now[left] = new
                before = behind[left]
                if before >= 0:
                    now[before] = old = pairs.get(ids[before] << 32 | rank, NONE)
                    if old != NONE:
                        index(before, old)
                # A new pair of lower rank goes first in its word; the rest of the word waits for it.
                if new < rank or old < rank:
                    waiting.add(word[left])
            for left in again:
                index(left, rank)
        return _split_ids(np.array(ids), owner, len(ends))


def _split_ids(ids: np.ndarray, owner: np.ndarray, words: int) -> Iterator[bytes]:
    """The ids left over in each word, as 32-bit bytes."""
    left_over = ids >= 0
    bounds = 4 * np.concatenate(([0], np.cumsum(np.bincount(owner[left_over], minlength=words))))
    joined = ids[left_over].astype("<u4").tobytes()
    return (joined[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()))


def piece_encoder(ranks: Ranks, pattern: str = PATTERN) -> PieceTable:
    """Encodes whole texts: splits them by ``pattern`` and replays the merges over the distinct words."""
    split, merges = regex.compile(pattern), Merges(ranks)
    known: dict[str, bytes] = {}

    def encode(texts: list[str]) -> Iterator[bytes]:
        if len(known) > LIMIT // 2:
            known.clear()
        words = [split.findall(text) for text in texts]
        new = list({w for ws in words for w in ws if w not in known})
        for i in range(0, len(new), MERGED_AT_ONCE):
            some = new[i:i + MERGED_AT_ONCE]
            known.update(zip(some, merges.replay([w.encode() for w in some])))
        return (b"".join([known[w] for w in ws]) for ws in words)

    return PieceTable(encode)


def _worker_table(shared: Broadcast, pattern: str) -> PieceTable:
    return kept("merges", "pieces", (shared, pattern), lambda: piece_encoder(shared.value, pattern))


def text_runs(column: pa.Array, limit: int = BATCH_CHARS) -> Iterator[list[str]]:
    """The texts in runs of about ``limit`` characters; null is empty."""
    run, size = [], 0
    for text in column:
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= limit:
            yield run
            run, size = [], 0
    yield run


def _ids_of(texts: list[str], table: PieceTable) -> pa.ListArray:
    encoded = table.encode(texts) if texts else []
    bounds = np.concatenate(([0], np.cumsum([len(e) // 4 for e in encoded]))).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def _token_bytes(shared: Broadcast) -> np.ndarray:
    """The bytes of each id."""

    def table() -> np.ndarray:
        tokens = dict(zip(shared.value.values(), shared.value))
        return np.array([tokens.get(i, b"") for i in range(max(tokens, default=0) + 1)], object)

    return kept("merges", "tokens", shared, table)


def _bytes_of(ids: pa.ListArray, tokens: np.ndarray) -> pa.BinaryArray:
    bounds, values = ids.offsets.to_numpy(), ids.values.to_numpy()
    return pa.array([b"".join(tokens[values[a:b]].tolist()) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary(),
                    mask=ids.is_null().to_numpy(zero_copy_only=False))


def encode(text: Column, ranks: Ranks, pattern: str = PATTERN) -> Column:
    """The ids of each whole text as an array of int; a null or empty text has none."""
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.concat_arrays([_ids_of(run, _worker_table(shared, pattern)) for run in text_runs(column)])

    return ids(text)


def decode(ids: Column, ranks: Ranks) -> Column:
    """The bytes that the ids stand for; null ids give null."""
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def text(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield _bytes_of(column, _token_bytes(shared))

    return text(ids)


def encode_documents(docs: DataFrame, ranks: Ranks, pattern: str = PATTERN) -> DataFrame:
    """``docs`` with ``ids`` and ``decoded``, the bytes read back from the ids; columns of these names are replaced.

    One worker does both, run by run, so that neither the tables nor the ids of a batch are held twice.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def both(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for run in text_runs(column):
                ids = _ids_of(run, _worker_table(shared, pattern))
                yield pa.StructArray.from_arrays([ids, _bytes_of(ids, _token_bytes(shared))], ["ids", "decoded"])

    found = docs.withColumn("_tokens", both("text"))
    return found.withColumns({"ids": F.col("_tokens.ids"), "decoded": F.col("_tokens.decoded")}).drop("_tokens")
