"""Near-duplicate documents by SimHash fingerprints, without missing a pair.

1. Every bit of a fingerprint is the majority of that bit over the hashes of all word
   shingles, so similar texts differ in few bits.
2. Fingerprints are cut into ``BLOCKS`` blocks. Two that differ in at most ``bits`` bits
   agree in all blocks but ``bits``, so each set of that many other blocks is a join key.
3. Within a key, the differing bits are counted exactly. A key with more fingerprints
   than one task should hold is left to a second exact way: any two close fingerprints
   share a midpoint, which differs from each in at most half of the bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.lineage import saved

SEED = 42
BLOCKS = 7
HELD = 1 << 14
HASHED_AT_ONCE = 1 << 16
Batches = Iterator[pa.RecordBatch]


def _simhash(text: bytes, words: int) -> int:
    """The fingerprint of one text, from runs of a bounded number of shingles."""
    found = text.lower().split()
    if not found:
        return 0
    joined, ends = b" ".join(found), np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(found) - words + 1)
    ends = ends[-last:]
    ones = np.zeros(64, np.int64)
    for i in range(0, last, HASHED_AT_ONCE):
        spans = zip(starts[i:min(last, i + HASHED_AT_ONCE)].tolist(), ends[i:i + HASHED_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big", signed=True)


def fingerprint(text: Column, words: int = 5) -> Column:
    """The 64-bit fingerprint of each whole text as a long.

    A-Z are in lower case, words end at white space, and a text of fewer than ``words``
    words is one shingle. Null texts and texts without words have fingerprint 0.
    """

    @F.arrow_udf("long")
    def digest(column: pa.Array) -> pa.Array:
        return pa.array([_simhash(t.as_py() or b"", words) for t in column], pa.int64())

    return digest(text.cast("binary"))


def _differing(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def key_masks(bits: int, blocks: int = BLOCKS) -> list[int]:
    """Signed 64-bit masks, one for each choice of blocks that two fingerprints can agree in."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(block, blocks - bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links between distinct fingerprints that join each to all it can reach, one link for each but the first."""
    links, left = [], prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = _differing(left, one) <= bits
            if near.any():
                links += [(int(one), int(other)) for other in left[near]]
                reached += list(left[near])
                left = left[~near]
    return links


def _table(links: np.ndarray | list) -> pa.RecordBatch:
    columns = np.array(links, np.int64).reshape(-1, 2).T.copy()
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b"])


def _runs(batches: Batches, keys: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(fingerprints, starts) of whole groups from sorted rows, whose last column is the fingerprint."""
    held = np.zeros((0, keys + 1), np.int64)
    for batch in batches:
        rows = np.vstack((held, np.column_stack([c.to_numpy() for c in batch.columns])))
        starts = np.flatnonzero(np.concatenate(([True], (rows[1:, :keys] != rows[:-1, :keys]).any(axis=1)))[:len(rows)])
        if len(starts):
            yield rows[:starts[-1], keys], starts[:-1]
            held = rows[starts[-1]:]
    yield held[:, keys], np.zeros(min(1, len(held)), np.int64)


def _close_in_keys(rows: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) within each key of rows (part, key, print)."""

    def link(batches: Batches) -> Batches:
        for prints, starts in _runs(batches, 2):
            sizes = np.diff(np.append(starts, len(prints)))
            first = starts[sizes == 2]
            near = first[_differing(prints[first], prints[first + 1]) <= bits]
            found = [np.column_stack((prints[near], prints[near + 1]))]
            found += [np.array(spanning_links(prints[a:a + n], bits), np.int64).reshape(-1, 2)
                      for a, n in zip(starts[sizes > 2], sizes[sizes > 2])]
            yield _table(np.unique(np.vstack(found), axis=0))

    rows = rows.repartition("part", "key").sortWithinPartitions("part", "key", "print")
    return rows.select("part", "key", "print").mapInArrow(link, "a long, b long")


def _close_by_midpoints(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that join the same fingerprints as all pairs do; a midpoint has a bounded number of them."""
    near = [sum(1 << b for b in flipped) for n in range(-(-bits // 2) + 1) for flipped in combinations(range(64), n)]
    flips = np.array(near, np.uint64).view(np.int64)

    def spread(batches: Batches) -> Batches:
        for batch in batches:
            column = batch.column(0).to_numpy()
            for i in range(0, len(column), 256):
                some = column[i:i + 256]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((some[:, None] ^ flips).ravel()), pa.array(np.repeat(some, len(flips)))], ["middle", "print"])

    def link(batches: Batches) -> Batches:
        for found, starts in _runs(batches, 1):
            sizes = np.diff(np.append(starts, len(found)))
            if bits % 2 == 0:
                first = np.repeat(found[starts], sizes)
                yield _table(np.unique(np.column_stack((first, found))[first != found], axis=0))
            else:  # the two halves may add up to one bit too many
                yield _table([p for a, n in zip(starts, sizes) if n > 1 for p in spanning_links(found[a:a + n], bits)])

    rows = prints.mapInArrow(spread, "middle long, print long")
    return rows.repartition("middle").sortWithinPartitions("middle", "print").mapInArrow(link, "a long, b long")


def close_links(prints: DataFrame, bits: int, held: int = HELD) -> DataFrame:
    """Links (a, b) between the distinct fingerprints ``print`` that join all those within ``bits`` bits of each other."""
    keys = [F.struct(F.lit(i).cast("long").alias("part"), F.col("print").bitwiseAND(F.lit(m)).alias("key"))
            for i, m in enumerate(key_masks(bits))]
    rows = prints.select(F.explode(F.array(*keys)).alias("at"), "print").select("at.*", "print")
    large = saved(rows.groupBy("part", "key").count().where(F.col("count") > held).drop("count"))
    if not large.limit(1).count():
        return _close_in_keys(rows, bits)
    links = _close_in_keys(rows.join(large, ["part", "key"], "left_anti"), bits)
    crowded = rows.join(large, ["part", "key"], "left_semi").select("print").distinct()
    return links.unionByName(_close_by_midpoints(crowded, bits))


def near_copies(docs: DataFrame, *, words: int = 5, bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``, which has doc_id and text.

    Documents link when their fingerprints differ in at most ``bits`` bits (up to 6);
    component_id is the least doc_id reachable over links. All texts without words have
    fingerprint 0 and link like any other. A row without an id belongs to a group, but
    never names it.
    """
    marked = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint(F.col("text"), words).alias("print")))
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("least"))
    groups = components(close_links(prints.select("print"), bits))
    rooted = prints.join(groups, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("print", "component_id")
    return marked.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
