"""Similarity digests from the improbable byte windows of a text.

Every 64-byte window has an entropy, and how many windows of the corpus have the same
says how rare it is. Windows that are the rarest of their surroundings become
features. They go into a chain of Bloom filters, and two texts are compared by how many
bits their filters share beyond what chance would give.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.textbytes import gram_codes, slices, span_hashes

WINDOW = 64
LEVELS = 1024
POPULAR = 16
SHORT = 144
PIECE = 6
FEATURES = 160
FILTER_BITS = 2048
HASHES = 5

# n log2 n in whole units, so that a window's sum depends on its bytes alone.
_SUMS = np.round(np.arange(WINDOW + 2) * np.log2(np.maximum(np.arange(WINDOW + 2), 1)) * 1000).astype(np.int64)
_STEP = np.diff(_SUMS)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of the window from each position on, from 0 to LEVELS - 1; windows past the end are missing."""
    size = len(data)
    if size < WINDOW:
        return np.zeros(0, np.int64)
    before, after = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
    for lag in range(1, WINDOW + 1):
        same = data[lag:] == data[:-lag]
        before[lag:] += same
        after[:-lag] += same[:size - lag]
    change = _STEP[before]
    change[WINDOW:] -= _STEP[after[:size - WINDOW]]
    sums = np.cumsum(change)[WINDOW - 1:]
    return (LEVELS - 1) - sums * (LEVELS - 1) // int(_SUMS[WINDOW])


def _whole_windows(offsets: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` windows lie inside one text."""
    edge = np.zeros(count + 1, int)
    long = np.diff(offsets) >= WINDOW
    np.add.at(edge, offsets[:-1][long], 1)
    np.add.at(edge, offsets[1:][long] - WINDOW + 1, -1)
    return np.cumsum(edge)[:count] > 0


def rarity(docs: DataFrame) -> np.ndarray:
    """How many windows of all texts have each entropy level: the lower, the rarer."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0), 1 << 18):
                levels = entropy_levels(data)
                total += np.bincount(levels[_whole_windows(offsets, len(levels))], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(total)], ["level", "n"])

    counts = np.zeros(LEVELS, np.int64)
    for level, n in docs.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n")).collect():
        counts[level] = n
    return counts


def features(data: np.ndarray, offsets: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of the chosen windows, in the order of the texts.

    Each run of 64 windows votes for its rarest, the first of equals; windows with 16 votes
    are chosen. A short text has few of them or none, so runs of 6 bytes are features too:
    all of them up to ``SHORT`` bytes, and ever fewer, chosen by their hash, the longer the
    text. A text without any feature, but not empty, is one as a whole.
    """
    levels = entropy_levels(data)
    chosen = np.zeros(0, np.int64)
    if len(levels):
        whole = _whole_windows(offsets, len(levels))
        place = np.arange(len(levels))
        least = np.where(whole, rank[levels], LEVELS) * np.int64(1 << 40) + place
        step = 1
        while step < WINDOW:
            least[:-step] = np.minimum(least[:-step], least[step:])
            step *= 2
        votes = np.bincount(least[whole] & ((1 << 40) - 1), minlength=len(levels))
        chosen = np.flatnonzero(votes >= POPULAR)
    text, sizes = np.searchsorted(offsets, chosen, "right") - 1, np.diff(offsets)
    codes = gram_codes(data, PIECE, 30)
    limit = np.minimum(1, (SHORT / np.maximum(sizes, 1)) ** 2) * (1 << 30)
    piece = np.flatnonzero(codes < np.repeat(limit, sizes)[:len(codes)])
    short = np.searchsorted(offsets, piece, "right") - 1
    inside = piece + PIECE <= offsets[short + 1]
    piece, short = piece[inside], short[inside]
    bare = np.flatnonzero((np.bincount(np.concatenate((text, short)), minlength=len(sizes)) == 0) & (sizes > 0))
    starts = np.concatenate((chosen, piece, offsets[bare]))
    ends = np.concatenate((chosen + WINDOW, piece + PIECE, offsets[bare + 1]))
    text = np.concatenate((text, short, bare))
    order = np.argsort(text, kind="stable")
    return text[order], span_hashes(data, starts, ends)[order]


def digests(column: pa.Array, rank: np.ndarray) -> Iterator[bytes]:
    """The filters of each text, end to end; a null or empty text has none."""
    for first, end, data, offsets in slices(column, 1 << 18):
        text, hashes = features(data, offsets, rank)
        counts = np.bincount(text, minlength=end - first)
        begin = np.cumsum(counts) - counts
        filters = -(-counts // FEATURES)
        base = np.cumsum(filters) - filters
        row = base[text] + (np.arange(len(text)) - begin[text]) // FEATURES
        bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
        for i in range(HASHES):
            bits[row, ((hashes >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)).astype(np.int64)] = True
        packed = np.packbits(bits, axis=1)
        yield from (packed[a:a + n].tobytes() for a, n in zip(base, filters))


def overlap(a: bytes, b: bytes) -> float:
    """Likeness from 0 to 1: each filter of the shorter chain against its best match in the other, beyond chance."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    one, other = (np.frombuffer(x, np.uint64).reshape(-1, FILTER_BITS // 64) for x in sorted((a, b), key=len))
    m, n = np.bitwise_count(one).sum(axis=1)[:, None], np.bitwise_count(other).sum(axis=1)
    shared = np.array([np.bitwise_count(row & other).sum(axis=1) for row in one])
    chance = m * n / FILTER_BITS
    score = (shared - chance) / np.maximum(np.minimum(m, n) - chance, 1e-9)
    return float(np.clip(score.max(axis=1), 0, 1).mean())


def fingerprint(text: Column, rarity_counts: np.ndarray) -> Column:
    """The digest of each whole text as base64, equal for equal texts; null and empty texts have an empty one."""
    rank = np.argsort(np.argsort(rarity_counts, kind="stable"), kind="stable")

    @F.arrow_udf("string")
    def digest(column: pa.Array) -> pa.Array:
        return pa.array([base64.b64encode(d).decode() for d in digests(column, rank)], pa.string())

    return digest(text)


def compare(text: Column, rarity_counts: np.ndarray, own: Column, other: Column) -> Column:
    """A struct of the ``fingerprint`` of a text, and how alike ``own`` is to it (``near``) and to the fingerprint ``other`` (``near_other``).

    Likeness goes from 0 to 1; a null fingerprint counts as empty.
    """
    rank = np.argsort(np.argsort(rarity_counts, kind="stable"), kind="stable")

    @F.arrow_udf("struct<fingerprint: string, near: double, near_other: double>")
    def both(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, owns, others in columns:
            found, near, apart = [], [], []
            for digest, a, b in zip(digests(texts, rank), owns, others):
                a, b = (base64.b64decode(x.as_py() or "") for x in (a, b))
                found.append(base64.b64encode(digest).decode())
                near.append(overlap(a, digest))
                apart.append(overlap(a, b))
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(near, pa.float64()), pa.array(apart, pa.float64())],
                                             ["fingerprint", "near", "near_other"])

    return both(text, own, other)


def with_following(docs: DataFrame, columns: list[str], *, bucket_bytes: int = 8 << 20, most_buckets: int = 20_000) -> DataFrame:
    """``docs`` with a struct ``following`` of the given columns of the next row by descending doc_id; after the last, the first.

    Rows are dealt by ranges of doc_id, and the first row of each range is also sent to the
    end of the range before it, so that no task sees more than its range. Rows with the
    same id follow each other in the order of their text's hash; rows without one come last.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(min(most_buckets, max(1, total // bucket_bytes)))
    shares = [i / buckets for i in range(1, buckets)]
    cuts = docs.agg(F.percentile_approx(place, shares, 10 * buckets)).first()[0] if shares else []
    cuts = np.unique(np.array(cuts or [], np.int64))

    @F.arrow_udf("int")
    def bucket(order: pa.Array) -> pa.Array:
        return pa.array((len(cuts) - np.searchsorted(cuts, order.to_numpy())).astype(np.int32))

    # Not from a column made before, so that one Python worker does this and the caller's own functions on texts.
    docs = docs.withColumns({"_order": place, "_bucket": bucket(place)})
    tops = docs.groupBy("_bucket").agg(F.max("_order").alias("_order")).orderBy("_bucket").collect()
    before = [(top, tops[i - 1][0]) for i, (_, top) in enumerate(tops)]
    sent = docs.sparkSession.createDataFrame(before, "_order long, _also int")
    copies = F.explode(F.array(F.struct(F.col("_bucket").alias("to"), F.lit(False).alias("tail")),
                               F.struct(F.col("_also").alias("to"), F.lit(True).alias("tail")))).alias("_copy")
    dealt = docs.join(F.broadcast(sent), "_order", "left").select("*", copies).where("_copy.to is not null")
    order = Window.partitionBy("_copy.to").orderBy("_copy.tail", F.desc("_order"), F.xxhash64("text"))
    # Column by column: a struct of them would be made before the shuffle and move every text twice.
    following = F.struct(*[F.lead(c).over(order).alias(c) for c in columns])
    return dealt.withColumn("following", following).where("not _copy.tail").drop(
        "_order", "_bucket", "_also", "_copy")
