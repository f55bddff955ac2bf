"""Near-duplicate documents by the Jaccard similarity of their word n-grams, exactly.

1. Each text becomes a set of hashed n-grams; equal sets are one from then on.
2. Two similar sets must share some of their leading n-grams, where the rarest of the
   corpus come first: in a large corpus most n-grams recur in texts that have little else
   in common. Sets that share enough leading n-grams form candidate groups.
3. A signature tree over each group finds the links. Groups too large for one task are
   first compared with a few members each; only sets that these do not join to the others
   meet the whole group, in bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.lineage import saved
from shoplens.llm.shingles import shingle_sets
from shoplens.llm.sigtree import spanning_links
from shoplens.llm.textbytes import mix

PLACE_BITS = 22
PART_PLACES = 1 << 16
BLOCK = 64
GROUP = 1000
SURE = 1 << 40
Batches = Iterator[pa.RecordBatch]


def gram_counts(docs: DataFrame, words: int) -> np.ndarray:
    """About how often n-grams occur, by the first ``PLACE_BITS`` bits of their hash.

    N-grams with the same first bits are counted together, and counts end at 65,535. They
    only set the order of n-grams, so results do not depend on them.
    """

    def count(batches: Batches) -> Batches:
        counts = np.zeros(1 << PLACE_BITS, np.uint8)
        for batch in batches:
            for _, _, grams in shingle_sets(batch.column(0), words):
                place, n = np.unique(grams >> np.uint64(64 - PLACE_BITS), return_counts=True)
                counts[place] = np.minimum(counts[place] + n, 255)
        yield table({part: n for part, n in enumerate(counts.reshape(-1, PART_PLACES)) if n.any()})

    def total(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, n in zip(*[c.to_pylist() for c in batch.columns]):
                sums[part] = np.frombuffer(n, np.uint8) + sums.get(part, np.zeros(PART_PLACES, np.uint32))
        yield table({part: np.minimum(n, 65535).astype(np.uint16) for part, n in sums.items()})

    def table(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int64()), pa.array([n.tobytes() for n in parts.values()], pa.binary())], ["part", "n"])

    found = np.zeros(((1 << PLACE_BITS) // PART_PLACES, PART_PLACES), np.uint16)
    parts = docs.select("text").mapInArrow(count, "part long, n binary").repartition("part").mapInArrow(total, "part long, n binary")
    for part, n in parts.toLocalIterator():
        found[part] = np.frombuffer(n, np.uint16)
    return found.ravel()


def token_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, text_hash, size, set_id, leading, usual): set_id is a 64-bit hash of the whole set, null for an empty one.

    ``leading`` has the rarest n-grams of the set, as many as it must show to share one with any similar set.
    ``usual`` is how often these occur on average.
    """
    counts = docs.sparkSession.sparkContext.broadcast(gram_counts(docs, words))

    def convert(batches: Batches) -> Batches:
        for batch in batches:
            for first, bounds, grams in shingle_sets(batch.column(1), words):
                sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(grams))))
                sizes = np.diff(bounds)
                ids = mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64)).view(np.int64)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                rarity = counts.value[grams >> np.uint64(64 - PLACE_BITS)]
                # Equally rare n-grams stay in the order of their hashes.
                order = np.argsort((owner << 16) | rarity, kind="stable")
                shown = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
                lead = order[np.arange(len(grams)) - bounds[owner] < shown[owner]]
                usual = np.bincount(owner[lead], rarity[lead], len(sizes)) / np.maximum(shown, 1)
                ends = np.concatenate(([0], np.cumsum(shown))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sizes)), batch.column(2).slice(first, len(sizes)), pa.array(sizes), pa.array(ids, mask=sizes == 0),
                    pa.ListArray.from_arrays(ends, pa.array(grams[lead].view(np.int64))), pa.array(usual)],
                    ["doc_id", "text_hash", "size", "set_id", "leading", "usual"])

    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        convert, "doc_id long, text_hash long, size long, set_id long, leading array<long>, usual double")


def _pairs(gram: np.ndarray, owner: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """Rows (a, b, size a, size b, count) for sets that share a gram; ``gram`` is sorted.

    Beyond ``BLOCK`` holders, each is only paired with the first, as a sure candidate.
    """
    starts = np.flatnonzero(np.concatenate(([True], gram[1:] != gram[:-1])))
    counts = np.diff(np.append(starts, len(gram)))
    found = []
    for n in np.unique(counts[(counts > 1) & (counts <= BLOCK)]):
        rows = starts[counts == n][:, None] + np.arange(n)
        i, j = np.triu_indices(n, 1)
        a, b = rows[:, i].ravel(), rows[:, j].ravel()
        near = (100 * size[a] >= percent * size[b]) & (100 * size[b] >= percent * size[a])
        found.append(np.column_stack((owner[a], owner[b], size[a], size[b], np.ones(len(a), int)))[near])
    for start, n in zip(starts[counts > BLOCK], counts[counts > BLOCK]):
        a, b = np.full(n - 1, start), np.arange(start + 1, start + n)
        found.append(np.column_stack((owner[a], owner[b], size[a], size[b], np.full(n - 1, SURE))))
    if not found:
        return np.zeros((0, 5), int)
    pairs = np.vstack(found)
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    new = np.flatnonzero(np.concatenate(([True], (pairs[1:, :2] != pairs[:-1, :2]).any(axis=1)))[:len(pairs)])
    return np.column_stack((pairs[new, :4], np.add.reduceat(pairs[:, 4], new))) if len(new) else pairs


def candidate_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of set ids that share enough leading n-grams to be similar, or are joined through such pairs."""

    def share(batches: Batches) -> Batches:
        held = np.zeros((0, 3), int)
        for batch in batches:
            rows = np.vstack((held, np.column_stack([c.to_numpy() for c in batch.columns])))
            last = np.searchsorted(rows[:, 0], rows[-1, 0]) if len(rows) else 0
            # The last gram may go on in the next batch. Of many holders only the first is needed again.
            done = len(rows) if len(rows) - last > BLOCK else last
            yield table(_pairs(*rows[:done].T, percent))
            held = rows[last:] if done == last else np.repeat(rows[last:last + 1], BLOCK, axis=0)
        yield table(_pairs(*held.T, percent))

    def table(pairs: np.ndarray) -> pa.RecordBatch:
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in pairs.T.copy()], ["a", "b", "m", "n", "shared"])

    rows = sets.select(F.explode("leading").alias("gram"), "set_id", "size")
    rows = rows.repartition("gram").sortWithinPartitions("gram", "set_id")
    pairs = rows.mapInArrow(share, "a long, b long, m long, n long, shared long")
    pairs = pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.max("m").alias("m"), F.max("n").alias("n"))
    # Of the n-grams after the leading ones, at most these can be shared as well.
    rest = F.greatest(*[F.ceil(F.col(c) * percent / 100) - 1 for c in "mn"])
    return pairs.where(F.col("shared") + rest >= F.ceil((F.col("m") + F.col("n")) * percent / (100 + percent))).select("a", "b")


def _grams_of(docs: DataFrame, words: int) -> DataFrame:
    """The sorted n-grams of each row's text as 64-bit values in ``grams``; the other columns stay."""

    @F.arrow_udf("binary")
    def grams(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([g[a:b].tobytes() for _, bounds, g in shingle_sets(column, words)
                            for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())

    return docs.withColumn("grams", grams("text")).drop("text")


def _links(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) in each group of rows (key, asked, set_id, grams).

    Asked sets are at most ``GROUP`` to a key. They are linked among each other, and with
    the other sets of the key, which are read in blocks and not compared with each other.
    """

    def join(batches: Batches) -> Batches:
        key, asked, others = None, [], []

        def flush(end: bool) -> list[tuple[int, int]]:
            nonlocal others
            found = []
            if asked and others:
                pairs = spanning_links([g for _, g in asked], [g for _, g in others], percent)
                found += [(asked[i][0], others[j][0]) for i, j in pairs]
            if end and len(asked) > 1:
                found += [(asked[i][0], asked[j][0]) for i, j in spanning_links([g for _, g in asked], None, percent)]
            others = []
            return found

        def table(found: list[tuple[int, int]]) -> pa.RecordBatch:
            columns = np.array(found, np.int64).reshape(-1, 2).T.copy()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b"])

        for batch in batches:
            found = []
            for k, first, set_id, grams in zip(*[c.to_pylist() for c in batch.columns]):
                if k != key:
                    found += flush(True)
                    key, asked = k, []
                (asked if first else others).append((set_id, np.frombuffer(grams, np.uint64)))
                if len(others) >= GROUP:
                    found += flush(False)
            yield table(found)
        yield table(flush(True))

    rows = rows.select("key", "asked", "set_id", "grams").repartition("key")
    return rows.sortWithinPartitions("key", F.desc("asked"), "set_id").mapInArrow(join, "a long, b long")


def similar_documents(docs: DataFrame, *, words: int = 5, percent: int = 80, broadcast_rows: int = 1_000_000) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``, which has doc_id and text.

    Documents link when their sets of ``words``-word n-grams have a Jaccard similarity of
    at least ``percent`` / 100; component_id is the least doc_id reachable over links.
    Null and blank texts link with nothing. Two different sets count as equal only if
    their 64-bit hashes collide.
    """
    return similar_texts(docs, words=words, percent=percent, broadcast_rows=broadcast_rows).drop("text_hash")


def similar_texts(docs: DataFrame, *, words: int = 5, percent: int = 80, broadcast_rows: int = 1_000_000) -> DataFrame:
    """``similar_documents`` with the ``text_hash`` of each row, which tells different texts with the same doc_id apart."""
    sets = saved(token_sets(docs, words, percent))
    distinct = sets.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))).alias("first"), F.any_value("size").alias("size"), F.any_value("leading").alias("leading"),
        F.any_value("usual").alias("usual"))
    groups = components(candidate_pairs(distinct, percent))
    sizes = groups.groupBy("root").agg(F.count("*").alias("members"))
    members = groups.join(sizes, "root").join(
        distinct.select("set_id", "first.doc_id", "first.text_hash", "usual"), F.col("node") == F.col("set_id")).drop("node")
    members = saved(members)
    # Few documents have a candidate; while their ids are few enough, the texts need not be shuffled to find them.
    chosen = F.broadcast(members) if members.count() <= broadcast_rows else members
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash")).where("text is not null")
    grams = _grams_of(texts.join(chosen, ["doc_id", "text_hash"]), words)
    small = grams.where(F.col("members") <= GROUP)
    links = _links(small.select(F.struct("root", F.lit(0), F.lit(0)).alias("key"), F.lit(True).alias("asked"), "set_id", "grams"), percent)
    if members.where(F.col("members") > GROUP).limit(1).count():
        links = links.unionByName(_large_groups(grams.where(F.col("members") > GROUP), percent))
    roots = components(links)
    placed = sets.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "text_hash", "size", F.coalesce("root", "set_id").alias("root"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "root", "left").select(
        "doc_id", "text_hash", F.col("size").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def _large_groups(rows: DataFrame, percent: int) -> DataFrame:
    """Links in groups of more than ``GROUP`` sets; every set meets some hubs, and what they leave apart meets all.

    The sets that hubs join need no links among each other, so only sets outside the largest
    such part of their group are left. Hubs are the sets with the most usual n-grams: edited
    copies are close to the original, which has none of their edits, but two of them differ
    by the edits of both.
    """
    part = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("members") / GROUP)).cast("int")
    rows = saved(rows)
    place = F.row_number().over(Window.partitionBy("root").orderBy(F.desc("usual"), "set_id"))
    hubs = rows.select("root", "set_id", "usual").withColumn("place", place).where(F.col("place") <= max(1, GROUP // 32))
    rows = rows.join(F.broadcast(hubs.select("set_id", F.lit(True).alias("hub"))), "set_id", "left").na.fill(False, ["hub"])
    hub = F.col("hub")
    parts = F.when(hub, F.sequence(F.lit(0), F.ceil(F.col("members") / GROUP).cast("int") - 1)).otherwise(F.array(part))
    first = saved(_links(rows.withColumn("part", F.explode(parts)).select(
        F.struct("root", F.lit(0), "part").alias("key"), hub.alias("asked"), "set_id", "grams"), percent))
    joined = components(first).select(F.col("node").alias("set_id"), F.col("root").alias("joined"))
    joined = rows.select("root", "set_id").join(joined, "set_id")
    largest = joined.groupBy("root", "joined").agg(F.count("*").alias("n")).groupBy("root").agg(F.max(F.struct("n", "joined"))["joined"].alias("joined"))
    left = rows.join(joined.join(largest, ["root", "joined"]).select("set_id"), "set_id", "left_anti")
    counts = left.groupBy("root").agg(F.ceil(F.count("*") * 2 / GROUP).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64(F.lit("block"), "set_id"), F.col("blocks")).cast("int")
    asked = left.join(counts, "root").select("root", block.alias("block"), "members", "set_id", "grams")
    spread = F.explode(F.sequence(F.lit(0), F.ceil(F.col("members") / GROUP).cast("int") - 1)).alias("part")
    asked = asked.select("root", "block", spread, F.lit(True).alias("asked"), "set_id", "grams")
    blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    every = rows.join(counts, "root").select("root", blocks, part.alias("part"), F.lit(False).alias("asked"), "set_id", "grams")
    every = asked.unionByName(every).select(F.struct("root", F.col("block") + 1, "part").alias("key"), "asked", "set_id", "grams")
    return first.unionByName(_links(every, percent))
