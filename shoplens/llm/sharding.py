"""Deal documents into shards of equal bytes by histogram sort.

Rows are ordered by a key that keeps equal texts together. The exact bytes below a
grid of probe keys are counted; the grid is refined around each wanted boundary until
the boundary is near enough; then the rows move once, to their shard.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.lineage import saved

KEY_BITS = 62
PROBES = 1024


def sort_key(text_hash: Column, doc_id: Column) -> Column:
    """A 62-bit key: the upper half from the text, the lower from the id, so that many copies of a text can be split."""
    low = F.shiftrightunsigned(F.xxhash64(doc_id, text_hash), 33)
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(text_hash), 33), 31).bitwiseOR(low)


def splitters(weights: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The shards - 1 keys at which shards begin, for rows of (key, size).

    Each boundary is within ``tolerance`` of a shard's bytes of its ideal place, or as near as whole rows allow.
    Each pass brings at most ``PROBES`` sums for each boundary to the caller.
    """
    total = weights.agg(F.sum("size")).first()[0] or 0
    targets = {i: total * i / shards for i in range(1, shards)}
    # Open intervals by lower key: width, exact bytes below, and the boundaries wanted inside.
    opened = {0: (1 << KEY_BITS, 0, sorted(targets))}
    found: dict[int, int] = {}
    while opened and total:
        starts = sorted(opened)
        step = opened[starts[0]][0] // PROBES or 1
        inside = reduce(lambda a, b: a | b, [F.col("key").between(s, s + opened[s][0] - 1) for s in starts])
        cells = weights.where(inside).groupBy(F.expr(f"key div {step}").alias("cell")).agg(F.sum("size").alias("size"))
        sums = {cell * step: size for cell, size in cells.collect()}
        narrower: dict[int, tuple[int, int, list[int]]] = {}
        for start in starts:
            width, below, wanted = opened[start]
            for cell in sorted(k for k in sums if start <= k < start + width):
                for i in [i for i in wanted if i not in found and targets[i] <= below + sums[cell]]:
                    before, after = targets[i] - below, below + sums[cell] - targets[i]
                    if min(before, after) <= tolerance * total / shards or step == 1:
                        found[i] = cell if before <= after else cell + step
                    elif cell in narrower:
                        if i not in narrower[cell][2]:
                            narrower[cell][2].append(i)
                    else:
                        narrower[cell] = (step, below, [i])
                wanted = [i for i in wanted if i not in found and i not in narrower.get(cell, (0, 0, []))[2]]
                below += sums[cell]
        opened = narrower
    return [found.get(i, 1 << KEY_BITS) for i in sorted(targets)]


def shard_by_bytes(docs: DataFrame, shards: int, *, size: str = "size", text_hash: str = "text_hash",
                   tolerance: float = 0.001, block_rows: int = 10_000) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (from 0 without gaps in each shard).

    ``docs`` has doc_id, the column ``size`` with each row's bytes, and ``text_hash``, a
    hash that equal texts share. Shards hold equal bytes up to the tolerance or one row;
    equal texts share a shard unless a boundary falls among them. Slots are numbered in
    blocks of about ``block_rows`` rows, so no task sorts a whole shard. Columns named
    shard or slot are replaced; rows alike in id and text stay together.
    """
    keyed = docs.drop("shard", "slot").withColumn("_key", sort_key(F.col(text_hash), F.col("doc_id")))
    weights = saved(keyed.select(F.col("_key").alias("key"), F.col(size).alias("size")))
    begins = splitters(weights, shards, tolerance)
    blocks = max(1, -(-weights.count() // (shards * block_rows)))

    def shard(key: Column) -> Column:
        return reduce(add, [(key >= b).cast("int") for b in begins], F.lit(0))

    counts = weights.groupBy(shard(F.col("key")).alias("shard"), F.pmod("key", F.lit(blocks)).alias("_block")).count()
    earlier = Window.partitionBy("shard").orderBy("_block")
    before = counts.select("shard", "_block", (F.sum("count").over(earlier) - F.col("count")).alias("_before"))
    placed = keyed.withColumn("shard", shard(F.col("_key"))).withColumn("_block", F.pmod("_key", F.lit(blocks)))
    in_block = Window.partitionBy("shard", "_block").orderBy("_key", "doc_id")
    numbered = placed.withColumn("_row", F.row_number().over(in_block) - 1)
    return numbered.join(before, ["shard", "_block"]).withColumn("slot", F.col("_before") + F.col("_row")).drop(
        "_key", "_block", "_before", "_row")
