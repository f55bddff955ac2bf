"""Products that the same customers buy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import saved

# The purchases, each a customer and a product, among which one task looks for partners.
PART_PRODUCTS = 8_000_000
# Products are dealt to this many groups, each with a task of its own.
GROUPS = 32


def _partners(table: pa.Table, top: int) -> pa.Table:
    """The ``top`` partners of each product in ``own``, by shared buyers, then number.

    Each row has one buyer: which products of a group they bought, and their ``basket``.
    """
    own, basket = (table[name].combine_chunks() for name in ("own", "basket"))
    numbers, bought = np.unique(basket.flatten().to_numpy(), return_inverse=True)
    ends = np.cumsum(basket.value_lengths().to_numpy())
    baskets = np.split(bought, ends[:-1])
    products = own.flatten().to_numpy()
    order = np.argsort(products, kind="stable")
    buyers = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())[order]
    products, starts = np.unique(products[order], return_index=True)
    found = []
    for product, rows in zip(products, np.split(buyers, starts[1:])):
        if len(rows) < 2:
            continue
        seen = np.concatenate([baskets[row] for row in rows])
        if len(seen) < len(numbers) // 8:
            partners, both = np.unique(seen, return_counts=True)
        else:
            both = np.bincount(seen)
            partners = np.flatnonzero(both)
            both = both[partners]
        kept = (both > 1) & (numbers[partners] != product)
        # One value that is higher for more shared buyers, then for a lower number.
        rank = both[kept] * len(numbers) + (len(numbers) - 1 - partners[kept])
        if len(rank) > top:
            rank = np.partition(rank, -top)[-top:]
        both, back = np.divmod(rank, len(numbers))
        found.append((np.full(len(rank), product), numbers[len(numbers) - 1 - back], both))
    columns = [np.concatenate(column) for column in zip(*found)] or [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("number", "partner", "buyers_both"), columns)))


def _numbered(products: DataFrame) -> DataFrame:
    """``products`` with a ``number`` that follows the order of their ids, kept so that it stays the same in every use."""
    return saved(products.repartitionByRange("product_id").sortWithinPartitions("product_id").withColumn("number", F.monotonically_increasing_id()))


def product_affinity(transactions: DataFrame, top: int = 10, part_products: int = PART_PRODUCTS) -> DataFrame:
    """For each product the ``top`` products that most of its buyers bought too, two buyers at least.

    Pairs of products grow with the square of what a customer bought, so they are counted
    where they arise and never shuffled. A task has a group of products with the baskets
    of their buyers, and counts the partners of one product at a time. If there are more
    than ``part_products`` purchases, baskets are cut by product into parts of about that
    many in all, and the best partners of all parts are compared.
    """
    bought = transactions.filter(F.col("product_id").isNotNull()).select("customer_id", "product_id").distinct()
    everyone = bought.select(F.count_distinct("customer_id")).scalar()
    buyers = _numbered(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")))
    several = buyers.filter("buyers > 1")
    parts = max(1, -(-(several.agg(F.sum("buyers")).first()[0] or 0) // part_products))
    rows = bought.join(several, "product_id").select("customer_id", "number")
    own = rows.groupBy("customer_id", F.pmod(F.hash("number"), F.lit(GROUPS)).alias("group")).agg(F.collect_list("number").alias("own"))
    baskets = rows.groupBy("customer_id", F.pmod(F.xxhash64("number"), F.lit(parts)).alias("part")).agg(F.collect_list("number").alias("basket"))
    pairs = (own.join(baskets, "customer_id").filter("size(own) > 1 OR size(basket) > 1 OR own[0] != basket[0]")
             .groupBy("group", "part").applyInArrow(lambda table: _partners(table, top), "number long, partner long, buyers_both long"))
    order = Window.partitionBy("number").orderBy(F.desc("buyers_both"), "partner")
    best = pairs.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= top)
    others = buyers.select(F.col("number").alias("partner"), F.col("product_id").alias("also_bought"), F.col("buyers").alias("others"))
    confidence = F.col("buyers_both") / F.col("buyers")
    return (best.join(buyers, "number").join(others, "partner")
            .select("product_id", "position", "also_bought", "buyers_both", confidence.alias("confidence"),
                    (confidence / (F.col("others") / everyone)).alias("lift")))


def _best_candidates(table: pa.Table, top: int) -> pa.Table:
    """Up to ``top`` candidates for each customer, by score, then number.

    Each row has one purchase: a customer, a product ``number``, and its listed ``partners`` with the buyers they share.
    """
    names = table["customer_id"].combine_chunks().dictionary_encode()
    own, partners, shared = (table[name].combine_chunks() for name in ("number", "partners", "buyers_both"))
    buyer, own, listed = names.indices.to_numpy(), own.to_numpy(), partners.value_lengths().to_numpy()
    # What the customer has is a candidate too, ahead of all listings that name it, and goes with them.
    customer = np.concatenate((buyer, np.repeat(buyer, listed)))
    candidate = np.concatenate((own, partners.flatten().to_numpy()))
    because = np.concatenate((own, np.repeat(own, listed)))
    both = np.concatenate((np.zeros(len(own), np.int64), shared.flatten().to_numpy()))
    has = np.arange(len(both)) < len(own)
    order = np.lexsort((because, -both, ~has, candidate, customer))
    customer, candidate, because, both, has = (column[order] for column in (customer, candidate, because, both, has))
    first = np.flatnonzero(np.concatenate(([True], (customer[1:] != customer[:-1]) | (candidate[1:] != candidate[:-1]))))
    score = np.add.reduceat(both, first)[~has[first]]
    first = first[~has[first]]
    order = np.lexsort((candidate[first], -score, customer[first]))
    first, score = first[order], score[order]
    position = np.arange(len(first)) - np.searchsorted(customer[first], customer[first]) + 1
    kept = position <= top
    first = first[kept]
    return pa.table({"customer_id": names.dictionary.take(pa.array(customer[first])), "position": pa.array(position[kept], pa.int32()),
                     "candidate": candidate[first], "score": score[kept], "because": because[first]})


def recommendations(transactions: DataFrame, listed: DataFrame, top: int = 10) -> DataFrame:
    """Up to ``top`` products for each buyer, from what ``product_affinity`` lists for the products they bought.

    A candidate scores the shared buyers of all listings that name it; ``because_of`` is
    the bought product with the strongest one. Products the buyer has are left out. A
    purchase is shuffled with its product's whole listing, and candidates are only told
    apart where all purchases of a customer meet.
    """
    listed = saved(listed.select("product_id", "also_bought", "buyers_both"))
    products = _numbered(listed.select("product_id").union(listed.select("also_bought")).distinct())
    partners = products.select(F.col("product_id").alias("also_bought"), F.col("number").alias("partner"))
    listings = listed.join(partners, "also_bought").groupBy("product_id").agg(F.collect_list(F.struct("partner", "buyers_both")).alias("listing"))
    listings = products.join(listings, "product_id", "left").select(
        "product_id", "number", *[F.coalesce(F.col("listing")[field], F.array().cast("array<long>")).alias(name)
                                  for field, name in (("partner", "partners"), ("buyers_both", "buyers_both"))])
    bought = transactions.select("customer_id", "product_id").distinct()

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            names = batch["customer_id"]
            # The last customer may go on in the next batch.
            last = pc.index(names, names[-1]).as_py()
            if last or held and held[0]["customer_id"][0] != names[-1]:
                yield from _best_candidates(pa.Table.from_batches([*held, batch.slice(0, last)]), top).to_batches()
                held = []
            held.append(batch.slice(last))
        if held:
            yield from _best_candidates(pa.Table.from_batches(held), top).to_batches()

    found = (bought.join(listings, "product_id").select("customer_id", "number", "partners", "buyers_both")
             .repartition("customer_id").sortWithinPartitions("customer_id")
             .mapInArrow(best, "customer_id string, position int, candidate long, score long, because long"))
    recommended, because = (products.select(F.col("number").alias(number), F.col("product_id").alias(name))
                            for number, name in (("candidate", "recommended"), ("because", "because_of")))
    return found.join(recommended, "candidate").join(because, "because").select("customer_id", "position", "recommended", "score", "because_of")
