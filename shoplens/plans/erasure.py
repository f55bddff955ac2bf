"""Erase one customer from stored datasets."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.customers import same_customer
from shoplens.sources.files import write_csv, write_parquet
from shoplens.sources.versions import current, replace


@dataclass(frozen=True)
class Stored:
    """A dataset on disk: the roots of its parts, how they are partitioned, and the root of a CSV copy.

    Rows name the customer in ``customer_id``, or anywhere in the text ``value`` if ``raw``.
    """

    roots: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    raw: bool = False
    csv_copy: str | None = None


def belongs_to(customer_id: str, raw: bool) -> Column:
    """Whether a row is the customer's; spelling variants of the id are, rows without one are not."""
    wanted = same_customer(F.lit(customer_id))
    found = F.upper("value").contains(wanted) if raw else same_customer() == wanted
    return F.coalesce(found, F.lit(False))


def erase_customer(spark: SparkSession, datasets: dict[str, Stored], customer_id: str) -> DataFrame:
    """Store each dataset again without the customer's rows; (dataset, rows_before, rows_removed).

    A dataset without such rows is left as it is. A failure leaves each dataset whole, as
    it was or without the customer, and a second run finishes the rest. Streams that
    write to these datasets must be stopped meanwhile. Earlier versions, stream state and
    the broker's own records are not touched: they end with their retention.
    """
    rows = []
    for name, stored in datasets.items():
        before = removed = 0
        writes = {}
        mine = belongs_to(customer_id, stored.raw)
        for root in stored.roots:
            data = spark.read.parquet(current(spark, root))
            n, own = data.agg(F.count(F.lit(1)), F.count_if(mine)).first()
            before, removed = before + n, removed + own
            if own:
                kept = data.filter(~mine)
                writes[root] = partial(write_parquet, kept, partition_by=list(stored.partition_by))
                if stored.csv_copy:
                    writes[stored.csv_copy] = partial(write_csv, kept)
        replace(spark, writes)
        rows.append((name, before, removed))
    return spark.createDataFrame(rows, "dataset string, rows_before bigint, rows_removed bigint")
