"""Shares of a whole and top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exact import percent_of
from shoplens.session import saved


def share_of_total(df: DataFrame, col: str, alias: str, places: int = 2,
                   over: str = "rows") -> DataFrame:
    """Add each row's percentage of the column total.

    ``over="rows"`` (the default) totals with a window over all rows of
    ``df``. Use it on an aggregated result with one row per value of a
    low-cardinality key, such as a mart: the underlying data is read once and
    only those few aggregated rows meet in one task.

    ``over="subquery"`` totals with a scalar subquery, computed once with a
    partial and final aggregate and inlined, so no rows meet in one task; the
    input is evaluated a second time for the total. Use it when ``df`` is
    large.
    """
    if over == "rows":
        total = F.sum(col).over(Window.partitionBy())
    elif over == "subquery":
        total = df.select(F.sum(col)).scalar()
    else:
        raise ValueError(f"over must be 'rows' or 'subquery', not {over!r}")
    return df.withColumn(alias, percent_of(F.col(col), total, places))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in the given order; planned as a take-ordered, not a full sort."""
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any n rows, for a look at a result: a limit, with no sort and no full scan."""
    return df.limit(n)


def values_at_ranks(df: DataFrame, columns: Sequence[str], shares: Sequence[tuple[int, int]]) -> dict[str, list]:
    """For each column the exact values at given shares of all rows in ascending order, NULL first.

    A share (k, n) stands for the row at place k / n of the count, rounded up. Equal values
    are counted together, then dealt to partitions by ranges, so that only the partitions'
    totals meet in one task. The results are one small row per column and share.
    """
    fields = [F.struct(F.lit(i).alias("column"), *[(F.col(c) if c == name else F.lit(None).cast(df.schema[c].dataType)).alias(c) for c in columns])
              for i, name in enumerate(columns)]
    keys = ["column", *columns]
    counts = df.select(F.explode(F.array(*fields)).alias("at")).select("at.*").groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    dealt = saved(counts.repartitionByRange(*keys).withColumn("part", F.spark_partition_id()))
    parts = dealt.groupBy("part", "column").agg(F.sum("n").alias("rows"))
    by_part = Window.partitionBy("column").orderBy("part")
    parts = parts.select("part", "column", (F.sum("rows").over(by_part) - F.col("rows")).alias("before"),
                         F.sum("rows").over(Window.partitionBy("column")).alias("all"))
    inside = Window.partitionBy("part", "column").orderBy(*[F.col(c).asc_nulls_first() for c in columns])
    upto = F.sum("n").over(inside) + F.col("before")
    rows = dealt.join(parts, ["part", "column"]).withColumn("upto", upto)
    ranks = F.explode(F.array(*[F.struct(F.lit(i).alias("share"), F.ceil(F.col("all") * k / n).alias("rank")) for i, (k, n) in enumerate(shares)]))
    hits = rows.select("*", ranks.alias("want")).filter((F.col("want.rank") <= F.col("upto")) & (F.col("want.rank") > F.col("upto") - F.col("n")))
    found = {name: [None] * len(shares) for name in columns}
    for row in hits.select("column", "want.share", *columns).collect():
        found[columns[row["column"]]][row["share"]] = row[columns[row["column"]]]
    return found
