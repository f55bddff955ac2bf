"""Keep customer profiles up to date, one delivery of the feeds at a time.

Each delivery makes a new version of the store, which readers see all at once:
``profiles`` has the totals and the profile of each customer, ``changes`` those that the
delivery made or altered, for other systems to pick up, and ``deliveries`` a row for each
delivery so far. ``values``, shared by all versions, has a folder per delivery with the
distinct values that customers first had in it.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.cleaning import CLEANERS
from shoplens.operators.profile_totals import KEY, add, distinct_values, profile, totals
from shoplens.sources.files import read_parquet, write_parquet
from shoplens.sources.versions import current, replace

DELIVERIES = "delivery date, raw_rows bigint, profiles bigint, new_profiles bigint, changed_profiles bigint, values string"


def _stored(spark: SparkSession, root: str) -> str | None:
    version = current(spark, root)
    return None if version == root else version


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The deliveries taken in so far: raw rows, profiles after each, and how many of those were new or changed."""
    version = _stored(spark, root)
    found = read_parquet(spark, f"{version}/deliveries") if version else spark.createDataFrame([], DELIVERIES)
    return found.drop("values")


def read_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The stored profiles, with the columns of ``profiles.customer_360``."""
    stored = read_parquet(spark, f"{current(spark, root)}/profiles")
    return stored.filter(F.col("profile").isNotNull()).select(KEY, "profile.*")


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """The profiles that the latest delivery made ('new') or altered ('changed')."""
    return read_parquet(spark, f"{current(spark, root)}/changes").select("change", KEY, "profile.*")


def refresh_profiles(spark: SparkSession, root: str, delivery: date | None, raw: dict[str, DataFrame]) -> None:
    """Fold a delivery of the four raw feeds into the profiles stored under ``root``; one taken in before changes nothing.

    Only the delivery's rows and the store are read. A run that fails leaves the store as it was.
    """
    version = _stored(spark, root)
    past = [tuple(r) for r in read_parquet(spark, f"{version}/deliveries").collect()] if version else []
    if any(delivery == name for name, *_ in past):
        return
    feeds = {feed: CLEANERS[feed](rows) for feed, rows in raw.items()}
    values = f"{root}/values/{uuid.uuid4().hex[:12]}"
    brought = distinct_values(feeds)
    if past:
        brought = brought.join(read_parquet(spark, [row[-1] for row in past]), brought.columns, "left_anti")
    write_parquet(brought, values)

    new = totals(feeds, read_parquet(spark, values))
    names = [c for c in new.columns if c != KEY]
    stored = read_parquet(spark, f"{version}/profiles") if version else spark.createDataFrame([], new.schema).withColumn(
        "profile", profile({c: F.col(c) for c in names}))
    both = stored.alias("stored").join(new.alias("new"), KEY, "full")
    merged = both.select(KEY, F.col("stored.profile").alias("before"), *[add(c, F.col(f"stored.{c}"), F.col(f"new.{c}")).alias(c) for c in names])
    merged = merged.withColumn("profile", profile({c: F.col(c) for c in names}))
    change = F.when(F.col("profile").isNotNull() & F.col("before").isNull(), "new").when(~F.col("profile").eqNullSafe(F.col("before")), "changed")

    def write(path: str) -> None:
        write_parquet(merged.withColumn("change", change).drop("before"), f"{path}/profiles")
        written = read_parquet(spark, f"{path}/profiles")
        write_parquet(written.filter(F.col("change").isNotNull()).select("change", KEY, "profile"), f"{path}/changes")
        counts = written.agg(F.count("profile"), F.count_if(F.col("change") == "new"), F.count_if(F.col("change") == "changed")).first()
        row = (delivery, sum(rows.count() for rows in raw.values()), *counts, values)
        write_parquet(spark.createDataFrame([*past, row], DELIVERIES).coalesce(1), f"{path}/deliveries")

    replace(spark, {root: write})
