"""Data quality checks: repeated record keys, warehouse rule breaks, join coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.schemas import WarehouseTable

INT_MAX = 2147483647


def key_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one row: copies, and distinct versions among them.

    Only the key column is shuffled to find repeated keys. The rows of those
    keys are then picked with a semi-join: adaptive execution broadcasts the
    repeated keys when it measures them small; otherwise, on a large scan,
    Spark injects a runtime Bloom filter of the repeated keys so rows of
    unrepeated keys are dropped before the shuffle. Only the picked rows are
    grouped on all columns, where NULLs and NaNs compare equal. A key held by
    many rows costs one partial row per partition at each step.
    """
    keyed = rows.filter(F.col(key).isNotNull())
    repeated = (keyed.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
                .filter(F.col("copies") >= 2).select(key))
    candidates = keyed.join(repeated, key, "left_semi")
    versions = candidates.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    return versions.groupBy(key).agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))


def feed_key_duplicates(feeds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Repeated keys of several feeds as (feed, key_value, copies, versions)."""
    parts = [key_duplicates(df, key).select(
        F.lit(feed).alias("feed"), F.col(key).cast("string").alias("key_value"), "copies", "versions")
        for feed, (df, key) in feeds.items()]
    return reduce(DataFrame.unionByName, parts)


def violations(df: DataFrame, table: WarehouseTable) -> DataFrame:
    """Rows that break a warehouse table's rules, as (table_name, key_value, rule).

    Rules: null_key; duplicate_key (a non-null key held by more than one row);
    too_long (more characters than the key allows); int_overflow (an INT
    column above 2147483647). Every rule is a property of a key value, so one
    hash aggregate on the key (combined map-side) yields at most one row per
    key value and rule.
    """
    key = F.col(table.key).cast("string")
    over = [F.col(c) > F.lit(INT_MAX) for c in table.count_columns if c in df.columns]
    overflow = reduce(lambda a, b: a | b, over) if over else F.lit(False)
    per_key = df.groupBy(key.alias("key_value")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.coalesce(overflow, F.lit(False))).alias("overflow"))
    rule = F.col("rule")
    rules = per_key.select("key_value", F.explode(F.array(
        F.when(F.col("key_value").isNull(), F.lit("null_key")),
        F.when(F.col("key_value").isNotNull() & (F.col("n") > 1), F.lit("duplicate_key")),
        F.when(F.length("key_value") > table.key_len, F.lit("too_long")),
        F.when(F.col("overflow"), F.lit("int_overflow")),
    )).alias("rule"))
    return rules.filter(rule.isNotNull()).select(
        F.lit(table.name).alias("table_name"), "key_value", "rule")


def profile_coverage(profiles: DataFrame, transactions: DataFrame, products: DataFrame) -> DataFrame:
    """One row: profiles missing each side, buyers with no profile, products without reviews.

    Each input is aggregated once to a single row; the buyer and product
    counts enter as scalar subqueries (the product counts as one struct).
    """
    prof = profiles.agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count_if(F.col("total_orders").isNull()).alias("without_orders"),
        F.count_if(F.col("total_reviews").isNull()).alias("without_reviews"),
        F.count_if(F.col("total_posts").isNull()).alias("without_posts"))
    buyers = (transactions.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
              .join(profiles.select("customer_id"), "customer_id", "left_anti")
              .agg(F.count(F.lit(1)).alias("buyers_without_profile")))
    prods = products.select(F.struct(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("review_count").isNull()).alias("unreviewed_products"))).scalar()
    return prof.select(
        "profiles", "without_orders", "without_reviews", "without_posts",
        buyers.select("buyers_without_profile").scalar().alias("buyers_without_profile"),
        prods.getField("products").alias("products"),
        prods.getField("unreviewed_products").alias("unreviewed_products"))
