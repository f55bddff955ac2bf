"""The product catalogue: what a product is called, where it belongs and what it last cost, as its orders say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.scalars import parse_event_time


def product_catalog(transactions: DataFrame, reviews: DataFrame, live_transactions: DataFrame, live_reviews: DataFrame) -> DataFrame:
    """One row per product that was ordered or reviewed, in a batch feed or live.

    Name and category are the most frequent ones of the product's batch orders, the lowest
    by code point among equals; live orders give the category where batch orders have none.
    The price is that of the latest order with a time and a price, the highest if several.
    Equal descriptions of a product are counted together before its rows meet, so a product
    with most of the orders sends few rows to its task.
    """
    ordered = transactions.select("product_id", F.lit(False).alias("live"), "product_name", "category", "unit_price",
                                  parse_event_time("order_date").alias("time"))
    ordered = ordered.unionByName(live_transactions.select(
        "product_id", F.lit(True).alias("live"), F.lit(None).cast("string").alias("product_name"), "category", "unit_price",
        F.col("timestamp").alias("time")))
    priced = F.col("time").isNotNull() & F.col("unit_price").isNotNull() & ~F.isnan("unit_price")
    described = ordered.groupBy("product_id", "live", "product_name", "category").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(priced, F.struct("time", "unit_price"))).alias("price"))
    # One row per value of a field, so that each field has its own counts.
    fields = F.explode(F.array(F.struct(F.lit("name").alias("field"), F.col("product_name").alias("value")),
                               F.struct(F.when(F.col("live"), "live category").otherwise("category").alias("field"), F.col("category").alias("value"))))
    values = described.select("product_id", "n", "price", fields.alias("of")).groupBy("product_id", "of.field", "of.value").agg(
        F.sum("n").alias("n"), F.max("price").alias("price"))
    reviewed = reviews.select("product_id").unionByName(live_reviews.select("product_id")).distinct()

    def most_frequent(field: str) -> Column:
        known = (F.col("field") == field) & F.col("value").isNotNull()
        return F.min(F.when(known, F.struct(-F.col("n"), F.col("value"))))["value"]

    return (values.unionByName(reviewed, allowMissingColumns=True).filter(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(most_frequent("name").alias("product_name"),
                 F.count(F.when(F.col("field") == "name", F.col("value"))).alias("name_variants"),
                 F.coalesce(most_frequent("category"), most_frequent("live category")).alias("category"),
                 F.max("price").alias("price"))
            .select("product_id", "product_name", "name_variants", "category", F.col("price.unit_price").alias("latest_price"),
                    F.col("price.time").alias("priced_at")))
