"""Orders across feeds: one history from the batch export and the live table, and reviews held against orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.scalars import parse_event_time
from shoplens.operators.cleaning import clean_transactions

COLUMNS = ("transaction_id", "customer_id", "product_id", "category", "quantity", "unit_price", "discount_pct", "total_amount",
           "payment_method", "status", "order_time")


def unified_orders(batch: DataFrame, live: DataFrame) -> DataFrame:
    """Each order once: clean batch lines, repeats removed, and live orders that the batch does not have.

    Batch lines that differ anywhere are separate orders, even with the same id. Live orders
    pass the same cleaning rules and give way to any batch line with their id.
    """
    lines = batch.distinct().withColumn("order_time", parse_event_time("order_date"))
    added = clean_transactions(live).withColumnRenamed("timestamp", "order_time").join(
        batch.select("transaction_id"), "transaction_id", "left_anti")
    return lines.select(F.lit("batch").alias("source"), *COLUMNS).unionByName(added.select(F.lit("live").alias("source"), *COLUMNS))


def review_purchase_check(reviews: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each review with its buyer's latest order of the product until then, and whether the verified flag agrees.

    Orders and reviews of a customer and product are put in one order of time, so a review
    takes the last order before it without meeting all others.
    """
    key = ["customer_id", "product_id"]
    bought = (transactions.select(*key, parse_event_time("order_date").alias("time")).dropna().distinct()
              .withColumn("bought", F.col("time")))
    rows = reviews.select("review_id", *key, "verified_purchase", parse_event_time("review_date").alias("time"), F.lit(True).alias("review"))
    order = Window.partitionBy(*key).orderBy(F.col("time").asc_nulls_first(), F.col("review").asc_nulls_first())
    last = F.last("bought", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = F.col("product_id").isNotNull() & F.col("time").isNotNull()
    return rows.unionByName(bought, allowMissingColumns=True).withColumn("bought_at", last).filter("review").select(
        "review_id", *key, "verified_purchase", F.col("time").alias("reviewed_at"), "bought_at",
        F.when(known, F.col("verified_purchase") == F.col("bought_at").isNotNull()).alias("flag_agrees"))
