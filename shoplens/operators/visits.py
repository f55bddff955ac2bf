"""Web visits per customer, and the orders that came out of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exact import money_total
from shoplens.functions.scalars import parse_event_time

PAGES = ("product", "cart", "checkout")


def page_path(page: str = "page") -> Column:
    """A page in lower case, without its query string and one trailing slash."""
    return F.regexp_replace(F.lower(F.substring_index(page, "?", 1)), r"/\z", "")


def visits(weblogs: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """One row per visit: hits of a customer that follow each other by at most ``gap``.

    Hits are first totalled in slices of time as long as the gap. All hits of one slice
    belong to the same visit, so only slices need to be put in order, and even a customer
    with most of all hits has no more of them than the calendar allows. ``first_slice``
    and ``last_slice`` are the start times of a visit's slices.
    """
    saw = [F.max(page_path() == f"/{page}").alias(f"saw_{page}") for page in PAGES]
    slices = (weblogs.filter(F.col("timestamp").isNotNull())
              .groupBy("customer_id", F.window("timestamp", gap).alias("slice"))
              .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("hits"), *saw))
    order = Window.partitionBy("customer_id").orderBy("first")
    starts = F.coalesce(F.col("first") > F.lag("last").over(order) + F.expr(f"INTERVAL {gap}"), F.lit(True))
    return (slices.withColumn("starts", starts.cast("int")).withColumn("visit", F.sum("starts").over(order))
            .groupBy("customer_id", "visit")
            .agg(F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("hits").alias("hits"),
                 *[F.max(f"saw_{page}").alias(f"saw_{page}") for page in PAGES],
                 F.min("slice.start").alias("first_slice"), F.max("slice.start").alias("last_slice"))
            .drop("visit"))


def web_visits(weblogs: DataFrame, transactions: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits with the pages they reached and the orders placed until ``gap`` after their last hit.

    Visits lie more than a gap apart, so an order falls into one at most. Orders meet only
    the visits of their own slice of time, which keeps a busy customer's orders apart.
    """
    found = visits(weblogs, gap)
    step = F.expr(f"INTERVAL {gap}")
    wanted = found.select("customer_id", "visit_start", "visit_end",
                          F.explode(F.sequence("first_slice", F.col("last_slice") + step, step)).alias("slice"))
    orders = (transactions.select("customer_id", "total_amount", parse_event_time("order_date").alias("ordered"))
              .filter(F.col("ordered").isNotNull())
              .select("*", F.window("ordered", gap)["start"].alias("slice")))
    bought = (orders.join(wanted, ["customer_id", "slice"])
              .filter(F.col("ordered").between(F.col("visit_start"), F.col("visit_end") + step))
              .groupBy("customer_id", "visit_start")
              .agg(F.count(F.lit(1)).alias("orders"), money_total("total_amount").alias("order_value")))
    return found.join(bought, ["customer_id", "visit_start"], "left").select(
        "customer_id", "visit_start", "visit_end", "hits", *[f"saw_{page}" for page in PAGES],
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), "order_value")
