"""Per-customer summaries and the 17-column customer profile.

Each summary is one hash aggregate on customer_id: Spark combines map-side
first, so a customer holding a large share of the rows still sends one
partial row per input partition. The profile joins four inputs that are
already unique on customer_id and hash-partitioned on it, so the joins reuse
that partitioning instead of shuffling again (or broadcast a small side when
adaptive execution measures it as small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exact import exact_mean, integral, money_per, money_total, rounded_ratio

KEY = "customer_id"


def customer_web(weblogs: DataFrame) -> DataFrame:
    """Hits with a session, distinct pages, mean response time and distinct devices per visitor."""
    return weblogs.groupBy(KEY).agg(
        F.count("session_id").alias("total_sessions"),
        F.count_distinct("page").alias("unique_pages_visited"),
        exact_mean("response_time_ms").alias("avg_response_time"),
        F.count_distinct("device").alias("device_count"),
    )


def customer_orders(transactions: DataFrame) -> DataFrame:
    """Order lines, exact total and mean spend, largest line and distinct categories per buyer."""
    return transactions.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_total("total_amount").alias("total_spent"),
        money_per("total_amount", F.count(F.lit(1))).alias("avg_order_value"),
        F.max("total_amount").alias("max_order_value"),
        F.count_distinct("category").alias("categories_purchased"),
    )


def customer_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews written, exact mean rating given and helpful votes per reviewer."""
    return reviews.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("total_reviews"),
        rounded_ratio(integral(F.sum("rating")), F.count("rating"), 2).alias("avg_rating_given"),
        F.sum("helpful_votes").alias("total_helpful_votes"),
    )


def customer_social(social: DataFrame) -> DataFrame:
    """Posts, distinct platforms, likes and shares per author."""
    return social.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.count_distinct("platform").alias("platforms_used"),
        F.sum("likes").alias("total_likes_received"),
        F.sum("shares").alias("total_shares"),
    )


def customer_360(weblogs: DataFrame, transactions: DataFrame, reviews: DataFrame,
                 social: DataFrame) -> DataFrame:
    """One profile per web-active customer; sides a customer lacks stay NULL, counts included."""
    return (customer_web(weblogs)
            .join(customer_orders(transactions), KEY, "left")
            .join(customer_reviews(reviews), KEY, "left")
            .join(customer_social(social), KEY, "left"))

