"""Ranking, share and revenue reports over profiles, marts and live tables.

Missing values sort before every number under descending order, as the
warehouse's SQL ordering does, and every top-k breaks ties on the table key
so the same input always gives the same rows. Top-k reports plan as a
take-ordered (each partition keeps its best k), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exact import integral, money_total, rounded_ratio
from shoplens.functions.ranking import share_of_total, top_k
from shoplens.operators.marts import device_traffic_stats


def top_customers(profiles: DataFrame, k: int = 10) -> DataFrame:
    """The k biggest spenders; customers who never bought (NULL spend) come first."""
    ranked = top_k(profiles, [F.col("total_spent").desc_nulls_first(), F.col("customer_id").asc()], k)
    return ranked.select("customer_id", "total_spent", "total_orders", "avg_order_value",
                         "avg_rating_given", "total_posts")


def category_revenue(sales: DataFrame) -> DataFrame:
    """Every category's revenue, orders, mean order value and discount, top revenue first."""
    return (sales.select("category", "total_revenue", "total_orders", "avg_order_value", "avg_discount")
            .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("category").asc_nulls_first()))


def top_products(products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest revenue."""
    ranked = top_k(products, [F.col("total_revenue").desc_nulls_first(),
                              F.col("product_id").asc_nulls_first()], k)
    return ranked.select("product_id", "total_sold", "total_revenue", "avg_rating", "review_count")


def payment_share(payments: DataFrame) -> DataFrame:
    """Each payment method's lines, value and percentage share of all lines, most used first."""
    shared = share_of_total(payments.select("payment_method", "total_transactions", "total_value"),
                            "total_transactions", "pct_share")
    return shared.orderBy(F.col("total_transactions").desc(), F.col("payment_method").asc_nulls_first())


def device_share(weblogs: DataFrame) -> DataFrame:
    """Each device's hits, exact mean response time to 2 places and share of hits, busiest first.

    Built from the clean web logs so the mean is the exact sum over count,
    not a rounded double.
    """
    stats = device_traffic_stats(weblogs).select(
        "device", "total_sessions",
        rounded_ratio(integral(F.col("response_ms_sum")), F.col("response_ms_rows"), 2).alias("avg_ms"),
    )
    return (share_of_total(stats, "total_sessions", "pct_share")
            .orderBy(F.col("total_sessions").desc(), F.col("device").asc_nulls_first()))


def high_value(profiles: DataFrame, threshold: float = 50000) -> DataFrame:
    """Every profile spending strictly more than the threshold, biggest first."""
    return (profiles.filter(F.col("total_spent") > F.lit(threshold))
            .select("customer_id", "total_spent", "total_orders", "categories_purchased",
                    "avg_rating_given")
            .orderBy(F.col("total_spent").desc(), F.col("customer_id").asc()))


def most_engaged(profiles: DataFrame, k: int = 10) -> DataFrame:
    """The k profiles with most reviews plus posts (missing counts as 0 for ordering only)."""
    engagement = F.coalesce(F.col("total_reviews"), F.lit(0)) + F.coalesce(F.col("total_posts"), F.lit(0))
    ranked = top_k(profiles, [engagement.desc(), F.col("customer_id").asc()], k)
    return ranked.select("customer_id", "total_reviews", "avg_rating_given", "total_posts",
                         "total_likes_received", "total_shares")


def live_feed(live_transactions: DataFrame, k: int = 10) -> DataFrame:
    """The k most recently ingested live orders, by arrival stamp rather than event time."""
    ranked = top_k(live_transactions, [F.col("ingested_at").desc_nulls_last(),
                                       F.col("transaction_id").asc()], k)
    return ranked.select("transaction_id", "customer_id", "category", "total_amount",
                         "payment_method", "status", "ingested_at")


def live_revenue(live_transactions: DataFrame) -> DataFrame:
    """Completed live orders and exact revenue per category, top revenue first."""
    return (live_transactions.filter(F.col("status") == "completed")
            .groupBy("category").agg(
                F.count(F.lit(1)).alias("live_orders"),
                money_total("total_amount").alias("live_revenue"))
            .orderBy(F.col("live_revenue").desc_nulls_first(), F.col("category").asc()))


def live_sentiment(live_social: DataFrame) -> DataFrame:
    """Live posts per sentiment with their percentage share, most frequent first."""
    counts = live_social.groupBy("sentiment").agg(F.count(F.lit(1)).alias("post_count"))
    return (share_of_total(counts, "post_count", "pct")
            .orderBy(F.col("post_count").desc(), F.col("sentiment").asc_nulls_first()))


def live_device_traffic(live_weblogs: DataFrame) -> DataFrame:
    """Live hits per device with exact mean response time and server-error share, busiest first."""
    stats = live_weblogs.groupBy("device").agg(
        F.count(F.lit(1)).alias("hits"),
        rounded_ratio(integral(F.sum("response_time_ms")), F.count("response_time_ms"), 2)
        .alias("avg_response_ms"),
        rounded_ratio(integral(F.count_if(F.col("status_code") >= 500)) * F.lit(100),
                      F.count(F.lit(1)), 2).alias("server_error_pct"))
    return stats.orderBy(F.col("hits").desc(), F.col("device").asc_nulls_first())
