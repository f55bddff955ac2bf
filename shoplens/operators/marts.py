"""Summary marts: sales per category, product performance, payment methods, device traffic.

Every mart is a single hash aggregate with map-side combining, so a popular
product or category costs one partial row per input partition. NULL keys
form their own group and case or spacing variants stay separate groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exact import DISCOUNT, exact_mean, integral, money_per, money_total, rounded_ratio
from shoplens.functions.scalars import parse_event_time


def rows() -> Column:
    """Row count of a group, repeats included."""
    return F.count(F.lit(1))


def sales_by_category(transactions: DataFrame) -> DataFrame:
    """Order lines, exact revenue, mean order value and mean discount per category, top revenue first."""
    return (transactions.groupBy("category").agg(
        rows().alias("total_orders"),
        money_total("total_amount").alias("total_revenue"),
        money_per("total_amount", rows()).alias("avg_order_value"),
        exact_mean("discount_pct", places=4, scale_type=DISCOUNT).alias("avg_discount"),
    ).orderBy(F.col("total_revenue").desc()))


def product_sales(transactions: DataFrame) -> DataFrame:
    """Order lines (not units) and exact revenue per product."""
    return transactions.groupBy("product_id").agg(
        rows().alias("total_sold"),
        money_total("total_amount").alias("total_revenue"),
    )


def product_ratings(reviews: DataFrame) -> DataFrame:
    """Exact mean rating and review count per product."""
    return reviews.groupBy("product_id").agg(
        rounded_ratio(integral(F.sum("rating")), F.count("rating"), 2).alias("avg_rating"),
        rows().alias("review_count"),
    )


def product_performance(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Sales per product with its ratings; reviewed-only products are left out.

    The NULL product group never matches a rating, as an equi-join on NULL
    never matches.
    """
    return product_sales(transactions).join(product_ratings(reviews), "product_id", "left")


def payment_methods(transactions: DataFrame) -> DataFrame:
    """Order lines and exact value per payment method, most used first."""
    return (transactions.groupBy("payment_method").agg(
        rows().alias("total_transactions"),
        money_total("total_amount").alias("total_value"),
    ).orderBy(F.col("total_transactions").desc()))


def device_traffic_stats(weblogs: DataFrame) -> DataFrame:
    """Per device: hits with a session, plus the exact sum and count of response times."""
    return weblogs.groupBy("device").agg(
        F.count("session_id").alias("total_sessions"),
        F.sum("response_time_ms").alias("response_ms_sum"),
        F.count("response_time_ms").alias("response_ms_rows"),
    )


def traffic_by_device(weblogs: DataFrame) -> DataFrame:
    """Hits with a session and mean response time (unrounded) per device."""
    stats = device_traffic_stats(weblogs)
    return stats.select(
        "device", "total_sessions",
        F.try_divide(F.col("response_ms_sum").cast("double"), F.col("response_ms_rows")).alias("avg_response_time"),
    )


def daily_category_sales(transactions: DataFrame) -> DataFrame:
    """Order lines and exact revenue per order day and category.

    The day is the date of the order time when it is ISO date-time text,
    NULL otherwise; one hash aggregate on (day, category) with map-side
    combining.
    """
    day = F.to_date(parse_event_time("order_date"))
    return (transactions.groupBy(day.alias("order_day"), "category").agg(
        rows().alias("total_orders"),
        money_total("total_amount").alias("total_revenue"))
        .orderBy(F.col("order_day").asc_nulls_first(), F.col("total_revenue").desc(),
                 F.col("category").asc_nulls_first()))
