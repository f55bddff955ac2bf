"""Values and row order of summaries and reports, worked out by hand on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplens.functions.scalars import line_total
from shoplens.operators import cleaning, marts, profiles, quality, reports
from tests.test_batch_edges import TS, review, social, txn, weblog


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_social_drops_posts_without_a_required_field(spark):
    posts = social(spark, [("1", " a ", "x", ""), (None, "a", "x", "t"), ("2", None, "x", "t"), ("3", "a", None, "t"), ("4", "a", "x", None), ("5", "\ta", "X ", " ")])
    assert [(r["post_id"], r["customer_id"], r["platform"], r["content"]) for r in cleaning.clean_social(posts).collect()] == [
        ("1", "a", "x", ""), ("5", "\ta", "X ", " ")]


def test_customer_reviews_and_social(spark):
    found = profiles.customer_reviews(review(spark, [("1", "a", "p", 5, ""), ("2", "a", "p", 4, ""), ("3", "a", "q", 4, ""), ("4", "b", "q", 1, "")]))
    assert sorted(rows(found)) == [("a", 3, 4.33, 3), ("b", 1, 1.0, 1)]
    posts = social(spark, [("1", "a", "x", ""), ("2", "a", "X", ""), ("3", "a", "x", ""), ("4", "b", "y", "")])
    posts = posts.withColumn("likes", F.when(F.col("post_id") != "2", F.col("likes")))
    assert sorted(rows(profiles.customer_social(posts))) == [("a", 3, 2, 10, 3), ("b", 1, 1, 5, 0 + 1)]


def test_product_ratings_and_top_products(spark):
    rated = review(spark, [("1", "a", "p", 5, ""), ("2", "b", "p", 2, ""), ("3", "b", "p", 1, ""), ("4", "b", None, 3, "")])
    assert sorted(rows(marts.product_ratings(rated)), key=str) == [("p", 2.67, 3), (None, 3.0, 1)]
    sold = txn(spark, [("1", "a", "p", "c", 9, 1.5, ""), ("2", "a", "q", "c", 1, 3.0, ""), ("3", "a", "p", "c", 1, 1.5, ""), ("4", "a", "r", "c", 1, 9.0, "")])
    assert rows(reports.top_products(marts.product_performance(sold, rated), 2)) == [("r", 1, 9.0, None, None), ("p", 2, 3.0, 2.67, 3)]


def test_device_traffic(spark):
    hits = weblog(spark, [("a", "s", "/", "tablet", 10, TS), ("a", None, "/", "tablet", 15, TS), ("b", "s", "/", None, 7, TS)])
    assert sorted(rows(marts.traffic_by_device(hits)), key=str) == [("tablet", 1, 12.5), (None, 1, 7.0)]


def test_daily_and_category_sales_in_order(spark):
    lines = txn(spark, [("1", "a", "p", "Toys", 1, 1.1, ""), ("2", "a", "p", "Books", 1, 2.2, ""), ("3", "a", "p", "Food", 1, 2.2, ""), ("4", "a", "p", "Toys", 1, 0.1, "")])
    lines = lines.withColumn("order_date", F.when(F.col("transaction_id") == "4", F.lit("N/A")).otherwise(F.col("order_date")))
    day = dt.date(2026, 11, 1)
    assert rows(marts.daily_category_sales(lines)) == [(None, "Toys", 1, 0.1), (day, "Books", 1, 2.2), (day, "Food", 1, 2.2), (day, "Toys", 1, 1.1)]
    assert rows(reports.category_revenue(marts.sales_by_category(lines))) == [
        ("Books", 2.2, 1, 2.2, 0.1), ("Food", 2.2, 1, 2.2, 0.1), ("Toys", 1.2, 2, 0.6, 0.1)]


def test_payment_share_in_order(spark):
    lines = txn(spark, [(str(i), "a", "p", "c", 1, 1.5, "") for i in range(6)])
    lines = lines.withColumn("payment_method", F.get(F.array(*map(F.lit, ("upi", "cod", "cod", "wallet", "upi", "card"))), F.col("transaction_id").cast("int")))
    assert rows(reports.payment_share(marts.payment_methods(lines))) == [
        ("cod", 2, 3.0, 33.33), ("upi", 2, 3.0, 33.33), ("card", 1, 1.5, 16.67), ("wallet", 1, 1.5, 16.67)]


def test_live_reports_in_order(spark):
    sold = spark.createDataFrame([("Toys", "completed", 1.25), ("Toys", "pending", 9.0), ("Books", "completed", 1.0), ("Books", "completed", 0.25),
                                  ("Food", "Completed", 5.0), ("Home", "completed", 4.0)], "category string, status string, total_amount double")
    assert rows(reports.live_revenue(sold)) == [("Home", 1, 4.0), ("Books", 2, 1.25), ("Toys", 1, 1.25)]
    posts = spark.createDataFrame([("neutral",), ("positive",), (None,), ("positive",), ("negative",), ("neutral",)], "sentiment string")
    assert rows(reports.live_sentiment(posts)) == [("neutral", 2, 33.33), ("positive", 2, 33.33), (None, 1, 16.67), ("negative", 1, 16.67)]
    hits = spark.createDataFrame([("mobile", 10, 200), ("mobile", 15, 503), ("mobile", 10, 499), ("tablet", None, 500)], "device string, response_time_ms int, status_code int")
    assert rows(reports.live_device_traffic(hits)) == [("mobile", 3, 11.67, 33.33), ("tablet", 1, None, 100.0)]


def test_profile_coverage(spark):
    web = weblog(spark, [("a", "s", "/", "mobile", 1, TS), ("b", "s", "/", "mobile", 1, TS)])
    sold = txn(spark, [("1", "a", "p", "c", 1, 1.0, ""), ("2", "z", "q", "c", 1, 1.0, "")])
    rated, posts = review(spark, [("1", "b", "p", 5, "")]), social(spark, [])
    found = quality.profile_coverage(profiles.customer_360(web, sold, rated, posts), sold, marts.product_performance(sold, rated))
    assert rows(found) == [(2, 1, 1, 2, 1, 2, 1)]


def test_one_huge_discount_gives_its_group_a_plain_mean(spark):
    lines = txn(spark, [("1", "a", "p", "Toys", 1, 1.0, ""), ("2", "a", "p", "Toys", 1, 1.0, ""), ("3", "a", "p", "Food", 1, 1.0, "")])
    lines = lines.withColumn("discount_pct", F.when(F.col("transaction_id") == "1", F.lit(1e9)).otherwise(F.lit(0.25)))
    assert {r[0]: r[4] for r in rows(marts.sales_by_category(lines))} == {"Toys": 500000000.125, "Food": 0.25}


def test_line_totals_of_high_prices_and_long_discounts(spark):
    lines = spark.createDataFrame([(1, 12345678900.30, 0.05), (3, 100.0, 1 / 3), (1, 99999.99, 0.1234567890123)], "quantity int, unit_price double, discount_pct double")
    assert [r[0] for r in lines.select(line_total()).collect()] == [11728394955.29, 200.0, 87654.31]
