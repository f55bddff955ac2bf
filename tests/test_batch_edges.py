"""Edge cases of cleaning, profiles, marts, reports, quality checks and files on small built inputs."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from shoplens.functions.scalars import line_total, rating_band
from shoplens.operators import cleaning, marts, profiles, quality, reports
from shoplens.plans.warehouse import Warehouse, load_summaries
from shoplens.schemas import (FACT_SALES_BY_CATEGORY, REVIEWS, SOCIAL, SUMMARY_TABLES, TRANSACTIONS,
                              WEBLOGS)
from shoplens.sources.files import read_csv, write_csv, write_single_csv


def weblog(spark, rows):
    """rows of (customer_id, session_id, page, device, response_time_ms, timestamp)."""
    full = [(s, ts, c, "10.0.0.1", "GET", p, 200, ms, d, "Chrome", "IN", 100) for c, s, p, d, ms, ts in rows]
    return spark.createDataFrame(full, WEBLOGS)


def txn(spark, rows):
    """rows of (transaction_id, customer_id, product_id, category, quantity, total_amount, status)."""
    full = [(t, c, p, "name", cat, q, 10.0, 0.1, amt, "upi", st, "2026-11-01T00:00:00", None, "IN", "Pune")
            for t, c, p, cat, q, amt, st in rows]
    return spark.createDataFrame(full, TRANSACTIONS)


def review(spark, rows):
    """rows of (review_id, customer_id, product_id, rating, review_text)."""
    full = [(r, c, p, rating, text, 1, True, "2026-11-01", "en") for r, c, p, rating, text in rows]
    return spark.createDataFrame(full, REVIEWS)


def social(spark, rows):
    """rows of (post_id, customer_id, platform, content)."""
    full = [(p, c, pl, text, "positive", ["#a"], 5, 1, 0, "2026-11-01", "IN", False) for p, c, pl, text in rows]
    return spark.createDataFrame(full, SOCIAL)


TS = "2026-11-01T10:00:00"


def test_profiles_are_anchored_on_web_hits(spark):
    web = cleaning.clean_weblogs(weblog(spark, [("V", "s1", "/home", "mobile", 100, TS)]))
    tx = cleaning.clean_transactions(txn(spark, [("T1", "B", "P1", "Books", 1, 5.0, "completed")]))
    rv = cleaning.clean_reviews(review(spark, []))
    so = cleaning.clean_social(social(spark, []))
    rows = profiles.customer_360(web, tx, rv, so).collect()
    assert [r["customer_id"] for r in rows] == ["V"]
    assert rows[0]["total_orders"] is None and rows[0]["total_reviews"] is None
    assert len(rows[0]) == 17


def test_product_performance_keeps_sold_products_only(spark):
    tx = txn(spark, [("T1", "B", "SOLD", "Books", 5, 5.0, "completed"),
                     ("T2", "B", None, "Books", 1, 2.0, "completed")])
    rv = review(spark, [("R1", "B", "REVIEWED", 5, "ok"), ("R2", "B", None, 4, "ok")])
    rows = {r["product_id"]: r for r in marts.product_performance(tx, rv).collect()}
    assert set(rows) == {"SOLD", None}
    assert rows["SOLD"]["total_sold"] == 1
    assert rows["SOLD"]["review_count"] is None
    assert rows[None]["avg_rating"] is None


def test_sessions_count_rows_with_a_session(spark):
    web = weblog(spark, [("C", "s1", "/a", "mobile", 10, TS), ("C", "s1", "/a", "mobile", 20, TS),
                         ("C", None, "/b", "Mobile", 30, TS)])
    row = profiles.customer_web(web).first()
    assert (row["total_sessions"], row["unique_pages_visited"], row["device_count"]) == (2, 2, 2)
    assert row["avg_response_time"] == 20.0


def test_checks_use_raw_values_and_trim_spaces_only(spark):
    web = weblog(spark, [(" A ", "s1", "/a", "m", 10, TS), ("  ", "s2", "/a", "m", 10, "junk"),
                         ("\tA", "s3", "/a", "m", 10, "2026-11-01 10:00:00.5"),
                         ("B", "s4", "/a", "m", 0, TS), ("B", "s5", "/a", "m", None, TS),
                         ("B", "s6", "/a", "m", 10, "2026-02-30T00:00:00"),
                         ("B", "s7", "/a", "m", 10, "2026-11-01T10:00:00.1234567")])
    rows = {r["session_id"]: r for r in cleaning.clean_weblogs(web).collect()}
    assert sorted(rows) == ["s1", "s2", "s3", "s6", "s7"]
    assert rows["s1"]["customer_id"] == "A"
    assert rows["s2"]["customer_id"] == "" and rows["s2"]["timestamp"] is None
    assert rows["s3"]["customer_id"] == "\tA"
    assert rows["s3"]["timestamp"] == dt.datetime(2026, 11, 1, 10, 0, 0, 500000)
    assert rows["s6"]["timestamp"] is None and rows["s7"]["timestamp"] is None


def test_transaction_and_review_filters(spark):
    tx = txn(spark, [("T0", "C", "P", "x", 1, 0.0, None), ("T1", "C", "P", "x", 1, -1.0, None),
                     ("T2", "C", "P", "x", 1, float("nan"), None), ("T3", "C", "P", "x", None, 5.0, None),
                     ("T4", "C", "P", "x", 2, 5.0, None), ("T5", "C", "P", "x", 0, 5.0, "done")])
    rows = cleaning.clean_transactions(tx).collect()
    assert [(r["transaction_id"], r["status"]) for r in rows] == [("T4", "unknown")]
    rv = review(spark, [(f"R{x}", "C", "P", x, "t") for x in (0, 1, 5, 6)] + [("R9", "C", "P", 9, None)])
    assert sorted(r["rating"] for r in cleaning.clean_reviews(rv).collect()) == [1, 5]


def test_rejects_are_charged_to_the_first_failed_check(spark):
    rv = review(spark, [("R1", None, "P", 9, None), ("R2", "C", "P", None, None), ("R3", "C", "P", 9, "t"),
                        ("R4", "C", "P", 3, "t")])
    got = {r["review_id"]: r["reason"] for r in cleaning.rejected_rows(rv, "reviews").collect()}
    assert got == {"R1": "customer_id", "R2": "rating", "R3": "rating"}


def test_missing_spend_leads_top_customers_and_threshold_is_strict(spark):
    prof = spark.createDataFrame(
        [("C1", None, None, None, None, None), ("C2", 50000.0, 1, 50000.0, None, None),
         ("C3", 50000.01, 1, 50000.01, None, None), ("C0", None, None, None, None, None)],
        "customer_id string, total_spent double, total_orders bigint, avg_order_value double, "
        "avg_rating_given double, total_posts bigint").withColumn("categories_purchased", F.lit(1))
    top = [r["customer_id"] for r in reports.top_customers(prof).collect()]
    assert top == ["C0", "C1", "C3", "C2"]
    assert [r["customer_id"] for r in reports.high_value(prof).collect()] == ["C3"]
    assert [r["customer_id"] for r in reports.high_value(prof, 60000).collect()] == []


def test_equal_engagement_ties_break_on_lowest_ids(spark):
    prof = spark.createDataFrame([(f"C{i:02d}", 1, None, 1, 0, 0) for i in range(11, 0, -1)],
                                 "customer_id string, total_reviews bigint, avg_rating_given double, "
                                 "total_posts bigint, total_likes_received bigint, total_shares bigint")
    got = [r["customer_id"] for r in reports.most_engaged(prof).collect()]
    assert got == [f"C{i:02d}" for i in range(1, 11)]


def test_means_are_exact_however_partitioned(spark):
    tx = txn(spark, [("T1", "C", "P", "x", 1, 1.00, "completed"), ("T2", "C", "P", "x", 1, 1.01, "completed")])
    for parts in (1, 2):
        row = profiles.customer_orders(tx.repartition(parts)).first()
        assert row["avg_order_value"] == 1.01 and row["total_spent"] == 2.01


def test_shares_and_device_means(spark):
    web = weblog(spark, [("C", "s1", "/a", "mobile", 1, TS), ("C", "s2", "/a", "mobile", 2, TS),
                         ("C", "s3", "/a", None, 2, TS)])
    rows = {r["device"]: r for r in reports.device_share(web).collect()}
    assert rows["mobile"]["avg_ms"] == 1.5 and rows["mobile"]["pct_share"] == 66.67
    assert rows[None]["pct_share"] == 33.33


def test_key_duplicates_tell_repeats_from_versions(spark):
    df = spark.createDataFrame([("K1", float("nan")), ("K1", float("nan")), ("K2", 1.0), ("K2", 2.0),
                                ("K3", 1.0), (None, 1.0), (None, 1.0)], "k string, v double")
    got = {r["k"]: (r["copies"], r["versions"]) for r in quality.key_duplicates(df, "k").collect()}
    assert got == {"K1": (2, 1), "K2": (2, 2)}


def test_line_total_and_rating_band(spark):
    df = spark.createDataFrame([(3, 719.97, 0.1), (1, None, 0.1), (1, float("nan"), 0.0), (2, 0.125, 0.0)],
                               "quantity int, unit_price double, discount_pct double")
    got = [r[0] for r in df.select(line_total()).collect()]
    assert got[0] == 1943.92 and got[1] is None and got[2] is None and got[3] == 0.25
    bands = spark.createDataFrame([(x,) for x in (-1, 0, 2, 3, 4, 6, None)], "rating long")
    assert [r[0] for r in bands.select(rating_band()).collect()] == [
        "negative", "negative", "negative", "neutral", "positive", "positive", None]


def test_violations_and_load_are_checked_and_repeatable(spark, tmp_path):
    bad = spark.createDataFrame([(None, 1, 1.0, 1.0, 0.1), ("x" * 51, 1, 1.0, 1.0, 0.1),
                                 ("Books", 1, 1.0, 1.0, 0.1), ("Books", 3_000_000_000, 1.0, 1.0, 0.1)],
                                "category string, total_orders bigint, total_revenue double, "
                                "avg_order_value double, avg_discount double")
    rules = {(r["key_value"], r["rule"]) for r in quality.violations(bad, FACT_SALES_BY_CATEGORY).collect()}
    assert rules == {(None, "null_key"), ("x" * 51, "too_long"), ("Books", "duplicate_key"),
                     ("Books", "int_overflow")}
    wh = Warehouse("shoplens_edge_test", str(tmp_path / "wh"))
    good = {t.name: spark.createDataFrame([], ", ".join(f"{c} {'string' if 'CHAR' in k else k.lower()}"
                                                        for c, k in t.columns)) for t in SUMMARY_TABLES}
    good["fact_sales_by_category"] = bad.filter(F.col("category") == "Books").limit(1)
    first = {r["table_name"]: r for r in load_summaries(spark, wh, good).collect()}
    again = {r["table_name"]: r for r in load_summaries(spark, wh, good).collect()}
    assert first["fact_sales_by_category"]["loaded"] and again == first
    good["fact_sales_by_category"] = bad
    third = {r["table_name"]: r for r in load_summaries(spark, wh, good).collect()}
    assert not third["fact_sales_by_category"]["loaded"]
    assert third["fact_sales_by_category"]["table_rows"] == 1


def test_empty_inputs_give_empty_outputs_with_full_schema(spark):
    empty = {name: spark.createDataFrame([], schema) for name, schema in
             (("w", WEBLOGS), ("t", TRANSACTIONS), ("r", REVIEWS), ("s", SOCIAL))}
    prof = profiles.customer_360(*(cleaning.CLEANERS[f](empty[k]) for f, k in
                                   (("weblogs", "w"), ("transactions", "t"), ("reviews", "r"), ("social", "s"))))
    assert prof.count() == 0 and len(prof.columns) == 17
    assert marts.sales_by_category(empty["t"]).count() == 0
    assert reports.payment_share(marts.payment_methods(empty["t"])).count() == 0


# Text below is made up for the test.
def test_csv_round_trip_with_quotes_commas_and_headers(spark, tmp_path):
    rows = [("T1", " C1", "P", 'a "quoted", name', "Books", 1, 1.5, 0.0, float("nan"), "upi", None,
             "2026-11-01", None, "IN", "Mumbaī, MH"),
            ("T2", "C2", "P", "", "Books", 2, 2.5, 0.1, 4.5, "cod", "completed", "2026-11-02", None, "IN", "Pune")]
    df = spark.createDataFrame(rows, TRANSACTIONS)
    path = str(tmp_path / "csv")
    write_csv(df.repartition(2), path)
    back = read_csv(spark, path, TRANSACTIONS).collect()
    assert len(back) == 2
    t1 = {r["transaction_id"]: r for r in back}["T1"]
    assert t1["customer_id"] == " C1" and t1["product_name"] == 'a "quoted", name'
    assert t1["shipping_city"] == "Mumbaī, MH" and t1["status"] is None and math.isnan(t1["total_amount"])


def test_single_file_export_has_one_file_in_order(spark, tmp_path):
    df = spark.createDataFrame([("b", 2.0), (None, 1.0), ("a", 3.0), ("c", None)], "category string, v double")
    path = str(tmp_path / "one")
    write_single_csv(df.repartition(3), path, [F.col("v").desc_nulls_first(), F.col("category").asc_nulls_first()])
    files = [p.name for p in (tmp_path / "one").iterdir() if p.name.endswith(".csv")]
    assert len(files) == 1
    lines = (tmp_path / "one" / files[0]).read_text().splitlines()
    assert lines == ["category,v", "c,", "a,3.0", "b,2.0", ",1.0"]


def test_batch_run_reads_feeds_as_they_land(spark, sf0001, tmp_path):
    """Feeds written as JSON lines and a CSV export clean to the same counts as the Parquet tables."""
    from shoplens.plans import batch as jobs
    from shoplens.schemas import FEEDS
    from shoplens.sources.lake import AS_LANDED, raw_feed

    landed = str(tmp_path / "landed")
    for feed, fmt in AS_LANDED.items():
        df = raw_feed(spark, sf0001, feed)
        target = f"{landed}/{FEEDS[feed].table}"
        if fmt == "json":
            df.repartition(3).write.json(target)
        else:
            write_csv(df.repartition(3), target)
    from_parquet = jobs.clean_feeds(spark, sf0001, jobs.BatchLayout(str(tmp_path / "a"))).collect()
    from_landed = jobs.clean_feeds(spark, landed, jobs.BatchLayout(str(tmp_path / "b")), AS_LANDED).collect()
    assert sorted(map(tuple, from_parquet)) == sorted(map(tuple, from_landed))


# Rows below are generated for the test.
def test_clean_and_rejected_partition_generated_rows(spark):
    import random

    rng = random.Random(13)

    def pick(*xs):
        return rng.choice(xs)

    rows = [(pick(None, f"T{i}"), pick(None, "C", " C ", "  "), "P", "n", pick(None, "Books"),
             pick(None, -1, 0, 1, 5), 10.0, 0.1, pick(None, float("nan"), -2.0, 0.0, 0.01, 99.5),
             "upi", pick(None, "completed", " Completed"), "2026-11-01", None, "IN", "Pune")
            for i in range(2000)]
    raw = spark.createDataFrame(rows, TRANSACTIONS)
    clean = cleaning.clean_transactions(raw)
    rejected = cleaning.rejected_rows(raw, "transactions")
    assert clean.count() + rejected.count() == raw.count()

    def first_failure(r):
        if r["transaction_id"] is None:
            return "transaction_id"
        if r["customer_id"] is None:
            return "customer_id"
        amount = r["total_amount"]
        if amount is None or math.isnan(amount) or amount <= 0:
            return "total_amount"
        if r["quantity"] is None or r["quantity"] <= 0:
            return "quantity"
        return None

    from collections import Counter

    want = Counter((r["transaction_id"], first_failure(r)) for r in raw.collect() if first_failure(r))
    got = Counter((r["transaction_id"], r["reason"]) for r in rejected.collect())
    assert got == want
