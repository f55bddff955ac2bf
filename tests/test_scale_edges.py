"""Inputs at the edges: topic tables in many files, huge amounts, stray line breaks, missing feeds."""

import math
import os
from decimal import ROUND_HALF_UP, Decimal

from shoplens.functions.exact import money_per, money_total
from shoplens.functions.scalars import ISO_T_PATTERN, line_total, parse_event_time
from shoplens.operators import marts
from shoplens.plans import queries
from pyspark.sql import functions as F


def test_live_and_landing_queries_read_one_file_or_many(spark, sf0001, tmp_path):
    messages = spark.read.parquet(f"{sf0001}/topic_messages.parquet")
    messages.repartition(5).write.parquet(f"{tmp_path}/topic_messages.parquet")
    for query, drop in ((queries.live_transactions, ["ingested_at"]), (queries.stream_landing, [])):
        one, many = query(spark, sf0001).drop(*drop), query(spark, str(tmp_path)).drop(*drop)
        assert one.count() > 0 and one.exceptAll(many).count() == many.exceptAll(one).count() == 0


def test_huge_amounts_neither_fail_nor_vanish(spark):
    rows = [("a", 0.1), ("a", 0.2), ("b", 1e17), ("b", 1.5), ("c", math.inf), ("c", 2.0), ("d", None)]
    got = {r.k: (r.t, r.m) for r in spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(
        money_total("v").alias("t"), money_per("v", F.count("*")).alias("m")).collect()}
    assert got == {"a": (0.3, 0.15), "b": (1e17, 5e16), "c": (math.inf, math.inf), "d": (None, None)}


def test_times_with_a_final_line_break_are_rejected(spark):
    df = spark.createDataFrame([("2026-11-01T10:00:00\n",), ("2026-11-01T10:00:00",)], "t string")
    for parsed in (parse_event_time("t"), parse_event_time("t", ISO_T_PATTERN)):
        assert [r[0] is None for r in df.select(parsed).collect()] == [True, False]


def test_line_totals_are_rounded_once(spark):
    rows = [(1, 1.0049996, 0.0), (3, 19.99, 0.15), (5, 1999.995, 0.3333333), (1, 2e16, 0.0), (2, math.inf, 0.0),
            (2, math.nan, 0.0), (None, 1.0, 0.0), (4, 0.125, 0.9)]
    got = [r[0] for r in spark.createDataFrame(rows, "quantity int, unit_price double, discount_pct double").select(line_total()).collect()]
    for (q, p, d), total in zip(rows, got):
        if q is None or not math.isfinite(p):
            assert total is None
        else:
            exact = q * Decimal(repr(p)) * (1 - Decimal(repr(d)))
            assert total == float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_marts_need_only_their_three_feeds(spark, sf0001, tmp_path):
    for feed in ("weblogs", "transactions", "reviews"):
        os.symlink(f"{sf0001}/{feed}.parquet", tmp_path / f"{feed}.parquet")
    assert {r.mart for r in queries.summary_marts(spark, str(tmp_path)).collect()} == {
        "sales_by_category", "product_performance", "payment_methods", "traffic_by_device"}


def test_sales_and_payment_marts_by_hand(spark):
    rows = [("Books", "upi", 10.0, 0.1), ("Books", "cod", 20.01, None), ("Toys", "upi", 99.0, 0.2), (None, "upi", 1.0, None)]
    tx = spark.createDataFrame(rows, "category string, payment_method string, total_amount double, discount_pct double")
    assert [tuple(r) for r in marts.sales_by_category(tx).collect()] == [
        ("Toys", 1, 99.0, 99.0, 0.2), ("Books", 2, 30.01, 15.01, 0.1), (None, 1, 1.0, 1.0, None)]
    assert [tuple(r)[:2] for r in marts.payment_methods(tx).collect()] == [("upi", 3), ("cod", 1)]
