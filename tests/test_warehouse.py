"""Warehouse tables: reports read through the catalog equal the reports built from frames."""

from __future__ import annotations

import datetime as dt

from shoplens.operators import reports
from shoplens.plans import queries
from shoplens.plans.warehouse import (Warehouse, live_store, load_summaries, refresh_live,
                                      warehouse_reports)
from shoplens.schemas import LIVE
from shoplens.sources.topics import read_topic_files
from shoplens.streaming import ingest as live


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_reports_over_the_warehouse(spark, sf001, tmp_path):
    wh = Warehouse("shoplens_reports_test", str(tmp_path / "wh"))
    loaded = {r["table_name"]: r["loaded"] for r in load_summaries(spark, wh, queries._summaries(spark, sf001)).collect()}
    store = live_store(wh)
    for feed in ("transactions", "social"):
        stream = read_topic_files(spark, sf001, file_glob="topic_messages.parquet")
        live.start_ingest(stream, LIVE[feed], store, str(tmp_path / "ck" / feed),
                          clock=lambda: dt.datetime(2027, 1, 1)).awaitTermination()
    refresh_live(spark, wh)
    got = warehouse_reports(spark, wh)

    profiles = queries.profiles_of(spark, sf001)
    assert loaded["dim_customers"]
    assert _rows(got["top_customers"]) == _rows(reports.top_customers(profiles))
    assert _rows(got["high_value"]) == _rows(reports.high_value(profiles))
    assert _rows(got["most_engaged"]) == _rows(reports.most_engaged(profiles))
    # a summary with a NULL group breaks the key rule, is not loaded, and reports nothing
    for table, report, direct in (
            ("fact_sales_by_category", "category_revenue", queries.report_category_revenue),
            ("fact_product_performance", "top_products", queries.report_top_products),
            ("dim_payment_methods", "payment_share", queries.report_payment_share)):
        want = _rows(direct(spark, sf001)) if loaded[table] else []
        assert _rows(got[report]) == want
    want = [r[:2] for r in _rows(queries.report_device_share(spark, sf001))] if loaded["dim_traffic_by_device"] else []
    assert [r[:2] for r in _rows(got["device_share"])] == want
    live_tx = live.read_live_table(spark, store, LIVE["transactions"])
    assert _rows(got["live_revenue"]) == _rows(reports.live_revenue(live_tx))
    assert len(_rows(got["live_feed"])) == 10
    assert _rows(got["live_sentiment"]) == _rows(
        reports.live_sentiment(live.read_live_table(spark, store, LIVE["social"])))


def test_mart_reports_over_loaded_tables(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from shoplens.schemas import SUMMARY_TABLES

    keys = {t.name: t.key for t in SUMMARY_TABLES}
    summaries = {name: df.filter(F.col(keys[name]).isNotNull() & (F.length(keys[name]) <= 20))
                 for name, df in queries._summaries(spark, sf001).items()}
    wh = Warehouse("shoplens_mart_reports_test", str(tmp_path / "wh"))
    loaded = {r["table_name"]: r["loaded"] for r in load_summaries(spark, wh, summaries).collect()}
    assert all(loaded.values())
    got = warehouse_reports(spark, wh)
    assert _rows(got["category_revenue"]) == _rows(reports.category_revenue(summaries["fact_sales_by_category"]))
    assert _rows(got["top_products"]) == _rows(reports.top_products(summaries["fact_product_performance"]))
    assert _rows(got["payment_share"]) == _rows(reports.payment_share(summaries["dim_payment_methods"]))
    assert len(_rows(got["device_share"])) == summaries["dim_traffic_by_device"].count()
