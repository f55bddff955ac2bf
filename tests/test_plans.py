"""Plan shape and invariants: JVM-only plans, take-ordered top-k, pushed filters, partition independence."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from shoplens.operators import cleaning, marts, profiles, reports
from shoplens.plans import queries
from shoplens.sources.lake import raw_feed

BATCH = ["clean_weblogs", "clean_transactions", "customer_web", "customer_orders", "customer_reviews",
         "customer_social", "profiles_of", "sales_by_category", "product_performance", "payment_methods",
         "traffic_by_device", "report_top_customers", "report_top_products", "report_most_engaged",
         "report_payment_share", "report_device_share", "feed_key_duplicates", "line_total",
         "warehouse_violations", "profile_coverage"]


def plan_text(df, mode: str = "formatted") -> str:
    """The plan as ``DataFrame.explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_in_plans(spark, sf0001, name):
    text = plan_text(getattr(queries, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


@pytest.mark.parametrize("name", ["report_top_customers", "report_top_products", "report_most_engaged"])
def test_top_k_is_take_ordered(spark, sf0001, name):
    df = getattr(queries, name)(spark, sf0001)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "TakeOrderedAndProject" in plan_text(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_cleaning_filters_reach_the_scan(spark, sf0001):
    text = plan_text(queries.clean_transactions(spark, sf0001))
    assert "PushedFilters: [IsNotNull(transaction_id), IsNotNull(customer_id), IsNotNull(total_amount)" in text


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("parts", [1, 7])
def test_results_ignore_partitioning(spark, sf001, parts):
    feeds = {f: raw_feed(spark, sf001, f) for f in ("weblogs", "transactions", "reviews", "social")}
    split = {f: df.repartition(parts) for f, df in feeds.items()}

    def build(fs):
        clean = {f: cleaning.CLEANERS[f](df) for f, df in fs.items()}
        return [profiles.customer_360(clean["weblogs"], clean["transactions"], clean["reviews"], clean["social"]),
                marts.sales_by_category(clean["transactions"]),
                reports.device_share(clean["weblogs"])]

    for a, b in zip(build(feeds), build(split)):
        assert _rows(a) == _rows(b)


def test_counts_add_up(spark, sf001):
    raw = {f: raw_feed(spark, sf001, f) for f in ("weblogs", "transactions", "reviews", "social")}
    clean = {f: cleaning.CLEANERS[f](df) for f, df in raw.items()}
    for f in raw:
        assert clean[f].count() <= raw[f].count()
    n_tx = clean["transactions"].count()
    assert marts.sales_by_category(clean["transactions"]).agg(F.sum("total_orders")).first()[0] == n_tx
    assert marts.payment_methods(clean["transactions"]).agg(F.sum("total_transactions")).first()[0] == n_tx
    with_session = clean["weblogs"].filter(F.col("session_id").isNotNull()).count()
    assert marts.traffic_by_device(clean["weblogs"]).agg(F.sum("total_sessions")).first()[0] == with_session
    prof = profiles.customer_360(clean["weblogs"], clean["transactions"], clean["reviews"], clean["social"])
    assert _rows(prof.select("customer_id")) == _rows(clean["weblogs"].select("customer_id").distinct())


def test_profile_joins_reuse_the_aggregate_partitioning(spark, sf0001):
    """With broadcasts off, as for large sides, the three joins add no shuffle of their own."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(queries.profiles_of(spark, sf0001), "simple")
        assert text.count("SortMergeJoin") == 3
        exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
        # one shuffle per aggregation stage: two for each distinct-count summary, one for the others
        assert len(exchanges) == 2 + 2 + 1 + 2
        by_customer = [line for line in exchanges if re.search(r"hashpartitioning\(customer_id#\d+, \d+\)", line)]
        assert len(by_customer) == 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_large_key_scans_get_a_bloom_filter_before_the_wide_shuffle(spark, sf0001):
    """Past the scan-size threshold, rows of unrepeated keys are pruned before the all-column shuffle."""
    from shoplens.operators import quality

    key = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set(key, "1")
    try:
        df = quality.key_duplicates(queries.clean_reviews(spark, sf0001), "review_id")
        assert "might_contain" in plan_text(df, "extended")
    finally:
        spark.conf.unset(key)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dropped_plus_clean_equals_raw(spark, folder):
    import os

    from tests.conftest import data_dir

    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip("no folder of odd rows")
    dropped = {}
    for r in queries.clean_rejects(spark, path).collect():
        dropped[r["feed"]] = dropped.get(r["feed"], 0) + r["dropped_rows"]
    for r in queries.clean_feeds(spark, path).collect():
        assert dropped.get(r["feed"], 0) + r["clean_rows"] == r["raw_rows"]
