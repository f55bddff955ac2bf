"""Datasets are replaced whole, and a customer can be erased from them."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from shoplens.plans import batch as jobs
from shoplens.plans import queries
from shoplens.plans.erasure import Stored, erase_customer
from shoplens.schemas import LIVE
from shoplens.sources.files import read_csv, write_parquet
from shoplens.sources.versions import current, replace
from shoplens.streaming import ingest as live


def _values(spark, root):
    return sorted(r[0] for r in spark.read.parquet(current(spark, root)).collect())


def test_a_failed_replacement_changes_nothing(spark, tmp_path):
    a, b = f"{tmp_path}/a", f"{tmp_path}/b"
    replace(spark, {a: partial(write_parquet, spark.range(3)), b: partial(write_parquet, spark.range(2))})
    broken = spark.range(5).select(F.raise_error(F.lit("stopped midway")).alias("id"))
    with pytest.raises(Exception, match="stopped midway"):
        replace(spark, {a: partial(write_parquet, spark.range(9)), b: partial(write_parquet, broken)})
    assert _values(spark, a) == [0, 1, 2] and _values(spark, b) == [0, 1]
    replace(spark, {a: partial(write_parquet, spark.range(1))})
    assert _values(spark, a) == [0]


def test_a_second_replacement_at_the_same_time_fails(spark, tmp_path):
    root = f"{tmp_path}/a"

    def interrupted(path):
        write_parquet(spark.range(1), path)
        replace(spark, {root: partial(write_parquet, spark.range(2))})

    with pytest.raises(RuntimeError, match="meanwhile"):
        replace(spark, {root: interrupted})
    assert _values(spark, root) == [0, 1]


def test_a_failed_batch_run_leaves_the_outputs_of_the_run_before(spark, sf0001, tmp_path, monkeypatch):
    layout = jobs.BatchLayout(str(tmp_path))
    jobs.clean_feeds(spark, sf0001, layout)
    before = [jobs.read_clean(spark, layout, f).count() for f in jobs.FEED_ORDER]
    monkeypatch.setitem(jobs.cleaning.CLEANERS, "social", lambda raw: raw.select(F.raise_error(F.lit("no space left"))))
    with pytest.raises(Exception, match="no space left"):
        jobs.clean_feeds(spark, sf0001, layout)
    assert [jobs.read_clean(spark, layout, f).count() for f in jobs.FEED_ORDER] == before


# Customers below are made up for the test.
def test_erasing_a_customer_from_rows_and_raw_text(spark, tmp_path):
    rows = spark.createDataFrame([("CUST_1", 1), (" cust_1\t", 2), ("CUST_10", 3), (None, 4), ("", 5)], "customer_id string, n int")
    raw = spark.createDataFrame([('{"customer_id": "Cust_1"', "a"), ("other", "a"), (None, "b")], "value string, topic string")
    write_parquet(rows, f"{tmp_path}/rows")
    write_parquet(raw, f"{tmp_path}/raw", ["topic"])
    stored = {"rows": Stored((f"{tmp_path}/rows",), csv_copy=f"{tmp_path}/csv"), "raw": Stored((f"{tmp_path}/raw",), ("topic",), raw=True)}
    run = lambda customer: [tuple(r) for r in erase_customer(spark, stored, customer).collect()]
    assert run("CUST_2") == [("rows", 5, 0), ("raw", 3, 0)]
    assert run("cust_1 ") == [("rows", 5, 2), ("raw", 3, 1)]
    assert run("CUST_1") == [("rows", 3, 0), ("raw", 2, 0)]
    left = spark.read.parquet(current(spark, f"{tmp_path}/rows")).collect()
    assert {r["n"] for r in left} == {3, 4, 5}
    assert read_csv(spark, current(spark, f"{tmp_path}/csv"), rows.schema).count() == 3
    assert spark.read.parquet(current(spark, f"{tmp_path}/raw")).where("value = 'other' or topic = 'b'").count() == 2


def test_erasing_from_all_stored_datasets_twice(spark, sf0001, tmp_path):
    layout = jobs.BatchLayout(str(tmp_path))
    jobs.clean_feeds(spark, sf0001, layout)
    jobs.build_profiles(spark, layout)
    jobs.quarantine_rejects(spark, sf0001, layout)
    store = queries.run_live_ingest(spark, sf0001, queries.ALL_FEEDS)
    datasets = queries.stored_datasets(layout, store, queries._landed(spark, sf0001))
    first = {r["dataset"]: r for r in erase_customer(spark, datasets, "CUST_000317").collect()}
    again = {r["dataset"]: r for r in erase_customer(spark, datasets, "CUST_000317").collect()}
    assert len(first) == 12 and first["clean_weblogs"]["rows_removed"] > 0 and first["live_weblogs"]["rows_removed"] > 0
    for name, row in first.items():
        assert again[name]["rows_before"] == row["rows_before"] - row["rows_removed"] and again[name]["rows_removed"] == 0
    rest = live.read_live_table(spark, store, LIVE["weblogs"])
    assert rest.count() == again["live_weblogs"]["rows_before"]
