"""Profiles kept up to date delivery by delivery, and the product catalogue, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shoplens.operators import catalog, profiles
from shoplens.operators.cleaning import CLEANERS
from shoplens.plans import refresh
from shoplens.schemas import FEEDS

MONTHS = [dt.date(2026, month, 1) for month in (9, 10, 11)]


def delivery(spark, seed, size=60):
    """Rows with few customers and values, so that deliveries overlap; any column may be null."""
    draw = random.Random(seed)
    choices = {"customer_id": ["a", " a", "b", "c", "d", f"new{seed}"], "page": ["/home", "/cart", f"/p{seed}"], "device": ["mobile", "tablet"],
               "response_time_ms": [0, 70, 125], "total_amount": [0.1, 19.99, 5.05, float("nan")], "quantity": [0, 1, 2], "rating": [1, 4, 5, 6],
               "hashtags": [["x"]], "category": ["Books", "Toys", f"only {seed}"], "timestamp": ["2026-11-01T00:00:00"]}

    def value(field):
        if draw.random() < 0.05:
            return None
        kind = field.dataType.typeName()
        return draw.choice(choices.get(field.name, {"string": ["x", "y"], "boolean": [True, False], "double": [0.5, 2.0]}.get(kind, [1, 2, 3])))

    return {feed: spark.createDataFrame([tuple(value(f) for f in spec.schema) for _ in range(size)], spec.schema) for feed, spec in FEEDS.items()}


def test_profiles_after_each_delivery_equal_those_over_all_rows(spark, tmp_path):
    root, so_far, before, raw_rows = f"{tmp_path}/store", None, {}, []
    for seed, month in enumerate(MONTHS):
        raw = delivery(spark, seed)
        if seed == 2:
            raw["social"] = raw["social"].limit(0)
            raw["transactions"] = raw["transactions"].withColumn("total_amount", raw["transactions"]["total_amount"] * 1e16)
        so_far = {f: so_far[f].unionByName(raw[f]) for f in raw} if so_far else raw
        refresh.refresh_profiles(spark, root, month, raw)
        clean = {f: CLEANERS[f](rows) for f, rows in so_far.items()}
        want = profiles.customer_360(clean["weblogs"], clean["transactions"], clean["reviews"], clean["social"])
        got = refresh.read_profiles(spark, root)
        assert got.dtypes == want.dtypes
        after = {r[0]: tuple(pytest.approx(v, rel=1e-12) if isinstance(v, float) else v for v in r[1:]) for r in want.collect()}
        rows = {r[0]: tuple(r[1:]) for r in got.collect()}
        assert rows == after
        changes = {(r["change"], r["customer_id"]) for r in refresh.read_changes(spark, root).collect()}
        assert changes == {("new" if c not in before else "changed", c) for c in rows if before.get(c) != rows[c]}
        raw_rows.append((month, sum(r.count() for r in raw.values()), len(rows), len(rows.keys() - before), sum(c == "changed" for c, _ in changes)))
        before = rows
    assert sorted(map(tuple, refresh.read_deliveries(spark, root).collect())) == raw_rows

    refresh.refresh_profiles(spark, root, MONTHS[1], delivery(spark, 9))
    assert {r[0]: tuple(r[1:]) for r in refresh.read_profiles(spark, root).collect()} == before
    assert refresh.read_deliveries(spark, root).count() == 3


def test_a_refresh_that_fails_leaves_the_profiles_and_can_be_repeated(spark, tmp_path, monkeypatch):
    root, first, second = f"{tmp_path}/store", delivery(spark, 1), delivery(spark, 2)
    refresh.refresh_profiles(spark, root, MONTHS[0], first)
    stored = sorted(map(repr, refresh.read_profiles(spark, root).collect()))
    write = refresh.write_parquet

    def full_disk(rows, path):
        if path.endswith("/changes"):
            raise OSError("no space left")
        write(rows, path)

    monkeypatch.setattr(refresh, "write_parquet", full_disk)
    with pytest.raises(OSError):
        refresh.refresh_profiles(spark, root, MONTHS[1], second)
    assert sorted(map(repr, refresh.read_profiles(spark, root).collect())) == stored
    monkeypatch.undo()
    refresh.refresh_profiles(spark, root, MONTHS[1], second)
    refresh.refresh_profiles(spark, f"{tmp_path}/other", None, {f: first[f].unionByName(second[f]) for f in first})
    assert (sorted(map(repr, refresh.read_profiles(spark, root).collect()))
            == sorted(map(repr, refresh.read_profiles(spark, f"{tmp_path}/other").collect())))


def test_catalogue_takes_the_most_frequent_name_and_the_latest_price(spark):
    early, late = dt.datetime(2026, 11, 1), dt.datetime(2026, 11, 2)
    lines = [("P1", "Lamp", "Home", 5.0, "2026-11-01T00:00:00"), ("P1", "Lamp", None, 9.0, "N/A"), ("P1", "lamp", "Toys", 7.0, "2026-11-01 00:00:00"),
             ("P2", "b", None, None, "2026-11-02T00:00:00"), ("P2", "B", None, float("nan"), "2026-11-02T00:00:00"), (None, "x", "Home", 1.0, None)]
    batch = spark.createDataFrame(lines, "product_id string, product_name string, category string, unit_price double, order_date string")
    live = spark.createDataFrame([("P1", "Food", 6.5, early), ("P2", "Food", 3.0, early), ("P2", "Books", 4.0, None), ("P3", None, 2.0, late)],
                                 "product_id string, category string, unit_price double, timestamp timestamp_ntz")
    reviews = spark.createDataFrame([("P1",), ("P4",), (None,)], "product_id string")
    want = [("P1", "Lamp", 2, "Home", 7.0, early), ("P2", "B", 2, "Books", 3.0, early), ("P3", None, 0, None, 2.0, late), ("P4", None, 0, None, None, None),
            ("P5", None, 0, None, None, None)]
    live_reviews = spark.createDataFrame([("P5",)], "product_id string")
    assert sorted(map(tuple, catalog.product_catalog(batch, reviews, live, live_reviews).collect())) == want
    twice = catalog.product_catalog(batch.union(batch), reviews, live.union(live), live_reviews)
    assert sorted(map(tuple, twice.collect())) == want
