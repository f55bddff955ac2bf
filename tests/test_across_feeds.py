"""Visits, product pairs, buyer scores and the register on small made-up rows with busy customers and ties."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

import pytest

from shoplens.functions.ranking import values_at_ranks
from shoplens.operators import affinity, customers, orders, visits
from shoplens.schemas import TRANSACTIONS
from tests.test_batch_edges import txn

START = dt.datetime(2026, 11, 1)


@pytest.mark.parametrize("gap", [30, 7])
def test_visits_equal_a_walk_over_each_customer(spark, gap):
    draw = random.Random(gap)
    hits = [("busy" if i % 3 else f"c{i % 7}", START + dt.timedelta(seconds=draw.choice([draw.randrange(200_000), 60 * gap * draw.randrange(90)])),
             draw.choice(["/product", "/PRODUCT/", "/cart?x=/checkout", "/checkout/?a", "/checkout//", "/home"])) for i in range(900)]
    lines = [("busy" if i % 2 else "c1", START + dt.timedelta(seconds=draw.randrange(210_000))) for i in range(400)]
    want = {}
    for customer, own in itertools.groupby(sorted(hits), key=lambda h: h[0]):
        visit = None
        for _, time, page in own:
            if visit is None or time - visit[1] > dt.timedelta(minutes=gap):
                visit = want[customer, time] = [time, time, 0, False, False, False, 0]
            visit[1], visit[2] = time, visit[2] + 1
            path = page.lower().split("?")[0]
            path = path[:-1] if path.endswith("/") else path
            for i, name in enumerate(("/product", "/cart", "/checkout")):
                visit[3 + i] |= path == name
    for (customer, _), visit in want.items():
        visit[6] = sum(c == customer and visit[0] <= t <= visit[1] + dt.timedelta(minutes=gap) for c, t in lines)
    web = spark.createDataFrame([*hits, ("c1", None, "/home")], "customer_id string, timestamp timestamp_ntz, page string")
    bought = spark.createDataFrame([(c, t.isoformat(), 0.1) for c, t in lines], "customer_id string, order_date string, total_amount double")
    rows = visits.web_visits(web, bought, f"{gap} minutes").collect()
    assert {(r[0], r[1]): [*r[1:8]] for r in rows} == want and len(rows) == len(want)
    assert all(r["order_value"] == (round(r["orders"] / 10, 2) or None) for r in rows)


@pytest.mark.parametrize("part", [1000, 3])
def test_affinity_equals_counting_every_pair(spark, part):
    draw = random.Random(4)
    bought = {("busy", f"P{i:02}") for i in range(40)} | {(f"c{i}", f"P{min(draw.randrange(40), draw.randrange(40)):02}") for i in range(30) for _ in range(9)}
    rows = [(f"T{i}", c, p, "Books", 1, 1.0, None) for i, (c, p) in enumerate([*bought, *sorted(bought)[:50], ("busy", None), ("busy", "only")])]
    of = {}
    for c, p in bought | {("busy", "only")}:
        of.setdefault(p, set()).add(c)
    want = {}
    for p in of:
        pairs = sorted((-len(of[p] & of[o]), o) for o in of if o != p and len(of[p] & of[o]) > 1)[:10]
        for i, (n, o) in enumerate(pairs):
            want[p, i + 1] = (o, -n, -n / len(of[p]), (-n / len(of[p])) / (len(of[o]) / 31))
    got = affinity.product_affinity(txn(spark, rows), part_products=part).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want and len(got) == len(want)


def test_pairs_of_products_are_counted_inside_tasks(spark):
    rows = [(f"T{i}", c, f"P{i:03}", "Books", 1, 1.0, None) for c in ("a", "b") for i in range(300)]
    found = affinity.product_affinity(txn(spark, rows))
    assert found.count() == 3000 and {r["buyers_both"] for r in found.collect()} == {2}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan


@pytest.mark.parametrize("batch_rows", [10_000, 3])
def test_recommendations_equal_scoring_every_candidate(spark, batch_rows):
    draw = random.Random(8)
    bought = sorted({(f"c{i % 23}", f"P{min(draw.randrange(60), draw.randrange(60)):02}") for i in range(200)} | {("", "P01"), ("none", "alone")})
    listed = sorted({(f"P{i:02}", f"P{draw.randrange(60):02}") for i in range(59) for _ in range(12)})
    listed = [(p, o, draw.randrange(2, 6)) for p, o in listed if p != o]
    scores = {}
    for c, p in bought:
        for _, o, n in filter(lambda row: row[0] == p, listed):
            if (c, o) not in bought:
                scores.setdefault(c, {}).setdefault(o, []).append((-n, p))
    want = {}
    for c, found in scores.items():
        for i, (n, o) in enumerate(sorted((sum(n for n, _ in named), o) for o, named in found.items())[:10]):
            want[c, i + 1] = (o, -n, min(found[o])[1])
    lines = txn(spark, [(f"T{i}", c, p, "Books", 1, 1.0, None) for i, (c, p) in enumerate([*bought, *bought[:20], ("c1", None)])])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        found = affinity.recommendations(lines, spark.createDataFrame(listed, "product_id string, also_bought string, buyers_both long"))
        got = found.collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want and len(got) == len(want)
    # Ten candidates a purchase are not shuffled one by one.
    assert not re.search(r"hashpartitioning\(customer_id#\d+, recommended#", found._jdf.queryExecution().executedPlan().toString())


def test_values_at_ranks_and_scores_with_ties_and_nulls(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice([None, 1.5, 2.5, 7.0, float(i)]), draw.choice([None, None, 3])) for i in range(203)]
    df = spark.createDataFrame(rows, "a int, b double, c int")
    got = values_at_ranks(df, ["a", "b", "c"], [(k, 5) for k in range(1, 6)])
    for i, name in enumerate("abc"):
        ordered = sorted((r[i] for r in rows), key=lambda v: (v is not None, v))
        assert got[name] == [ordered[-(-k * len(rows) // 5) - 1] for k in range(1, 6)]

    lines = [(f"T{i}", f"c{draw.randrange(23)}", "P", "", "Books", 1, 1.0, 0.0, float(draw.randint(1, 3)), "upi", "x",
              draw.choice(["2026-11-01T00:00:00", "N/A", "2026-11-02 00:00:00"]), None, "IN", "Pune") for i in range(60)]
    scored = customers.customer_segments(spark.createDataFrame(lines, TRANSACTIONS)).collect()
    for value, score in (("last_order", "recency_score"), ("total_orders", "frequency_score"), ("total_spent", "monetary_score")):
        key = lambda r: (r[value] is not None, r[value] or 0 if value != "last_order" else str(r[value]))
        assert all(r[score] == 1 + 5 * sum(key(o) < key(r) for o in scored) // len(scored) for r in scored)


def test_register_merges_spellings_and_counts_every_record(spark):
    stamp = "customer_id string, timestamp timestamp_ntz"
    web = spark.createDataFrame([("Ann", START), ("Ann\t", None), (" ", START), (None, START)], stamp)
    bought = spark.createDataFrame([("ANN", "2026-11-03T00:00:00"), ("Bob", "N/A")], "customer_id string, order_date string")
    live = spark.createDataFrame([("ann", START - dt.timedelta(days=1)), ("Ann", START)], stamp)
    got = {r[0]: tuple(r[1:]) for r in customers.customer_registry({"weblogs": web, "transactions": bought}, {"weblogs": live}).collect()}
    assert got == {"ANN": (4, 3, 2, 2, START - dt.timedelta(days=1), dt.datetime(2026, 11, 3)), "BOB": (1, 1, 0, 1, None, None)}


def test_redelivered_orders_change_nothing(spark):
    batch = txn(spark, [("T1", "a", "P", "Books", 1, 5.0, "x"), ("T1", "a", "P", "Books", 1, 5.0, "x"), ("T1", "b", "P", "Books", 1, 5.0, "x")])
    live = batch.limit(1).drop("order_date", "delivery_date").selectExpr("* except (transaction_id)", "timestamp_ntz'2026-11-05' as timestamp")
    live = live.selectExpr("explode(array('T1', 'T2', null)) as transaction_id", "*")
    got = sorted((r["source"], r["transaction_id"], r["customer_id"]) for r in orders.unified_orders(batch, live).collect())
    assert got == [("batch", "T1", "a"), ("batch", "T1", "b"), ("live", "T2", "a")]
    assert orders.unified_orders(batch.union(batch), live).count() == 3
