"""Exact arithmetic against Python's decimal module, on many random cases at once."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from shoplens.functions.exact import integral, money_mean, money_sum, percent_of, rounded_ratio
from shoplens.functions.scalars import line_total


def half_up(x: Decimal, places: int) -> float:
    return float(x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_rounded_ratio_matches_decimal(spark):
    rng = random.Random(7)
    cases = [(rng.randint(-10**12, 10**12), rng.randint(1, 10**6)) for _ in range(3000)]
    cases += [(n * 5, 1000) for n in range(-50, 50)] + [(1, 0), (0, 5)]
    df = spark.createDataFrame(cases, "num long, den long")
    got = df.select("num", "den", rounded_ratio(integral(F.col("num")), F.col("den"), 2).alias("q"),
                    percent_of(F.col("num"), F.col("den")).alias("p")).collect()
    for r in got:
        if r["den"] == 0:
            assert r["q"] is None and r["p"] is None
            continue
        exact = Decimal(r["num"]) / Decimal(r["den"])
        assert r["q"] == half_up(exact, 2), (r["num"], r["den"])
        assert r["p"] == half_up(exact * 100, 2), (r["num"], r["den"])


def test_money_sum_and_mean_match_decimal(spark):
    rng = random.Random(11)
    rows = [(rng.randint(0, 40), round(rng.uniform(0.01, 99999.99), 2)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "g int, amount double").repartition(7)
    got = {r["g"]: r for r in df.groupBy("g").agg(
        F.round(money_sum("amount"), 2).cast("double").alias("total"),
        money_mean("amount").alias("mean")).collect()}
    for g in got:
        amounts = [Decimal(repr(a)) for gg, a in rows if gg == g]
        assert got[g]["total"] == float(sum(amounts))
        assert got[g]["mean"] == half_up(sum(amounts) / len(amounts), 2)


def test_line_total_matches_decimal(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 5), round(rng.uniform(5, 2000), 2), round(rng.uniform(0, 0.4), 2)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "quantity int, unit_price double, discount_pct double")
    for r in df.select("*", line_total().alias("t")).collect():
        exact = Decimal(r["quantity"]) * Decimal(repr(r["unit_price"])) * (1 - Decimal(repr(r["discount_pct"])))
        assert r["t"] == half_up(exact, 2)


def test_share_of_total_both_ways(spark):
    from shoplens.functions.ranking import share_of_total

    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("c", 0)], "k string, n long")
    rows = share_of_total(df, "n", "pct").orderBy("n").collect()
    sub = share_of_total(df, "n", "pct", over="subquery").orderBy("n").collect()
    assert [r["pct"] for r in rows] == [0.0, 16.67, 33.33, 50.0] == [r["pct"] for r in sub]
    zero = spark.createDataFrame([("a", 0)], "k string, n long")
    assert share_of_total(zero, "n", "pct").first()["pct"] is None


def _python_event_time(text):
    """Reference parse: the strict layout, then Python's calendar check."""
    import datetime as dt
    import re

    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?", text):
        return None
    date, time = text[:10], text[11:]
    frac = ""
    if "." in time:
        time, frac = time.split(".")
    try:
        base = dt.datetime.fromisoformat(f"{date}T{time}")
    except ValueError:
        return None
    return base.replace(microsecond=int(frac.ljust(6, "0")) if frac else 0)


def test_event_time_parse_matches_python(spark):
    from shoplens.functions.scalars import parse_event_time

    rng = random.Random(5)
    texts = []
    for _ in range(4000):
        y, mo, d = rng.randint(1, 9999), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        sep = rng.choice(["T", " ", "t", "  ", "/"])
        frac = rng.choice(["", ".5", ".123456", ".1234567", ".", ".000001"])
        texts.append(f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}")
    texts += ["2026-11-01T10:00:00", "2024-02-29 23:59:59.999999", "2023-02-29T00:00:00", "N/A", "",
              "1763251200", "11/05/2026 10:00", "2026-11-01T10:00:00Z", "2026-11-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", parse_event_time("t").alias("ts")).collect():
        assert r["ts"] == _python_event_time(r["t"]), r["t"]


def test_preview_takes_a_few_rows(spark):
    from shoplens.functions import preview

    assert preview(spark.range(100)).count() == 5
    assert preview(spark.range(3), 10).count() == 3
