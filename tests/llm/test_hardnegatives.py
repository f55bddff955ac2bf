"""Hard negatives against a ranking of all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm import hardnegatives


def brute(rows, every, positives, negatives, low, high):
    fine = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for i, label, vector in fine:
        if i % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), j, other) for j, other, v in fine if j != i)
        for s, j, other in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and low * -s <= 100 * -r[0] <= high * -s]
            found |= {(i, j, place + 1, k, -s, -t) for place, (t, k, _) in enumerate(fits[:negatives])}
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: close groups, one vector that a third of the rows have, and rows that take no part."""
    draw = random.Random(6)
    centres = [[draw.gauss(0, 1) for _ in range(5)] for _ in range(12)]
    found = []
    for i in range(900):
        centre = centres[0] if i % 3 == 0 else [x + draw.gauss(0, 0.05) for x in draw.choice(centres)]
        found.append((i, centre, draw.randrange(3)))
    odd = [(1000, None, 1), (1001, [0.1] * 5, None), (1002, [0.1, None, 1.0, 0.0, 0.0], 1), (1003, [float("nan")] * 5, 1),
           (1004, [float("inf")] * 5, 1), (None, [0.5] * 5, 1), (1010, [0.0] * 5, 2), (1020, [1.0, 2.0], 2), (1030, [], 0)]
    return found + odd


SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("leaf, held, branches", [(1024, 1 << 16, 64), (16, 50, 8), (7, 100, 3)])
def test_equals_a_ranking_of_all_rows(spark, rows, monkeypatch, leaf, held, branches):
    for name, value in (("LEAF", leaf), ("HELD", held), ("BRANCHES", branches), ("SAMPLE", 64), ("ASKED", 9)):
        monkeypatch.setattr(hardnegatives, name, value)
    items = spark.createDataFrame(rows, SCHEMA).withColumn("region", F.lit("x"))
    got = hardnegatives.hard_negatives(items, F.col("vec_id") % 10 == 0).collect()
    expected = brute(rows, 10, 5, 3, 50, 95)
    assert len(got) == len(expected) > 500
    assert {tuple(r) for r in got} == expected


def test_a_node_leaves_out_only_branches_without_a_match(spark):
    import numpy as np

    draw = np.random.default_rng(2)
    rows = np.floor(256 * (draw.normal(0, 1, (20, 4))[draw.integers(0, 20, 2000)] + draw.normal(0, 0.02, (2000, 4))))
    node, branch = hardnegatives.node_over(rows, rows[:16])
    low = draw.uniform(0, 200_000, 50)
    kept = node.kept(rows[:50], low, low + 5000)
    score = rows[:50] @ rows.T
    fits = (score >= low[:, None]) & (score <= low[:, None] + 5000)
    for b in range(16):
        assert kept[fits[:, branch == b].any(axis=1), b].all()
    assert kept.mean() < 0.5


def test_no_rows_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hardnegatives.hard_negatives(empty, F.col("vec_id") >= 0).count() == 0
    row = (0, [1.0, 0.0], 1)
    items = spark.createDataFrame([row, row, (1, [0.9, 0.0], 1), (2, [0.5, 0.0], 2), (2, [0.5, 0.0], 2)], SCHEMA)
    got = hardnegatives.hard_negatives(items, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 230 * 256, 128 * 256)]
