"""Periodic runs of words against a search of every period."""

import random

import pytest

from shoplens.llm import repeats


def brute_runs(words, least):
    """For every period the longest stretches, if no smaller period fits them."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, 2 * period) and (start, length) not in found:
                found[start, length] = period
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def brute_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts over few words, so that runs nest, touch and overlap."""
    draw = random.Random(8)
    found = [None, "", "  \n", "one", "a " * 11, "a " * 12, "a b " * 6, "A a " * 7, "x\ty\x0bz\x0c" * 9, "ä é " * 8]
    for letters, count in ((2, 150), (3, 60), (30, 20)):
        for _ in range(count):
            text = []
            while len(text) < draw.choice([15, 60, 200]):
                phrase = [draw.choice("abcdefghijklmnopqrstuvwxyzABCDEF"[:letters]) for _ in range(draw.randint(1, 20))]
                text += phrase * draw.choice([1, 1, 2, 3, 9]) + phrase[:draw.randint(0, len(phrase))]
            found.append(" ".join(text))
    return found + ["line of a song\n" * 40_000]


@pytest.mark.parametrize("least", [12, 5, 2])
def test_runs_equal_a_search_of_every_period(spark, texts, least):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    rows = docs.select("doc_id", repeats.periodic_runs(docs.text, least).alias("found")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").split()
        expected = brute_runs(words, least) if len(words) < 10_000 else [(0, len(words), 4)]
        assert [tuple(r) for r in row.found.runs] == expected, texts[row.doc_id][:200]
        assert row.found.n_words == len(words)
        assert row.found.collapsed == brute_collapse(words, expected)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert docs.select(repeats.periodic_runs(docs.text)).count() == 0
