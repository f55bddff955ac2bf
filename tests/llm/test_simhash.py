"""SimHash fingerprints and their groups against all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from shoplens.llm import simhash


def brute_print(text, words):
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    grams = [b" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, bits):
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= bits and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with chains of near copies, exact copies and odd rows."""
    draw = random.Random(3)
    found = [None, "", " \n\t", "word", "Word", "two words", "ÄÖ ß ÄÖ ß É", "a b c d e", "A  b\nC d E"]
    for _ in range(20):
        words = [draw.choice("abcdefghijklmnop") * draw.randint(1, 4) for _ in range(draw.choice([5, 60, 300]))]
        for _ in range(draw.choice([1, 2, 12])):
            found.append(" ".join(words))
            words[draw.randrange(len(words))] = "changed"
    return found + ["long " * 70_000, found[12]]


@pytest.mark.parametrize("words, bits, held", [(4, 4, 1 << 14), (4, 4, 1), (5, 3, 1), (2, 6, 5)])
def test_groups_equal_all_pairs(spark, texts, monkeypatch, words, bits, held):
    monkeypatch.setattr(simhash.close_links, "__defaults__", (held,))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, print string, least int")
    rows = {r.doc_id: r for r in simhash.near_copies(docs, words=words, bits=bits).collect()}
    prints = [brute_print(t, words) for t in texts]
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i].component_id for i in range(len(texts))] == brute_groups(prints, bits)


def test_keys_cover_all_close_pairs():
    draw = random.Random(1)
    masks = simhash.key_masks(4)
    assert len(masks) == 35
    for _ in range(500):
        flipped = sum(1 << b for b in draw.sample(range(64), 4))
        assert any(not flipped & m for m in masks)


def test_hash_equals_the_built_in_one(spark):
    text = "some words in ä row"
    assert spark.range(1).select(F.xxhash64(F.lit(text))).first()[0] % (1 << 64) == xxhash.xxh64_intdigest(text, seed=42)


def test_no_rows_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert simhash.near_copies(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, "same text"), (7, "same text"), (None, "another one"), (7, "same text")], schema)
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_copies(docs).collect())
    assert got == [(0, 0), (0, 7), (7, 7), (7, 7)]
