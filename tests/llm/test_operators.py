"""The text operators against brute force on small made-up documents, odd rows included."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import decontaminate, fingerprint, language, licences, quality, sharding, similar, toxicity
from shoplens.llm.components import components
from shoplens.llm.sigtree import linked, spanning_links

WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha") for b in ("lo", "mi", "nu", "ra", "se", "ti", "")]


def sentence(draw, n):
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies in chains, exact copies, a passage that all of a third share, and odd ones."""
    draw = random.Random(4)
    shared = sentence(draw, 12)
    found = [None, "", "  \n ", "one", "one", "One two", "a b c", "A B C"]
    for i in range(30):
        words = sentence(draw, draw.choice([6, 25, 80, 200])).split()
        found.append(" ".join(words))
        for _ in range(draw.choice([0, 1, 6])):
            words[draw.randrange(len(words))] = "changed"
            found.append(" ".join(words))
        found.append(shared + " " + sentence(draw, 15))
    return found + [found[20]] * 12


def shingle_set(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def brute_components(texts, n, percent):
    sets = [shingle_set(t, n) for t in texts]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("words, percent, group, block", [(4, 85, 1000, 64), (5, 80, 3, 2), (2, 60, 4, 64)])
def test_similar_documents_lose_no_link(spark, texts, monkeypatch, words, percent, group, block):
    monkeypatch.setattr(similar, "GROUP", group)
    monkeypatch.setattr(similar, "BLOCK", block)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    rows = similar.similar_documents(docs, words=words, percent=percent).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_components(texts, words, percent)


def test_texts_that_share_common_phrases_only_are_no_candidates(spark):
    draw = random.Random(5)
    phrases = [" ".join(f"p{i}w{j}" for j in range(8)) for i in range(40)]
    texts = [" ".join(draw.sample(phrases, 10) + [f"own{i}x{j}" for j in range(30)]) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = similar.token_sets(docs, 4, 85)
    assert sets.count() == 200 and similar.candidate_pairs(sets, 85).count() == 0


def test_large_groups_of_edited_copies_are_not_compared_in_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar, "GROUP", 100)
    read, links = [], similar._links
    monkeypatch.setattr(similar, "_links", lambda rows, percent: read.append(rows.count()) or links(rows, percent))
    draw, texts = random.Random(6), []
    for i in range(600):
        words = [f"w{j}" for j in range(200)]
        for at in draw.sample(range(200), 3 if i else 0):
            words[at] = f"edit{i}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in similar.similar_documents(docs, words=4, percent=85).collect()} == {0}
    assert sum(read) < 3 * len(texts)


def test_signature_tree_finds_the_links_of_all_pairs():
    import numpy as np
    draw = np.random.default_rng(2)
    base = [np.unique(draw.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2)) for n in (3, 40, 41, 300)]
    sets = [np.sort(draw.choice(b, max(1, int(len(b) * share)), replace=False)) for b in base for share in (1, 1, .95, .9, .8, .5)]
    expected = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if linked(sets[i], sets[j], 80):
                expected = [expected[j] if r == expected[i] else r for r in expected]
    got = list(range(len(sets)))
    for i, j in spanning_links(sets, None, 80):
        got = [got[j] if r == got[i] else r for r in got]
    assert len({*zip(expected, got)}) == len(set(expected)) == len(set(got))


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (300, 301), (301, 300)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 300: 300, 301: 300}


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rows = [(i, 1 + i % 50, i % 7 if i % 3 else 0, "x") for i in range(3000)] + [(None, 5, 1, "x"), (4, 1, 2, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, size long, text_hash long, shard string")
    got = sharding.shard_by_bytes(docs, 8, block_rows=50).collect()
    assert len(got) == len(rows)
    total = sum(r[1] for r in rows)
    for shard in range(8):
        own = [r for r in got if r.shard == shard]
        assert abs(sum(r["size"] for r in own) - total / 8) <= 100
        assert sorted(r.slot for r in own) == list(range(len(own)))


def test_no_shards_are_needed_for_an_empty_table(spark):
    assert sharding.shard_by_bytes(spark.createDataFrame([], "doc_id long, size long, text_hash long"), 8).count() == 0


def test_leaks_map_back_to_the_original_text(spark):
    items = [(1, "Alpha, beta; gamma delta"), (2, "one two three four five six"), (3, None), (4, "!!"), (1, "Alpha beta gamma delta")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    cases = {"x ALPHA-beta\ngamma  delta y": (6, 4, ["1"]), "alphabeta gamma delta": (3, 0, []), None: (0, 0, []), "": (0, 0, []),
             "Ünï two three four five six": (6, 5, ["2"]), "zero two three four, one two three four five": (9, 8, ["2"])}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "doc_id long, text string")
    for chars in (5, 100_000):
        got = docs.select("text", decontaminate.leaks(F.col("text"), benchmark, window=4, block_chars=chars).alias("f")).collect()
        for r in got:
            items = cases[r.text]
            if r.text and r.text.startswith("zero"):
                items = (9, len({1, 2, 3} | set(range(4, 9))) - 3, ["2"])
            assert (r.f.n_words, r.f.n_hit, r.f["items"]) == items
    first = next(r for r in got if r.text and r.text.startswith("x"))
    assert [first.text.encode()[s.start:s.end] for s in first.f.spans] == [b"ALPHA-beta\ngamma  delta"]


def test_following_row_by_descending_id(spark):
    rows = [(i * i, f"text {i}" * 9) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    for size in (100, 1 << 30):
        got = fingerprint.with_following(docs, ["doc_id"], bucket_bytes=size).collect()
        assert {r.doc_id: r.following.doc_id for r in got} == {i * i: (i - 1) ** 2 if i else 199 ** 2 for i in range(200)}


def test_fingerprints_tell_edits_from_other_texts(spark, texts):
    draw = random.Random(8)
    a, b = sentence(draw, 900), sentence(draw, 900)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([a, a[:3000] + b[3000:], b, a, None, "", "short"])], "doc_id long, text string")
    rare = fingerprint.rarity(docs)
    f = {r.doc_id: r.f for r in docs.select("doc_id", fingerprint.fingerprint(F.col("text"), rare).alias("f")).collect()}
    assert f[0] == f[3] != f[2] and f[4] == f[5] == "" != f[6]
    import base64
    like = lambda i, j: fingerprint.overlap(base64.b64decode(f[i]), base64.b64decode(f[j]))
    assert like(0, 3) == 1 and like(0, 1) > 0.4 > 0.2 > like(0, 2) and like(0, 4) == 0


def test_short_texts_are_like_their_edited_copies():
    draw = random.Random(3)
    rank = np.arange(fingerprint.LEVELS)
    for size in (20, 50, 78, 100, 143, 150, 170, 200, 250, 300, 400, 500):
        a, b = sentence(draw, 150)[:size], sentence(draw, 150)[:size]
        one, edited, other, longer = fingerprint.digests(pa.array([a, a[:-size // 4] + b[-size // 4:], b, a + "."]), rank)
        assert fingerprint.overlap(one, longer) > 0.8
        assert fingerprint.overlap(one, edited) > 0.4 > fingerprint.overlap(one, other)


def test_licence_lines(spark):
    lines = {"Released under the MIT License.": ["MIT"], "released under THE mit licence, mostly": [], None: [], "": [], "\n\n": [],
             "text\r\nLicensed under CC BY-NC 4.0\nmore": ["CC-BY-NC-4.0"],
             "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"]}
    docs = spark.createDataFrame([(t,) for t in lines], "text string")
    got = docs.select("text", licences.licences(F.col("text")).alias("found")).collect()
    assert {r.text: [m.licence for m in r.found] for r in got} == lines


def test_licences_within_lines_and_across_them(spark):
    """Made-up files: notices amid prose, wrapped headers in comments, and full texts."""
    full = dict(licences.full_texts())
    texts = {
        "Copyright 2020 Jane Doe. Released under the MIT License.": [(1, "MIT")],
        "All of this was once released under the MIT License, and later\nlicensed under the BSD\n3-Clause License by its author.":
            [(1, "MIT"), (2, "BSD-3-Clause")],
        "Released under the MIT License. Released under the MIT License.": [(1, "MIT"), (1, "MIT")],
        '#!/bin/sh\n# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use it': [(2, "Apache-2.0")],
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": [(1, "MPL-2.0")],
        "// This program is free software: you can redistribute it and/or modify\n// it under the terms of the GNU General Public License as\n"
        "// published by the Free Software Foundation, either version 3 of the\n// License, or (at your option) any later version.": [(1, "GPL-3.0")],
        "Released under no licence but that of the software.": [],
    } | {f"Copyright 2020 Jane Doe\n\n{text}\nThe end": [(3, name)] for name, text in full.items()}
    texts["Made by Jane Doe. " + " ".join(full["MIT"].replace("sublicense, ", "").split()) + " The end"] = [(1, "MIT")]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = docs.select("text", licences.licences(F.col("text")).alias("found")).collect()
    assert {r.text: [(m.line, m.licence) for m in r.found] for r in got} == texts


def test_classifiers_learn_and_score_odd_rows(spark):
    """Made-up labels: texts with a made-up insult are toxic, texts of symbols are of low quality."""
    draw = random.Random(6)
    rows = []
    for i in range(600):
        text, toxic, good = sentence(draw, 40), int(i % 4 == 0), int(i % 3 > 0)
        text = text + ". you blorgface. " + sentence(draw, 9) if toxic else text
        rows.append((i, text if good else text.replace(" ", "$$ "), toxic, good, "aa" if i % 2 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int, score string")
    odd = spark.createDataFrame([(None,), ("",), ("12 !",), ("You blorgface!",)], "text string")
    weights = toxicity.train(docs)
    got = docs.select("toxic", toxicity.score(F.col("text"), weights).alias("s")).collect()
    assert sum((r.s.score >= 0.5) == r.toxic for r in got) > 590
    assert [round(r[0], 2) for r in odd.select(toxicity.score(F.col("text"), weights).score).collect()][:2] == [0, 0]
    model = quality.train(docs)
    got = docs.select("quality", quality.score(F.col("text"), model).alias("s")).collect()
    assert sum((r.s >= 0.5) == r.quality for r in got) > 590
    assert all(0 <= r[0] <= 1 for r in odd.select(quality.score(F.col("text"), model)).collect())


def test_languages_and_tables_without_labels(spark):
    draw = random.Random(6)
    other = ["xy" + w[::-1] for w in WORDS]
    rows = [(i, " ".join(draw.choice(WORDS if i % 2 else other) for _ in range(20)), "aa" if i % 2 else "bb") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, "12 34", "aa"), (901, None, "aa"), (902, "words", None)], "doc_id long, text string, lang string")
    model = language.train(docs)
    got = {r.doc_id: (r.lang, r.p.lang) for r in docs.select("doc_id", "lang", language.predict(F.col("text"), model).alias("p")).collect()}
    assert all(got[i][0] == got[i][1] for i in range(200)) and got[900][1] == got[901][1] == "und"
    none = docs.where("false")
    assert none.select(language.predict(F.col("text"), model)).count() == 0
    assert {r[0] for r in docs.select(language.predict(F.col("text"), language.train(none)).lang).collect()} == {"und"}
    assert toxicity.train(none.withColumn("toxic", F.lit(1))) is None and quality.train(none.withColumn("quality", F.lit(1))) is None
    assert similar.similar_documents(none).count() == 0


def test_pipeline_on_the_smallest_tables(spark):
    import corpus_pipeline
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = corpus_pipeline.run(spark, folder)
    assert 0 < out.count() < spark.read.parquet(f"{folder}/documents.parquet").count()
    assert out.where("not exact").count() == 0


def test_pipeline_keeps_texts_when_no_language_is_known(spark):
    import corpus_pipeline
    docs = spark.createDataFrame([(1, "Some words", None), (2, "12 !", None), (3, None, None), (4, "", "en")],
                                 "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_different_texts_with_one_id_are_judged_apart(spark):
    import corpus_pipeline
    draw = random.Random(5)
    a, b, c = (sentence(draw, 80) for _ in range(3))
    docs = spark.createDataFrame([(1, a), (2, a + " end"), (2, b), (3, b + " end"), (3, c)], "doc_id long, text string")
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(1, a), (2, b), (3, c)])
