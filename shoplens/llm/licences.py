"""Find licence notices, standard headers and full licence texts in documents by their likeness to templates.

Texts and templates are compared by the Dice coefficient of their word pairs. A notice may
share its line with other words or go over many lines, so every run of words of about a
template's length counts. Runs begin and end at pairs that the template has, and must hold
enough of them, so few are scored. Everything is one column expression: nothing is shuffled.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from importlib import resources
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_GNU = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} License "
        "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
_NO_WARRANTY = (" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
                "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {} License for more details.")
_GNU_NAMES = [("AGPL-3.0", "Affero General Public", "3"), ("GPL-2.0", "General Public", "2"), ("GPL-3.0", "General Public", "3"),
              ("LGPL-2.1", "Lesser General Public", "2.1"), ("LGPL-3.0", "Lesser General Public", "3")]

# Usual short notices and file headers of common licences, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("ISC", "Released under the ISC License"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
                   "in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
                   "KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
                "with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
                "version 2 as published by the Free Software Foundation."),
    *[(name, _GNU.format(title, version)) for name, title, version in _GNU_NAMES],
    *[(name, _GNU.format(title, version) + _NO_WARRANTY.format(title)) for name, title, version in _GNU_NAMES],
]


def full_texts() -> list[tuple[str, str]]:
    """The whole texts of common licences, without copyright lines and appendices, by SPDX identifier."""
    files = sorted(resources.files("shoplens.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files if f.name.endswith(".txt")]


TEMPLATES = NOTICES + full_texts()


def _pairs_of(notice: str) -> list[str]:
    """The pairs of neighbouring words: lower case, anything but letters and digits separates."""
    words = re.findall(r"[^\W_]+", notice.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _least_shared(pairs: list[str], threshold: float) -> int:
    """How many different pairs of a template any run that is alike enough has."""
    return math.ceil(threshold / (2 - threshold) * len(set(pairs)) - 1e-9)


def probe_words(pairs: list[str], threshold: float) -> list[str]:
    """Words of which any text with a template of these pairs must contain at least one.

    They stand in more of the pairs than a run that is alike enough can lack. Long words
    that stand in many pairs come first, as other texts seldom have them.
    """
    holders = defaultdict(set)
    for pair in set(pairs):
        for word in pair.split():
            holders[word].add(pair)
    left, found = len(set(pairs)) - _least_shared(pairs, threshold) + 1, []
    while left > 0:
        word = max(holders, key=lambda w: (min(left, len(holders[w])) * max(len(w) - 4, 0.01), w))
        covered = holders.pop(word)
        left -= len(covered)
        found.append(word)
        holders = {w: rest for w, held in holders.items() if (rest := held - covered)}
    return sorted(found)


def _possible(text: Column, templates: list[list[str]], threshold: float) -> Column:
    """Whether a text is long enough for a template and has one of its probe words."""
    lowered, least = F.lower(text), {}
    for pairs in templates:
        sizes = sorted(len(pair.split()[0]) + 1 for pair in set(pairs))
        length = sum(sizes[:_least_shared(pairs, threshold)])
        for word in probe_words(pairs, threshold):
            least[word] = min(length, least.get(word, length))
    words = defaultdict(list)
    for word, length in least.items():
        if not any(other in word and least[other] <= length for other in least if other != word):
            words[length].append(word)
    return reduce(or_, [(F.length(text) >= length) & reduce(or_, [F.contains(lowered, F.lit(w)) for w in sorted(words[length])])
                        for length in sorted(words)])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _known_pairs(text: Column, known: list[list[str]]) -> Column:
    """The text's pairs of neighbouring words that templates have: place, line, pair, and the numbers of these templates.

    The pairs are looked up in a hash table: a list with a string for each value of their checksum.
    """
    owners = defaultdict(list)
    for number, pairs in enumerate(known):
        for pair in set(pairs):
            owners[pair].append(str(number))
    slots = ["|"] * len(owners)
    for pair, numbers in sorted(owners.items()):
        slots[zlib.crc32(pair.encode()) % len(slots)] += f"{pair}={','.join(numbers)}|"
    table = F.split(F.lit("\n".join(slots)), "\n")
    lines = F.transform(F.split(text, r"\R"), lambda line, i: F.transform(
        F.filter(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.struct(w.alias("word"), (i + 1).alias("line"))))
    pairs = _let(F.flatten(lines), lambda words: F.transform(words, lambda w, i: F.struct(
        i.alias("at"), w["line"].alias("line"), F.concat_ws(" ", w["word"], F.get(words, i + 1)["word"]).alias("pair"))))
    slot = lambda p: F.get(table, (F.crc32(F.encode(p["pair"], "UTF-8")) % len(slots)).cast("int"))
    hits = F.filter(pairs, lambda p: F.contains(slot(p), F.concat(F.lit("|"), p["pair"], F.lit("="))))
    after = lambda p: F.call_function("substring_index", slot(p), F.concat(F.lit("|"), p["pair"], F.lit("=")), F.lit(-1))
    return F.transform(hits, lambda p: F.struct(p["at"].alias("at"), p["line"].alias("line"), p["pair"].alias("pair"),
                                                F.split(F.substring_index(after(p), "|", 1), ",").alias("templates")))


def _runs(own: Column, t: Column, threshold: float) -> Column:
    """The best run of words from each place where a run that is like template ``t`` can begin; ``own`` are its pairs in the text.

    A run that goes on with a pair of the template is never less alike for it, so only
    whole stretches of such pairs are tried, and those from the template's first or to its last pair.
    """

    def run(i: Column, j: Column) -> Column:
        shared = F.size(F.array_distinct(F.slice(own, i + 1, j - i + 1)["pair"]))
        others = own[j]["at"] - own[i]["at"] - (j - i)
        return F.struct((2.0 * shared / (t["distinct"] + shared + others)).alias("dice"), shared.alias("shared"), (-own[i]["at"]).alias("before"),
                        own[j]["at"].alias("end"), own[i]["line"].alias("line"), t["licence"].alias("licence"))

    def ends(i: Column) -> Column:
        return F.filter(F.sequence(i + t["least"] - 1, F.least(i + t["longest"], F.size(own)) - 1), lambda j: (
            own[j]["at"] - own[i]["at"] < t["longest"]) & (
            (j == F.size(own) - 1) | (F.get(own, j + 1)["at"] > own[j]["at"] + 1) | (own[j]["pair"] == t["last"])
            | (F.get(own, j + 1)["at"] - own[i]["at"] >= t["longest"])))

    begins = F.filter(F.sequence(F.lit(0), F.size(own) - t["least"]), lambda i: (
        own[i + t["least"] - 1]["at"] - own[i]["at"] < t["longest"]) & (
        (i == 0) | (F.get(own, i - 1)["at"] < own[i]["at"] - 1) | (own[i]["pair"] == t["first"])))
    # The end is chosen by the numbers of pairs alone; only the run to it is searched for repeated ones.
    rated = lambda i: F.transform(ends(i), lambda j: F.struct(
        (F.least(j - i + 1, t["pairs"]) / (t["pairs"] + own[j]["at"] - own[i]["at"] + 1)).alias("rate"), (-j).alias("before")))
    best = F.transform(begins, lambda i: _let(F.array_max(rated(i)), lambda end: run(i, -end["before"])))
    return F.when(F.size(own) >= t["least"], F.filter(best, lambda r: r["dice"] >= threshold))


def licences(text: Column, *, threshold: float = 0.9, templates: list[tuple[str, str]] = TEMPLATES) -> Column:
    """An array of (line, licence, dice) for each run of words of the whole text that is like a template, in the order of the text.

    ``line`` is where the run begins, from 1. Of runs that overlap, the one that shares the
    most pairs with its template stays, then the most alike. Null texts and texts without a
    notice give an empty array.
    """
    known = [_pairs_of(notice) for _, notice in templates]
    facts = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in {
        "number": str(number), "licence": templates[number][0], "pairs": len(pairs), "distinct": len(set(pairs)), "first": pairs[0], "last": pairs[-1],
        "least": _least_shared(pairs, threshold), "longest": int(len(pairs) * (2 - threshold) / threshold + 1e-9)}.items()])
        for number, pairs in enumerate(known)])
    runs = _let(_known_pairs(text, known), lambda hits: F.flatten(F.filter(F.transform(
        F.filter(facts, lambda t: F.size(hits) >= t["least"]),
        lambda t: _let(F.filter(hits, lambda h: F.array_contains(h["templates"], t["number"])), lambda own: _runs(own, t, threshold))),
        F.isnotnull)))
    order = ("shared", "dice", "before", "licence", "end", "line")
    ranked = F.sort_array(F.transform(runs, lambda r: F.struct(*[r[c].alias(c) for c in order])), False)
    apart = _let(ranked, lambda found: F.aggregate(found, F.slice(found, 1, 0), lambda kept, r: F.when(
        F.exists(kept, lambda k: (-k["before"] <= r["end"]) & (-r["before"] <= k["end"])), kept).otherwise(F.concat(kept, F.array(r)))))
    # The latest run has the least ``before``.
    placed = F.sort_array(F.transform(apart, lambda r: F.struct(*[r[c].alias(c) for c in ("before", "line", "licence", "dice")])), False)
    found = F.transform(placed, lambda r: F.struct(*[r[c].alias(c) for c in ("line", "licence", "dice")]))
    return F.when(_possible(text, known, threshold), found).otherwise(F.array().cast("array<struct<line: int, licence: string, dice: double>>"))
