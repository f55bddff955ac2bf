"""Periodic runs of words: stretches that repeat one phrase over and over.

The suffixes of a text are joined to classes by decreasing length of their common
prefix, as Kruskal's algorithm joins nodes by weight. Each class keeps its positions in
order. When a join makes two positions neighbours that lie no further apart than their
common prefix is long, the words between them repeat, and the pair gives one run.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.llm.shingles import SPACES
from shoplens.llm.textbytes import mix, slices, span_hashes, word_spans

RUNS = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
Run = tuple[int, int, int]


def common_prefixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(left, right, length) of neighbours in the sorted suffixes of ``words`` that share ``least`` words or more.

    Suffixes are sorted by prefixes of 1, 2, 4 and more words; only those with equal
    prefixes so far are sorted again. The ranks of all steps then measure common prefixes.
    Each text must end with a number that no other place has.
    """
    rank = np.searchsorted(np.sort(words), words)
    steps, step = [rank.astype(np.int32)], 1
    open_ = np.flatnonzero(np.bincount(rank)[rank] > 1)
    while len(open_):
        key = rank[open_] * len(words) + rank[open_ + step]
        order = np.argsort(key)
        key, open_ = key[order], open_[order]
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        sizes = np.diff(np.append(first, len(key)))
        before = rank[open_]
        rank = rank.copy()
        rank[open_] = before + np.repeat(first, sizes) - np.searchsorted(before, before)
        open_ = open_[np.repeat(sizes, sizes) > 1]
        steps.append(rank.astype(np.int32))
        step *= 2
    order = np.argsort(rank)
    left, right = order[:-1], order[1:]
    near = steps[min(len(steps), least.bit_length()) - 1]
    alike = near[left] == near[right]
    left, right = left[alike], right[alike]
    length = np.zeros(len(left), np.int64)
    for i in range(len(steps) - 1, -1, -1):
        length += (steps[i][left + length] == steps[i][right + length]) * (1 << i)
    enough = length >= least
    return left[enough], right[enough], length[enough]


def find_runs(words: np.ndarray, least: int) -> list[Run]:
    """(start, length, period) of each run of at least ``least`` words and two periods, by start and period.

    ``words`` holds a number for each word; a number of its own stands before and after each text.
    """
    left, right, length = common_prefixes(words, -(-least // 2))
    order = np.argsort(-length, kind="stable")
    classes: dict[int, list[int]] = {}
    word, runs = words.tolist(), []

    def meet(a: int, b: int, common: int) -> None:
        if b - a <= common and common + b - a >= least and word[a - 1] != word[b - 1]:
            runs.append((a, common + b - a, b - a))

    for a, b, common in zip(left[order].tolist(), right[order].tolist(), length[order].tolist()):
        few, many = classes.get(a) or [a], classes.get(b) or [b]
        if len(few) > len(many):
            few, many = many, few
        places = [bisect(many, p) for p in few]
        for i, (p, at) in enumerate(zip(few, places)):
            if at and (not i or places[i - 1] != at):
                meet(many[at - 1], p, common)
            if at < len(many) and (i + 1 == len(few) or places[i + 1] != at):
                meet(p, many[at], common)
        for p, at in zip(reversed(few), reversed(places)):
            many.insert(at, p)
        for p in few:
            classes[p] = many
        classes[a] = classes[b] = many
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _repeated(hashes: np.ndarray, text: np.ndarray, words: int, texts: int) -> np.ndarray:
    """Which of the texts hold some sequence of ``words`` words twice; no other can have a run."""
    last = max(0, len(hashes) - words + 1)
    grams = mix(text[:last].astype(np.uint64))
    for i in range(words):
        grams = grams * np.uint64(0xD6E8FEB86659FD93) + hashes[i:i + last]
    whole = text[:last] == text[words - 1:] if last else np.zeros(0, bool)
    grams, owner = grams[whole], text[:last][whole]
    order = np.argsort(grams)
    twice = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    found = np.zeros(texts, bool)
    found[owner[order[twice]]] = True
    return found


def runs_of_texts(column: pa.Array, least: int) -> Iterator[tuple[int, list[Run]]]:
    """(number of words, runs) of each whole text."""
    for first, end, data, offsets in slices(column, 1 << 20):
        starts, ends, text = word_spans(~SPACES[data], offsets)
        hashes = span_hashes(data, starts, ends)
        counts = np.bincount(text, minlength=end - first)
        runs: list[list[Run]] = [[] for _ in counts]
        chosen = _repeated(hashes, text, max(1, -(-least // 2)), len(counts))
        inside = chosen[text]
        if inside.any():
            # Each chosen text is followed by a number of its own, and the first has one before it.
            ids, owner = np.unique(hashes[inside], return_inverse=True)[1], text[inside]
            sizes = counts[chosen]
            close = np.cumsum(sizes + 1)
            words = np.empty(len(ids) + len(sizes) + 1, np.int64)
            marks = np.concatenate(([0], close))
            words[marks] = np.arange(len(marks))
            gap = np.ones(len(words), bool)
            gap[marks] = False
            which = np.repeat(np.arange(len(sizes)), sizes)
            # Words are numbered text by text, so that no class holds positions of two texts.
            words[gap] = len(marks) + which * (int(ids.max()) + 1) + ids
            numbers = np.flatnonzero(chosen)
            found = find_runs(np.unique(words, return_inverse=True)[1], least)
            at = np.searchsorted(close, [r[0] for r in found], "right") if found else []
            for (start, length, period), i in zip(found, at):
                runs[numbers[i]].append((start - int(marks[i]) - 1, length, period))
        yield from zip(counts.tolist(), runs)


def collapse(text: bytes, runs: list[Run]) -> bytes:
    """The words joined by one space, where of each run only the first period stays."""
    words = text.split()
    if runs:
        edge = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edge[start + period] += 1
            edge[start + length] -= 1
        words = [w for w, drop in zip(words, np.cumsum(edge).tolist()) if not drop]
    return b" ".join(words)


def periodic_runs(text: Column, least: int = 12) -> Column:
    """The number of words, the runs and the collapsed text of each whole text, as a struct.

    A run is a stretch of words with a smallest period that no neighbouring word extends,
    at least ``least`` words and two periods long. Words are told apart as written and end
    at white space. Null and empty texts have no words, no runs and an empty collapsed text.
    """

    @F.arrow_udf(RUNS)
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            counts, runs = zip(*runs_of_texts(column, least)) if len(column) else ((), ())
            short = [collapse(t.as_buffer().to_pybytes() if t.is_valid else b"", r) for t, r in zip(column, runs)]
            listed = pa.array([[dict(zip(("start", "length", "period"), run)) for run in r] for r in runs],
                              pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])))
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), listed, pa.array(short, pa.binary()).cast(pa.string())],
                                             ["n_words", "runs", "collapsed"])

    return find(text)
