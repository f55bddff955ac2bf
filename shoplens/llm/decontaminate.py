"""Find passages of benchmark questions and answers in documents.

Every run of ``window`` words of an item goes into one Aho-Corasick automaton, and
each whole text is scanned once. Matches are mapped back to the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.textbytes import WORDS

# Each byte of a word in lower case, any other as a space.
NORMAL = bytes(low if WORDS[low := b | 32 if 65 <= b <= 90 else b] else 32 for b in range(256))
RUN = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
FOUND = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("runs", pa.list_(RUN))])
FOUND_SQL = ("struct<n_words: long, items: array<string>, "
             "runs: array<struct<first: int, last: int, start: int, end: int>>>")


def joined(words: list[bytes]) -> str:
    """Words between single spaces, one character for each byte, so that windows match whole words only."""
    return f" {b' '.join(words).decode('latin-1')} "


def build_automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton | None:
    """Holds each run of ``window`` words of an item, or all words of a shorter one, with its size and items."""
    windows: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = text.encode().translate(NORMAL).split()
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(joined(words[i:i + size]), (size, set()))[1].add(item)
    if not windows:
        return None
    built = ahocorasick.Automaton()
    for key, (size, names) in windows.items():
        built.add_word(key, (size, sorted(names)))
    built.make_automaton()
    return built


def scan(text: str | None, built: ahocorasick.Automaton | None) -> dict:
    """The number of words, the matching items, and each run of matched words with its byte span in ``text``."""
    data = (text or "").encode().translate(NORMAL)
    words = data.split()
    matches = list(built.iter(joined(words))) if built is not None and words else []
    if not matches:
        return {"n_words": len(words), "items": [], "runs": []}
    word_ends = np.cumsum([len(w) + 1 for w in words])
    turn = np.zeros(len(words) + 1, int)
    for end, (size, _) in matches:
        last = int(np.searchsorted(word_ends, end))
        turn[last + 1 - size] += 1
        turn[last + 1] -= 1
    hit = np.concatenate(([False], np.cumsum(turn)[:-1] > 0, [False]))
    first, after = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:])
    filled = np.concatenate(([False], np.frombuffer(data, np.uint8) != 32, [False]))
    starts, ends = np.flatnonzero(filled[1:] & ~filled[:-1]), np.flatnonzero(filled[:-1] & ~filled[1:])
    runs = zip(first.tolist(), (after - 1).tolist(), starts[first].tolist(), ends[after - 1].tolist())
    return {"n_words": len(words), "items": sorted({name for _, (_, names) in matches for name in names}),
            "runs": [dict(zip(("first", "last", "start", "end"), run)) for run in runs]}


def benchmark_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """(item_id, text) in blocks of about ``block_chars`` characters; null texts and ids have no part in it."""
    block, size = [], 0
    items = benchmark.select(F.col("item_id").cast("string"), "text").dropna()
    for item, text in items.toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    yield block


def leaks(text: Column, benchmark: DataFrame, *, window: int = 10, block_chars: int = 400_000) -> Column:
    """A struct of ``n_words``, ``n_hit``, ``items`` and ``spans`` for each whole text.

    ``n_hit`` counts the words inside any match, ``items`` are the ids with a match in
    ascending order, and ``spans`` the byte ranges of the original text. Null texts
    have no words. A benchmark of more than ``block_chars`` characters makes several
    automata, so that none outgrows a worker; each scans every text.
    """

    def scanned(built: ahocorasick.Automaton | None) -> Column:
        @F.arrow_udf(FOUND_SQL)
        def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in columns:
                yield pa.array([scan(t.as_py(), built) for t in column], FOUND)

        return find(text)

    found = F.array(*[scanned(build_automaton(block, window)) for block in benchmark_blocks(benchmark, block_chars)])
    runs = F.flatten(F.transform(found, lambda f: f.runs))
    hit = F.flatten(F.transform(runs, lambda r: F.sequence(r.first, r.last)))
    return F.struct(found[0].n_words.alias("n_words"),
                    F.size(F.array_distinct(hit)).cast("long").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda f: f["items"])))).alias("items"),
                    F.transform(runs, lambda r: F.struct(r.start.alias("start"), r.end.alias("end"))).alias("spans"))
