"""Word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shoplens.llm.textbytes import byte_class, lower_ascii, mix, slices, span_hashes, word_spans

# Words end at a space or at one of the control characters tab to carriage return.
SPACES = byte_class((0x20, 0x20), (0x09, 0x0D))


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bounds, hashes): row first + i has the sorted distinct hashes[bounds[i]:bounds[i + 1]].

    A text of fewer than ``words`` words, but not none, has its whole word
    sequence as its one shingle; a text without words has none.
    """
    for first, end, data, offsets in slices(column):
        data = lower_ascii(data)
        starts, ends, text = word_spans(~SPACES[data], offsets)
        hashes = span_hashes(data, starts, ends)
        rows = end - first
        counts = np.bincount(text, minlength=rows)
        begin = np.concatenate(([0], np.cumsum(counts)))
        last = max(0, len(hashes) - words + 1)
        grams = np.zeros(last, np.uint64)
        for i in range(words):
            grams = grams * np.uint64(0xD6E8FEB86659FD93) + hashes[i:i + last]
        whole = text[:last] == text[words - 1:] if last else np.zeros(0, bool)
        grams, owner = mix(grams[whole]), text[:last][whole]
        short = np.flatnonzero((counts > 0) & (counts < words))
        if len(short):
            only = np.zeros(len(short), np.uint64)
            for i in range(words - 1):
                here = counts[short] > i
                only[here] = only[here] * np.uint64(0xA0761D6478BD642F) + hashes[begin[short[here]] + i]
            grams = np.concatenate((grams, mix(only + counts[short].astype(np.uint64))))
            owner = np.concatenate((owner, short))
        order = np.lexsort((grams, owner))
        grams, owner = grams[order], owner[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        bounds = np.concatenate(([0], np.cumsum(np.bincount(owner[new], minlength=rows))))
        yield first, bounds, grams[new]
