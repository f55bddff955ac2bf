"""Vectorised work on the UTF-8 bytes of a whole Arrow column of texts.

The functions here take the bytes of many texts laid end to end, so that one
numpy call serves thousands of texts; ``slices`` keeps the arrays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shoplens.llm.kept import kept, release_others

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column: text i is bytes[offsets[i]:offsets[i + 1]]; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(at):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of whole texts of about ``limit`` bytes."""
    release_others("text bytes")
    data, at = column_bytes(column)
    first, rows = 0, len(at) - 1
    while first < rows:
        end = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, end, data[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def word_spans(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text number) of each run of word bytes; no run crosses from one text to the next."""
    cut = np.zeros(len(is_word) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], is_word))
    after = np.concatenate((is_word, [False]))
    starts = np.flatnonzero(after & (~before | cut))
    ends = np.flatnonzero(before & (~after | cut))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    def table(length: int) -> np.ndarray:
        powers = np.full(length, base, np.uint64)
        powers[0] = 1
        return np.multiply.accumulate(powers, out=powers)

    # Only the tables of longer texts than usual are made for one call.
    return table(size) if size > SLICE_BYTES + 1 else kept("text bytes", name, None, lambda: table(SLICE_BYTES + 1))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order and their low bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table("up", _BASE, len(data) + 1)[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table("down", _INVERSE, len(data) + 1)[starts])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and all else as it is."""
    return np.where((data >= 65) & (data <= 90), data | 32, data)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


def gram_codes(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """A ``bits``-wide code of the ``size`` bytes (up to 8) from each position on; the last size - 1 are missing."""
    last = max(0, len(data) - size + 1)
    codes = np.zeros(last, np.uint64)
    for i in range(size):
        codes = (codes << np.uint64(8)) | data[i:i + last]
    codes += np.uint64(size)
    return ((codes * _BASE) >> np.uint64(64 - bits)).astype(np.int64)


# Words of letters, digits and bytes beyond ASCII, after A-Z are in lower case.
WORDS = byte_class((48, 57), (97, 122), (128, 255))
