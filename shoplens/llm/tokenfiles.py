"""Token files with random access: directly addressable codes.

An id is cut into chunks of eight bits. The first level holds the low chunk of every
id and a bitmap that marks the ids that go on; the next level holds the next chunk of
those ids only, and so on. Counts of marks before every 64-byte block of a bitmap
(the rank directory) tell where an id goes on in the next level, so any id is read
from one place in each level, without decoding its neighbours.

A file is a Parquet dataset with one row for each segment of consecutive documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from shoplens.llm.bpe import BATCH_CHARS, text_runs
from shoplens.llm.kept import kept
from shoplens.llm.pieces import PieceTable

BLOCK = 64
SEGMENT_IDS = 1 << 20
ENCODED_AT_ONCE = 16
SEGMENT = ("part int, segment long, n_ids long, doc_ids array<long>, doc_sizes array<long>, "
           "chunks array<binary>, goes_on array<binary>, ranks array<binary>")
Levels = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def pack(ids: np.ndarray) -> Levels:
    """(chunks, continuation bitmap, rank directory) of each level."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        marks = np.add.reduceat(np.bitwise_count(bitmap), np.arange(0, len(bitmap), BLOCK), dtype=np.int64) if len(bitmap) else bitmap
        levels.append(((rest & 255).astype(np.uint8), bitmap, np.concatenate(([0], np.cumsum(marks)[:-1])).astype("<u4")))
        rest = rest[more] >> 8
    return levels


def _rank(bitmap: np.ndarray, ranks: np.ndarray, at: int) -> int:
    """Marks before position ``at``: those before its block from the directory, the rest counted."""
    block = min(at // (8 * BLOCK), len(ranks) - 1)
    byte = at // 8
    count = int(ranks[block]) + int(np.bitwise_count(bitmap[block * BLOCK:byte]).sum())
    return count + (int(bitmap[byte]) & ((1 << at % 8) - 1)).bit_count() if at % 8 else count


def read(levels: Levels, start: int, end: int) -> np.ndarray:
    """The ids from ``start`` to ``end``; reads nothing else of any level but one directory entry and block."""
    ids = np.zeros(end - start, np.uint32)
    where = np.arange(end - start)
    for depth, (chunks, bitmap, ranks) in enumerate(levels):
        if start == end:
            break
        ids[where] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * depth)
        bits = np.unpackbits(bitmap[start // 8:-(-end // 8)], bitorder="little")[start % 8:][:end - start]
        where = where[bits == 1]
        start = _rank(bitmap, ranks, start)
        end = start + len(where)
    return ids


def _encodings(tokenizer: Tokenizer, texts: list[str]) -> Iterator[Encoding]:
    """The encoding of each text; they take far more memory than the ids in them, so only a few exist at a time."""
    for i in range(0, len(texts), ENCODED_AT_ONCE):
        yield from tokenizer.encode_batch_fast(texts[i:i + ENCODED_AT_ONCE], add_special_tokens=False)


def _split(encodings: Iterable[Encoding], line_break: list[int]) -> Iterator[bytes]:
    for encoding in encodings:
        ids = np.array(encoding.ids, "<u4")
        data, start = ids.tobytes(), 0
        for end in (4 * np.flatnonzero(ids == line_break[0])).tolist():
            yield data[start:end]
            start = end + 4
        yield data[start:]


def _piece_table(tokenizer: str) -> PieceTable:
    """The piece table of a serialised tokenizer."""
    loaded = Tokenizer.from_str(tokenizer)
    loaded.encode_special_tokens = True

    line_break = loaded.encode("\n", add_special_tokens=False).ids

    def encode(texts: list[str]) -> Iterator[bytes]:
        # Words between line breaks are encoded as if alone, so thousands go through in one call.
        joined = [len(line_break) == 1 and "\n" not in t and t.strip() == t.removeprefix(" ") != "" for t in texts]
        words = [t for t, j in zip(texts, joined) if j]
        lists = ["\n".join(words[i:i + 4000]) for i in range(0, len(words), 4000)]
        many = _split(_encodings(loaded, lists), line_break)
        alone = _encodings(loaded, [t for t, j in zip(texts, joined) if not j])
        return (next(many) if j else np.array(next(alone).ids, "<u4").tobytes() for j in joined)

    return PieceTable(encode)


def write_tokens(docs: DataFrame, tokenizer: str, path: str, *, end_id: int = 0,
                 segment_ids: int = SEGMENT_IDS, run_chars: int = BATCH_CHARS) -> None:
    """Write the ids of all texts, each followed by ``end_id``, to ``path`` in ascending doc_id order.

    ``tokenizer`` is the content of a tokenizer file. Null texts are empty; rows without
    an id come first; rows with the same id are ordered by their text's hash.
    A segment ends after the document that brings it to ``segment_ids``; ``run_chars`` characters are
    tokenised at a time. ``path`` must not exist yet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept("token files", "pieces", shared, lambda: _piece_table(shared.value))
        part, segment = TaskContext.get().partitionId(), 0
        names, encoded, size = [], [], 0

        def row() -> pa.RecordBatch:
            levels = pack(np.frombuffer(b"".join(encoded), "<u4"))
            binary = [[level[i].tobytes() for level in levels] for i in range(3)]
            return pa.RecordBatch.from_pylist([{
                "part": part, "segment": segment, "n_ids": size, "doc_ids": names,
                "doc_sizes": [len(e) // 4 for e in encoded],
                "chunks": binary[0], "goes_on": binary[1], "ranks": binary[2]}], SCHEMA)

        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for run in text_runs(batch.column(1), run_chars):
                for e, name in zip(table.encode(run), ids) if run else ():
                    names.append(name)
                    encoded.append(e + end)
                    size += len(encoded[-1]) // 4
                    if size >= segment_ids:
                        yield row()
                        names, encoded, size, segment = [], [], 0, segment + 1
        if names:
            yield row()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    texts.mapInArrow(convert, SEGMENT).write.option("compression", "zstd").parquet(path)


SCHEMA = pa.schema([
    ("part", pa.int32()), ("segment", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_sizes", pa.list_(pa.int64())), *[(n, pa.list_(pa.binary())) for n in ("chunks", "goes_on", "ranks")]])


def read_tokens(segments: DataFrame) -> DataFrame:
    """(doc_id, start, ids) for each document in token files; ``start`` counts the ids of all documents before it.

    Segment offsets come from the small id counts: first within each part, then over the parts.
    """
    counts = segments.select("part", "segment", "n_ids")
    parts = counts.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    parts = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    starts = counts.withColumn("inside", inside).join(parts, "part").select(
        "part", "segment", (F.col("inside") + F.col("before")).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in range(len(batch)):
                row = batch.slice(s, 1).to_pylist()[0]
                levels = [(np.frombuffer(c, np.uint8), np.frombuffer(g, np.uint8), np.frombuffer(r, "<u4"))
                          for c, g, r in zip(row["chunks"], row["goes_on"], row["ranks"])]
                bounds = np.concatenate(([0], np.cumsum(row["doc_sizes"])))
                ids = [read(levels, a, b).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(bounds[:-1] + row["start"]), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "ids"])

    data = segments.join(starts, ["part", "segment"])
    return data.select("start", "doc_ids", "doc_sizes", "chunks", "goes_on", "ranks").mapInArrow(
        documents, "doc_id long, start long, ids binary")

