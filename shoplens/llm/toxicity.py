"""Toxicity learned from document labels and traced to sentences.

A document is toxic if any of its sentences is. Each sentence gets a probability,
and a noisy-or joins them: 1 - product of (1 - p). Training needs document labels
only; afterwards the sentence probabilities say where the offence lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.folds import class_sample
from shoplens.llm.textbytes import WORDS, byte_class, gram_codes, lower_ascii, slices, span_hashes, word_spans

BITS = 20
STEMS = (3, 4, 5, 6)
STOPS = byte_class((10, 10), (33, 33), (46, 46), (63, 63))  # line break ! . ?


@dataclass(frozen=True)
class Sentences:
    """Sentences of a run of texts: byte spans, the text each is in, its first word, and slots of each word.

    A word has one slot for itself and one for each of its first 3 to 6 bytes, so
    that other forms of a word seen in training are known by their stem. Slots
    that a word is too short for hold 1 << BITS.
    """

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    offsets: np.ndarray
    slots: np.ndarray
    sentence: np.ndarray


def sentences(column: pa.Array, limit: int = 1 << 21) -> Iterator[Sentences]:
    """Every sentence of every whole text; it ends after a stop or with its text. An empty text has none."""
    for _, _, data, offsets in slices(column, limit):
        data = lower_ascii(data)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:] = STOPS[data]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        first, last, _ = word_spans(WORDS[data], offsets)
        slots = np.full((len(first), len(STEMS) + 1), 1 << BITS, np.int32)
        slots[:, 0] = span_hashes(data, first, last) >> np.uint64(64 - BITS)
        for i, size in enumerate(STEMS, 1):
            long = last - first >= size
            slots[long, i] = gram_codes(data, size, BITS)[first[long]]
        yield Sentences(edges[:-1], edges[1:], np.searchsorted(offsets, edges[:-1], "right") - 1, offsets, slots,
                        np.searchsorted(edges, first, "right") - 1)


def _logits(weights: np.ndarray, s: Sentences) -> np.ndarray:
    """The bias, kept in the last place, plus the weights of a sentence's words."""
    padded = np.append(weights[:-1], np.float32(0))
    return weights[-1] + np.bincount(s.sentence, padded[s.slots].sum(axis=1), len(s.starts))


def fit(texts: pa.Array, y: np.ndarray, weight: np.ndarray, *, epochs: int = 24, rate: float = 0.15,
        lasso: float = 3e-4) -> np.ndarray:
    """AdaGrad steps on the log loss of the noisy-or, over slices of whole documents.

    A slot moves in proportion to how unevenly the two labels use it, and not at all if
    fewer than three documents have it; the lasso sets slots of little use to zero.
    """
    order = np.random.default_rng(3).permutation(len(y))
    y, weight = y[order], weight[order]
    runs = list(sentences(texts.take(pa.array(order)), 1 << 17))
    ends = np.cumsum([len(s.offsets) - 1 for s in runs])
    size = (1 << BITS) + 1
    seen = np.zeros((2, size))
    for s, end in zip(runs, ends):
        used = np.unique(s.text[s.sentence][:, None] * np.int64(size) + s.slots)
        np.add.at(seen, (y[end - len(s.offsets) + 1 + used // size], used % size), 1)
    shares = (seen + 0.5) / (np.bincount(y, minlength=2)[:, None] + 1)
    pace = np.where(seen.sum(axis=0) >= 3, np.minimum(np.abs(np.log(shares[1] / shares[0])), 4), 0)
    pace[-1] = 0
    # From here on only slots that can move count; the rest share the place before the bias.
    kept = np.flatnonzero(pace)
    place = np.full(size, len(kept), np.int32)
    place[kept] = np.arange(len(kept))
    runs = [replace(s, slots=place[s.slots]) for s in runs]
    pace = np.concatenate((pace[kept], [0, 1]))
    w, squares = np.zeros(len(pace)), np.full(len(pace), 1e-4)
    w[-1] = -5
    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(runs)):
            s, rows = runs[i], slice(ends[i] - len(runs[i].offsets) + 1, ends[i])
            logits = np.clip(_logits(w * pace, s), -30, 30)
            total = np.bincount(s.text, np.logaddexp(0, logits), len(s.offsets) - 1)
            slope = np.where(y[rows] == 1, -1 / np.expm1(np.maximum(total, 1e-6)), 1.0) * weight[rows] / len(total)
            error = np.clip(slope[s.text] / (1 + np.exp(-logits)), -1, 1)
            g = np.bincount(s.slots.ravel(), np.repeat(error[s.sentence], s.slots.shape[1]), len(w))
            g[-1] = error.sum()
            g *= pace
            squares += g * g
            step = rate / np.sqrt(squares)
            w -= step * g
            w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - step[:-1] * lasso, 0)
    learned = np.zeros(size, np.float32)
    learned[kept], learned[-1] = (w * pace)[:-2], w[-1]
    return learned


def train(docs: DataFrame, labels: DataFrame | None = None, *, per_class: int = 3000, longest: int = 12_000) -> np.ndarray | None:
    """Learn from ``text`` and ``toxic`` (0 or 1) of at most about ``per_class`` documents of each label.

    ``toxic`` is a column of ``docs``, or of ``labels`` by doc_id.
    Texts over ``longest`` characters are not learned from; they are scored whole
    all the same. None if there is no labelled text.
    """
    sample = class_sample(docs, "toxic", per_class, shortest=1, longest=longest, labels=labels).select("text", "toxic", "weight").toArrow()
    if not len(sample):
        return None
    sample = sample.sort_by([("toxic", "ascending"), ("text", "ascending")])
    weight = sample["weight"].to_numpy()
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), weight / weight.mean())


def score(text: Column, weights: np.ndarray | None, threshold: float = 0.5) -> Column:
    """A struct of ``score``, the probability that a whole text is toxic, and ``spans``.

    ``spans`` lists the byte span (start, end) and the probability of each sentence at or
    above ``threshold``. Null and empty texts score 0 and have no spans.
    """
    kind = "struct<score: double, spans: array<struct<start: int, end: int, score: double>>>"

    @F.arrow_udf(kind)
    def toxicity(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            scores, counts, spans = [np.zeros(0)], [np.zeros(0, int)], [np.zeros((0, 3))]
            for s in sentences(column):
                rows = len(s.offsets) - 1
                logits = _logits(weights, s) if weights is not None else np.full(len(s.starts), -30.0)
                scores.append(-np.expm1(-np.bincount(s.text, np.logaddexp(0, logits), rows)))
                p = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
                hit = np.flatnonzero(p >= threshold)
                base = s.offsets[s.text[hit]]
                counts.append(np.bincount(s.text[hit], minlength=rows))
                spans.append(np.column_stack((s.starts[hit] - base, s.ends[hit] - base, p[hit])))
            found = np.vstack(spans)
            values = pa.StructArray.from_arrays(
                [pa.array(found[:, 0].astype(np.int32)), pa.array(found[:, 1].astype(np.int32)), pa.array(found[:, 2])],
                ["start", "end", "score"])
            bounds = np.concatenate(([0], np.cumsum(np.concatenate(counts)))).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(scores)), pa.ListArray.from_arrays(pa.array(bounds), values)],
                ["score", "spans"])

    return toxicity(text)
