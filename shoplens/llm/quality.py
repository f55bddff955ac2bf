"""Document quality by attention over passages.

A document carries one label, though only some of its passages may earn it. Each
passage is encoded, gated attention learns from the document labels how much each
passage counts, and the weighted sum of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.folds import class_sample
from shoplens.llm.textbytes import byte_class, gram_codes, slices

BITS = 12
PASSAGE = 800
SHAPES = [byte_class((65, 90)), byte_class((48, 57)), byte_class((33, 47), (58, 64), (91, 96), (123, 126)),
          byte_class((32, 32), (9, 13))]
WIDTH = (1 << BITS) + len(SHAPES) + 2
Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Bags:
    """Passages of a run of documents: document i has rows starts[i] to starts[i + 1] of x."""

    x: np.ndarray
    starts: np.ndarray


def passages(column: pa.Array) -> Iterator[Bags]:
    """Every passage of every whole text as a vector; an empty text has one empty passage.

    A vector has the passage's hashed three-byte grams, the shares of capitals,
    digits, symbols and spaces, how varied its grams are, and its length.
    """
    for first, end, data, offsets in slices(column, 1 << 19):
        codes = gram_codes(data, 3, BITS)
        shapes = [np.concatenate(([0], np.cumsum(table[data]))) for table in SHAPES]
        spans, starts = [], [0]
        for low, high in zip(offsets[:-1], offsets[1:]):
            spans += [(i, min(i + PASSAGE, high)) for i in range(low, max(high, low + 1), PASSAGE)]
            starts.append(len(spans))
        x = np.zeros((len(spans), WIDTH), np.float32)
        for row, (low, high) in zip(x, spans):
            if high > low:
                grams = np.log1p(np.bincount(codes[low:max(low, high - 2)], minlength=1 << BITS))
                row[:1 << BITS] = grams / max(1e-9, np.sqrt(grams @ grams))
                row[1 << BITS:-2] = [4 * (s[high] - s[low]) / (high - low) for s in shapes]
                row[-2:] = 4 * np.count_nonzero(grams) / (high - low), (high - low) / PASSAGE
        yield Bags(x, np.array(starts))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(w: Weights, bags: Bags) -> dict[str, np.ndarray]:
    """The encodings, gates, attention and score of each document, named as backward() needs them."""
    begin, owner = bags.starts[:-1], np.repeat(np.arange(len(bags.starts) - 1), np.diff(bags.starts))
    h = np.tanh(bags.x @ w["encode"] + w["shift"])
    t, g = np.tanh(h @ w["what"]), _sigmoid(h @ w["gate"])
    e = (t * g) @ w["attend"]
    e = np.exp(e - np.maximum.reduceat(e, begin)[owner])
    a = e / np.add.reduceat(e, begin)[owner]
    z = np.add.reduceat(a[:, None] * h, begin)
    return {"owner": owner, "h": h, "t": t, "g": g, "a": a, "z": z, "p": _sigmoid(z @ w["score"] + w["bias"])}


def backward(w: Weights, bags: Bags, f: dict[str, np.ndarray], error: np.ndarray) -> Weights:
    """Gradients of the log loss, given (score - label) times weight of each document."""
    h, t, g, a = f["h"], f["t"], f["g"], f["a"]
    dz = (error[:, None] * w["score"])[f["owner"]]
    da = (dz * h).sum(axis=1)
    de = a * (da - np.add.reduceat(a * da, bags.starts[:-1])[f["owner"]])
    dtg = de[:, None] * w["attend"]
    dt, dg = dtg * g * (1 - t * t), dtg * t * g * (1 - g)
    dh = (a[:, None] * dz + dt @ w["what"].T + dg @ w["gate"].T) * (1 - h * h)
    return {"encode": bags.x.T @ dh, "shift": dh.sum(axis=0), "what": h.T @ dt, "gate": h.T @ dg,
            "attend": (t * g).T @ de, "score": f["z"].T @ error, "bias": np.array([error.sum()])}


def fit(documents: list[np.ndarray], y: np.ndarray, weight: np.ndarray, *, size: int = 24, epochs: int = 12,
        batch: int = 64, rate: float = 0.004, decay: float = 1e-4) -> Weights:
    """Adam steps over shuffled batches of documents, each an array of passage vectors."""
    random = np.random.default_rng(5)
    shapes = {"encode": (WIDTH, size), "shift": (size,), "what": (size, size), "gate": (size, size),
              "attend": (size,), "score": (size,), "bias": (1,)}
    w = {k: random.normal(0, 0.2, s).astype(np.float32) for k, s in shapes.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(y)), max(1, len(y) // batch)):
            chosen = [documents[i] for i in rows]
            bags = Bags(np.vstack(chosen).astype(np.float32), np.concatenate(([0], np.cumsum([len(d) for d in chosen]))))
            f = forward(w, bags)
            grads = backward(w, bags, f, (f["p"] - y[rows]) * weight[rows] / len(rows))
            step += 1
            for k, g in grads.items():
                g = g + decay * w[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                w[k] = w[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)
    return {k: v.astype(np.float32) for k, v in w.items()}


def train(docs: DataFrame, labels: DataFrame | None = None, *, per_class: int = 2000, longest: int = 12_000) -> Weights | None:
    """Learn from ``text`` and ``quality`` (0 or 1) of at most about ``per_class`` documents of each label.

    ``quality`` is a column of ``docs``, or of ``labels`` by doc_id.
    Texts over ``longest`` characters are not learned from; they are scored whole
    all the same. None if there is no labelled text.
    """
    sample = class_sample(docs, "quality", per_class, longest=longest, labels=labels).select("text", "quality", "weight").toArrow()
    if not len(sample):
        return None
    sample = sample.sort_by([("quality", "ascending"), ("text", "ascending")])
    documents = [b.x[i:j].astype(np.float16) for b in passages(sample["text"].combine_chunks()) for i, j in zip(b.starts[:-1], b.starts[1:])]
    weight = sample["weight"].to_numpy()
    return fit(documents, sample["quality"].to_numpy().astype(np.float32), (weight / weight.mean()).astype(np.float32))


def score(text: Column, weights: Weights | None) -> Column:
    """The probability, 0 to 1, that a whole text is good; a null text counts as empty, and 0.5 if nothing was learned."""

    @F.arrow_udf("double")
    def quality(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            if weights is None or not len(column):
                yield pa.array(np.full(len(column), 0.5))
            else:
                yield pa.array(np.concatenate([forward(weights, b)["p"] for b in passages(column)]).astype(float))

    return quality(text)
