"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF vectors of character n-grams, hashed into a fixed number of
slots. The weights are trained with follow-the-regularised-leader and elastic-net
penalties, which leave most of them at zero, and the probabilities are then
calibrated with one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.folds import class_sample
from shoplens.llm.textbytes import gram_codes, slices

BITS = 14
SLOTS = 1 << BITS
BLOCK = 256
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    idf: np.ndarray
    temperature: float


def gram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of rows with the number of each n-gram of 1 to 4 bytes in each text, in lower case."""
    lowered = pc.utf8_lower(column.cast(pa.large_string()).fill_null(""))
    for first, end, data, offsets in slices(lowered, 1 << 20):
        codes = [gram_codes(data, size, BITS) for size in (1, 2, 3, 4)]
        for low in range(0, end - first, BLOCK):
            high = min(low + BLOCK, end - first)
            rows = np.zeros((high - low, SLOTS), np.float32)
            for row in range(low, high):
                grams = [c[offsets[row]:max(offsets[row], offsets[row + 1] - size)] for size, c in enumerate(codes)]
                rows[row - low] = np.bincount(np.concatenate(grams), minlength=SLOTS)
            yield rows


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * idf
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-9)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """The IDF of every slot over all the given texts; each task sends one sum per slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for block in gram_counts(batch.column(0)):
                total += (block > 0).sum(axis=0)
                rows += len(block)
        slot = np.concatenate((np.flatnonzero(total), [SLOTS]))
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(np.append(total, rows)[slot])], ["slot", "n"])

    sums = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    n = np.zeros(SLOTS + 1)
    for slot, value in sums.collect():
        n[slot] = value
    return np.log((1 + n[SLOTS]) / (1 + n[:SLOTS])).astype(np.float32) + 1


def follow_the_leader(x: np.ndarray, y: np.ndarray, fitted: np.ndarray, classes: int, *, alpha: float = 0.5, beta: float = 1.0,
                      lasso: float = 0.02, ridge: float = 0.01, epochs: int = 8,
                      batch: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases after ``epochs`` passes of FTRL-proximal steps over small batches.

    ``fitted`` are the rows to learn from; the last column of ``x`` is 1, for the bias.
    """
    z = np.zeros((x.shape[1], classes), np.float32)
    n = np.zeros_like(z)
    penalty = np.full((x.shape[1], 1), lasso, np.float32)
    penalty[-1] = 0
    target = np.eye(classes, dtype=np.float32)[y]
    order = np.random.default_rng(11)

    def leader() -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - penalty, 0)
        return -shrunk / ((beta + np.sqrt(n)) / alpha + ridge)

    for _ in range(epochs):
        for rows in np.array_split(order.permutation(fitted), max(1, len(fitted) // batch)):
            w = leader()
            g = x[rows].T @ (_softmax(x[rows] @ w) - target[rows])
            squares = n + g * g
            z += g - (np.sqrt(squares) - np.sqrt(n)) / alpha * w
            n = squares
    w = leader()
    return w[:-1], w[-1]


def calibrate(scores: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the least log loss on rows that the weights were not fitted to."""
    grid = np.geomspace(0.05, 5, 60)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(y)), y] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train(docs: DataFrame, *, per_language: int = 400, longest: int = 20_000) -> LanguageModel:
    """Learn from the texts and non-null ``lang`` values of ``docs``.

    Document frequencies cover every row. The weights are fitted on at most about
    ``per_language`` texts of each language and 2,000 in all, none over ``longest`` characters; a
    fifth of them is kept back for the temperature. Without any labelled text the
    model knows no language and predicts ``und``.
    """
    sample = class_sample(docs, "lang", per_language, shortest=1, longest=longest, most=2000).select("text", "lang").toArrow()
    idf = inverse_frequencies(docs.where(F.col("lang").isNotNull()))
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0)), np.zeros(0), idf, 1.0)
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
    y = np.searchsorted(languages, sample["lang"].to_pylist())
    x, at = np.ones((len(y), SLOTS + 1), np.float32), 0
    for block in gram_counts(sample["text"].combine_chunks()):
        x[at:at + len(block), :-1] = _vectors(block, idf)
        at += len(block)
    held = np.arange(len(y)) % 5 == 4
    weights, bias = follow_the_leader(x, y, np.flatnonzero(~held), len(languages))
    temperature = calibrate(x[held, :-1] @ weights + bias, y[held]) if held.any() else 1.0
    return LanguageModel(languages, weights, bias, idf, temperature)


def predict(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score``, the calibrated probability of that language, for each whole text.

    Null texts and texts without a letter are ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def language(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            best, score = np.zeros(len(column), int), np.zeros(len(column))
            at = 0
            for block in gram_counts(column) if model.languages else ():
                p = _softmax((_vectors(block, model.idf) @ model.weights + model.bias) / model.temperature)
                best[at:at + len(p)], score[at:at + len(p)] = p.argmax(axis=1), p.max(axis=1)
                at += len(p)
            known = pc.match_substring_regex(column.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            known &= bool(model.languages)
            names = np.array([*model.languages, UNKNOWN], object)[np.where(known, best, len(model.languages))]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))],
                                             ["lang", "score"])

    return language(text)
