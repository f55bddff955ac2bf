"""Bounded, repeatable samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, 0 to folds - 1, from its id alone; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0)).cast("int")


def class_sample(docs: DataFrame, label: str, per_class: int, *, longest: int, shortest: int = 0, labels: DataFrame | None = None,
                 most: int = 6000) -> DataFrame:
    """(doc_id, text, label, weight) of about ``per_class`` documents of each class, all of a smaller one.

    The label is a column of ``docs``, or of ``labels`` by doc_id. With many classes the
    sample stays at about ``most`` rows in all. Documents are chosen by a hash of doc_id
    from ids, labels and text lengths alone; only then are the texts of the chosen ones
    fetched, so no text is shuffled. Rows with a null id or label, and texts with fewer
    than ``shortest`` or more than ``longest`` characters, are left out. ``weight`` says
    how many documents of its class each row stands for.
    """
    fits = docs.where(F.col("doc_id").isNotNull() & F.length("text").between(shortest, longest))
    if labels is None:
        keys, ids = ["doc_id", label], fits.select("doc_id", label)
    else:
        keys, ids = ["doc_id"], fits.select("doc_id").join(labels.select("doc_id", label), "doc_id")
    ids = ids.where(F.col(label).isNotNull())
    counts = ids.groupBy(label).count().orderBy(F.desc("count"), label).limit(most).collect()
    per_class = min(per_class, most / max(1, len(counts)))
    kind = ids.schema[label].dataType.simpleString()
    shares = docs.sparkSession.createDataFrame([(c, min(1.0, per_class / n)) for c, n in counts], f"`{label}` {kind}, _share double")
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = ids.join(F.broadcast(shares), label).where(draw < F.col("_share")).dropDuplicates(keys)
    chosen = chosen.select("doc_id", label, (1 / F.col("_share")).alias("weight"))
    return fits.select("text", *keys).join(F.broadcast(chosen), keys)
