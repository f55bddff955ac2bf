"""From raw documents to training tokens, in five stages.

Each stage reads what the one before it kept, and its decisions take effect: texts in
no known language, texts of low quality, near-duplicates and texts with benchmark
passages go. The last stage encodes what is left. ``run`` writes each stage as Parquet
and reads it again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, decontaminate, language, quality, similar
from shoplens.session import new_run_dir

SURE_LANGUAGE = 0.5
GOOD = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep texts whose language is recognised; null texts and texts without letters go.

    Where no text tells its language, none can be recognised, and every text with letters stays.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language.predict(F.col("text"), model))
    sure = (F.col("_found.lang") != language.UNKNOWN) & (F.col("_found.score") >= SURE_LANGUAGE)
    return found.where(sure).drop("_found")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep texts that are more likely good than not, as learned from the labelled ones among them."""
    weights = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.withColumn("_score", quality.score(F.col("text"), weights)).where(F.col("_score") >= GOOD).drop("_score")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates, and one of rows that repeat it.

    Rows without an id belong to no group; of those with the same text one stays. Different
    texts with the same id are judged apart.
    """
    groups = similar.similar_texts(docs.select("doc_id", "text"))
    gone = groups.where("doc_id != component_id").select("doc_id", F.col("text_hash").alias("_text")).distinct()
    left = docs.withColumn("_text", F.xxhash64("text")).join(gone, ["doc_id", "_text"], "left_anti")
    return left.dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def no_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep texts without any passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = docs.withColumn("_found", decontaminate.leaks(F.col("text"), benchmark))
    return found.where(F.col("_found.n_hit") == 0).drop("_found")


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each text, and whether decoding them gives the text back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), bpe.read_ranks(path))
    exact = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("benchmark_passages", no_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each is kept under the session's shared folder."""
    kept, docs = new_run_dir(spark, "corpus"), spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{kept}/{name}")
        docs = spark.read.parquet(f"{kept}/{name}")
    return docs
