"""The text operators bound to the tables of a folder, with their production settings.

Each function takes (spark, folder) and reads ``documents.parquet`` and, where it
needs them, ``labels.parquet`` or ``benchmark.parquet`` there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, decontaminate, fingerprint, language, licences, quality, repeats, sharding, similar, simhash, tokenfiles, toxicity
from shoplens.llm.folds import fold
from shoplens.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; the model learns from two thirds of them, chosen by id."""
    docs = _table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is a good one; the model learns from three quarters of the labels, chosen by id."""
    docs = _table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    labels = _table(spark, folder, "labels").where(~held_out)
    weights = quality.train(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic and its offending sentences; the model learns from two thirds of the labels."""
    docs = _table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = _table(spark, folder, "labels").where(~held_out)
    weights = toxicity.train(docs, labels)
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), weights).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"),
                        F.col("found.spans").alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in ten-word passages of benchmark items, and the items they come from."""
    docs, benchmark = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    found = docs.select("doc_id", decontaminate.leaks(F.col("text"), benchmark).alias("found"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"), "found.spans")


def token_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded with the many-language byte-level vocabulary, and digests of its ids and of the decoded text."""
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.encode_documents(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document: four-word n-grams, similarity 0.85 or more."""
    return similar.similar_documents(_table(spark, folder, "documents"), words=4, percent=85)


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal bytes, with a digest of each text."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    return sharding.shard_by_bytes(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the token ids of all documents as files and reads each document's place, length and checksum back."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = new_run_dir(spark, "tokens")
    tokenfiles.write_tokens(_table(spark, folder, "documents"), tokenizer, f"{path}/ids")
    return tokenfiles.read_tokens(spark.read.parquet(f"{path}/ids")).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, of the same text with its last third replaced, and how alike they are.

    The replacement is the beginning of the next document by descending id, so
    near_edited shows what survives an edit and near_next what unrelated texts score.
    """
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rare = fingerprint.rarity(docs)
    docs = docs.withColumn("fingerprint", fingerprint.fingerprint(F.col("text"), rare))
    rows = fingerprint.with_following(docs, ["text", "fingerprint"]).withColumn("n_chars", F.length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("following.text", F.lit(1), cut))
    rows = rows.select("doc_id", "n_chars", edited.alias("edited"), "fingerprint", F.col("following.fingerprint").alias("next"))
    rows = rows.withColumn("found", fingerprint.compare(F.col("edited"), rare, F.col("fingerprint"), F.col("next")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", F.col("found.fingerprint").alias("edited_fingerprint"),
        F.col("found.near").alias("near_edited"), F.col("found.near_other").alias("near_next"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document: how many lines, which licences, and each match."""
    found = _table(spark, folder, "documents").select("doc_id", licences.licences(F.col("text")).alias("notices"))
    names = F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["licence"])))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), names.alias("licences"), "notices")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group: four-word shingles, at most four differing bits."""
    return simhash.near_copies(_table(spark, folder, "documents"), words=4, bits=4)


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """How many periodic runs of words each document has, its longest one, and digests of all runs and of the text without repeats."""
    found = docs.select("doc_id", repeats.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return rows.withColumn("exponent_milli", F.floor(1000 * F.col("length") / F.col("period"))).select(
        "doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256")
