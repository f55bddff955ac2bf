"""Layout of a folder of raw feeds.

A feed is either one Parquet dataset named ``<table>.parquet`` or, as the
feeds land from their sources, a folder ``<table>`` of newline-delimited JSON
or CSV part files. Every format is read with the feed's declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import FEEDS, TOPIC_MESSAGES
from shoplens.sources.files import read_csv, read_json, read_parquet

# How the four feeds arrive from their sources: JSON lines, and a CSV export
# for transactions.
AS_LANDED = {"weblogs": "json", "transactions": "csv", "reviews": "json", "social": "json"}


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def raw_feed(spark: SparkSession, folder: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """A raw batch feed ('weblogs', 'transactions', 'reviews' or 'social') with its declared schema.

    ``fmt`` is 'parquet' (the dataset ``<table>.parquet``), or 'json' or
    'csv' (part files in the folder ``<table>``).
    """
    spec = FEEDS[feed]
    if fmt == "parquet":
        return read_parquet(spark, table_path(folder, spec.table), spec.schema)
    path = f"{folder.rstrip('/')}/{spec.table}"
    if fmt == "json":
        return read_json(spark, path, spec.schema)
    if fmt == "csv":
        return read_csv(spark, path, spec.schema)
    raise ValueError(f"unknown raw format {fmt!r}")


def topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw broker records kept as a table, read as a batch."""
    return read_parquet(spark, table_path(folder, "topic_messages"), TOPIC_MESSAGES)
