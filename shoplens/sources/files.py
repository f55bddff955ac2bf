"""File scans and writes with declared schemas.

Raw files are never read by type inference: a declared schema keeps column
types stable whatever a particular file holds, and saves the extra pass over
the data that inference costs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV dialect of the exports: a header line in every file, fields quoted with
# '"' and inner quotes doubled, outer spaces kept, NULL as an empty unquoted
# field and an empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "nanValue": "NaN",
}

# Reading the same dialect: the parser puts nullValue in place of an empty
# unquoted field, so a marker no text holds keeps NULL apart from "".
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}

# Timestamps keep all six fraction digits in text outputs.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_json(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Newline-delimited JSON with a declared schema; a missing key reads as NULL."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType,
             multiline: bool = False) -> DataFrame:
    """CSV files with a header line each, parsed with a declared schema.

    Set ``multiline`` only for exports whose text holds line breaks: it makes
    each file a single task.
    """
    reader = spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("enforceSchema", "true")
    if multiline:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """A Parquet dataset; with a schema, columns are matched by name and pruned to it."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*([path] if isinstance(path, str) else path))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet dataset to a new folder; ``versions.replace`` puts it in place of an earlier one."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV export to a new folder: a header line per file, text that round-trips through read_csv."""
    (df.write.mode("errorifexists").options(**CSV_OPTIONS)
     .option("timestampNTZFormat", TIMESTAMP_TEXT).csv(path))


def write_single_csv(df: DataFrame, path: str, order: list) -> None:
    """Write a CSV export with exactly one data file, rows in the given order.

    For small results only (a mart or report): the whole result is sorted in
    one task so the file holds one header line followed by the rows in order.
    """
    write_csv(df.repartition(1).sortWithinPartitions(*order), path)
