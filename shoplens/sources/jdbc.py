"""Delivery of tables to an external SQL database over JDBC.

Credentials and the URL come from the caller. Column types of created tables
follow the warehouse declarations, so text keys keep their length limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import WarehouseTable


def write_jdbc(df: DataFrame, url: str, table: WarehouseTable, properties: dict[str, str] | None = None,
               num_partitions: int = 8) -> None:
    """Replace a database table's contents with ``df``, written in parallel batches."""
    col_types = ", ".join(f"{c} {t}" for c, t in table.columns)
    (df.select(*[c for c, _ in table.columns]).repartition(num_partitions)
     .write.mode("overwrite")
     .option("truncate", "true")
     .option("createTableColumnTypes", col_types)
     .option("batchsize", "10000")
     .jdbc(url, table.name, properties=properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table back."""
    return spark.read.jdbc(url, table, properties=properties or {})
