"""Warehouse tables: creation, rule checks, replace-by-name loads.

Tables are catalog tables on Parquet. A load writes the new contents into a
fresh folder and then points the table at it, so readers see the old
contents or the new, never a half-written table, and a summary that breaks a
table rule is not loaded at all.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.ranking import share_of_total
from shoplens.operators import reports
from shoplens.operators.quality import violations
from shoplens.schemas import LIVE, SUMMARY_TABLES, LiveSpec, WarehouseTable, live_table_columns
from shoplens.session import file_system
from shoplens.sources.versions import current
from shoplens.streaming.ingest import BATCH_COLUMN, LiveStore, table_schema


@dataclass(frozen=True)
class Warehouse:
    """A catalog database whose tables live under ``root``."""

    database: str
    root: str

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"


def _ddl(columns: tuple[tuple[str, str], ...]) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in columns)


def create_tables(spark: SparkSession, wh: Warehouse) -> None:
    """Create the database, the five summary tables and the four live tables if absent.

    The live tables are partitioned by ingest batch and live where the live
    ingest of ``live_store(wh)`` writes them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{wh.database}` LOCATION '{wh.root}'")
    for t in SUMMARY_TABLES:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.name(t.name)} ({_ddl(t.columns)}) "
                  f"USING parquet LOCATION '{wh.root}/{t.name}/initial'")
    for spec in LIVE.values():
        spark.createDataFrame([], table_schema(spec)).write.mode("ignore").parquet(
            live_store(wh).table(spec))
        _create_live(spark, wh, spec)


def _create_live(spark: SparkSession, wh: Warehouse, spec: LiveSpec) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.name(spec.table)} "
              f"({_ddl(live_table_columns(spec))}, `{BATCH_COLUMN}` STRING) USING parquet "
              f"PARTITIONED BY (`{BATCH_COLUMN}`) LOCATION '{current(spark, live_store(wh).table(spec))}'")


def live_store(wh: Warehouse) -> LiveStore:
    """The live ingest layout whose tables are the warehouse's live tables."""
    return LiveStore(wh.root)


def refresh_live(spark: SparkSession, wh: Warehouse) -> None:
    """Make batches written since the last call, and replaced tables, visible to catalog readers of the live tables."""
    for spec in LIVE.values():
        # The catalog holds only the location; dropping the entry leaves the files.
        spark.sql(f"DROP TABLE IF EXISTS {wh.name(spec.table)}")
        _create_live(spark, wh, spec)
        spark.sql(f"ALTER TABLE {wh.name(spec.table)} RECOVER PARTITIONS")
        spark.catalog.refreshTable(f"{wh.database}.{spec.table}")


def conform(df: DataFrame, table: WarehouseTable) -> DataFrame:
    """Columns matched by name, in table order, cast to the table's types."""
    cast_to = {"INT": "int", "BIGINT": "bigint", "DOUBLE": "double"}
    return df.select(*[F.col(c).cast(cast_to.get(t, "string")).alias(c) for c, t in table.columns])


def replace_table(spark: SparkSession, wh: Warehouse, df: DataFrame, table: WarehouseTable) -> None:
    """Replace a table's contents: write a new version folder, then switch the table to it."""
    path = f"{wh.root}/{table.name}/v-{uuid.uuid4().hex[:12]}"
    conform(df, table).write.mode("errorifexists").parquet(path)
    spark.sql(f"ALTER TABLE {wh.name(table.name)} SET LOCATION '{path}'")
    spark.catalog.refreshTable(f"{wh.database}.{table.name}")


def load_summaries(spark: SparkSession, wh: Warehouse, summaries: dict[str, DataFrame]) -> DataFrame:
    """Check and load each summary into its table.

    Returns (table_name, source_rows, violations, loaded, table_rows). A
    summary with any violation is skipped and its table keeps its contents.
    """
    create_tables(spark, wh)
    rows = []
    for table in SUMMARY_TABLES:
        # Written once as it is, so that counting, checking and loading do not compute it again.
        staged = f"{wh.root}/{table.name}/staged-{uuid.uuid4().hex[:12]}"
        counted = Observation(f"staged_{uuid.uuid4().hex[:8]}")
        summaries[table.name].observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(staged)
        df, source_rows = spark.read.parquet(staged), counted.get["rows"]
        broken = violations(df, table).count()
        if broken == 0:
            replace_table(spark, wh, df, table)
            table_rows = source_rows
        else:
            table_rows = spark.table(f"{wh.database}.{table.name}").count()
        fs, path = file_system(spark, staged)
        fs.delete(path, True)
        rows.append((table.name, source_rows, broken, broken == 0, table_rows))
    return spark.createDataFrame(
        rows, "table_name string, source_rows bigint, violations bigint, loaded boolean, table_rows bigint")


def warehouse_reports(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    """The ten reports over the warehouse tables, read through the catalog.

    The device report rounds the stored mean response time, since the table
    keeps the mean rather than its sum and count.
    """
    def table(name: str) -> DataFrame:
        return spark.table(f"{wh.database}.{name}")

    customers = table("dim_customers")
    devices = table("dim_traffic_by_device")
    device_share = (share_of_total(
        devices.select("device", "total_sessions",
                       F.round(F.col("avg_response_time").cast("decimal(38,10)"), 2).cast("double")
                       .alias("avg_ms")), "total_sessions", "pct_share")
        .orderBy(F.col("total_sessions").desc(), F.col("device").asc_nulls_first()))
    live_tx = table("live_transactions").drop(BATCH_COLUMN)
    return {
        "top_customers": reports.top_customers(customers),
        "category_revenue": reports.category_revenue(table("fact_sales_by_category")),
        "top_products": reports.top_products(table("fact_product_performance")),
        "payment_share": reports.payment_share(table("dim_payment_methods")),
        "device_share": device_share,
        "high_value": reports.high_value(customers),
        "most_engaged": reports.most_engaged(customers),
        "live_feed": reports.live_feed(live_tx),
        "live_revenue": reports.live_revenue(live_tx),
        "live_sentiment": reports.live_sentiment(table("live_social").drop(BATCH_COLUMN)),
    }
