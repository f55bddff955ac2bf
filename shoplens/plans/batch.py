"""The batch jobs: clean the feeds, build profiles and marts, load the warehouse.

Each job writes its outputs and the next job reads what was written, so a
later step never recomputes an earlier one and a lost executor costs at most
the step it was running. A job switches its outputs to the new version once all
of them are written, so a failed run leaves those of the run before. Row counts
are gathered with observed metrics during the writes, not by extra passes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shoplens.operators import cleaning, marts, profiles
from shoplens.plans.warehouse import Warehouse, load_summaries
from shoplens.sources.files import read_csv, read_parquet, write_csv, write_parquet
from shoplens.sources.lake import raw_feed
from shoplens.sources.versions import current, replace

FEED_ORDER = ("weblogs", "transactions", "reviews", "social")


@dataclass(frozen=True)
class BatchLayout:
    """Roots of the datasets that batch runs write, each with its versions (see ``shoplens.sources.versions``)."""

    root: str

    def clean(self, feed: str) -> str:
        return f"{self.root}/clean/{feed}"

    def quarantine(self, feed: str) -> str:
        return f"{self.root}/quarantine/{feed}"

    @property
    def profiles_parquet(self) -> str:
        return f"{self.root}/customer_360/parquet"

    @property
    def profiles_csv(self) -> str:
        return f"{self.root}/customer_360/csv"

    def mart(self, name: str) -> str:
        return f"{self.root}/marts/{name}"


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` counting its rows as it is written; names are unique so concurrent jobs never share one."""
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def clean_feeds(spark: SparkSession, raw_folder: str, layout: BatchLayout,
                formats: dict[str, str] | None = None, feeds: Sequence[str] = FEED_ORDER) -> DataFrame:
    """Clean the raw feeds, all four unless named, into Parquet datasets; (feed, raw_rows, clean_rows).

    ``formats`` gives each feed's raw format ('parquet' by default; use
    ``AS_LANDED`` for JSON lines and the CSV export).
    """
    formats = formats or {}
    writes, counts = {}, []
    for feed in feeds:
        raw, raw_obs = _counted(raw_feed(spark, raw_folder, feed, formats.get(feed, "parquet")), f"raw_{feed}")
        clean, clean_obs = _counted(cleaning.CLEANERS[feed](raw), f"clean_{feed}")
        writes[layout.clean(feed)] = partial(write_parquet, clean)
        counts.append((feed, raw_obs, clean_obs))
    replace(spark, writes)
    rows = [(feed, raw.get["rows"], clean.get["rows"]) for feed, raw, clean in counts]
    return spark.createDataFrame(rows, "feed string, raw_rows bigint, clean_rows bigint")


def quarantine_rejects(spark: SparkSession, raw_folder: str, layout: BatchLayout) -> DataFrame:
    """Write every dropped raw row with its reason; (feed, reason, dropped_rows)."""
    replace(spark, {layout.quarantine(feed): partial(write_parquet, cleaning.rejected_rows(raw_feed(spark, raw_folder, feed), feed))
                    for feed in FEED_ORDER})
    counts = [cleaning.reject_counts(read_parquet(spark, current(spark, layout.quarantine(feed)))) for feed in FEED_ORDER]
    return reduce(DataFrame.unionByName, counts)


def read_clean(spark: SparkSession, layout: BatchLayout, feed: str) -> DataFrame:
    return read_parquet(spark, current(spark, layout.clean(feed)))


def read_profiles(spark: SparkSession, layout: BatchLayout) -> DataFrame:
    return read_parquet(spark, current(spark, layout.profiles_parquet))


def build_profiles(spark: SparkSession, layout: BatchLayout) -> DataFrame:
    """Profile job over the written clean feeds; writes Parquet and CSV, returns the Parquet."""
    profile = profiles.customer_360(*[read_clean(spark, layout, f) for f in FEED_ORDER])
    written = []

    def export(path: str) -> None:
        write_csv(read_parquet(spark, written[0]), path)

    replace(spark, {layout.profiles_parquet: lambda path: (write_parquet(profile, path), written.append(path)),
                    layout.profiles_csv: export})
    return read_profiles(spark, layout)


def mart_frames(spark: SparkSession, layout: BatchLayout) -> dict[str, DataFrame]:
    tx = read_clean(spark, layout, "transactions")
    return {
        "sales_by_category": marts.sales_by_category(tx),
        "product_performance": marts.product_performance(tx, read_clean(spark, layout, "reviews")),
        "payment_methods": marts.payment_methods(tx),
        "traffic_by_device": marts.traffic_by_device(read_clean(spark, layout, "weblogs")),
    }


def build_marts(spark: SparkSession, layout: BatchLayout) -> DataFrame:
    """Mart job: write each mart as CSV with a header; (mart, rows)."""
    marts_ = {name: _counted(df, f"mart_{name}") for name, df in mart_frames(spark, layout).items()}
    replace(spark, {layout.mart(name): partial(write_csv, df) for name, (df, _) in marts_.items()})
    rows = [(name, obs.get["rows"]) for name, (_, obs) in marts_.items()]
    return spark.createDataFrame(rows, "mart string, rows bigint")


def read_mart(spark: SparkSession, layout: BatchLayout, name: str) -> DataFrame:
    """A mart read back from its CSV export, with the mart's declared columns."""
    return read_csv(spark, current(spark, layout.mart(name)), DataType.fromDDL(MART_SCHEMAS[name]))


MART_SCHEMAS = {
    "sales_by_category": "category string, total_orders bigint, total_revenue double, "
                         "avg_order_value double, avg_discount double",
    "product_performance": "product_id string, total_sold bigint, total_revenue double, "
                           "avg_rating double, review_count bigint",
    "payment_methods": "payment_method string, total_transactions bigint, total_value double",
    "traffic_by_device": "device string, total_sessions bigint, avg_response_time double",
}

MART_TABLES = {
    "dim_customers": None,
    "dim_payment_methods": "payment_methods",
    "dim_traffic_by_device": "traffic_by_device",
    "fact_sales_by_category": "sales_by_category",
    "fact_product_performance": "product_performance",
}


def load_warehouse(spark: SparkSession, layout: BatchLayout, wh: Warehouse) -> DataFrame:
    """Load the profile Parquet and the four mart exports into the warehouse."""
    summaries = {table: (read_profiles(spark, layout) if mart is None
                         else read_mart(spark, layout, mart))
                 for table, mart in MART_TABLES.items()}
    return load_summaries(spark, wh, summaries)


def batch_run(spark: SparkSession, raw_folder: str, layout: BatchLayout, wh: Warehouse,
              formats: dict[str, str] | None = None) -> DataFrame:
    """Clean, then profiles and marts from the written clean data, then the warehouse.

    Returns (dataset, rows) for the four clean datasets, the profiles and the
    four marts. ``formats`` is passed to ``clean_feeds``.
    """
    cleaned = clean_feeds(spark, raw_folder, layout, formats).collect()
    written = build_profiles(spark, layout)
    profile_rows = written.count()
    mart_rows = build_marts(spark, layout).collect()
    load_warehouse(spark, layout, wh).collect()
    rows = [(f"clean_{r['feed']}", r["clean_rows"]) for r in cleaned]
    rows.append(("customer_360", profile_rows))
    rows += [(r["mart"], r["rows"]) for r in mart_rows]
    return spark.createDataFrame(rows, "dataset string, rows bigint")

