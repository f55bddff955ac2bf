"""Every query of the library as a function of (spark, folder of raw tables).

Pure queries compute from the raw tables without writing. Job queries write
their outputs under a fresh folder in the session's shared checkpoint folder
and return what they wrote, read back.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shoplens.functions.scalars import line_total as line_total_expr
from shoplens.functions.scalars import rating_band as rating_band_expr
from shoplens.operators import affinity, catalog, cleaning, customers, marts, orders, profiles, quality, reports, visits
from shoplens.plans import batch as jobs
from shoplens.plans.erasure import Stored, erase_customer
from shoplens.plans.warehouse import Warehouse, load_summaries
from shoplens.schemas import FEEDS, LIVE, SUMMARY_TABLES
from shoplens.session import new_run_dir
from shoplens.sources.files import read_csv, read_json, read_parquet, write_parquet, write_single_csv
from shoplens.sources.lake import raw_feed, topic_messages
from shoplens.sources.topics import cut_messages, read_topic_files
from shoplens.sources.versions import current, replace
from shoplens.streaming import ingest as live
from shoplens.streaming.codec import encode
from shoplens.streaming.history import read_status_log, start_status_log, status_periods
from shoplens.streaming.landing import read_landed, start_landing

# ---------------------------------------------------------------- cleaning


def _clean(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return cleaning.CLEANERS[feed](raw_feed(spark, folder, feed))


def clean_weblogs(spark: SparkSession, folder: str) -> DataFrame:
    """Web hits with the required fields and a positive response time; time parsed, ids trimmed."""
    return _clean(spark, folder, "weblogs")


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with id, buyer, positive amount and quantity; missing status 'unknown'."""
    return _clean(spark, folder, "transactions")


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with id, reviewer, text and a rating from 1 to 5; customer ids trimmed."""
    return _clean(spark, folder, "reviews")


def clean_social(spark: SparkSession, folder: str) -> DataFrame:
    """Social posts with id, author, platform and content; customer ids trimmed."""
    return _clean(spark, folder, "social")


def clean_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped raw rows per feed and first failed check; the rows go to a quarantine dataset."""
    layout = jobs.BatchLayout(new_run_dir(spark, "clean_rejects"))
    return jobs.quarantine_rejects(spark, folder, layout)


def clean_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the four raw feeds into Parquet datasets; raw and clean row counts per feed."""
    layout = jobs.BatchLayout(new_run_dir(spark, "clean_feeds"))
    return jobs.clean_feeds(spark, folder, layout)


def feed_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by more than one clean row per feed, with copies and distinct versions."""
    return quality.feed_key_duplicates(
        {feed: (_clean(spark, folder, feed), FEEDS[feed].key) for feed in jobs.FEED_ORDER})


def line_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw order line's exact discounted total and whether the stored total agrees."""
    tx = raw_feed(spark, folder, "transactions")
    total = line_total_expr()
    return tx.select("transaction_id", "quantity", "unit_price", "discount_pct", "total_amount",
                     total.alias("line_total"),
                     (total == F.col("total_amount")).alias("matches"))


def rating_band(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw review's rating labelled positive, neutral or negative."""
    return raw_feed(spark, folder, "reviews").select("review_id", "rating",
                                                     rating_band_expr().alias("band"))


# ---------------------------------------------------------------- profiles


def customer_web(spark: SparkSession, folder: str) -> DataFrame:
    """Per visitor: hits with a session, distinct pages, mean response time, distinct devices."""
    return profiles.customer_web(clean_weblogs(spark, folder))


def customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer: order lines, exact total and mean spend, largest line, distinct categories."""
    return profiles.customer_orders(clean_transactions(spark, folder))


def customer_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: reviews, exact mean rating given, helpful votes."""
    return profiles.customer_reviews(clean_reviews(spark, folder))


def customer_social(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: posts, distinct platforms, likes and shares."""
    return profiles.customer_social(clean_social(spark, folder))


def profiles_of(spark: SparkSession, folder: str) -> DataFrame:
    """Customer profiles computed from the raw tables, without writing."""
    return profiles.customer_360(*[_clean(spark, folder, f) for f in jobs.FEED_ORDER])


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    """The profile job: clean, write, build profiles from the written data, write Parquet and CSV."""
    layout = jobs.BatchLayout(new_run_dir(spark, "customer_360"))
    jobs.clean_feeds(spark, folder, layout)
    return jobs.build_profiles(spark, layout)


def profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles missing each side, buyers without a profile, products without reviews."""
    tx = clean_transactions(spark, folder)
    return quality.profile_coverage(
        profiles_of(spark, folder), tx, marts.product_performance(tx, clean_reviews(spark, folder)))


# ---------------------------------------------------------------- marts


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines, exact revenue, mean order value and mean discount per category."""
    return marts.sales_by_category(clean_transactions(spark, folder))


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines and exact revenue per product."""
    return marts.product_sales(clean_transactions(spark, folder))


def product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean rating and review count per product."""
    return marts.product_ratings(clean_reviews(spark, folder))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per product with its ratings; reviewed-only products left out."""
    return marts.product_performance(clean_transactions(spark, folder), clean_reviews(spark, folder))


def payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines and exact value per payment method, most used first."""
    return marts.payment_methods(clean_transactions(spark, folder))


def traffic_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Hits with a session and mean response time per device."""
    return marts.traffic_by_device(clean_weblogs(spark, folder))


def daily_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines and exact revenue per order day and category."""
    return marts.daily_category_sales(clean_transactions(spark, folder))


def summary_marts(spark: SparkSession, folder: str) -> DataFrame:
    """The mart job: clean, write, then build and export the four marts from the written data."""
    layout = jobs.BatchLayout(new_run_dir(spark, "summary_marts"))
    jobs.clean_feeds(spark, folder, layout, feeds=["weblogs", "transactions", "reviews"])
    return jobs.build_marts(spark, layout)


# ---------------------------------------------------------------- reports


def report_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten biggest spenders, customers who never bought first."""
    return reports.top_customers(profiles_of(spark, folder))


def report_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Every category's revenue, orders, mean order value and discount, top revenue first."""
    return reports.category_revenue(sales_by_category(spark, folder))


def report_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest revenue."""
    return reports.top_products(product_performance(spark, folder))


def report_payment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment method's lines, value and share of all lines, most used first."""
    return reports.payment_share(payment_methods(spark, folder))


def report_device_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's hits, exact mean response time and share of hits, busiest first."""
    return reports.device_share(clean_weblogs(spark, folder))


def report_high_value(spark: SparkSession, folder: str, threshold: float = 50000) -> DataFrame:
    """Profiles spending strictly more than the threshold, biggest first."""
    return reports.high_value(profiles_of(spark, folder), threshold)


def report_most_engaged(spark: SparkSession, folder: str) -> DataFrame:
    """The ten profiles with most reviews plus posts."""
    return reports.most_engaged(profiles_of(spark, folder))


def single_file_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the category summary as one CSV file in report order and read it back."""
    path = f"{new_run_dir(spark, 'single_file_export')}/sales_by_category"
    order = [F.col("total_revenue").desc_nulls_first(), F.col("category").asc_nulls_first()]
    write_single_csv(sales_by_category(spark, folder), path, order)
    return read_csv(spark, path, DataType.fromDDL(jobs.MART_SCHEMAS["sales_by_category"]))


# ---------------------------------------------------------------- warehouse


def warehouse_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows that break their warehouse table's rules."""
    summaries = _summaries(spark, folder)
    parts = [quality.violations(summaries[t.name], t) for t in SUMMARY_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _summaries(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    tx = clean_transactions(spark, folder)
    return {
        "dim_customers": profiles_of(spark, folder),
        "dim_payment_methods": marts.payment_methods(tx),
        "dim_traffic_by_device": marts.traffic_by_device(clean_weblogs(spark, folder)),
        "fact_sales_by_category": marts.sales_by_category(tx),
        "fact_product_performance": marts.product_performance(tx, clean_reviews(spark, folder)),
    }


def _fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    root = new_run_dir(spark, name)
    return Warehouse(database=root.rsplit("/", 1)[-1].replace("-", "_"), root=f"{root}/warehouse")


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Create the tables in an empty warehouse, check the five summaries and load the valid ones."""
    return load_summaries(spark, _fresh_warehouse(spark, "warehouse_load"), _summaries(spark, folder))


def batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, build profiles and marts from the written clean data, load the warehouse; rows per dataset."""
    layout = jobs.BatchLayout(new_run_dir(spark, "batch_run"))
    wh = Warehouse(database=layout.root.rsplit("/", 1)[-1].replace("-", "_"), root=f"{layout.root}/warehouse")
    return jobs.batch_run(spark, folder, layout, wh)


# ---------------------------------------------------------------- streaming


def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    # As a pattern the path may be one file or a folder of part files; a stream takes a plain path for a folder only.
    return read_topic_files(spark, f"{folder}/topic_messages.parque[t]")


# The most messages of a topic that one micro-batch takes from a backlog, and the least number of batches for one.
BATCH_MESSAGES = 1_000_000
LEAST_BATCHES = 3


def _backlog(spark: SparkSession, folder: str, feed: str, root: str, most: int = BATCH_MESSAGES,
             least_batches: int = LEAST_BATCHES) -> DataFrame:
    """All messages of a feed's topic as a stream in broker order, in micro-batches of bounded size."""
    messages = topic_messages(spark, folder).filter(F.col("topic") == LIVE[feed].topic)
    files = cut_messages(messages, f"{root}/messages/{feed}", most, least_batches)
    return read_topic_files(spark, f"{root}/messages/{feed}", max_files_per_trigger=files)


def run_live_ingest(spark: SparkSession, folder: str, feeds: list[str],
                    clock=None, batch_messages: int = BATCH_MESSAGES, least_batches: int = LEAST_BATCHES) -> live.LiveStore:
    """Run the live ingest of the given feeds over every message in the folder, to completion.

    The backlog of each topic is replayed in broker order, in micro-batches of bounded size.
    """
    root = new_run_dir(spark, "live")
    store = live.LiveStore(f"{root}/tables")
    started = []
    for f in feeds:
        stream = _backlog(spark, folder, f, root, batch_messages, least_batches)
        started.append(live.start_ingest(stream, LIVE[f], store, f"{root}/checkpoints/{f}", {"availableNow": True}, clock))
    for q in started:
        q.awaitTermination()
    return store


def _live_table(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    store = run_live_ingest(spark, folder, [feed])
    return live.read_live_table(spark, store, LIVE[feed])


def live_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The live order table after ingesting every transaction message."""
    return _live_table(spark, folder, "transactions")


def live_weblogs(spark: SparkSession, folder: str) -> DataFrame:
    """The live web hit table after ingesting every web log message."""
    return _live_table(spark, folder, "weblogs")


def live_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The live review table after ingesting every review message."""
    return _live_table(spark, folder, "reviews")


def live_social(spark: SparkSession, folder: str) -> DataFrame:
    """The live social table after ingesting every social message."""
    return _live_table(spark, folder, "social")


ALL_FEEDS = ["transactions", "weblogs", "reviews", "social"]


def live_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the four live ingests to completion; accepted, inserted and rejected per feed."""
    store = run_live_ingest(spark, folder, ALL_FEEDS)
    return live.ingest_counts(spark, store, [LIVE[f] for f in ALL_FEEDS])


def stream_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Run the four live ingests; every rejected message with its position and reason."""
    store = run_live_ingest(spark, folder, ALL_FEEDS)
    parts = [live.read_rejects(spark, store, LIVE[f]) for f in ALL_FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_live_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most recently ingested live orders."""
    return reports.live_feed(live_transactions(spark, folder))


def report_live_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed live orders and exact revenue per category, top revenue first."""
    return reports.live_revenue(live_transactions(spark, folder))


def report_live_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Live posts per sentiment with their percentage share."""
    return reports.live_sentiment(live_social(spark, folder))


def live_device_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Live web hits per device with exact mean response time and server-error share."""
    return reports.live_device_traffic(live_weblogs(spark, folder))


def _landed(spark: SparkSession, folder: str) -> str:
    root = new_run_dir(spark, "landing")
    start_landing(_topic_stream(spark, folder), f"{root}/landed", f"{root}/checkpoint").awaitTermination()
    return f"{root}/landed"


def stream_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land every raw topic message once by topic and day; the landed rows."""
    return read_landed(spark, _landed(spark, folder))


def publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Clean order lines as transaction-topic messages, written as files and read back."""
    spec = LIVE["transactions"]
    fields = [f.name for f in spec.fields]
    messages = encode(clean_transactions(spark, folder), spec.topic, fields, {"timestamp": "order_date"})
    path = f"{new_run_dir(spark, 'publish')}/messages"
    messages.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every status that a live order went through, and the period in which it held."""
    root, spec = new_run_dir(spark, "status_history"), LIVE["transactions"]
    start_status_log(_backlog(spark, folder, "transactions", root), spec, f"{root}/log", f"{root}/checkpoint").awaitTermination()
    return status_periods(read_status_log(spark, f"{root}/log")).withColumnRenamed("key", spec.key)


# ---------------------------------------------------------------- customers and products across feeds


def web_visits(spark: SparkSession, folder: str, gap: str = "30 minutes") -> DataFrame:
    """Each customer's hits grouped to visits, the pages they reached and the orders that followed."""
    return visits.web_visits(clean_weblogs(spark, folder), clean_transactions(spark, folder), gap)


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """For every product the ten products that most of its buyers bought too."""
    return affinity.product_affinity(clean_transactions(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten products for every buyer that other buyers of their products bought too."""
    bought = clean_transactions(spark, folder)
    return affinity.recommendations(bought, affinity.product_affinity(bought))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the buyers of each first week, how many ordered again in each later week, and for how much."""
    return customers.customer_retention(clean_transactions(spark, folder))


def review_purchase_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each review's verified-purchase flag against the orders placed until then."""
    return orders.review_purchase_check(clean_reviews(spark, folder), clean_transactions(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer scored from 1 to 5 on how recently, how often and how much they bought."""
    return customers.customer_segments(clean_transactions(spark, folder))


def customer_registry(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer of any batch or live feed, with spelling variants of the id merged."""
    store = run_live_ingest(spark, folder, ALL_FEEDS)
    return customers.customer_registry({f: _clean(spark, folder, f) for f in ALL_FEEDS},
                                       {f: live.read_live_table(spark, store, LIVE[f]) for f in ALL_FEEDS})


def unified_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One order history from the batch export and the live order table, written as Parquet and read back."""
    root = new_run_dir(spark, "unified_orders")
    found = orders.unified_orders(clean_transactions(spark, folder), live_transactions(spark, folder))
    replace(spark, {f"{root}/orders": partial(write_parquet, found)})
    return read_parquet(spark, current(spark, f"{root}/orders"))


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One catalogue of every product ordered or reviewed, with its name, category and latest price."""
    store = run_live_ingest(spark, folder, ["transactions", "reviews"])
    return catalog.product_catalog(clean_transactions(spark, folder), clean_reviews(spark, folder),
                                   live.read_live_table(spark, store, LIVE["transactions"]), live.read_live_table(spark, store, LIVE["reviews"]))


def customer_erasure(spark: SparkSession, folder: str, customer_id: str = "CUST_000317") -> DataFrame:
    """Store all batch and live datasets, erase one customer from them, and report what was removed."""
    layout = jobs.BatchLayout(new_run_dir(spark, "customer_erasure"))
    jobs.clean_feeds(spark, folder, layout)
    jobs.build_profiles(spark, layout)
    jobs.quarantine_rejects(spark, folder, layout)
    return erase_customer(spark, stored_datasets(layout, run_live_ingest(spark, folder, ALL_FEEDS), _landed(spark, folder)), customer_id)


def stored_datasets(layout: jobs.BatchLayout, store: live.LiveStore, landed: str) -> dict[str, Stored]:
    """Where the datasets lie that name customers."""
    found = {f"clean_{f}": Stored((layout.clean(f),)) for f in jobs.FEED_ORDER}
    found["customer_360"] = Stored((layout.profiles_parquet,), csv_copy=layout.profiles_csv)
    found |= {spec.table: Stored((store.table(spec),), (live.BATCH_COLUMN,)) for spec in LIVE.values()}
    found["stream_landing"] = Stored((landed,), ("topic", "landing_date"), raw=True)
    found["stream_rejects"] = Stored(tuple(store.rejects(spec) for spec in LIVE.values()), (live.BATCH_COLUMN,), raw=True)
    found["clean_rejects"] = Stored(tuple(layout.quarantine(f) for f in jobs.FEED_ORDER))
    return found


# ---------------------------------------------------------------- raw file reads


def raw_json_read(spark: SparkSession, json_folder: str) -> DataFrame:
    """Web logs read back from newline-delimited JSON files with the declared schema."""
    return read_json(spark, json_folder, FEEDS["weblogs"].schema)


def raw_csv_read(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Transactions read back from CSV files, each with a header line, with the declared schema."""
    return read_csv(spark, csv_folder, FEEDS["transactions"].schema)
