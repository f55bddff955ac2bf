"""Who the customers are: one register over all feeds, campaign scores of buyers, and how many come back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exact import TOO_LARGE, money_sum, money_total
from shoplens.functions.ranking import values_at_ranks
from shoplens.functions.scalars import parse_event_time

# The event time column of each clean feed; live tables have theirs in ``timestamp``.
EVENT_TIMES = {"weblogs": "timestamp", "transactions": "order_date", "reviews": "review_date", "social": "posted_at"}


def same_customer(customer_id: str | Column = "customer_id") -> Column:
    """What all spellings of a customer id share: no outer spaces or tabs, upper case."""
    return F.upper(F.trim(F.col(customer_id) if isinstance(customer_id, str) else customer_id, F.lit(" \t")))


def customer_registry(batch: dict[str, DataFrame], live: dict[str, DataFrame]) -> DataFrame:
    """One row per customer seen in any clean feed or live table, spelling variants merged.

    Rows are first totalled per spelling, then per customer, so that no customer's rows
    are gathered.
    """
    parts = []
    for is_live, feeds in ((False, batch), (True, live)):
        for feed, rows in feeds.items():
            time = F.col("timestamp" if is_live else EVENT_TIMES[feed])
            if dict(rows.dtypes)["timestamp" if is_live else EVENT_TIMES[feed]] == "string":
                time = parse_event_time(time)
            parts.append(rows.select("customer_id", F.lit(feed).alias("feed"), F.lit(is_live).alias("live"), time.alias("seen"))
                         .groupBy("customer_id", "feed", "live")
                         .agg(F.count(F.lit(1)).alias("records"), F.min("seen").alias("first"), F.max("seen").alias("last")))
    spellings = reduce(DataFrame.unionByName, parts).groupBy("customer_id").agg(
        F.sum(F.when(~F.col("live"), F.col("records"))).alias("batch"), F.sum(F.when(F.col("live"), F.col("records"))).alias("live"),
        *[F.max(F.col("feed") == feed).cast("int").alias(feed) for feed in EVENT_TIMES],
        F.min("first").alias("first"), F.max("last").alias("last"))
    customers = spellings.withColumn("customer", same_customer()).filter("customer != ''").groupBy("customer").agg(
        F.count(F.lit(1)).alias("id_variants"), F.coalesce(F.sum("batch"), F.lit(0)).alias("batch_records"),
        F.coalesce(F.sum("live"), F.lit(0)).alias("live_records"), *[F.max(feed).alias(feed) for feed in EVENT_TIMES],
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
    return customers.select(F.col("customer").alias("customer_id"), "id_variants", "batch_records", "live_records",
                            sum(F.col(feed) for feed in EVENT_TIMES).alias("sources"), "first_seen", "last_seen")


SCORES = {"recency_score": "last_order", "frequency_score": "total_orders", "monetary_score": "total_spent"}


def customer_segments(transactions: DataFrame) -> DataFrame:
    """Every buyer scored from 1 to 5 on how recently, how often and how much they bought.

    With b of n buyers strictly lower, the score is 1 plus the whole part of 5 * b / n. A
    buyer reaches the next score when more than the k-th lowest value, for k a fifth, two
    fifths and so on of n, so four exact values of each measure decide all scores.
    """
    buyers = transactions.groupBy("customer_id").agg(
        F.max(parse_event_time("order_date")).alias("last_order"), F.count(F.lit(1)).alias("total_orders"),
        money_total("total_amount").alias("total_spent"))
    edges = values_at_ranks(buyers, list(SCORES.values()), [(k, 5) for k in range(1, 5)])

    def score(measure: str) -> Column:
        value = F.col(measure)
        above = [value.isNotNull() if edge is None else F.coalesce(value > F.lit(edge), F.lit(False)) for edge in edges[measure]]
        return reduce(lambda a, b: a + b, [a.cast("int") for a in above], F.lit(1))

    return buyers.select("*", *[score(measure).alias(name) for name, measure in SCORES.items()])


def customer_retention(transactions: DataFrame) -> DataFrame:
    """How many buyers of each first week ordered again in each later week, and for how much.

    Orders are totalled per customer and week first, so each customer has at most one row
    for every week of the calendar.
    """
    ordered = F.to_date(parse_event_time("order_date"))
    weekly = (transactions.withColumn("week", F.date_sub(ordered, F.weekday(ordered))).filter(F.col("week").isNotNull())
              .groupBy("customer_id", "week")
              .agg(money_sum("total_amount").alias("exact"), F.sum("total_amount").alias("plain"), F.max("total_amount").alias("largest")))
    cohort = F.min("week").over(Window.partitionBy("customer_id"))
    revenue = F.when(F.max("largest") >= F.lit(TOO_LARGE), F.sum("plain")).otherwise(F.round(F.sum("exact"), 2).cast("double"))
    weeks = weekly.withColumn("cohort_week", cohort).groupBy("cohort_week", "week").agg(
        F.count(F.lit(1)).alias("active_customers"), revenue.alias("revenue"))
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_customers"))).over(Window.partitionBy("cohort_week"))
    return weeks.withColumn("cohort_size", size).select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue")
