"""Customer profiles in a form that new rows can be added to.

A profile holds means and distinct counts, which cannot be added up. Totals can: they
keep sums instead of means, and count only the values that a customer never had before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exact import TOO_LARGE, integral, money, rounded_ratio

KEY = "customer_id"
# The columns of which a profile counts distinct values, by feed, and the total that counts them.
DISTINCT = {"weblogs": {"page": "pages", "device": "devices"}, "transactions": {"category": "categories"}, "social": {"platform": "platforms"}}
LARGEST = "largest"
SPENT = "decimal(28,2)"


def _rows(feeds: dict[str, DataFrame]) -> list[DataFrame]:
    """What each clean row adds to its customer's totals."""
    one = F.lit(1).cast("long")
    return [
        feeds["weblogs"].select(KEY, one.alias("hits"), F.col("session_id").isNotNull().cast("long").alias("sessions"),
                                F.col("response_time_ms").alias("response_ms")),
        feeds["transactions"].select(KEY, one.alias("orders"), money("total_amount").alias("spent"), F.col("total_amount").alias("plain_spent"),
                                     F.col("total_amount").alias(LARGEST)),
        feeds["reviews"].select(KEY, one.alias("reviews"), F.col("rating").alias("stars"), F.col("helpful_votes").alias("votes")),
        feeds["social"].select(KEY, one.alias("posts"), F.col("likes").cast("long"), F.col("shares").cast("long")),
    ]


def distinct_values(feeds: dict[str, DataFrame]) -> DataFrame:
    """Each value that a customer has in a column whose distinct values are counted, once: (customer_id, total, value).

    Values are kept as SHA-256 digests, since pages may carry thousands of characters.
    """
    parts = []
    for feed, columns in DISTINCT.items():
        values = F.array(*[F.struct(F.lit(total).alias("total"), F.col(column).alias("value")) for column, total in columns.items()])
        parts.append(feeds[feed].select(KEY, F.explode(values).alias("of")).select(KEY, "of.total", F.unhex(F.sha2("of.value", 256)).alias("value")))
    return reduce(DataFrame.unionByName, parts).filter(F.col("value").isNotNull()).distinct()


def totals(feeds: dict[str, DataFrame], new_values: DataFrame) -> DataFrame:
    """The totals of the given clean rows, one row per customer; ``new_values`` are those of their distinct values to count."""
    counted = [name for columns in DISTINCT.values() for name in columns.values()]
    values = new_values.select(KEY, *[F.when(F.col("total") == name, 1).cast("long").alias(name) for name in counted])
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*_rows(feeds), values])
    return rows.groupBy(KEY).agg(*[(F.max(c) if c == LARGEST else F.sum(c)).alias(c) for c in rows.columns if c != KEY])


def add(name: str, stored: Column, new: Column) -> Column:
    """A total over stored and new rows; NULL where neither has it."""
    if name == LARGEST:
        return F.greatest(stored, new)
    both = F.coalesce(stored + new, stored, new)
    return both.cast(SPENT) if name == "spent" else both


def profile(total: dict[str, Column]) -> Column:
    """The profile that the totals stand for, as a struct of the columns of ``profiles.customer_360``; NULL without web hits."""

    def count(name: str, of: str) -> Column:
        return F.when(total[of].isNotNull(), F.coalesce(total[name], F.lit(0)))

    no_cents = total[LARGEST] >= F.lit(TOO_LARGE)
    columns = {
        "total_sessions": total["sessions"],
        "unique_pages_visited": count("pages", "hits"),
        "avg_response_time": total["response_ms"].cast("double") / total["hits"],
        "device_count": count("devices", "hits"),
        "total_orders": total["orders"],
        "total_spent": F.when(no_cents, total["plain_spent"]).otherwise(total["spent"].cast("double")),
        "avg_order_value": F.when(no_cents, total["plain_spent"] / total["orders"]).otherwise(rounded_ratio(total["spent"], total["orders"], 2)),
        "max_order_value": total[LARGEST],
        "categories_purchased": count("categories", "orders"),
        "total_reviews": total["reviews"],
        "avg_rating_given": rounded_ratio(integral(total["stars"]), total["reviews"], 2),
        "total_helpful_votes": total["votes"],
        "total_posts": total["posts"],
        "platforms_used": count("platforms", "posts"),
        "total_likes_received": total["likes"],
        "total_shares": total["shares"],
    }
    return F.when(total["hits"].isNotNull(), F.struct(*[c.alias(name) for name, c in columns.items()]))
