"""Cleaning of the four batch feeds.

Each feed has an ordered list of checks. A raw row survives when it passes all
of them; a dropped row is charged to the first check it fails. Checks read the
raw values, before any trimming or parsing, and nothing is deduplicated.
Every check is a plain comparison or null test, so Spark pushes it into the
Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.scalars import parse_event_time, trim_spaces


@dataclass(frozen=True)
class Check:
    """A named rule; ``fails`` is true (never NULL) for a row that breaks it."""

    reason: str
    fails: Column


def _missing(col: str) -> Check:
    return Check(col, F.col(col).isNull())


def _not_positive(col: str, nan_possible: bool = False) -> Check:
    c = F.col(col)
    bad = c.isNull() | (c <= 0)
    if nan_possible:
        bad = bad | F.isnan(c)
    return Check(col, bad)


def weblog_checks() -> list[Check]:
    return [_missing("customer_id"), _missing("timestamp"), _missing("page"),
            _missing("status_code"), _not_positive("response_time_ms")]


def transaction_checks() -> list[Check]:
    return [_missing("transaction_id"), _missing("customer_id"),
            _not_positive("total_amount", nan_possible=True), _not_positive("quantity")]


def review_checks() -> list[Check]:
    rating = F.col("rating")
    return [_missing("review_id"), _missing("customer_id"), _missing("rating"),
            _missing("review_text"), Check("rating", ~rating.between(1, 5))]


def social_checks() -> list[Check]:
    return [_missing("post_id"), _missing("customer_id"), _missing("platform"),
            _missing("content")]


CHECKS = {
    "weblogs": weblog_checks,
    "transactions": transaction_checks,
    "reviews": review_checks,
    "social": social_checks,
}


def passes(checks: list[Check]) -> Column:
    """True for a row that breaks none of the checks."""
    return reduce(lambda a, b: a & b, [~c.fails for c in checks])


def first_failure(checks: list[Check]) -> Column:
    """Reason of the first check the row fails, NULL when it passes all."""
    return F.coalesce(*[F.when(c.fails, F.lit(c.reason)) for c in checks])


def clean_weblogs(raw: DataFrame) -> DataFrame:
    """Keep hits with customer, time, page, status and a positive response time.

    The time becomes timestamp_ntz (NULL when it is not ISO date-time text) and
    customer ids lose outer spaces; every other column is unchanged.
    """
    return (raw.filter(passes(weblog_checks()))
            .withColumns({"timestamp": parse_event_time("timestamp"),
                          "customer_id": trim_spaces("customer_id")}))


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Keep order lines with id, buyer, a positive amount and a positive quantity.

    A missing status becomes 'unknown' and customer ids lose outer spaces.
    """
    return (raw.filter(passes(transaction_checks()))
            .withColumns({"status": F.coalesce(F.col("status"), F.lit("unknown")),
                          "customer_id": trim_spaces("customer_id")}))


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Keep reviews with id, reviewer, text and a rating from 1 to 5; trim customer ids."""
    return (raw.filter(passes(review_checks()))
            .withColumn("customer_id", trim_spaces("customer_id")))


def clean_social(raw: DataFrame) -> DataFrame:
    """Keep posts with id, author, platform and content; trim customer ids."""
    return (raw.filter(passes(social_checks()))
            .withColumn("customer_id", trim_spaces("customer_id")))


CLEANERS = {
    "weblogs": clean_weblogs,
    "transactions": clean_transactions,
    "reviews": clean_reviews,
    "social": clean_social,
}


def rejected_rows(raw: DataFrame, feed: str) -> DataFrame:
    """Every raw row the feed's cleaning drops, unchanged, with feed and reason."""
    checks = CHECKS[feed]()
    return (raw.withColumn("reason", first_failure(checks))
            .filter(F.col("reason").isNotNull())
            .withColumn("feed", F.lit(feed)))


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Dropped rows per feed and reason."""
    return rejects.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("dropped_rows"))
