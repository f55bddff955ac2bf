"""Row-level expressions: trimming, strict time parsing, line totals, rating bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, then 'T' or one space, then a time with an
# optional fraction of 1 to 6 digits. Anything else parses to NULL.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# The stricter form carried by live messages: 'T' separator only.
ISO_T_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# For most lines, for prices from 10^10 on, and for discounts with many decimals.
LINE_TYPES = (("decimal(17,7)", "decimal(8,7)"), ("decimal(17,2)", "decimal(8,7)"), ("decimal(8,2)", "decimal(16,16)"))


def trim_spaces(col: str | Column) -> Column:
    """Strip leading and trailing space characters; tabs and case are kept."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def parse_event_time(col: str | Column, pattern: str = EVENT_TIME_PATTERN) -> Column:
    """Zoneless ISO text to timestamp_ntz; NULL for text of another layout or an impossible date.

    The pattern check comes first because a plain cast also accepts forms such
    as a bare year or a zone suffix.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def line_total(quantity: str = "quantity", unit_price: str = "unit_price",
               discount_pct: str = "discount_pct") -> Column:
    """quantity * unit_price * (1 - discount_pct), exact in decimals, rounded half up to 2 places.

    Each double is taken as its shortest decimal text; NULL when an input is
    null, NaN or infinite. ``LINE_TYPES`` are the decimal types of price and
    discount under which the whole product fits 38 digits, so that it is rounded
    once. Inputs that fit none of them are multiplied as doubles.
    """
    q, price, discount = F.col(quantity), F.col(unit_price), F.col(discount_pct)
    exact = []
    for price_type, discount_type in LINE_TYPES:
        p, d = price.try_cast(price_type), discount.try_cast(discount_type)
        fits = (p.cast("double") == price) & (d.cast("double") == discount)
        exact.append(F.when(fits, F.round(q.cast("decimal(10,0)") * p * (F.lit(1) - d), 2).cast("double")))
    finite = (F.abs(price) < float("inf")) & (F.abs(discount) < float("inf"))
    return F.when(finite, F.coalesce(*exact, F.round(q * price * (1 - discount), 2)))


def rating_band(rating: str = "rating") -> Column:
    """positive for 4 and up, negative for 2 and below, neutral for 3, NULL for NULL."""
    r = F.col(rating)
    return (F.when(r >= 4, F.lit("positive"))
            .when(r <= 2, F.lit("negative"))
            .when(r == 3, F.lit("neutral")))
