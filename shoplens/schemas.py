"""Declared shapes of every feed, topic and warehouse table.

Raw feeds are read with these schemas, never by type inference, so a column
keeps its type whatever a particular file happens to contain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


WEBLOGS = _struct(
    ("session_id", S), ("timestamp", S), ("customer_id", S), ("ip_address", S),
    ("method", S), ("page", S), ("status_code", L), ("response_time_ms", L),
    ("device", S), ("browser", S), ("country", S), ("bytes_transferred", L),
)

TRANSACTIONS = _struct(
    ("transaction_id", S), ("customer_id", S), ("product_id", S), ("product_name", S),
    ("category", S), ("quantity", I), ("unit_price", D), ("discount_pct", D),
    ("total_amount", D), ("payment_method", S), ("status", S), ("order_date", S),
    ("delivery_date", S), ("shipping_country", S), ("shipping_city", S),
)

REVIEWS = _struct(
    ("review_id", S), ("customer_id", S), ("product_id", S), ("rating", L),
    ("review_text", S), ("helpful_votes", L), ("verified_purchase", B),
    ("review_date", S), ("language", S),
)

SOCIAL = _struct(
    ("post_id", S), ("customer_id", S), ("platform", S), ("content", S),
    ("sentiment", S), ("hashtags", T.ArrayType(S, True)), ("likes", L), ("shares", L),
    ("comments", L), ("posted_at", S), ("country", S), ("is_mention", B),
)

# Transport columns of a message broker record, the same for Kafka and for
# the offline file stand-in.
TOPIC_MESSAGES = _struct(
    ("topic", S), ("partition", I), ("offset", L),
    ("timestamp", T.TimestampNTZType()), ("value", T.BinaryType()),
)


@dataclass(frozen=True)
class Feed:
    """A batch feed: its name, raw table, declared schema and record key."""

    name: str
    table: str
    schema: T.StructType
    key: str


FEEDS = {
    "weblogs": Feed("weblogs", "weblogs", WEBLOGS, "session_id"),
    "transactions": Feed("transactions", "transactions", TRANSACTIONS, "transaction_id"),
    "reviews": Feed("reviews", "reviews", REVIEWS, "review_id"),
    "social": Feed("social", "social_posts", SOCIAL, "post_id"),
}


@dataclass(frozen=True)
class Field:
    """One payload field of a live topic.

    kind is the JSON type the field must have when it is not null:
    'string', 'int' (a JSON integer in 32-bit range), 'number', 'boolean'
    or 'timestamp' (zoneless ISO text). max_len limits string length in
    characters; None means unlimited.
    """

    name: str
    kind: str
    max_len: int | None = None


@dataclass(frozen=True)
class LiveSpec:
    """A live topic and the table it feeds; the first field is the key."""

    feed: str
    topic: str
    table: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields] + ["ingested_at"]


LIVE_TRANSACTIONS = LiveSpec("transactions", "live-transactions", "live_transactions", (
    Field("transaction_id", "string", 50), Field("customer_id", "string", 20),
    Field("product_id", "string", 20), Field("category", "string", 50),
    Field("quantity", "int"), Field("unit_price", "number"), Field("discount_pct", "number"),
    Field("total_amount", "number"), Field("payment_method", "string", 50),
    Field("status", "string", 20), Field("timestamp", "timestamp"),
))

LIVE_WEBLOGS = LiveSpec("weblogs", "live-weblogs", "live_weblogs", (
    Field("session_id", "string", 100), Field("customer_id", "string", 20),
    Field("ip_address", "string", 20), Field("method", "string", 10),
    Field("page", "string", 100), Field("status_code", "int"), Field("response_time_ms", "int"),
    Field("device", "string", 20), Field("country", "string", 10), Field("timestamp", "timestamp"),
))

LIVE_REVIEWS = LiveSpec("reviews", "live-reviews", "live_reviews", (
    Field("review_id", "string", 50), Field("customer_id", "string", 20),
    Field("product_id", "string", 20), Field("rating", "int"), Field("review_text", "string"),
    Field("verified_purchase", "boolean"), Field("timestamp", "timestamp"),
))

LIVE_SOCIAL = LiveSpec("social", "live-social", "live_social", (
    Field("post_id", "string", 50), Field("customer_id", "string", 20),
    Field("platform", "string", 20), Field("content", "string"),
    Field("sentiment", "string", 20), Field("likes", "int"), Field("timestamp", "timestamp"),
))

LIVE = {s.feed: s for s in (LIVE_TRANSACTIONS, LIVE_WEBLOGS, LIVE_REVIEWS, LIVE_SOCIAL)}

_SPARK_KIND = {"string": S, "int": I, "number": D, "boolean": B, "timestamp": T.TimestampNTZType()}


def live_schema(spec: LiveSpec) -> T.StructType:
    """Stored columns of a live table."""
    fields = [(f.name, _SPARK_KIND[f.kind]) for f in spec.fields]
    return _struct(*fields, ("ingested_at", T.TimestampNTZType()))


@dataclass(frozen=True)
class WarehouseTable:
    """A warehouse table: name, DDL column types, key and key length."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: str
    key_len: int

    @property
    def count_columns(self) -> list[str]:
        """INT columns, which must fit in 32 bits to load."""
        return [c for c, t in self.columns if t == "INT"]


# Summary tables of the warehouse with their declared column types.
DIM_CUSTOMERS = WarehouseTable("dim_customers", (
    ("customer_id", "VARCHAR(20)"), ("total_sessions", "INT"), ("unique_pages_visited", "INT"),
    ("avg_response_time", "DOUBLE"), ("device_count", "INT"), ("total_orders", "INT"),
    ("total_spent", "DOUBLE"), ("avg_order_value", "DOUBLE"), ("max_order_value", "DOUBLE"),
    ("categories_purchased", "INT"), ("total_reviews", "INT"), ("avg_rating_given", "DOUBLE"),
    ("total_helpful_votes", "INT"), ("total_posts", "INT"), ("platforms_used", "INT"),
    ("total_likes_received", "BIGINT"), ("total_shares", "BIGINT"),
), "customer_id", 20)

DIM_PAYMENT_METHODS = WarehouseTable("dim_payment_methods", (
    ("payment_method", "VARCHAR(50)"), ("total_transactions", "INT"), ("total_value", "DOUBLE"),
), "payment_method", 50)

DIM_TRAFFIC_BY_DEVICE = WarehouseTable("dim_traffic_by_device", (
    ("device", "VARCHAR(20)"), ("total_sessions", "INT"), ("avg_response_time", "DOUBLE"),
), "device", 20)

FACT_SALES_BY_CATEGORY = WarehouseTable("fact_sales_by_category", (
    ("category", "VARCHAR(50)"), ("total_orders", "INT"), ("total_revenue", "DOUBLE"),
    ("avg_order_value", "DOUBLE"), ("avg_discount", "DOUBLE"),
), "category", 50)

FACT_PRODUCT_PERFORMANCE = WarehouseTable("fact_product_performance", (
    ("product_id", "VARCHAR(20)"), ("total_sold", "INT"), ("total_revenue", "DOUBLE"),
    ("avg_rating", "DOUBLE"), ("review_count", "INT"),
), "product_id", 20)

SUMMARY_TABLES = (
    DIM_CUSTOMERS, DIM_PAYMENT_METHODS, DIM_TRAFFIC_BY_DEVICE,
    FACT_SALES_BY_CATEGORY, FACT_PRODUCT_PERFORMANCE,
)

_DDL_KIND = {"string": "VARCHAR({n})", "int": "INT", "number": "DOUBLE",
             "boolean": "BOOLEAN", "timestamp": "TIMESTAMP_NTZ"}


def live_table_columns(spec: LiveSpec) -> tuple[tuple[str, str], ...]:
    """DDL columns of a live table; unlimited text is STRING."""
    cols = []
    for f in spec.fields:
        if f.kind == "string":
            cols.append((f.name, f"VARCHAR({f.max_len})" if f.max_len else "STRING"))
        else:
            cols.append((f.name, _DDL_KIND[f.kind]))
    cols.append(("ingested_at", "TIMESTAMP_NTZ"))
    return tuple(cols)
