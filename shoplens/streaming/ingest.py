"""Live ingestion: validated topic messages into insert-only keyed tables.

Each live table is fed by one streaming query with its own checkpoint. The query
keeps one state row per key, so a micro-batch touches the state of its own keys
only, however large the table is:

1. messages are validated; bad ones go to the reject table and claim no key;
2. the state of a key holds its earliest valid record (broker time, then
   partition, then offset) and the first and last micro-batch that brought one.
   A key is new when these two are the same;
3. the records of new keys, the rejects and the batch's counts are written into
   partitions named by query id and batch id, replacing those partitions only.
   A replayed batch starts from the same state and rewrites its own partitions,
   so it adds nothing; a restart resumes from the checkpoint.

A query with a new checkpoint has no state yet. It also leaves out keys that
batches of other queries stored, by one scan of their key column per batch.

Stored rows never change; ``ingested_at`` is one stamp per micro-batch.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.schemas import LiveSpec, live_schema
from shoplens.sources.versions import current
from shoplens.streaming.codec import validate

BATCH_COLUMN = "ingest_batch"

REJECT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField(BATCH_COLUMN, T.StringType()),
])

COUNT_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("accepted", T.LongType()),
    T.StructField("inserted", T.LongType()), T.StructField("rejected", T.LongType()),
    T.StructField(BATCH_COLUMN, T.StringType()),
])


@dataclass(frozen=True)
class LiveStore:
    """Folder layout of the live tables, their reject tables and per-batch counts."""

    root: str

    def table(self, spec: LiveSpec) -> str:
        return f"{self.root}/{spec.table}"

    def rejects(self, spec: LiveSpec) -> str:
        return f"{self.root}/rejects/{spec.feed}"

    def counts(self, spec: LiveSpec) -> str:
        return f"{self.root}/ingest_counts/{spec.feed}"


def table_schema(spec: LiveSpec) -> T.StructType:
    """Stored columns of a live table plus its ingest-batch partition column."""
    return T.StructType(live_schema(spec).fields + [T.StructField(BATCH_COLUMN, T.StringType())])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(current(spark, path))


def ensure_store(spark: SparkSession, store: LiveStore, spec: LiveSpec) -> None:
    """Create the feed's live, reject and count tables as empty folders if they are absent."""
    for path, schema in ((store.table(spec), table_schema(spec)), (store.rejects(spec), REJECT_SCHEMA),
                         (store.counts(spec), COUNT_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def read_live_table(spark: SparkSession, store: LiveStore, spec: LiveSpec) -> DataFrame:
    """Current contents of a live table, in its declared columns."""
    return _read(spark, store.table(spec), table_schema(spec)).select(*spec.columns)


def read_rejects(spark: SparkSession, store: LiveStore, spec: LiveSpec) -> DataFrame:
    """Rejected messages of a topic: position, raw text and the failed rule."""
    return _read(spark, store.rejects(spec), REJECT_SCHEMA).drop(BATCH_COLUMN)


def read_counts(spark: SparkSession, store: LiveStore, spec: LiveSpec) -> DataFrame:
    """Accepted, inserted and rejected messages per micro-batch of a topic."""
    return _read(spark, store.counts(spec), COUNT_SCHEMA)


def _replace_partition(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(current(df.sparkSession, path)))


def _earliest(valid: DataFrame, spec: LiveSpec, *extra: Column) -> DataFrame:
    """The earliest record ``r`` of each key; a ``min`` over a struct, so a hot key still combines map-side."""
    payload = [f.name for f in spec.fields]
    return valid.groupBy(F.col(spec.key).alias("key")).agg(
        F.min(F.struct("broker_timestamp", "partition", "offset", *payload)).alias("r"), *extra)


def _store(messages: DataFrame, first: DataFrame, spec: LiveSpec, store: LiveStore, batch_tag: str,
           ingested_at: dt.datetime, stored_by: Column | None) -> dict[str, int]:
    """Write one micro-batch; returns its accepted, inserted and rejected counts.

    ``messages`` has the position and reason of every message, and the text of bad ones.
    ``first`` has the earliest record of each key that may be new; keys in stored batches
    that meet ``stored_by`` are not. A replayed batch, known by its tag, keeps the arrival
    stamp of its stored rows. Counts are observed metrics of the writes, so they cost no
    extra pass.
    """
    spark = messages.sparkSession
    tally = Observation(f"tally_{spec.feed}_{batch_tag}")
    valid = F.col("reason").isNull()
    _replace_partition(
        messages.observe(tally, F.count_if(valid).alias("accepted"), F.count_if(~valid).alias("rejected"))
        .filter(~valid)
        .select("topic", "partition", "offset", "value", "reason")
        .withColumn(BATCH_COLUMN, F.lit(batch_tag)),
        store.rejects(spec))
    accepted, rejected = tally.get["accepted"], tally.get["rejected"]

    table = _read(spark, store.table(spec), table_schema(spec))
    stamp = table.filter(F.col(BATCH_COLUMN) == batch_tag).agg(F.min("ingested_at")).first()[0] or ingested_at
    rows = first.select(*[F.col(f"r.{f.name}").alias(f.name) for f in spec.fields])
    if stored_by is not None:
        stored = table.filter(stored_by).select(spec.key).join(rows.select(spec.key), spec.key, "left_semi")
        rows = rows.join(stored, spec.key, "left_anti")
    written = Observation(f"inserted_{spec.feed}_{batch_tag}")
    _replace_partition(
        rows.withColumn("ingested_at", F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz"))
        .withColumn(BATCH_COLUMN, F.lit(batch_tag))
        .observe(written, F.count(F.lit(1)).alias("rows")),
        store.table(spec))
    counts = {"accepted": accepted, "inserted": written.get["rows"], "rejected": rejected}
    _replace_partition(
        spark.createDataFrame([(spec.feed, *counts.values(), batch_tag)], COUNT_SCHEMA), store.counts(spec))
    return counts


def insert_batch(batch: DataFrame, spec: LiveSpec, store: LiveStore, batch_tag: str,
                 ingested_at: dt.datetime) -> dict[str, int]:
    """Store a batch of messages that comes from no stream; returns its accepted, inserted and rejected counts.

    Without a stream's state, the stored keys of all other batches are scanned.
    """
    ensure_store(batch.sparkSession, store, spec)
    checked = validate(batch.filter(F.col("topic") == spec.topic), spec).persist()
    try:
        first = _earliest(checked.filter(F.col("reason").isNull()), spec)
        return _store(checked, first, spec, store, batch_tag, ingested_at, F.col(BATCH_COLUMN) != batch_tag)
    finally:
        checked.unpersist()


def _shared(checked: DataFrame) -> DataFrame:
    """Checked messages in one shuffle that all who read them share, so that a micro-batch is checked once.

    Spark shares a shuffle only between equal plans. Each row therefore travels as a whole,
    where no reader's choice of columns and rows can reach below the shuffle.
    """
    whole = checked.select("partition", "offset", F.array(F.struct("*")).alias("_row")).repartition("partition", "offset")
    return whole.select(F.explode_outer("_row").alias("_row")).select("_row.*")


def _with_new_keys(messages: DataFrame, spec: LiveSpec) -> DataFrame:
    """Every checked message of a stream, and one row ``r`` for each key that its micro-batch is the first to bring.

    All messages of a micro-batch have the same current time, which Spark also restores
    when it repeats a batch.
    """
    checked = _shared(validate(messages, spec))
    valid = F.col("reason").isNull()
    seen = checked.filter(valid).withColumn("_seen", F.current_timestamp())
    new = (_earliest(seen, spec, F.min("_seen").alias("_first"), F.max("_seen").alias("_last"))
           .filter("_first = _last").select("r"))
    rows = checked.select("topic", "partition", "offset", "reason", F.when(~valid, F.col("value")).alias("value"))
    return rows.unionByName(new, allowMissingColumns=True)


def utc_now() -> dt.datetime:
    """Current UTC wall-clock time, zoneless."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def start_ingest(stream: DataFrame, spec: LiveSpec, store: LiveStore, checkpoint: str,
                 trigger: dict | None = None,
                 clock: Callable[[], dt.datetime] | None = None) -> StreamingQuery:
    """Start the streaming query that feeds one live table.

    ``stream`` has the broker columns (topic, partition, offset, timestamp,
    value). ``trigger`` is passed to ``DataStreamWriter.trigger``, for example
    ``{"availableNow": True}`` or ``{"processingTime": "5 seconds"}``; bound
    the records per micro-batch on the source. ``clock`` gives the stamp of
    each micro-batch (UTC wall-clock time by default).

    Batches are tagged with the query's id, which Spark keeps in the
    checkpoint: a restart reuses it, a new checkpoint gets a new one, so batch
    ids of different checkpoints never clash.
    """
    spark = stream.sparkSession
    ensure_store(spark, store, spec)
    now = clock or utc_now
    started = threading.Event()
    ident: dict[str, Any] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        started.wait()
        # The state may be updated once per micro-batch only, so its rows are kept for both writes.
        batch.persist()
        try:
            key = F.col("r").isNotNull()
            _store(batch.filter(~key), batch.filter(key), spec, store, f"{ident['id']}-{batch_id:012d}", now(), ident["others"])
        finally:
            batch.unpersist()

    query = (_with_new_keys(stream.filter(F.col("topic") == spec.topic), spec)
             .writeStream.queryName(f"ingest_{spec.feed}_{uuid.uuid4().hex[:8]}")
             .outputMode("update")
             .foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True}))
             .start())
    ident["id"] = query.id.replace("-", "")
    others = ~F.col(BATCH_COLUMN).startswith(ident["id"])
    stored = _read(spark, store.table(spec), table_schema(spec)).filter(others)
    ident["others"] = None if stored.isEmpty() else others
    started.set()
    return query


def ingest_counts(spark: SparkSession, store: LiveStore, specs: list[LiveSpec]) -> DataFrame:
    """Totals per feed: accepted and rejected messages over all batches, inserted = rows stored."""
    rows = []
    for spec in specs:
        sums = read_counts(spark, store, spec).agg(
            F.coalesce(F.sum("accepted"), F.lit(0)).alias("accepted"),
            F.coalesce(F.sum("rejected"), F.lit(0)).alias("rejected"))
        stored = read_live_table(spark, store, spec).select(F.count(F.lit(1))).scalar()
        rows.append(sums.select(F.lit(spec.feed).alias("feed"), F.col("accepted").cast("long"),
                                stored.alias("inserted"), F.col("rejected").cast("long")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
