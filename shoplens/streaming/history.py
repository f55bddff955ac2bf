"""How live orders move through their statuses.

A stream logs the status that each valid message carries, once, through a file sink that
knows which files are complete. The periods follow from the log, so a later message
closes the period before it, wherever its place in broker order is, and the size of
micro-batches, restarts and replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.schemas import LiveSpec
from shoplens.streaming.codec import validate

LOG = "key string, status string, broker_timestamp timestamp_ntz, partition int, offset bigint"
ORDER = ("broker_timestamp", "partition", "offset")


def start_status_log(stream: DataFrame, spec: LiveSpec, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Log key, status and position of every valid message of a topic; a restart goes on from the checkpoint."""
    checked = validate(stream.filter(F.col("topic") == spec.topic), spec).filter(F.col("reason").isNull())
    return (checked.select(F.col(spec.key).alias("key"), "status", *ORDER)
            .writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_status_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOG).parquet(path)


def status_periods(log: DataFrame) -> DataFrame:
    """(key, version, status, valid_from, valid_to): one row per unbroken run of messages with the same status.

    Unchanged statuses go within each hour first. A key with very many messages is so
    spread over tasks, and only its changes are put in order together.
    """

    def changes(rows: DataFrame, *keys: str) -> DataFrame:
        before = F.lag(F.struct("status")).over(Window.partitionBy(*keys).orderBy(*ORDER))
        return (rows.withColumn("before", before)
                .filter(F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status"))).drop("before"))

    hourly = log.withColumn("hour", F.window("broker_timestamp", "1 hour")["start"])
    order = Window.partitionBy("key").orderBy(*ORDER)
    return changes(changes(hourly, "key", "hour"), "key").select(
        "key", F.row_number().over(order).alias("version"), "status", F.col("broker_timestamp").alias("valid_from"),
        F.lead("broker_timestamp").over(order).alias("valid_to"))
