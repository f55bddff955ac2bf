"""Raw landing of every topic message in the lake, by topic and day.

The Parquet file sink commits each micro-batch's files in its own log, so a
reader of the folder sees every message exactly once, even after a restart or
a replayed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.versions import current

LANDED = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()), T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()), T.StructField("landing_date", T.DateType()),
])


def start_landing(stream: DataFrame, path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Land raw messages under path/topic=.../landing_date=..., value as UTF-8 text."""
    rows = stream.select(
        "topic", "partition", "offset", "timestamp",
        F.col("value").cast("string").alias("value"),
        F.to_date("timestamp").alias("landing_date"))
    return (rows.writeStream.format("parquet")
            .partitionBy("topic", "landing_date")
            .option("path", path)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed messages: topic, partition, offset, timestamp, value, landing_date."""
    return (spark.read.schema(LANDED).parquet(current(spark, path))
            .select("topic", "partition", "offset", "timestamp", "value", "landing_date"))
