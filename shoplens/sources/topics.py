"""Topic sources and sinks with one set of broker columns.

Both the Kafka source and the offline file stand-in yield topic, partition,
offset, timestamp (broker time, zoneless) and value (bytes), so everything
downstream is the same for either.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import TOPIC_MESSAGES
from shoplens.session import file_system

BROKER_COLUMNS = [f.name for f in TOPIC_MESSAGES.fields]
# More messages of a micro-batch than this are dealt to several files.
FILE_MESSAGES = 50_000


def read_topic_files(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream broker records landed as Parquet files in a folder.

    New files are picked up as they arrive; ``max_files_per_trigger`` bounds a
    micro-batch.
    """
    reader = (spark.readStream.schema(TOPIC_MESSAGES).option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def cut_messages(messages: DataFrame, folder: str, most: int, least_batches: int = 1, file_messages: int = FILE_MESSAGES) -> int:
    """Write kept messages to a new folder, to be replayed by ``read_topic_files``; how many files make a micro-batch.

    A micro-batch has up to ``most`` messages, in several files if it has more than
    ``file_messages``, as each file is read by one task. Files follow each other in broker
    order: by time, then partition, then offset. A file stream takes files by their time
    stamps, so these are set in that order once all files are written.
    """
    spark, order = messages.sparkSession, ("timestamp", "partition", "offset")
    count = messages.count()
    batches = max(least_batches, -(-count // most))
    files = min(most, max(1, -(-count // (batches * file_messages))))
    (messages.repartitionByRange(batches * files, *order).sortWithinPartitions(*order)
     .write.option("maxRecordsPerFile", most // files).parquet(folder))
    fs, path = file_system(spark, folder)
    names = sorted(f.getPath().toString() for f in fs.listStatus(path) if f.getPath().getName().endswith(".parquet"))
    last = int(time.time())
    for age, name in enumerate(reversed(names)):
        fs.setTimes(file_system(spark, name)[1], 1000 * (last - age), -1)
    return files


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str],
               starting_offsets: str = "latest", max_offsets_per_trigger: int | None = 20_000,
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to Kafka topics; progress lives in the query's checkpoint.

    ``starting_offsets`` applies only to a new checkpoint. Needs the
    spark-sql-kafka package on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select("topic", "partition", "offset", utc_wall_clock("timestamp").alias("timestamp"),
                                "value")


def utc_wall_clock(col: str) -> Column:
    """A broker time (an instant) as zoneless UTC wall-clock time.

    The cast gives the wall clock of the session time zone, which is then
    moved to UTC; exact except for the repeated hour when a session zone with
    daylight saving falls back. A UTC session has no such hour.
    """
    spark = SparkSession.getActiveSession()
    zone = spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"
    local = F.col(col).cast("timestamp_ntz")
    return local if zone in ("UTC", "Z", "GMT") else F.convert_timezone(F.lit(zone), F.lit("UTC"), local)


def write_kafka(messages: DataFrame, bootstrap_servers: str, options: dict[str, str] | None = None) -> None:
    """Publish (topic, value) rows as unkeyed Kafka records."""
    writer = (messages.select("topic", F.col("value").cast("binary").alias("value"))
              .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
