"""The transaction topic as a stream or a table, and publishing keyed messages to it.

Every reader returns the same five columns: ``msg_partition``, ``msg_offset``,
``msg_time``, ``msg_key`` and ``value`` (the message text). A Kafka topic is read
with the built-in Kafka source; a folder of delivered messages (Parquet files with
those columns, or JSON lines) is read with the file source, oldest file first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.schemas import CUSTOMER_LINE_SCHEMA, TOPIC_SCHEMA
from swipeguard.session import use_utc


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def _dealt_out(rows: DataFrame) -> DataFrame:
    """Deal each micro-batch to all cores: a large delivered file is often a single split, which one task would parse alone."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def read_topic_stream(spark: SparkSession, location: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Stream the topic: ``fmt`` is ``kafka`` (``location`` = topic name) or a file format."""
    use_utc(spark)
    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", location)
        for k, v in opts.items():
            reader = reader.option(k, v)
        return _from_kafka(reader.load())
    reader = spark.readStream.schema(TOPIC_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in opts.items():
        reader = reader.option(k, v)
    return _dealt_out(reader.load(location))


def read_customer_line_stream(spark: SparkSession, location: str, fmt: str = "parquet",
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream customer-line files as they land in a folder, oldest first."""
    use_utc(spark)
    reader = spark.readStream.schema(CUSTOMER_LINE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _dealt_out(reader.load(location))


def write_messages(messages: DataFrame, location: str, fmt: str = "json", options: dict | None = None) -> None:
    """Publish keyed messages (``key``, ``value``): to a Kafka topic or as files in a folder."""
    if fmt == "kafka":
        writer = messages.select("key", "value").write.format("kafka").option("topic", location)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    messages.write.mode("overwrite").format(fmt).save(location)
