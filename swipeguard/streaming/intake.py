"""Stateless and bounded-state intake streams over the transaction topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipeguard.operators import parse
from swipeguard.sources import topic


def _trigger(available_now: bool, trigger_seconds: int) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}


def start_parsed(spark: SparkSession, topic_location: str, out_path: str, checkpoint: str,
                 fmt: str = "parquet", max_files_per_trigger: int | None = None,
                 available_now: bool = False, trigger_seconds: int = 1):
    """Parse and validate the topic continuously into a Parquet sink (repeats kept)."""
    messages = topic.read_topic_stream(spark, topic_location, fmt, max_files_per_trigger)
    valid = parse.parse_transactions(messages)
    return (valid.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**_trigger(available_now, trigger_seconds)).start(out_path))


def watermark_dedupe(valid: DataFrame, delay: str = "48 hours") -> DataFrame:
    """Deduplicate by transaction_id within a watermark on msg_time.

    State is bounded: an id is remembered only until the watermark passes it, and
    rows already behind the watermark are discarded. Use ``take_in`` of
    ``streaming.screening`` when every repeat must be dropped however late.
    """
    return valid.withWatermark("msg_time", delay).dropDuplicatesWithinWatermark(["transaction_id"])


def start_watermark_dedupe(spark: SparkSession, topic_location: str, out_path: str, checkpoint: str,
                           delay: str = "48 hours", fmt: str = "parquet",
                           max_files_per_trigger: int | None = None, available_now: bool = False,
                           trigger_seconds: int = 1):
    messages = topic.read_topic_stream(spark, topic_location, fmt, max_files_per_trigger)
    deduped = watermark_dedupe(parse.parse_transactions(messages), delay)
    return (deduped.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**_trigger(available_now, trigger_seconds)).start(out_path))
