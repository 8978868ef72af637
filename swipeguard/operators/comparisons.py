"""What a change of rule or of order would do to verdicts, and purchases no one could have made in person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipeguard.functions.rules import DEFAULT_ZIP_GAP_THRESHOLD, in_store
from swipeguard.functions.values import zip_number


def verdict_changes(now: DataFrame, new: DataFrame) -> DataFrame:
    """Count purchases by their verdict in two screenings of the same input.

    ``now`` has transaction_id, user_id, amount and alerted; ``new`` needs only
    transaction_id and alerted.
    """
    pairs = now.withColumnRenamed("alerted", "alerted_now").join(
        new.select("transaction_id", F.col("alerted").alias("alerted_new")), on="transaction_id")
    return pairs.groupBy("alerted_now", "alerted_new").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_distinct("user_id").alias("accounts"),
        F.sum("amount").cast("decimal(38,2)").alias("amount_total"))


def impossible_trips(purchases: DataFrame, window_seconds: int = 3600,
                     threshold: int = DEFAULT_ZIP_GAP_THRESHOLD) -> DataFrame:
    """In-store purchases made soon after the account's previous one in a far-away store.

    Rows without a numeric store zip don't count. Only purchases at most a window
    apart matter, so each account's time is cut into slots of one window, and a row
    also takes part in the next slot as a possible predecessor. Thus a busy account
    is spread over many tasks.
    """
    span = window_seconds * 1_000_000
    micros = F.unix_micros("time_stamp")
    rows = purchases.where(in_store(F.col("is_local"))).select(
        "transaction_id", "user_id", "alerted", micros.alias("_at"), zip_number(F.col("local_zipcode")).alias("_zip"),
    ).where(F.col("_zip").isNotNull())
    own_slot = F.floor(F.col("_at") / F.lit(span))
    slotted = rows.withColumn("_later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("_slot", own_slot + F.col("_later"))
    order = Window.partitionBy("user_id", "_slot").orderBy("_at", "transaction_id")
    before = F.lag(F.struct("transaction_id", "_at", "_zip")).over(order)
    elapsed, gap = F.col("_at") - F.col("_before._at"), F.abs(F.col("_zip") - F.col("_before._zip"))
    return slotted.withColumn("_before", before).where(
        (F.col("_later") == 0) & (elapsed <= span) & (gap > threshold)).select(
        "transaction_id", "user_id", F.col("_before.transaction_id").alias("previous_id"),
        F.floor(elapsed / F.lit(1_000_000)).alias("seconds_apart"), gap.alias("zip_gap"), "alerted")
