"""Purchases in quick succession, as when a stolen card is tried out.

Purchases of one account that fall into the same slot of time, one ``gap`` long, are
less than a gap apart and so always belong together. Each slot is therefore reduced to
one *piece* (first and last time, number, sum) before anything is put in order. Pieces
of a slot add up, whenever their purchases come in, and an account has at most one
piece for each gap of time, however busy it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipeguard.schemas import MONEY_SUM

GAP_SECONDS = 1800
MINIMUM = 4


def pieces(purchases: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row for each account and slot of time in which it bought anything."""
    slot = F.floor(F.unix_micros("time_stamp") / F.lit(gap_seconds * 1_000_000)).alias("slot")
    return purchases.groupBy("user_id", slot).agg(
        F.min("time_stamp").alias("first_time"), F.max("time_stamp").alias("last_time"),
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast(MONEY_SUM).alias("amount_total"))


def _added(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy("user_id", *keys).agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        F.sum("transactions").alias("transactions"), F.sum("amount_total").cast(MONEY_SUM).alias("amount_total"))


def bursts(found: DataFrame, gap_seconds: int = GAP_SECONDS, minimum: int = MINIMUM) -> DataFrame:
    """Series of at least ``minimum`` purchases, each less than a gap after the one before, from ``pieces`` in any number of parts."""
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first_time") - F.unix_micros(F.lag("last_time").over(in_order))
    starts = _added(found, "slot").withColumn("_starts", F.when(pause < gap_seconds * 1_000_000, 0).otherwise(1))
    series = starts.withColumn("_series", F.sum("_starts").over(in_order))
    return _added(series, "_series").where(F.col("transactions") >= minimum).drop("_series")


def purchase_bursts(purchases: DataFrame, gap_seconds: int = GAP_SECONDS, minimum: int = MINIMUM) -> DataFrame:
    """The bursts among ``purchases`` (user_id, time_stamp, amount), each as long as possible."""
    return bursts(pieces(purchases, gap_seconds), gap_seconds, minimum)
