"""First-wins deduplication by key.

The rank-1 filter below is planned by Spark as a local ``WindowGroupLimit`` before
the shuffle and a final one after it, so repeated keys are already thinned on the
map side and the exchange carries at most one row per key and input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Arrival order of a topic message: broker time, then partition, then offset.
ARRIVAL_ORDER = ("msg_time", "msg_partition", "msg_offset")


def first_per_key(df: DataFrame, keys, order) -> DataFrame:
    """Keep, for each key, the row that sorts first by ``order`` (a total order)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_cols = [c if isinstance(c, Column) else F.col(c).asc() for c in order]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedupe_transactions(parsed: DataFrame) -> DataFrame:
    """One row per transaction_id: the first message to arrive wins."""
    return first_per_key(parsed, "transaction_id", ARRIVAL_ORDER)


def dedupe_customers(parsed_customers: DataFrame) -> DataFrame:
    """One row per user_id: the first line of the delivery (lowest line_id) wins."""
    return first_per_key(parsed_customers, "user_id", ["line_id"])


def not_stored(new: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of ``new`` whose key is not in ``stored`` (a stored row always wins)."""
    return new.join(stored.select(key), on=key, how="left_anti")


# Keys are sent to every task up to this number (8 bytes each); beyond it both sides are shuffled.
BROADCAST_KEYS = 1_000_000


def matching_keys(stored: DataFrame, new: DataFrame, key: str, new_rows: int) -> DataFrame:
    """The keys in ``stored`` that ``new``, of ``new_rows`` rows, holds too.

    For a new batch of usual size, only the key column of ``stored`` is read, and it
    stays where it is however large it has grown.
    """
    keys = new.select(key).distinct()
    return stored.select(key).join(F.broadcast(keys) if new_rows <= BROADCAST_KEYS else keys, on=key, how="left_semi")
