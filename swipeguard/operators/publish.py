"""Ledger rows to keyed messages in the topic's wire format.

The value is a JSON object with all 14 keys, none omitted: ids as digit strings,
the purchase time as ``yyyyMMdd HHmmss`` in UTC, the amount as a JSON number and
nulls as JSON null, so that parsing it back yields the original row. Messages are
keyed by account so that one account's purchases land in one topic partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeguard.functions.values import wire_time
from swipeguard.schemas import TRANSACTION_KEYS


def wire_value(df: DataFrame) -> F.Column:
    fields = []
    for k in TRANSACTION_KEYS:
        if k in ("transaction_id", "user_id"):
            fields.append(F.col(k).cast("string").alias(k))
        elif k == "time_stamp":
            fields.append(wire_time(F.col(k)).alias(k))
        else:
            fields.append(F.col(k).alias(k))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def to_messages(ledger: DataFrame) -> DataFrame:
    """One keyed message per ledger row: transaction_id, key (user id text) and value."""
    return ledger.select(
        "transaction_id",
        F.col("user_id").cast("string").alias("key"),
        wire_value(ledger).alias("value"),
    )
