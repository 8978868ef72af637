"""The customer load: first record per user, inserted only for users not yet known.

A stored account always wins, so a reload never resets a balance; later lines for
the same user, repeated or changed, are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipeguard.operators.dedupe import dedupe_customers, first_per_key
from swipeguard.schemas import ACCOUNT_COLUMNS, CUSTOMER_KEYS, MONEY


def first_customer_records(parsed_customers: DataFrame) -> DataFrame:
    """One record per user_id: the lowest line_id, with the 11 customer fields."""
    return dedupe_customers(parsed_customers).select("user_id", "line_id", *CUSTOMER_KEYS[1:])


def new_customers(parsed_customers: DataFrame, known_users: DataFrame, order=("line_id",),
                  columns=CUSTOMER_KEYS) -> DataFrame:
    """Customer-master rows a load inserts: first per user, in ``order`` of the lines, and not in ``known_users``."""
    first = first_per_key(parsed_customers, "user_id", order)
    return first.join(known_users.select("user_id"), on="user_id", how="left_anti").select(*columns)


def account_seed(new_customer_rows: DataFrame) -> DataFrame:
    """Narrow account rows for newly loaded customers, total_purchase starting at zero."""
    return new_customer_rows.select(
        "user_id", "zipcode", "credit_card_limit", "current_balance", "is_traveling",
        F.lit(0).cast(MONEY).alias("total_purchase"),
    ).select(*ACCOUNT_COLUMNS)


EDITED_FIELDS = ("zipcode", "credit_card_limit", "current_balance", "is_traveling")


def edited_accounts(accounts: DataFrame, edits: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """The accounts that edits change, each field as the last of its edits (by edit_time, then edit_id) that sets it leaves it.

    Null fields of an edit change nothing, and neither do edits of unknown users. A field
    keeps its value if one of the ``applied`` edits, which came in earlier, was requested later.
    """
    every = edits.withColumn("_new", F.lit(True))
    if applied is not None:
        every = every.unionByName(applied.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    last = every.groupBy("user_id").agg(F.max("_new").alias("_edited"), *[
        F.max_by(F.struct(F.col(c).alias("value"), "_new"), F.when(F.col(c).isNotNull(), F.struct("edit_time", "edit_id", "_new"))).alias(f"_{c}")
        for c in EDITED_FIELDS])
    joined = accounts.select(*ACCOUNT_COLUMNS).join(last.where("_edited"), on="user_id")
    edited = {c: F.when(F.col(f"_{c}._new"), F.col(f"_{c}.value")).otherwise(F.col(c)) for c in EDITED_FIELDS}
    same = F.struct(*[v.alias(c) for c, v in edited.items()]).eqNullSafe(F.struct(*EDITED_FIELDS))
    return joined.where(~same).select(*[edited[c].alias(c) if c in edited else c for c in ACCOUNT_COLUMNS])


def account_versions(accounts: DataFrame, edits: DataFrame) -> DataFrame:
    """Every state that edits have given each account, numbered from the state in ``accounts``, with the time it held.

    An account's edits with the same edit_time are one change, and a change that leaves
    all fields as they were makes no version. Edits of unknown users do nothing.
    """
    changes = edits.groupBy("user_id", F.col("edit_time").alias("valid_from")).agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col("edit_id"))).alias(c) for c in EDITED_FIELDS])
    known = changes.join(accounts.select("user_id"), on="user_id", how="left_semi")
    states = accounts.select(*ACCOUNT_COLUMNS).unionByName(known, allowMissingColumns=True)
    in_order = Window.partitionBy("user_id").orderBy(F.col("valid_from").asc_nulls_first())
    filled = states.select("user_id", "valid_from", *[
        F.last(c, ignorenulls=True).over(in_order).alias(c) for c in (*EDITED_FIELDS, "total_purchase")])
    state = F.struct(*EDITED_FIELDS)
    changed = filled.withColumn("_before", F.lag(state).over(in_order)).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state))
    return changed.select(
        "user_id", F.row_number().over(in_order).alias("version"), "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
        *[c for c in ACCOUNT_COLUMNS if c != "user_id"])


def loaded_customer_count(classified_lines: DataFrame) -> DataFrame:
    valid = F.col("reason").isNull()
    return classified_lines.agg(
        F.count_if(valid).alias("valid_lines"),
        F.count_if(~valid).alias("rejected_lines"),
        F.count_distinct(F.when(valid, F.col("user_id"))).alias("distinct_users"),
    )
