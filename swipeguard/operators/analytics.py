"""Aggregate views over the ledger, the topic and the customer file.

All of these are single aggregations with map-side partial aggregation, so a hot
account or category is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipeguard.functions.values import utc_day
from swipeguard.schemas import APPROVED, MONEY_SUM

QUANTILES = (0.25, 0.5, 0.75, 0.99)
# percentile_approx accuracy: relative rank error is 1/accuracy (here 0.01%).
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-user sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def money_total(col: str = "amount") -> F.Column:
    return F.sum(F.col(col)).cast(MONEY_SUM)


def reason_counts(rejects: DataFrame, *keys: str) -> DataFrame:
    return rejects.groupBy(*keys, "reason").agg(F.count(F.lit(1)).alias("rejects"))


def account_activity_summary(ledger: DataFrame) -> DataFrame:
    approved = F.col("alerted") == F.lit(APPROVED)
    return ledger.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(approved).alias("approved"),
        F.count_if(~F.coalesce(approved, F.lit(False))).alias("declined"),
        F.coalesce(F.sum(F.when(approved, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("approved_amount"),
        F.min("time_stamp").alias("first_time"),
        F.max("time_stamp").alias("last_time"),
    )


def alerts_by_category(ledger: DataFrame) -> DataFrame:
    counts = ledger.groupBy("category", "alerted").agg(
        F.count(F.lit(1)).alias("transactions"), money_total().alias("amount_total"))
    per_category = Window.partitionBy("category")
    return counts.withColumn(
        "share", F.col("transactions").cast("double") / F.sum("transactions").over(per_category))


def daily_verdict_counts(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(utc_day(F.col("time_stamp")).alias("day"), "alerted").agg(
        F.count(F.lit(1)).alias("transactions"), money_total().alias("amount_total"))


def verdict_counts(decided: DataFrame) -> DataFrame:
    return decided.groupBy("alerted").agg(
        F.count(F.lit(1)).alias("transactions"), money_total().alias("amount_total"))


def approx_amount_quantiles(ledger: DataFrame) -> DataFrame:
    q = F.percentile_approx("amount", list(QUANTILES), QUANTILE_ACCURACY)
    return ledger.groupBy("alerted").agg(q.alias("_q")).select(
        "alerted", *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
                     for i, name in enumerate(("p25", "p50", "p75", "p99"))])


def approx_daily_active_users(deduped: DataFrame) -> DataFrame:
    return deduped.groupBy(utc_day(F.col("time_stamp")).alias("day")).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("active_users"))


def busiest_accounts(deduped: DataFrame, k: int = 20) -> DataFrame:
    """The k accounts with the most purchases; ties at the boundary go to the lower id."""
    counts = deduped.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"), money_total().alias("amount_total"))
    return counts.orderBy(F.col("transactions").desc(), F.col("user_id").asc()).limit(k)


def late_arrivals(parsed: DataFrame, lag_seconds: int = 3600) -> DataFrame:
    lag_micros = F.unix_micros("msg_time") - F.unix_micros("time_stamp")
    return parsed.where(lag_micros > F.lit(lag_seconds * 1_000_000)).select(
        "msg_partition", "msg_offset", "transaction_id", "time_stamp", "msg_time",
        F.floor(lag_micros / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"))


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Message texts delivered more than once.

    Two passes so that the full texts of the (mostly unique) messages are never
    shuffled: a narrow aggregation over a 96-bit fingerprint finds candidate texts,
    then only the rows of those candidates are grouped by the exact text, so a
    fingerprint collision can never merge two different texts.
    """
    present = messages.where(F.col("value").isNotNull())
    fingerprinted = present.select(
        F.xxhash64("value").alias("_h1"), F.hash("value").alias("_h2"), "value", "msg_time")
    repeated = (fingerprinted.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("_h1", "_h2"))
    candidates = fingerprinted.join(repeated, on=["_h1", "_h2"], how="left_semi")
    return (candidates.groupBy("value").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("msg_time").alias("first_time"),
        F.max("msg_time").alias("last_time"))
        .where(F.col("deliveries") > 1))


CONTENT_FIELDS = (
    "user_id", "time_stamp", "credit_card_number", "amount", "is_local", "local_store_name",
    "local_address", "local_zipcode", "online_store_name", "billing_zipcode", "category",
    "description", "alerted",
)


def conflicting_transaction_ids(parsed: DataFrame) -> DataFrame:
    """Ids whose valid messages disagree in any field (nulls compare equal)."""
    content = F.struct(*[F.col(c) for c in CONTENT_FIELDS])
    return (parsed.groupBy("transaction_id").agg(
        F.count_distinct(content).alias("versions"),
        F.count(F.lit(1)).alias("messages"))
        .where(F.col("versions") > 1))


def ignored_customer_updates(parsed_customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Valid lines for known accounts whose narrow fields differ from the stored account."""
    acct = accounts.select("user_id", *[F.col(c).alias(f"_s_{c}") for c in
                                        ("zipcode", "credit_card_limit", "current_balance", "is_traveling")])
    joined = parsed_customers.select(
        "line_id", "user_id", "zipcode", "credit_card_limit", "current_balance", "is_traveling",
    ).join(acct, on="user_id", how="inner")
    names = sorted(("zipcode", "credit_card_limit", "current_balance", "is_traveling"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(n).eqNullSafe(F.col(f"_s_{n}")), F.lit(n)) for n in names]))
    return joined.select("line_id", "user_id", changed.alias("changed")).where(F.size("changed") > 0)


def merchant_decline_rates(ledger: DataFrame) -> DataFrame:
    """Per channel and merchant: purchases, declines and the decline rate.

    A merchant whose purchases are declined far more often than its peers points at
    a compromised terminal or a card-testing shop. The merchant is the store name
    for in-store purchases and the online store name otherwise.
    """
    local = F.coalesce(F.col("is_local") == F.lit("YES"), F.lit(False))
    approved = F.coalesce(F.col("alerted") == F.lit(APPROVED), F.lit(False))
    counts = ledger.groupBy(
        F.when(local, F.lit("in_store")).otherwise(F.lit("online")).alias("channel"),
        F.when(local, F.col("local_store_name")).otherwise(F.col("online_store_name")).alias("merchant"),
    ).agg(F.count(F.lit(1)).alias("transactions"), F.count_if(~approved).alias("declined"))
    return counts.withColumn("decline_rate", F.col("declined").cast("double") / F.col("transactions"))
