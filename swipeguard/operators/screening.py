"""From deduplicated purchases to verdicts, closing balances and the new account table.

A purchase is *screenable* when its id is not already in the ledger (a stored row
always wins, so a resent purchase is never charged twice) and its account exists.
Purchases of unknown users are never screened; in-store purchases whose home zip
is not numeric cannot be compared and are set aside with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeguard.functions.rules import (
    DEFAULT_ZIP_GAP_THRESHOLD,
    in_store,
    zip_verdict,
)
from swipeguard.functions.values import zip_gap
from swipeguard.operators.authorize import BATCH_ORDER, authorize
from swipeguard.operators.dedupe import not_stored
from swipeguard.schemas import ACCOUNT_COLUMNS, BAD_ZIPCODE, SCREENED_COLUMNS


def new_transactions(deduped: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Deduplicated purchases whose id the ledger does not hold yet (all of them without a ledger)."""
    if ledger is None:
        return deduped
    return not_stored(deduped, ledger, "transaction_id")


def screenable(deduped: DataFrame, accounts: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """New purchases joined to their account (inner: unknown users drop out).

    Adds the account's zipcode, credit_card_limit, current_balance, is_traveling and
    total_purchase beside the purchase columns.
    """
    acct = accounts.select(*ACCOUNT_COLUMNS)
    return new_transactions(deduped, ledger).join(acct, on="user_id", how="inner")


def unknown_user_transactions(deduped: DataFrame, accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """New purchases whose user has no account; they are never screened."""
    return new_transactions(deduped, ledger).join(accounts.select("user_id"), on="user_id", how="left_anti")


def with_zip_verdict(enriched: DataFrame, threshold: int = DEFAULT_ZIP_GAP_THRESHOLD) -> DataFrame:
    """Add ``early``: remote local, wrong billing, bad_zipcode or null."""
    return enriched.withColumn("early", zip_verdict(
        F.col("is_local"), F.col("zipcode"), F.col("local_zipcode"), F.col("billing_zipcode"),
        F.col("is_traveling"), threshold))


def with_zip_gap(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("zip_gap", zip_gap(F.col("zipcode"), F.col("local_zipcode")))


def in_store_rows(enriched: DataFrame) -> DataFrame:
    return enriched.where(in_store(F.col("is_local")))


@dataclass
class Screening:
    """The results of one screening pass, all lazily defined DataFrames.

    ``decided`` has one row per screened purchase: its transaction columns, the
    account state it was decided against, ``alerted``, ``balance_after`` and
    ``approved``. ``zip_rejects`` holds the in-store purchases set aside because
    the home zip is not numeric.
    """

    decided: DataFrame
    zip_rejects: DataFrame
    order: tuple

    def ledger_rows(self) -> DataFrame:
        """New ledger rows: the 14 ledger columns with the verdict, plus balance_after."""
        return self.decided.select(*SCREENED_COLUMNS)

    def verdicts(self) -> DataFrame:
        return self.decided.select("transaction_id", "user_id", "alerted", "balance_after")

    def closing_accounts(self) -> DataFrame:
        """Closing balance (last row) and total (last approved row, else stored) per account.

        Ordered by the fold's per-account sequence number, a plain long, so the
        aggregation is hash-based with map-side partial aggregation.
        """
        return self.decided.groupBy("user_id").agg(
            F.max_by("balance_after", "user_seq").alias("current_balance"),
            F.coalesce(F.max_by("total_after", "user_seq"),
                       F.max("total_purchase")).alias("total_purchase"),
        )


def screen(deduped: DataFrame, accounts: DataFrame, ledger: DataFrame | None, order=BATCH_ORDER,
           threshold: int = DEFAULT_ZIP_GAP_THRESHOLD, partitions: int | None = None,
           columns: list[str] | None = None) -> Screening:
    """Screen deduplicated purchases against accounts, skipping ids already in the ledger.

    The rows to decide are written once to the checkpoint folder, arranged so that an
    account with a large share of all purchases is folded in parallel segments (see
    ``operators.authorize``). ``columns`` limits the purchase and account columns of
    ``decided`` to those that the caller needs.
    """
    enriched = with_zip_verdict(screenable(deduped, accounts, ledger), threshold)
    zip_rejects = enriched.where(F.col("early") == F.lit(BAD_ZIPCODE))
    candidates = enriched.where(F.col("early").isNull() | (F.col("early") != F.lit(BAD_ZIPCODE)))
    decided = authorize(candidates.drop("alerted"), order=order, partitions=partitions, columns=columns)
    return Screening(decided=decided, zip_rejects=zip_rejects, order=tuple(order))


def updated_accounts(accounts: DataFrame, closing: DataFrame) -> DataFrame:
    """Every account row; screened accounts take their closing balance and total."""
    c = closing.select("user_id", F.col("current_balance").alias("_cb"), F.col("total_purchase").alias("_tp"))
    joined = accounts.select(*ACCOUNT_COLUMNS).join(c, on="user_id", how="left")
    return joined.select(
        "user_id", "zipcode", "credit_card_limit",
        F.coalesce("_cb", "current_balance").alias("current_balance"),
        "is_traveling",
        F.coalesce("_tp", "total_purchase").alias("total_purchase"),
    )


def changed_accounts(accounts: DataFrame, closing: DataFrame) -> DataFrame:
    """The accounts whose balance or total a run has changed, with their new values."""
    c = closing.select("user_id", F.col("current_balance").alias("_cb"), F.col("total_purchase").alias("_tp"))
    joined = accounts.select(*ACCOUNT_COLUMNS).join(c, on="user_id")
    same = F.col("_cb").eqNullSafe(F.col("current_balance")) & F.col("_tp").eqNullSafe(F.col("total_purchase"))
    return joined.where(~same).select("user_id", "zipcode", "credit_card_limit", F.col("_cb").alias("current_balance"),
                                      "is_traveling", F.col("_tp").alias("total_purchase"))
