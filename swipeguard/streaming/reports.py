"""Live reports fed by the screening stream's committed output.

The decision sink is itself a file stream, so reports run as their own queries
downstream of it: a running count per verdict (a streaming aggregation whose state
is one row per verdict) and a board of the most recent declines (a top-k whose
state is the k rows of the board, merged with each micro-batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.operators import reports
from swipeguard.operators.screening import updated_accounts
from swipeguard.schemas import LEDGER_COLUMNS, MONEY_SUM
from swipeguard.streaming import screening as S


def _trigger(available_now: bool, trigger_seconds: int) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}


def start_verdict_counts(spark: SparkSession, loc: S.ScreeningLocations, out_path: str, checkpoint: str,
                         available_now: bool = False, trigger_seconds: int = 1):
    """Running count and amount per verdict; each batch overwrites the small result table."""
    counts = S.outcome_stream(spark, loc).groupBy("alerted").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast(MONEY_SUM).alias("amount_total"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(out_path)

    return (counts.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**_trigger(available_now, trigger_seconds)).start())


def start_recent_alerts_board(spark: SparkSession, loc: S.ScreeningLocations, stored_ledger: DataFrame,
                              accounts: DataFrame, board_root: str, checkpoint: str, k: int = reports.REPORT_ROWS,
                              available_now: bool = False, trigger_seconds: int = 1):
    """Keep the k declined purchases of known accounts with the highest id, merged batch by batch.

    Each batch writes a new board version named by its batch id, computed from the
    previous version and the batch, so a replayed batch rewrites the same board.
    """
    def board_path(batch_id: int) -> str:
        return f"{board_root}/batch={batch_id}"

    def merge(batch: DataFrame, batch_id: int) -> None:
        declined = reports.declined(batch.select(*LEDGER_COLUMNS))
        if batch_id == 0:
            previous = reports.declined(stored_ledger.select(*LEDGER_COLUMNS)).join(
                accounts.select("user_id"), on="user_id", how="left_semi")
        else:
            previous = spark.read.parquet(board_path(batch_id - 1))
        top = (previous.unionByName(declined).orderBy(F.col("transaction_id").desc()).limit(k))
        top.coalesce(1).write.mode("overwrite").parquet(board_path(batch_id))

    return (S.outcome_stream(spark, loc).writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint)
            .trigger(**_trigger(available_now, trigger_seconds)).start())


def accounts_after_stream(spark: SparkSession, loc: S.ScreeningLocations, accounts: DataFrame) -> DataFrame:
    """The account table with balances and totals of streamed accounts replaced by their closing state."""
    return updated_accounts(accounts, S.closing_balances(spark, loc, accounts))


def recent_alerts_after_stream(spark: SparkSession, loc: S.ScreeningLocations, stored_ledger: DataFrame,
                               accounts: DataFrame) -> DataFrame:
    """recent_alerts over the stored ledger plus streamed rows, against streamed balances."""
    ledger = stored_ledger.select(*LEDGER_COLUMNS).unionByName(
        S.screened_ledger_rows(spark, loc).select(*LEDGER_COLUMNS))
    return reports.recent_alerts(ledger, accounts_after_stream(spark, loc, accounts))
