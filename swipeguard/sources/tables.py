"""Reading the named tables of a folder.

A folder holds one Parquet dataset per table (``<root>/<name>.parquet``). Reads
are lazy and declare only the columns a job uses, so Catalyst prunes the scan and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipeguard.session import use_utc

CUSTOMER_LINES = "customer_lines"
ACCOUNTS = "accounts"
LEDGER = "ledger"
TRANSACTION_MESSAGES = "transaction_messages"
ACCOUNT_EDITS = "account_edits"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read one table, optionally projecting ``columns`` (kept in the given order)."""
    use_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


def messages(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, TRANSACTION_MESSAGES))


def customer_lines(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, CUSTOMER_LINES))


def accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ACCOUNTS)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LEDGER)


def backlog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "backlog_purchases")


def customer_master(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_master")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy parsing when the scan has few splits.

    A folder of large files already yields one split per block and is left alone;
    a single small file (one row group, one task) is redistributed round-robin so
    the JSON parsing does not run on one core.
    """
    if df.isStreaming:
        return df
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    if splits * 2 <= target:
        return df.repartition(target)
    return df
