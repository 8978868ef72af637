"""Exporting the account table to a relational database and reading it back.

Uses Spark's built-in JDBC source and sink; the driver for the database must be on
the classpath. The export replaces the table's rows (truncate, then insert in
parallel batches from every partition); the read is split into ranges of user_id
so that executors read in parallel rather than through one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.schemas import ACCOUNT_COLUMNS

# Column types for the created table: exact money, text kept byte for byte.
ACCOUNT_COLUMN_TYPES = ("user_id BIGINT, zipcode VARCHAR(64), credit_card_limit DECIMAL(18,2), "
                        "current_balance DECIMAL(18,2), is_traveling VARCHAR(16), "
                        "total_purchase DECIMAL(18,2)")


def export_accounts(accounts: DataFrame, url: str, table: str, properties: dict | None = None,
                    batch_size: int = 10000) -> None:
    """Replace the rows of ``table`` with the account rows (one row per user_id)."""
    (accounts.select(*ACCOUNT_COLUMNS).write.format("jdbc")
     .option("url", url).option("dbtable", table)
     .option("createTableColumnTypes", ACCOUNT_COLUMN_TYPES)
     .option("truncate", "true").option("batchsize", str(batch_size))
     .options(**(properties or {}))
     .mode("overwrite").save())


def read_accounts(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                  partitions: int = 8) -> DataFrame:
    """Read the account table back, split into ``partitions`` user_id ranges."""
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    bounds = (reader.option("query", f"SELECT MIN(user_id) AS lo, MAX(user_id) AS hi FROM {table}")
              .load().collect()[0])
    if bounds["lo"] is None:
        return reader.option("dbtable", table).load().select(*ACCOUNT_COLUMNS)
    return (spark.read.format("jdbc").option("url", url).options(**(properties or {}))
            .option("dbtable", table).option("partitionColumn", "user_id")
            .option("lowerBound", str(bounds["lo"])).option("upperBound", str(int(bounds["hi"]) + 1))
            .option("numPartitions", str(partitions)).load()
            .select(*[F.col(c) for c in ACCOUNT_COLUMNS]))


def export_and_read_back(spark: SparkSession, accounts: DataFrame, url: str, table: str,
                         properties: dict | None = None) -> DataFrame:
    export_accounts(accounts, url, table, properties)
    return read_accounts(spark, url, table, properties)
