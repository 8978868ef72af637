"""Alerts about purchases in quick succession, kept right however late purchases arrive.

The stream follows the intake stage of ``streaming.screening``, which keeps the first
message of every transaction id. Each batch adds its pieces (see ``operators.bursts``) to
those of earlier batches, and compares the bursts of the accounts concerned before and
after. What differs is written as changes: new and grown bursts, and the withdrawal of
those that a late purchase has joined to an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.operators import bursts
from swipeguard.sources.store import exists, make_folder, write_once
from swipeguard.streaming import screening as S

PIECES = "user_id bigint, slot bigint, first_time timestamp, last_time timestamp, transactions bigint, amount_total decimal(38,2), batch_id bigint"
CHANGES = "user_id bigint, first_time timestamp, last_time timestamp, transactions bigint, amount_total decimal(38,2), batch_id bigint"


def _rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    make_folder(spark, folder)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def add_batch(purchases: DataFrame, batch_id: int, root: str, gap_seconds: int = bursts.GAP_SECONDS,
              minimum: int = bursts.MINIMUM) -> None:
    """Take in one batch of purchases, none of which an earlier batch held, and write the alerts that it changes.

    Both folders appear as a whole, the alerts last, so a repeated batch does only what is missing.
    """
    spark, name = purchases.sparkSession, f"{batch_id:012d}"
    if exists(spark, f"{root}/changes/{name}"):
        return
    batch = F.lit(batch_id).cast("long").alias("batch_id")
    if not exists(spark, f"{root}/pieces/{name}"):
        write_once(bursts.pieces(purchases, gap_seconds).select("*", batch).select(*_columns(PIECES)), f"{root}/pieces/{name}")
    users = spark.read.schema(PIECES).parquet(f"{root}/pieces/{name}").select("user_id").distinct()
    known = _rows(spark, f"{root}/pieces", PIECES).join(users, on="user_id", how="left_semi")
    before = bursts.bursts(known.where(F.col("batch_id") < batch_id), gap_seconds, minimum)
    after = bursts.bursts(known.where(F.col("batch_id") <= batch_id), gap_seconds, minimum)
    state = ["last_time", "transactions", "amount_total"]
    both = after.select("user_id", "first_time", F.struct(*state).alias("_now")).join(
        before.select("user_id", "first_time", F.struct(*state).alias("_then")), on=["user_id", "first_time"], how="full")
    changed = both.where(~F.col("_now").eqNullSafe(F.col("_then"))).select("user_id", "first_time", "_now.*", batch)
    write_once(changed.select(*_columns(CHANGES)), f"{root}/changes/{name}")


def start_burst_alerts(spark: SparkSession, loc: S.ScreeningLocations, root: str, gap_seconds: int = bursts.GAP_SECONDS,
                       minimum: int = bursts.MINIMUM, available_now: bool = False, trigger_seconds: int = 1):
    """Watch the purchases that the intake stage keeps; alerts and progress go to ``root``."""
    return (S.kept_stream(spark, loc).writeStream
            .foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, root, gap_seconds, minimum))
            .option("checkpointLocation", f"{root}/_checkpoint")
            .trigger(**S._trigger(available_now, trigger_seconds)).start())


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """All alerts as they were raised, replaced and withdrawn (``transactions`` is null) in each batch."""
    return _rows(spark, f"{root}/changes", CHANGES)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that stand: the latest state of every burst."""
    latest = read_changes(spark, root).groupBy("user_id", "first_time").agg(
        F.max_by(F.struct("last_time", "transactions", "amount_total"), "batch_id").alias("_last"))
    return latest.select("user_id", "first_time", "_last.*").where("transactions is not null")
