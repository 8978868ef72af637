"""Continuous screening of the transaction topic with Structured Streaming.

The stream reuses the batch rules; what changes is who owns the state:

* **First arrival per transaction id**: each intake batch is parsed once, reduced to
  the earliest (msg_time, msg_partition, msg_offset) of every id and compared with the
  ids of all earlier batches, however long ago. The kept purchases themselves are the
  index: only their id column is read, and it is never shuffled for a batch of usual
  size. The kept message does not depend on how the feed is cut into batches.
* **Each account's balance** is kept in a keyed table beside the stream's progress:
  copied once from the account table, and from then on only the changed accounts are
  written. Within a batch an account's purchases are decided in arrival order by the
  same fold as in batch runs, so no task holds more than a running balance.

Every kept purchase leaves the stream with an ``outcome``: ``screened``,
``replayed`` (already in the stored ledger), ``unknown_user`` or ``zip_rejected``.
Progress and balances live in the checkpoint folder. A batch's outcomes appear as a
whole and only once, and its balances follow from them, so a restart neither loses nor
charges anything twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swipeguard.operators import parse
from swipeguard.operators.authorize import authorize
from swipeguard.operators.dedupe import dedupe_transactions, matching_keys, not_stored
from swipeguard.operators.screening import changed_accounts, with_zip_verdict
from swipeguard.plans import jobs
from swipeguard.schemas import ACCOUNT_COLUMNS, BAD_ZIPCODE, MONEY, SCREENED_COLUMNS, SCREENED_SCHEMA, TOPIC_SCHEMA
from swipeguard.sources import topic
from swipeguard.sources.store import Change, Snapshot, TableStore, exists, make_folder, write_once

ARRIVAL = ["msg_time", "msg_partition", "msg_offset"]

SCREENED = "screened"
REPLAYED = "replayed"
UNKNOWN_USER = "unknown_user"
ZIP_REJECTED = "zip_rejected"


def _parsed_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], "msg_partition int, msg_offset bigint, msg_time timestamp, "
                                      "msg_key string, value string")
    return parse.parse_transactions(empty).schema


def first_arrivals(valid: DataFrame, kept: DataFrame, stored_ledger: DataFrame | None = None) -> DataFrame:
    """The first message of each id that no earlier batch has ``kept``.

    Adds ``_stored``: the id is already in ``stored_ledger``, so it must not be charged.
    ``valid`` is read several times.
    """
    rows = valid.count()
    first = not_stored(dedupe_transactions(valid), matching_keys(kept, valid, "transaction_id", rows), "transaction_id")
    if stored_ledger is None:
        return first.withColumn("_stored", F.lit(False))
    stored = matching_keys(stored_ledger, valid, "transaction_id", rows).distinct()
    return (first.join(stored.withColumn("_stored", F.lit(True)), on="transaction_id", how="left")
            .withColumn("_stored", F.coalesce("_stored", F.lit(False))))


@dataclass
class ScreeningLocations:
    """Where the screening streams keep their checkpoints and write their sinks."""

    root: str

    @property
    def kept(self) -> str:
        """First arrivals per transaction id: the intake stage's output and the decision stage's input."""
        return f"{self.root}/kept"

    @property
    def outcomes(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoints"


def _kept_schema(spark: SparkSession) -> T.StructType:
    return T.StructType(_parsed_schema(spark).fields + [T.StructField("_stored", T.BooleanType())])


def _batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of all batch folders that are in place."""
    make_folder(spark, folder)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def read_kept(spark: SparkSession, loc: ScreeningLocations) -> DataFrame:
    """The first message of every transaction id so far."""
    return _batches(spark, loc.kept, _parsed_schema(spark))


def kept_stream(spark: SparkSession, loc: ScreeningLocations) -> DataFrame:
    """The same rows as the intake stage puts them in place."""
    make_folder(spark, loc.kept)
    return spark.readStream.schema(_kept_schema(spark)).option("recursiveFileLookup", "true").parquet(loc.kept)


def read_rejects(spark: SparkSession, loc: ScreeningLocations) -> DataFrame:
    """All rejected messages so far, with their reasons."""
    return _batches(spark, loc.rejects, parse.transaction_rejects(spark.createDataFrame([], TOPIC_SCHEMA)).schema)


def take_in(batch: DataFrame, batch_id: int, loc: ScreeningLocations, stored_ledger: DataFrame | None = None) -> None:
    """Parse one batch of messages once; put its rejects and its first arrivals in place, each as a whole.

    The first arrivals come last and mark the batch as done, so a repeated batch does nothing.
    """
    spark, name = batch.sparkSession, f"{batch_id:012d}"
    if exists(spark, f"{loc.kept}/{name}"):
        return
    # Of valid messages only the fields are used again, so their texts are not held.
    text = F.when(F.col("reason").isNotNull(), F.col("value"))
    classified = parse.classify_messages(batch).withColumn("value", text).persist()
    try:
        write_once(parse.rejected_messages(classified), f"{loc.rejects}/{name}")
        kept = first_arrivals(parse.valid_transactions(classified), read_kept(spark, loc), stored_ledger)
        write_once(kept.select(_kept_schema(spark).names), f"{loc.kept}/{name}")
    finally:
        classified.unpersist()


OUTCOME_SCHEMA = T.StructType([*SCREENED_SCHEMA.fields, T.StructField("user_seq", T.LongType()), T.StructField("batch_id", T.LongType()),
                               *(TOPIC_SCHEMA[c] for c in ARRIVAL), T.StructField("outcome", T.StringType())])


def open_balances(spark: SparkSession, loc: ScreeningLocations, accounts: DataFrame) -> TableStore:
    """The accounts as the stream has left them; a new stream starts from a copy of ``accounts``."""
    store = TableStore(spark, f"{loc.checkpoint}/accounts", keys={jobs.ACCOUNTS: "user_id"})
    if store.latest() is None:
        store.seed({jobs.ACCOUNTS: store.write(accounts.select(*ACCOUNT_COLUMNS), jobs.ACCOUNTS, 0)})
    return store


def outcomes_of(kept: DataFrame, accounts: DataFrame, batch_id: int) -> DataFrame:
    """The outcome of every kept purchase; those to be screened are decided in order of arrival.

    All purchases pass through one fold, so they are read and arranged once. Those that
    are not to be screened carry their outcome as a verdict, which leaves balances alone.
    """
    joined = kept.withColumnRenamed("alerted", "_sent").join(accounts.withColumn("_known", F.lit(True)), on="user_id", how="left")
    unknown = F.col("_known").isNull()
    judged = with_zip_verdict(joined).withColumn(
        "outcome", F.when(F.col("_stored"), REPLAYED).when(unknown, UNKNOWN_USER)
        .when(F.col("early") == BAD_ZIPCODE, ZIP_REJECTED).otherwise(SCREENED))
    screened = F.col("outcome") == SCREENED
    # Without an account there is no money to follow, and zero keeps the fold from looking at each purchase.
    money = {c: F.when(unknown, F.lit(0).cast(MONEY)).otherwise(F.col(c)) for c in ("credit_card_limit", "current_balance")}
    decided = authorize(judged.withColumns({"early": F.when(screened, F.col("early")).otherwise(F.col("outcome")), **money}),
                        order=ARRIVAL, columns=[*(c for c in OUTCOME_SCHEMA.names if c in judged.columns), "_sent"])
    return decided.withColumns({
        "alerted": F.when(screened, F.col("alerted")).otherwise(F.col("_sent")),
        "balance_after": F.when(screened, F.col("balance_after")), "user_seq": F.when(screened, F.col("user_seq")),
        "batch_id": F.lit(batch_id).cast("long")}).select(*OUTCOME_SCHEMA.names)


def decide(kept: DataFrame, batch_id: int, loc: ScreeningLocations, store: TableStore) -> None:
    """Put the outcomes of one batch of kept purchases in place, then the balances that follow from them.

    A repeated batch finds its outcomes and does only what is missing.
    """
    target = f"{loc.outcomes}/{batch_id:012d}"
    if not exists(kept.sparkSession, target):
        write_once(outcomes_of(kept, store.read(jobs.ACCOUNTS), batch_id), target)
    rows = kept.sparkSession.read.schema(OUTCOME_SCHEMA).parquet(target).where(F.col("outcome") == SCREENED)

    def settle(base: Snapshot) -> Change:
        accounts = store.read(jobs.ACCOUNTS, base)
        changed = changed_accounts(accounts, jobs.closing_from_ledger_rows(rows, accounts))
        return Change(changed={jobs.ACCOUNTS: store.write_changes(changed, jobs.ACCOUNTS, base.version + 1)})

    store.apply(settle, ("decisions", batch_id))
    jobs.tidy(store)


def _trigger(available_now: bool, trigger_seconds: int) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}


def start_intake(spark: SparkSession, topic_location: str, loc: ScreeningLocations, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, available_now: bool = False,
                 trigger_seconds: int = 1, topic_options: dict | None = None,
                 stored_ledger: DataFrame | None = None):
    """Start the intake stage: parse, quarantine rejects, keep the first arrival per id."""
    messages = topic.read_topic_stream(spark, topic_location, fmt, max_files_per_trigger, topic_options)
    return (messages.writeStream.foreachBatch(lambda batch, batch_id: take_in(batch, batch_id, loc, stored_ledger))
            .option("checkpointLocation", f"{loc.checkpoint}/intake").trigger(**_trigger(available_now, trigger_seconds)).start())


def start_decisions(spark: SparkSession, loc: ScreeningLocations, accounts: DataFrame,
                    available_now: bool = False, trigger_seconds: int = 1):
    """Start the decision stage over the intake stage's committed output.

    It takes whole intake batches, so that an account's purchases stay in order.
    """
    store = open_balances(spark, loc, accounts)
    return (kept_stream(spark, loc).writeStream.foreachBatch(lambda batch, batch_id: decide(batch, batch_id, loc, store))
            .option("checkpointLocation", f"{loc.checkpoint}/decisions").trigger(**_trigger(available_now, trigger_seconds)).start())


def start_screening(spark: SparkSession, topic_location: str, accounts: DataFrame, ledger: DataFrame | None,
                    out_root: str, fmt: str = "parquet", max_files_per_trigger: int | None = None,
                    available_now: bool = False, trigger_seconds: int = 1, topic_options: dict | None = None):
    """Run the whole screening stream; returns (locations, [intake, decisions]).

    Continuous mode starts both queries at once. With ``available_now`` the
    stages run one after the other over everything delivered so far, which is how
    a scheduled catch-up run (or a test) drives the stream to completion.
    """
    loc = ScreeningLocations(out_root.rstrip("/"))
    intake = start_intake(spark, topic_location, loc, fmt, max_files_per_trigger, available_now,
                          trigger_seconds, topic_options, stored_ledger=ledger)
    if available_now:
        intake.awaitTermination()
    decisions = start_decisions(spark, loc, accounts, available_now, trigger_seconds)
    if available_now:
        decisions.awaitTermination()
    return loc, [intake, decisions]


def read_outcomes(spark: SparkSession, loc: ScreeningLocations, outcome: str = SCREENED) -> DataFrame:
    """The rows of one outcome (unfinished batches are ignored)."""
    return _batches(spark, loc.outcomes, OUTCOME_SCHEMA).where(F.col("outcome") == F.lit(outcome))


def outcome_stream(spark: SparkSession, loc: ScreeningLocations, outcome: str = SCREENED) -> DataFrame:
    """The rows of one outcome as they are decided."""
    make_folder(spark, loc.outcomes)
    rows = spark.readStream.schema(OUTCOME_SCHEMA).option("recursiveFileLookup", "true").parquet(loc.outcomes)
    return rows.where(F.col("outcome") == F.lit(outcome))


def screened_ledger_rows(spark: SparkSession, loc: ScreeningLocations) -> DataFrame:
    return read_outcomes(spark, loc, SCREENED).select(*SCREENED_COLUMNS)


def closing_balances(spark: SparkSession, loc: ScreeningLocations, accounts: DataFrame) -> DataFrame:
    """Per screened account: balance after its last decision, total after its last approval."""
    return jobs.closing_from_ledger_rows(read_outcomes(spark, loc, SCREENED), accounts, F.struct("batch_id", "user_seq"))


def batch_counts(spark: SparkSession, loc: ScreeningLocations) -> DataFrame:
    """(batch_id, screened): the rows given a verdict in each micro-batch that decided any purchase, since the stream began."""
    return _batches(spark, loc.outcomes, OUTCOME_SCHEMA).groupBy("batch_id").agg(F.count_if(F.col("outcome") == F.lit(SCREENED)).alias("screened"))
