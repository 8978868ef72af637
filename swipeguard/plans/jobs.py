"""The batch jobs that change tables: customer load and transaction screening.

Both jobs read the committed state of a ``TableStore``, write every output of a
run into folders of the next version, and commit all of them at once. A run that
dies before its commit leaves nothing visible; rerunning it on the same input
finds every id already stored and commits nothing new. Of the accounts, only those
that a run changes are written. If others commit while a run works, its result is
kept unless they changed what it has read; then it decides again on the new state.
Only counts are logged, never personal fields.

Each run parses its raw input exactly once: the classified rows are written to a
staging folder partitioned by outcome, which also cuts the lineage before the
shuffles, and both the quarantine and the valid rows are read back from there.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from swipeguard.operators import customers as customer_ops
from swipeguard.operators import parse, reports, screening
from swipeguard.operators.authorize import BATCH_ORDER
from swipeguard.operators.dedupe import dedupe_transactions, matching_keys, not_stored
from swipeguard.schemas import ACCOUNT_COLUMNS, ACCOUNT_EDIT_SCHEMA, CUSTOMER_KEYS, MONEY, PARSED_TRANSACTION_COLUMNS, SCREENED_COLUMNS
from swipeguard.session import scratch_path, use_utc
from swipeguard.sources import tables
from swipeguard.sources.raw_files import read_lines
from swipeguard.sources.store import Change, Snapshot, TableStore

log = logging.getLogger("swipeguard.jobs")

LEDGER = "ledger"
ACCOUNTS = "accounts"
CUSTOMERS = "customers"
MESSAGE_QUARANTINE = "message_rejects"
LINE_QUARANTINE = "customer_line_rejects"
SEEN_IDS = "seen_transactions"
ALERTS_BOARD = "recent_alerts"
ACCOUNT_EDITS = "account_edits"
UNKNOWN_EDITS = "unknown_account_edits"
UNEDITED_ACCOUNTS = "accounts_before_edits"
# Customers loaded from raw files are stored with the line they came from.
CUSTOMER_FILE_COLUMNS = ("user_id", "source_file", "line_number", *(c for c in CUSTOMER_KEYS if c != "user_id"))


@dataclass
class RunReport:
    version: int | None
    valid: int
    rejected: int
    written: int
    folder: str | None = None

    @property
    def committed(self) -> bool:
        return self.version is not None


def _stage(store: TableStore, classified: DataFrame, version: int, name: str):
    """Write classified rows once, split by outcome; return (valid, rejected, counts) read back.

    The valid and rejected counts are observed while the rows are written, so the
    report costs no further scan.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    staged = classified.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    seen = Observation(f"{name}_counts")
    observed = staged.withColumn("outcome", outcome).observe(
        seen, F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    back = store.stage(observed, name, version, "outcome")
    counts = seen.get
    return (back.where(F.col("outcome") == "valid").drop("outcome"),
            back.where(F.col("outcome") == "rejected").drop("outcome"),
            (int(counts["valid"]), int(counts["rejected"])))


def _existing(store: TableStore, snap: Snapshot, name: str) -> DataFrame | None:
    return store.read(name, snap) if name in snap.tables else None


def _new_rejects(store: TableStore, snap: Snapshot, rejects: DataFrame, name: str, keys) -> DataFrame:
    stored = _existing(store, snap, name)
    if stored is None:
        return rejects
    return rejects.join(stored.select(*keys), on=list(keys), how="left_anti")


def load_customer_file(spark: SparkSession, lines: DataFrame, store: TableStore,
                       stream_batch: tuple | None = None, position=("line_id",),
                       columns=CUSTOMER_KEYS) -> RunReport:
    """Validate a customer file and insert its unknown users into the customer and account tables.

    ``position`` names the columns that identify and order the lines, ``columns`` those
    of the customer table.
    """
    use_utc(spark)
    valid, rejected, (n_valid, n_rejected) = _stage(store, parse.classify_customer_lines(lines), store.latest().version + 1,
                                                    "customer_lines")
    valid = valid.select(*parse.LINE_COLUMNS, *CUSTOMER_KEYS)
    done = {}

    def insert(base: Snapshot) -> Change | None:
        version = base.version + 1
        quarantine = _new_rejects(store, base, rejected.select(*parse.LINE_COLUMNS, "value", "reason"),
                                  LINE_QUARANTINE, position)
        known = store.stored_keys(ACCOUNTS, base)
        master = _existing(store, base, CUSTOMERS)
        if master is not None:
            known = known.unionByName(master.select("user_id"))
        # Only the file's own users are compared, so a small file costs little however many accounts there are.
        inserted = customer_ops.new_customers(valid, matching_keys(known, valid, "user_id", n_valid), position, columns)
        customer_path = store.write(inserted, CUSTOMERS, version)
        inserted_back = spark.read.parquet(customer_path)
        quarantine_path = store.write(quarantine, LINE_QUARANTINE, version)
        done.update(written=inserted_back.count(), folder=customer_path)
        if done["written"] == 0 and spark.read.parquet(quarantine_path).isEmpty():
            return None
        account_path = store.write_changes(customer_ops.account_seed(inserted_back), ACCOUNTS, version)
        return Change(appended={CUSTOMERS: customer_path, LINE_QUARANTINE: quarantine_path}, changed={ACCOUNTS: account_path},
                      read=(CUSTOMERS, LINE_QUARANTINE), used={ACCOUNTS: inserted_back.select("user_id")})

    snap = store.apply(insert, stream_batch)
    store.clear_staging("customer_lines")
    log.info("customer load: %d valid lines, %d rejected lines, %d new users", n_valid, n_rejected, done.get("written", 0))
    if snap is None:
        return RunReport(None, n_valid, n_rejected, 0)
    return RunReport(snap.version, n_valid, n_rejected, **done)


def closing_from_ledger_rows(rows: DataFrame, stored_accounts: DataFrame, order: Column | str = "user_seq") -> DataFrame:
    """Closing balance and total per screened account, from written ledger rows and their order within the account."""
    order = F.col(order) if isinstance(order, str) else order
    approved = F.col("alerted") == F.lit("NO")
    closing = rows.groupBy("user_id").agg(
        F.max_by("balance_after", order).alias("current_balance"),
        F.max_by("balance_after", F.when(approved, order)).alias("_last_approved"))
    stored = stored_accounts.select("user_id", F.col("total_purchase").alias("_stored_total"))
    return closing.join(stored, on="user_id", how="left").select(
        "user_id", "current_balance",
        F.coalesce("_last_approved", "_stored_total").alias("total_purchase"))


def screen_messages(spark: SparkSession, messages: DataFrame, store: TableStore,
                    threshold: int | None = None, stream_batch: tuple | None = None, order=BATCH_ORDER,
                    once: bool = False) -> RunReport:
    """Screen a batch of topic messages and commit ledger rows and an account snapshot together.

    An account's purchases are decided by ``order``. With ``once``, only the first message
    of an id ever counts: an id that an earlier run saw and skipped is not screened later.
    """
    use_utc(spark)
    valid, rejected, (n_valid, n_rejected) = _stage(store, parse.classify_messages(messages), store.latest().version + 1, "messages")
    valid = valid.select(*PARSED_TRANSACTION_COLUMNS)
    kwargs = {} if threshold is None else {"threshold": threshold}
    done = {}

    def decide(base: Snapshot) -> Change | None:
        version = base.version + 1
        quarantine = _new_rejects(store, base, rejected.select("msg_partition", "msg_offset", "msg_time",
                                                               "value", "reason"),
                                  MESSAGE_QUARANTINE, ["msg_partition", "msg_offset"])
        accounts = store.read(ACCOUNTS, base).select(*ACCOUNT_COLUMNS)
        deduped, appended = dedupe_transactions(valid), {}
        if once:
            seen = _existing(store, base, SEEN_IDS)
            if seen is not None:
                deduped = not_stored(deduped, matching_keys(seen, valid, "transaction_id", n_valid), "transaction_id")
            appended[SEEN_IDS] = store.write(valid.select("transaction_id").distinct(), SEEN_IDS, version)
        replayed = matching_keys(store.read(LEDGER, base), valid, "transaction_id", n_valid)
        run = screening.screen(deduped, accounts, replayed, order=order, **kwargs)
        # The position within the account tells which balance is the closing one.
        ledger_path = store.write(run.decided.select(*SCREENED_COLUMNS, "user_seq"), LEDGER, version)
        quarantine_path = store.write(quarantine, MESSAGE_QUARANTINE, version)
        new_rows = spark.read.parquet(ledger_path)
        done.update(written=new_rows.count(), folder=ledger_path)
        if done["written"] == 0 and not once and spark.read.parquet(quarantine_path).isEmpty():
            return None
        changed = screening.changed_accounts(accounts, closing_from_ledger_rows(new_rows, accounts))
        return Change(appended={LEDGER: ledger_path, MESSAGE_QUARANTINE: quarantine_path, **appended},
                      changed={ACCOUNTS: store.write_changes(changed, ACCOUNTS, version)},
                      read=(LEDGER, MESSAGE_QUARANTINE, SEEN_IDS), used={ACCOUNTS: new_rows.select("user_id")})

    snap = store.apply(decide, stream_batch)
    store.clear_staging("messages")
    log.info("screening: %d valid messages, %d rejected, %d screened", n_valid, n_rejected, done.get("written", 0))
    if snap is None:
        return RunReport(None, n_valid, n_rejected, 0)
    return RunReport(snap.version, n_valid, n_rejected, **done)


def edit_accounts(edits: DataFrame, store: TableStore) -> None:
    """Commit outside edits to the account table; runs that start later use the edited accounts.

    A screening run that commits at the same time loses nothing, and neither does the
    edit: whichever comes second starts from what the first has left. Edits may come in
    any order and any number of commits. They are kept, as are the accounts they found
    (see ``account_history``); those of unknown users are set aside.
    """
    def edit(base: Snapshot) -> Change:
        version, accounts = base.version + 1, store.read(ACCOUNTS, base).select(*ACCOUNT_COLUMNS)
        known = edits.join(accounts, on="user_id", how="left_semi")
        applied, found = _existing(store, base, ACCOUNT_EDITS), accounts.join(edits, on="user_id", how="left_semi")
        if applied is not None:
            applied = applied.join(edits, on="user_id", how="left_semi")
            found = found.join(store.read(UNEDITED_ACCOUNTS, base), on="user_id", how="left_anti")
        edited = customer_ops.edited_accounts(accounts, known, applied)
        return Change(changed={ACCOUNTS: store.write_changes(edited, ACCOUNTS, version)},
                      appended={ACCOUNT_EDITS: store.write(known, ACCOUNT_EDITS, version),
                                UNEDITED_ACCOUNTS: store.write(found, UNEDITED_ACCOUNTS, version),
                                UNKNOWN_EDITS: store.write(edits.join(accounts, on="user_id", how="left_anti"), UNKNOWN_EDITS, version)},
                      read=(ACCOUNT_EDITS,), used={ACCOUNTS: edits.select("user_id")})

    store.apply(edit)


def account_history(store: TableStore) -> DataFrame:
    """Every version of every account that edits have made, from the state that the first edit found."""
    snap = store.latest()
    accounts = store.read(ACCOUNTS, snap).select(*ACCOUNT_COLUMNS)
    if ACCOUNT_EDITS not in snap.tables:
        return customer_ops.account_versions(accounts, store.spark.createDataFrame([], ACCOUNT_EDIT_SCHEMA))
    found = store.read(UNEDITED_ACCOUNTS, snap)
    first = found.unionByName(accounts.join(found, on="user_id", how="left_anti"))
    return customer_ops.account_versions(first, store.read(ACCOUNT_EDITS, snap))


def draw_alerts_board(store: TableStore) -> None:
    """Replace the board of the most recent declines by one of the ledger and accounts as they stand."""
    def draw(base: Snapshot) -> Change:
        board = reports.recent_alerts(store.read(LEDGER, base), store.read(ACCOUNTS, base))
        return Change(replaced={ALERTS_BOARD: store.write(board, ALERTS_BOARD, base.version + 1)}, read=(LEDGER, ACCOUNTS))

    store.apply(draw)


def tidy(store: TableStore, folders: int = 32) -> None:
    """Merge what small commits have left behind, in each table that has more than ``folders`` of them, and remove it."""
    snap, merged = store.latest(), False
    for name in snap.tables:
        if len(snap.tables[name]) + len(snap.change_folders(name)) > folders:
            merged |= store.compact(name) is not None
    if merged:
        store.clean()


def open_store(spark: SparkSession, store_root: str, accounts_path: str, ledger_path: str) -> TableStore:
    """Open a store, taking existing account and ledger locations as its first version."""
    store = TableStore(spark, store_root, keys={ACCOUNTS: "user_id"})
    store.seed({ACCOUNTS: accounts_path, LEDGER: ledger_path})
    return store


def _new_ledger_rows(store: TableStore, report: RunReport) -> DataFrame:
    if report.committed:
        return store.spark.read.parquet(report.folder).select(*SCREENED_COLUMNS)
    ledger = store.read(LEDGER)
    if "balance_after" not in ledger.columns:
        ledger = ledger.withColumn("balance_after", F.lit(None).cast(MONEY))
    return store.spark.createDataFrame([], ledger.select(*SCREENED_COLUMNS).schema)


def run_screening_job(spark: SparkSession, messages_path: str, accounts_path: str, ledger_path: str,
                      store_root: str) -> DataFrame:
    """Entry point: screen the messages at ``messages_path`` into the store; return the new ledger rows."""
    store = open_store(spark, store_root, accounts_path, ledger_path)
    report = screen_messages(spark, spark.read.parquet(messages_path), store)
    return _new_ledger_rows(store, report)


def run_customer_load_job(spark: SparkSession, lines_path: str, accounts_path: str, ledger_path: str,
                          store_root: str) -> DataFrame:
    """Entry point: load the customer file at ``lines_path``; return the inserted customer rows."""
    store = open_store(spark, store_root, accounts_path, ledger_path)
    report = load_customer_file(spark, spark.read.parquet(lines_path), store)
    if report.committed:
        return spark.read.parquet(report.folder).select(*CUSTOMER_KEYS)
    return spark.createDataFrame([], parse.classify_customer_lines(
        spark.read.parquet(lines_path)).select(*CUSTOMER_KEYS).schema)


def load_customer_folder(spark: SparkSession, folder: str, store: TableStore) -> RunReport:
    """Load a folder of raw JSON-lines files; of a user's lines the first by file path, then line number, counts.

    The customer table also gets each customer's file and line, which are null for
    customers loaded from tables.
    """
    return load_customer_file(spark, read_lines(spark, folder), store, position=("source_file", "line_number"),
                              columns=CUSTOMER_FILE_COLUMNS)


def run_customer_folder_job(spark: SparkSession, folder: str, accounts_path: str, ledger_path: str,
                            store_root: str) -> DataFrame:
    """Entry point: load the raw files in ``folder``; return the inserted customer rows with their file and line."""
    store = open_store(spark, store_root, accounts_path, ledger_path)
    report = load_customer_folder(spark, folder, store)
    if not report.committed:
        empty = parse.valid_customers(parse.classify_customer_lines(read_lines(spark, folder)))
        return spark.createDataFrame([], empty.select(*CUSTOMER_FILE_COLUMNS).schema)
    return spark.read.parquet(report.folder).select(*CUSTOMER_FILE_COLUMNS)


def run_load_and_screen_job(spark: SparkSession, lines_path: str, messages_path: str, accounts_path: str,
                            ledger_path: str, store_root: str) -> DataFrame:
    """Entry point: load customers first, then screen messages against the enlarged accounts."""
    store = open_store(spark, store_root, accounts_path, ledger_path)
    load_customer_file(spark, spark.read.parquet(lines_path), store)
    report = screen_messages(spark, spark.read.parquet(messages_path), store)
    return _new_ledger_rows(store, report)


def _paths(root: str):
    return (tables.table_path(root, tables.CUSTOMER_LINES), tables.table_path(root, tables.TRANSACTION_MESSAGES),
            tables.table_path(root, tables.ACCOUNTS), tables.table_path(root, tables.LEDGER))


def screen_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run the screening job on a folder of tables, into a fresh store under the checkpoint root."""
    _, messages, accounts, ledger = _paths(root)
    return run_screening_job(spark, messages, accounts, ledger, scratch_path(spark, "screening-store"))


def load_customer_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run the customer load job on a folder of tables, into a fresh store under the checkpoint root."""
    lines, _, accounts, ledger = _paths(root)
    return run_customer_load_job(spark, lines, accounts, ledger, scratch_path(spark, "customer-store"))


def load_and_screen_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the customer file, then screen the messages, on a folder of tables."""
    lines, messages, accounts, ledger = _paths(root)
    return run_load_and_screen_job(spark, lines, messages, accounts, ledger,
                                   scratch_path(spark, "load-screen-store"))


def apply_account_edits(spark: SparkSession, root: str) -> DataFrame:
    """Apply the account edits of a folder of tables, in a fresh store, and return every version of every account."""
    _, _, accounts, ledger = _paths(root)
    store = open_store(spark, scratch_path(spark, "account-edits-store"), accounts, ledger)
    edit_accounts(tables.read_table(spark, root, tables.ACCOUNT_EDITS), store)
    return account_history(store)
