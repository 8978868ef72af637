"""Batch views over a folder of tables, one function per view.

Every function takes a SparkSession and the folder holding the tables
(``transaction_messages``, ``customer_lines``, ``accounts``, ``ledger``) and returns a
lazily planned DataFrame; nothing is collected. The jobs that also write tables
(``plans.jobs``) build on the same steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipeguard.functions.rules import (
    DEFAULT_ZIP_GAP_THRESHOLD,
    in_store,
    is_billing_mismatch,
    is_remote,
    not_traveling,
    zip_unusable,
    zip_verdict,
)
from swipeguard.operators import analytics, bursts, comparisons, customers, fraud, parse, publish, reports, screening
from swipeguard.operators.dedupe import ARRIVAL_ORDER
from swipeguard.operators.dedupe import dedupe_transactions as _dedupe
from swipeguard.schemas import (
    APPROVED,
    BAD_ZIPCODE,
    LEDGER_COLUMNS,
    LIMIT_REACHED,
    MONEY,
    PARSED_TRANSACTION_COLUMNS,
    REMOTE_LOCAL,
    SCREENED_COLUMNS,
    TRANSACTION_KEYS,
    WRONG_BILLING,
)
from swipeguard.session import checkpoint_root, scratch_path
from swipeguard.sources import tables, topic

# --- topic messages -------------------------------------------------------------


def classified_messages(spark: SparkSession, root: str) -> DataFrame:
    return parse.classify_messages(tables.messages(spark, root))


def parse_transactions(spark: SparkSession, root: str) -> DataFrame:
    return parse.valid_transactions(classified_messages(spark, root))


def transaction_rejects(spark: SparkSession, root: str) -> DataFrame:
    return parse.rejected_messages(classified_messages(spark, root))


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.reason_counts(transaction_rejects(spark, root))


def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _dedupe(parse_transactions(spark, root)).select(*PARSED_TRANSACTION_COLUMNS)


def late_arrivals(spark: SparkSession, root: str, lag_seconds: int = 3600) -> DataFrame:
    return analytics.late_arrivals(parse_transactions(spark, root), lag_seconds)


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    return analytics.redelivered_messages(tables.messages(spark, root))


def conflicting_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    return analytics.conflicting_transaction_ids(parse_transactions(spark, root))


def busiest_accounts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return analytics.busiest_accounts(dedupe_transactions(spark, root), k)


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_daily_active_users(dedupe_transactions(spark, root))


# --- customer file --------------------------------------------------------------


def classified_customer_lines(spark: SparkSession, root: str) -> DataFrame:
    return parse.classify_customer_lines(tables.customer_lines(spark, root))


def parse_customers(spark: SparkSession, root: str) -> DataFrame:
    return parse.valid_customers(classified_customer_lines(spark, root))


def customer_rejects(spark: SparkSession, root: str) -> DataFrame:
    return parse.rejected_customer_lines(classified_customer_lines(spark, root))


def customer_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.reason_counts(customer_rejects(spark, root), "source_file")


def dedupe_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.first_customer_records(parse_customers(spark, root))


def loaded_customer_count(spark: SparkSession, root: str) -> DataFrame:
    return customers.loaded_customer_count(classified_customer_lines(spark, root))


def new_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.new_customers(parse_customers(spark, root), tables.accounts(spark, root))


def account_seed(spark: SparkSession, root: str) -> DataFrame:
    return customers.account_seed(new_customers(spark, root))


def ignored_customer_updates(spark: SparkSession, root: str) -> DataFrame:
    return analytics.ignored_customer_updates(parse_customers(spark, root), tables.accounts(spark, root))


# --- screening ------------------------------------------------------------------


def _screenable(spark: SparkSession, root: str) -> DataFrame:
    return screening.screenable(dedupe_transactions(spark, root), tables.accounts(spark, root),
                                tables.ledger(spark, root))


def enlarged_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Stored accounts plus the seed rows of customers new in the customer file."""
    stored = tables.accounts(spark, root)
    return stored.unionByName(account_seed(spark, root))


def run_screening(spark: SparkSession, root: str, accounts: DataFrame | None = None,
                  threshold: int = DEFAULT_ZIP_GAP_THRESHOLD, columns: list[str] | None = None) -> screening.Screening:
    acct = accounts if accounts is not None else tables.accounts(spark, root)
    return screening.screen(dedupe_transactions(spark, root), acct, tables.ledger(spark, root),
                            threshold=threshold, columns=columns)


def active_accounts(spark: SparkSession, root: str) -> DataFrame:
    acct = tables.accounts(spark, root)
    users = _screenable(spark, root).select("user_id")
    return acct.join(users, on="user_id", how="left_semi")


def enriched_transactions(spark: SparkSession, root: str) -> DataFrame:
    cols = [c for c in TRANSACTION_KEYS if c != "alerted"]
    return _screenable(spark, root).select(*cols, "zipcode", "credit_card_limit", "current_balance", "is_traveling")


def unknown_user_transactions(spark: SparkSession, root: str) -> DataFrame:
    return screening.unknown_user_transactions(
        dedupe_transactions(spark, root), tables.accounts(spark, root), tables.ledger(spark, root),
    ).select("transaction_id", "user_id", "time_stamp", "amount")


def purchase_channels(spark: SparkSession, root: str) -> DataFrame:
    return _screenable(spark, root).select(
        "transaction_id", "is_local", in_store(F.col("is_local")).alias("in_store"))


def zip_gaps(spark: SparkSession, root: str) -> DataFrame:
    rows = screening.with_zip_gap(screening.in_store_rows(_screenable(spark, root)))
    return rows.select("transaction_id", "user_id", F.col("zipcode").alias("home_zip"),
                       "local_zipcode", "zip_gap")


def remote_purchases(spark: SparkSession, root: str, threshold: int = DEFAULT_ZIP_GAP_THRESHOLD) -> DataFrame:
    rows = screening.with_zip_gap(_screenable(spark, root))
    remote = is_remote(F.col("is_local"), F.col("zipcode"), F.col("local_zipcode"), F.col("is_traveling"),
                       threshold)
    return rows.where(remote).select("transaction_id", "user_id", "zip_gap")


def travel_exemptions(spark: SparkSession, root: str, threshold: int = DEFAULT_ZIP_GAP_THRESHOLD) -> DataFrame:
    rows = screening.with_zip_gap(screening.in_store_rows(_screenable(spark, root)))
    return rows.where((F.col("zip_gap") > F.lit(threshold)) & ~not_traveling(F.col("is_traveling"))).select(
        "transaction_id", "user_id", "zip_gap", "is_traveling")


def billing_mismatches(spark: SparkSession, root: str) -> DataFrame:
    rows = _screenable(spark, root)
    mismatch = is_billing_mismatch(F.col("is_local"), F.col("zipcode"), F.col("billing_zipcode"))
    return rows.where(mismatch).select("transaction_id", "user_id", "billing_zipcode",
                                       F.col("zipcode").alias("home_zip"))


def zip_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return screening.with_zip_verdict(_screenable(spark, root)).select("transaction_id", "user_id", "early")


def home_zip_rejects(spark: SparkSession, root: str) -> DataFrame:
    rows = screening.with_zip_verdict(_screenable(spark, root))
    return rows.where(F.col("early") == F.lit(BAD_ZIPCODE)).select(
        "transaction_id", "user_id", F.col("zipcode").alias("home_zip"), F.col("early").alias("reason"))


def ordered_user_histories(spark: SparkSession, root: str) -> DataFrame:
    """Each account's screenable purchase ids in screening order (time, then id)."""
    rows = _screenable(spark, root)
    ordered = F.array_sort(F.collect_list(F.struct("time_stamp", "transaction_id")))
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.transform(ordered, lambda s: s["transaction_id"]).alias("history"))


def sequential_authorization(spark: SparkSession, root: str) -> DataFrame:
    return run_screening(spark, root, columns=["transaction_id", "user_id"]).verdicts()


def decide_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Decide purchases held back by an outage; they are neither in the topic nor in the ledger."""
    return screening.screen(tables.backlog(spark, root), tables.accounts(spark, root), None,
                            columns=["transaction_id", "user_id"]).verdicts()


def limit_declines(spark: SparkSession, root: str) -> DataFrame:
    decided = run_screening(spark, root, columns=["transaction_id", "user_id", "amount", "credit_card_limit"]).decided
    return decided.where(F.col("alerted") == F.lit(LIMIT_REACHED)).select(
        "transaction_id", "user_id", "amount", F.col("balance_after").alias("balance_before"),
        "credit_card_limit")


def closing_accounts(spark: SparkSession, root: str) -> DataFrame:
    return run_screening(spark, root, columns=["user_id", "total_purchase"]).closing_accounts()


def updated_accounts(spark: SparkSession, root: str) -> DataFrame:
    return screening.updated_accounts(tables.accounts(spark, root), closing_accounts(spark, root))


def verdict_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.verdict_counts(run_screening(spark, root, columns=["user_id", "amount"]).decided)


def balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per screened account: opening + approved amounts = closing, from one pass over the decisions."""
    run = run_screening(spark, root)
    per_account = run.decided.groupBy("user_id").agg(
        F.max_by("balance_after", "user_seq").alias("closing_balance"),
        F.sum(F.when(F.col("alerted") == F.lit(APPROVED), F.col("amount"))).cast("decimal(38,2)")
        .alias("_approved"))
    opening = tables.accounts(spark, root).select("user_id", F.col("current_balance").alias("opening_balance"))
    joined = per_account.join(opening, on="user_id")
    total = F.coalesce(F.col("_approved"), F.lit(0).cast("decimal(38,2)"))
    return joined.select(
        "user_id", "opening_balance", total.alias("approved_total"), "closing_balance",
        F.coalesce((F.col("opening_balance") + total) == F.col("closing_balance"), F.lit(False)).alias("balanced"))


def screen_transactions(spark: SparkSession, root: str) -> DataFrame:
    return run_screening(spark, root).ledger_rows()


def load_and_screen(spark: SparkSession, root: str) -> DataFrame:
    return run_screening(spark, root, accounts=enlarged_accounts(spark, root)).ledger_rows()


def replayed_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Valid purchases that the ledger holds already; both sides are shuffled, as neither is small enough to send to every task."""
    stored = tables.ledger(spark, root).select(
        "transaction_id", F.col("user_id").alias("_u"), F.col("time_stamp").alias("_t"),
        F.col("amount").alias("_a"), F.col("alerted").alias("stored_alerted"))
    joined = dedupe_transactions(spark, root).join(stored.hint("merge"), on="transaction_id", how="inner")
    same = (F.col("user_id").eqNullSafe(F.col("_u")) & F.col("time_stamp").eqNullSafe(F.col("_t"))
            & F.col("amount").eqNullSafe(F.col("_a")))
    return joined.select("transaction_id", "user_id", "stored_alerted", same.alias("same_content"))


def ledger_append(spark: SparkSession, root: str) -> DataFrame:
    stored = tables.ledger(spark, root).select(*LEDGER_COLUMNS, F.lit(None).cast(MONEY).alias("balance_after"))
    return stored.unionByName(screen_transactions(spark, root).select(*SCREENED_COLUMNS))


OUTCOMES = ("rejected", "duplicate", "replayed", "unknown_user", "zip_rejected", "screened")


def screening_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every input message counted under exactly one outcome (zero counts included)."""
    classified = classified_messages(spark, root).select(
        "msg_partition", "msg_offset", "msg_time", "transaction_id", "user_id", "is_local",
        "local_zipcode", "reason")
    # Rejected messages have no usable ids. Rather than letting their null keys pile
    # into one partition of every shuffle below, each gets a distinct negative
    # surrogate key, which spreads them evenly and can never match a stored id.
    rejected = F.col("reason").isNotNull()
    surrogate = F.lit(-1) - F.pmod(F.xxhash64("msg_partition", "msg_offset"), F.lit(1 << 62))
    keyed = classified.select(
        "msg_partition", "msg_offset", "msg_time", "is_local", "local_zipcode", "reason",
        F.when(rejected, surrogate).otherwise(F.col("transaction_id")).alias("transaction_id"),
        F.when(rejected, surrogate).otherwise(F.col("user_id")).alias("user_id"))
    w = Window.partitionBy("transaction_id").orderBy(*ARRIVAL_ORDER)
    ranked = keyed.withColumn("_first", F.row_number().over(w) == 1)
    in_ledger = tables.ledger(spark, root).select("transaction_id", F.lit(True).alias("_stored"))
    acct = tables.accounts(spark, root).select("user_id", "zipcode", F.lit(True).alias("_known"))
    labelled = ranked.join(in_ledger, on="transaction_id", how="left").join(acct, on="user_id", how="left")
    zip_bad = zip_unusable(F.col("is_local"), F.col("zipcode"), F.col("local_zipcode"))
    outcome = (F.when(F.col("reason").isNotNull(), F.lit("rejected"))
               .when(~F.col("_first"), F.lit("duplicate"))
               .when(F.col("_stored").isNotNull(), F.lit("replayed"))
               .when(F.col("_known").isNull(), F.lit("unknown_user"))
               .when(zip_bad, F.lit("zip_rejected"))
               .otherwise(F.lit("screened")))
    counts = labelled.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("messages"))
    names = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return names.join(F.broadcast(counts), on="outcome", how="left").select(
        "outcome", F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages"))


# --- screening the same purchases twice -------------------------------------------

# The remote-purchase threshold that the written rules name; the one in force is higher.
DOCUMENTED_ZIP_GAP_THRESHOLD = 800


def _new_purchases_once(spark: SparkSession, root: str) -> DataFrame:
    """Purchases not in the ledger yet, stored so that two screenings parse the topic once."""
    checkpoint_root(spark)
    new = screening.new_transactions(dedupe_transactions(spark, root), tables.ledger(spark, root))
    return new.select("transaction_id", "user_id", "time_stamp", *ARRIVAL_ORDER, "amount", "is_local",
                      "local_zipcode", "billing_zipcode").checkpoint()


def zip_threshold_backtest(spark: SparkSession, root: str, threshold: int = DOCUMENTED_ZIP_GAP_THRESHOLD) -> DataFrame:
    """How verdicts would change under another remote-purchase threshold, limit verdicts included."""
    new, acct = _new_purchases_once(spark, root), tables.accounts(spark, root)
    now = screening.screen(new, acct, None, columns=["transaction_id", "user_id", "amount"]).decided
    stricter = screening.screen(new, acct, None, threshold=threshold, columns=["transaction_id"]).decided
    return comparisons.verdict_changes(now.select("transaction_id", "user_id", "amount", "alerted"), stricter)


def late_arrival_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Purchases whose verdict in order of arrival, as the stream decides, differs from that in order of purchase."""
    new, acct = _new_purchases_once(spark, root), tables.accounts(spark, root)
    shown = ["transaction_id", "user_id", "time_stamp", "msg_time", "amount"]
    arrived = screening.screen(new, acct, None, order=ARRIVAL_ORDER, columns=shown).decided
    bought = screening.screen(new, acct, None, columns=["transaction_id"]).decided
    both = arrived.select(*shown, F.col("alerted").alias("stream_alerted")).join(
        bought.select("transaction_id", F.col("alerted").alias("batch_alerted")), on="transaction_id")
    return both.where(F.col("stream_alerted") != F.col("batch_alerted"))


def impossible_trips(spark: SparkSession, root: str, window_seconds: int = 3600,
                     threshold: int = DEFAULT_ZIP_GAP_THRESHOLD) -> DataFrame:
    """In-store purchases, stored or new, made too soon after a far-away one with the same account."""
    columns = ["transaction_id", "user_id", "time_stamp", "is_local", "local_zipcode"]
    screened = run_screening(spark, root, columns=columns).decided.select(*columns, "alerted")
    purchases = tables.ledger(spark, root).select(*columns, "alerted").unionByName(screened)
    return comparisons.impossible_trips(purchases, window_seconds, threshold)


def unusual_purchases(spark: SparkSession, root: str, minimum: int = 5, factor: int = 10) -> DataFrame:
    """Purchases that the run approves although they are far above what their account usually spends."""
    decided = run_screening(spark, root, columns=["transaction_id", "user_id", "amount"]).decided
    return fraud.unusual_purchases(decided, tables.ledger(spark, root), minimum, factor)


def misused_cards(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose stored or new purchases carry another card number than their own."""
    columns = ["user_id", "credit_card_number", "amount", "time_stamp"]
    purchases = tables.ledger(spark, root).select(*columns).unionByName(run_screening(spark, root, columns=columns).decided.select(*columns))
    return fraud.misused_cards(purchases, tables.customer_master(spark, root))


def linked_customers(spark: SparkSession, root: str) -> DataFrame:
    """People with several accounts, and rings: customers who share a social security or card number."""
    return fraud.linked_customers(tables.customer_master(spark, root))


def fraud_cases(spark: SparkSession, root: str) -> DataFrame:
    """One case for each account with any sign of fraud, stored or new; the topic is parsed and decided once."""
    checkpoint_root(spark)
    columns = ["transaction_id", "user_id", "time_stamp", "credit_card_number", "amount", "is_local", "local_zipcode"]
    ledger, master = tables.ledger(spark, root), tables.customer_master(spark, root)
    arrived = dedupe_transactions(spark, root).select(*columns, "billing_zipcode", "alerted").checkpoint()
    decided = screening.screen(arrived, tables.accounts(spark, root), ledger, columns=columns).decided.select(*columns, "alerted").checkpoint()
    every = ledger.select(*columns, "alerted").unionByName(decided)
    return fraud.fraud_cases({
        "zip_declines": decided.where(F.col("alerted").isin(REMOTE_LOCAL, WRONG_BILLING)),
        "trips": comparisons.impossible_trips(every),
        "bursts": bursts.purchase_bursts(arrived),
        "unusual": fraud.unusual_purchases(decided, ledger),
        "foreign_cards": fraud.misused_cards(every, master),
    }, fraud.linked_customers(master))


def false_alarms(spark: SparkSession, root: str, window_hours: int = 48) -> DataFrame:
    """New purchases that the zip rules decline only because an account edit came in too late."""
    accounts = tables.accounts(spark, root)
    known = _new_purchases_once(spark, root).join(accounts.select("user_id"), on="user_id", how="left_semi")
    versions = customers.account_versions(accounts, tables.read_table(spark, root, tables.ACCOUNT_EDITS))
    return fraud.false_alarms(known, versions, window_hours)


# --- ledger reports ---------------------------------------------------------------


def alerted_ledger(spark: SparkSession, root: str) -> DataFrame:
    return reports.declined(tables.ledger(spark, root)).select(*LEDGER_COLUMNS)


def ledger_with_accounts(spark: SparkSession, root: str) -> DataFrame:
    return reports.with_accounts(tables.ledger(spark, root), tables.accounts(spark, root))


def recent_alerts(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_alerts(tables.ledger(spark, root), tables.accounts(spark, root))


def recent_transactions(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_transactions(tables.ledger(spark, root), tables.accounts(spark, root))


def alerts_by_category(spark: SparkSession, root: str) -> DataFrame:
    return analytics.alerts_by_category(tables.ledger(spark, root))


def daily_verdict_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_verdict_counts(tables.ledger(spark, root))


def account_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.account_activity_summary(tables.ledger(spark, root))


def merchant_decline_rates(spark: SparkSession, root: str) -> DataFrame:
    return analytics.merchant_decline_rates(tables.ledger(spark, root))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_amount_quantiles(tables.ledger(spark, root))


def ledger_verdict_audit(spark: SparkSession, root: str, threshold: int = DEFAULT_ZIP_GAP_THRESHOLD) -> DataFrame:
    """Stored verdicts that the zip rules alone decide, re-checked against current accounts."""
    acct = tables.accounts(spark, root).select("user_id", "zipcode", "is_traveling")
    joined = tables.ledger(spark, root).select(
        "transaction_id", "user_id", "is_local", "local_zipcode", "billing_zipcode", "alerted",
    ).join(acct, on="user_id", how="inner")
    verdict = zip_verdict(F.col("is_local"), F.col("zipcode"), F.col("local_zipcode"),
                          F.col("billing_zipcode"), F.col("is_traveling"), threshold, flag_unusable=False)
    with_verdict = joined.withColumn("recomputed", verdict)
    balance_verdicts = F.col("alerted").isin(LIMIT_REACHED, "NO")
    consistent = F.when(F.col("recomputed").isNull(), F.coalesce(balance_verdicts, F.lit(False))).otherwise(
        F.col("alerted").eqNullSafe(F.col("recomputed")))
    return with_verdict.where(~consistent).select(
        "transaction_id", F.col("alerted").alias("stored"), "recomputed")


def publish_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The ledger as keyed wire messages (lazy; see ``publish_ledger`` to write them)."""
    return publish.to_messages(tables.ledger(spark, root))


def publish_ledger(spark: SparkSession, root: str, location: str | None = None, fmt: str = "json") -> DataFrame:
    """Write the ledger's keyed messages to a folder (or a Kafka topic) and return what was written.

    Without a ``location`` the messages go to a fresh folder under the checkpoint root.
    """
    messages = publish.to_messages(tables.ledger(spark, root))
    target = location or scratch_path(spark, "published-messages")
    topic.write_messages(messages, target, fmt)
    if fmt == "kafka":
        return messages
    return spark.read.schema(messages.schema).format(fmt).load(target).select(*messages.columns)

