"""Signs of fraud that the screening rules don't look at, and what all signs together say about an account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipeguard.functions.rules import DEFAULT_ZIP_GAP_THRESHOLD, not_traveling, zip_verdict
from swipeguard.functions.values import cents, zip_number
from swipeguard.operators.components import smallest_reachable
from swipeguard.schemas import APPROVED, REMOTE_LOCAL, WRONG_BILLING
from swipeguard.session import checkpoint_root


def plain_digits(number: Column, length: int) -> Column:
    """A number without spaces and hyphens; null unless that leaves ``length`` digits that are not all the same."""
    digits = F.regexp_replace(number, "[ -]", "")
    return F.when(digits.rlike(rf"\A[0-9]{{{length}}}\z") & ~digits.rlike(r"\A(.)\1*\z"), digits)


def card_digits(number: Column) -> Column:
    return plain_digits(number, 16)


def usual_amounts(ledger: DataFrame, minimum: int = 5) -> DataFrame:
    """The exact median of each account's approved purchases, for accounts with at least ``minimum`` of them.

    Amounts are counted before they are shuffled, so a busy account costs no more than
    its different amounts.
    """
    bought = ledger.where((F.col("alerted") == APPROVED) & (F.col("amount") > 0))
    middle = bought.groupBy("user_id").agg(F.count("*").alias("_n"), F.percentile(cents(F.col("amount")), 0.5).alias("_cents"))
    exact = (F.col("_cents") * 10).cast("decimal(18,0)") / F.lit(1000)
    return middle.where(F.col("_n") >= minimum).select("user_id", exact.cast("decimal(19,3)").alias("usual_amount"))


def unusual_purchases(decided: DataFrame, ledger: DataFrame, minimum: int = 5, factor: int = 10) -> DataFrame:
    """Newly approved purchases of more than ``factor`` times what the account usually spends."""
    approved = decided.where(F.col("alerted") == APPROVED).select("transaction_id", "user_id", "amount")
    return approved.join(usual_amounts(ledger, minimum), on="user_id").where(F.col("amount") > factor * F.col("usual_amount")).select(
        "transaction_id", "user_id", "amount", "usual_amount")


def misused_cards(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers who pay with a card number that is not theirs, and the first customer who has it, if any.

    Purchases are added up for each customer and number before they meet the customers.
    """
    used = purchases.select("user_id", card_digits(F.col("credit_card_number")).alias("credit_card_number"), "amount", "time_stamp")
    used = used.where("credit_card_number is not null").groupBy("user_id", "credit_card_number").agg(
        F.count("*").alias("transactions"), F.sum("amount").cast("decimal(38,2)").alias("amount_total"),
        F.min("time_stamp").alias("first_time"), F.max("time_stamp").alias("last_time"))
    own = customers.select("user_id", card_digits(F.col("credit_card_number")).alias("_own"))
    foreign = used.join(own, on="user_id").where(F.col("_own") != F.col("credit_card_number"))
    owners = own.where("_own is not null").groupBy(F.col("_own").alias("credit_card_number")).agg(F.min("user_id").alias("owner_id"))
    return foreign.join(owners, on="credit_card_number", how="left").select(
        "user_id", "credit_card_number", "owner_id", "transactions", "amount_total", "first_time", "last_time")


def linked_customers(customers: DataFrame) -> DataFrame:
    """Groups of customers who share a social security or card number, directly or through others.

    Everyone is linked to the first customer with the same number, not to each other, so
    a number that very many customers give adds one link for each of them.
    """
    checkpoint_root(customers.sparkSession)
    numbers = F.array(F.struct(F.lit("ssn").alias("kind"), plain_digits(F.col("ssn"), 9).alias("number")),
                      F.struct(F.lit("card").alias("kind"), card_digits(F.col("credit_card_number")).alias("number")))
    given = customers.where("user_id is not null").select("user_id", F.inline(numbers)).where("number is not null").checkpoint()
    shared = given.groupBy("kind", "number").agg(F.min("user_id").alias("dst"), F.max("user_id").alias("_last")).where("dst <> _last")
    found = smallest_reachable(given.join(shared, on=["kind", "number"]).select(F.col("user_id").alias("src"), "dst"))
    sizes = found.groupBy(F.col("component").alias("group_id")).agg((F.count(F.lit(1)) + 1).alias("group_size"))
    members = found.select(F.col("node").alias("user_id"), F.col("component").alias("group_id"))
    return members.unionByName(sizes.select(F.col("group_id").alias("user_id"), "group_id")).join(sizes, on="group_id").select(
        "user_id", "group_id", "group_size")


SIGNS = ("zip_declines", "trips", "bursts", "unusual", "foreign_cards")


def fraud_cases(signs: dict[str, DataFrame], groups: DataFrame) -> DataFrame:
    """One case for each user with a finding: how many of each of the ``SIGNS``, and how many cases belong to the same group.

    Each frame in ``signs`` has one row for each finding, with its user_id. Findings are
    counted before they are put together, so a busy account adds one row for each sign.
    """
    checkpoint_root(groups.sparkSession)
    counted = None
    for sign in SIGNS:
        count = signs[sign].groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).withColumn("sign", F.lit(sign))
        counted = count if counted is None else counted.unionByName(count)
    cases = counted.where("user_id is not null").groupBy("user_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("sign") == s, F.col("n"))), F.lit(0)).alias(s) for s in SIGNS],
        F.count(F.lit(1)).cast("int").alias("kinds"))
    grouped = cases.join(groups.select("user_id", "group_id"), on="user_id", how="left").checkpoint()
    together = grouped.where("group_id is not null").groupBy("group_id").agg((F.count(F.lit(1)) - 1).alias("_others"))
    return grouped.join(together, on="group_id", how="left").select(
        "user_id", *SIGNS, "kinds", F.coalesce("_others", F.lit(0)).alias("linked_cases"))


# Ways in which a state of the account clears a purchase: by its billing zip, by the travel flag or (from 0) by a range of home zips.
BY_BILLING, BY_TRAVEL = -2, -1
NO_WAYS = "array<struct<kind: int, value: string>>"


def _way(kind: int, value: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"))


def _clears(threshold: int) -> Column:
    """All ways in which a state clears purchases. Its home zip lies in one range of each length 1, 2, 4, ... up to that of all near zips."""
    home = zip_number(F.col("zipcode"))
    ranges = F.array(*[_way(k, F.shiftright(home - 1, k)) for k in range((2 * threshold + 1).bit_length())])
    in_store_ways = F.when(home.isNull(), F.array().cast(NO_WAYS)).when(not_traveling(F.col("is_traveling")), ranges).otherwise(F.array(_way(BY_TRAVEL, F.lit(None))))
    return F.concat(F.array(_way(BY_BILLING, F.col("zipcode"))), in_store_ways)


def _cleared_by(threshold: int) -> Column:
    """The ways in which a declined purchase can be cleared; few ranges, at most two of each length, cover the zips near the store."""
    store = zip_number(F.col("local_zipcode"))
    # Ranges count from zip 1, so that the end of the last one is still a long.
    first, end = F.greatest(store - threshold, F.lit(0)) - 1, F.least(store, F.lit(2**63 - 1 - threshold)) + threshold
    cover = []
    for k in range((2 * threshold + 1).bit_length()):
        low, high = -F.shiftright(-first, k), F.shiftright(end, k)
        cover += [F.when((low < high) & (low % 2 != 0), _way(k, low)), F.when((low < high) & (high % 2 != 0), _way(k, high - 1))]
    in_store_ways = F.filter(F.array(_way(BY_TRAVEL, F.lit(None)), *cover), lambda way: way.isNotNull())
    return F.when(F.col("alerted") == WRONG_BILLING, F.array(_way(BY_BILLING, F.col("billing_zipcode")))).otherwise(in_store_ways)


def false_alarms(purchases: DataFrame, versions: DataFrame, window_hours: int = 48,
                 threshold: int = DEFAULT_ZIP_GAP_THRESHOLD) -> DataFrame:
    """Purchases declined by the account as it stood, which an edit made up to ``window_hours`` later would have let through.

    ``versions`` are the states of each account with the time they held. Purchases and
    states are put in order of time together, first by account, then by each way in which
    a state can clear a purchase, so no purchase is compared with all states of its
    account. Time is cut into slots of one window, which spreads a busy account.
    ``purchases`` is read twice.
    """
    span = window_hours * 3_600_000_000
    slot = F.floor(F.col("_at") / F.lit(span))
    edited = versions.where("valid_from is not null or valid_to is not null").select(
        "user_id", "valid_from", F.unix_micros("valid_from").alias("_at"), F.struct("zipcode", "is_traveling").alias("_state"))
    bought = purchases.select("transaction_id", "user_id", "time_stamp", "is_local", "local_zipcode", "billing_zipcode",
                              F.unix_micros("time_stamp").alias("_at")).withColumn("_slot", slot).join(
        edited.select("user_id").distinct(), on="user_id", how="left_semi")

    # A state comes before purchases made at its very start. The one in force when a slot begins is carried into it.
    def in_force(*keys: str) -> Column:
        return F.last("_state", ignorenulls=True).over(
            Window.partitionBy(*keys).orderBy(F.col("_at").asc_nulls_first(), F.col("_state").isNull()).rowsBetween(Window.unboundedPreceding, 0))

    begun = bought.select("user_id", "_slot").distinct().withColumn("_at", F.col("_slot") * F.lit(span))
    states = edited.select("user_id", "_at", "_state")
    carried = states.unionByName(begun, allowMissingColumns=True).withColumn("_state", in_force("user_id")).where("_slot is not null")
    timeline = bought.unionByName(carried.unionByName(states.where("_at is not null").withColumn("_slot", slot)), allowMissingColumns=True)
    verdict = zip_verdict(F.col("is_local"), F.col("_state.zipcode"), F.col("local_zipcode"), F.col("billing_zipcode"),
                          F.col("_state.is_traveling"), threshold)
    alarms = timeline.withColumn("_state", in_force("user_id", "_slot")).where("time_stamp is not null and _state is not null").withColumn(
        "alerted", verdict).where(F.col("alerted").isin(REMOTE_LOCAL, WRONG_BILLING))

    # An edit can clear purchases of its own slot and of the one before.
    edits = edited.where("_at is not null").select("user_id", "valid_from", "_at", "_state.*", F.explode(F.array(slot, slot - 1)).alias("_slot"))
    purchase = ["transaction_id", "user_id", "time_stamp", "alerted"]
    ways = alarms.select(*purchase, "_at", "_slot", F.inline(_cleared_by(threshold))).unionByName(
        edits.select("user_id", "valid_from", "_at", "_slot", F.inline(_clears(threshold))), allowMissingColumns=True)
    backwards = Window.partitionBy("user_id", "_slot", "kind", "value").orderBy(F.col("_at").desc(), F.col("valid_from").isNotNull())
    cleared = ways.withColumn("cleared_at", F.min("valid_from").over(backwards.rowsBetween(Window.unboundedPreceding, 0))).where(
        F.col("time_stamp").isNotNull() & (F.unix_micros("cleared_at") <= F.col("_at") + span))
    late = F.floor((F.unix_micros("cleared_at") - F.unix_micros("time_stamp")) / F.lit(1_000_000))
    return cleared.groupBy(*purchase).agg(F.min("cleared_at").alias("cleared_at")).withColumn("seconds_late", late)
