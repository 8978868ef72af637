"""Views without a SQL statement here, checked against brute-force Python or exact answers."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from swipeguard.operators import parse, publish
from swipeguard.plans import batch
from swipeguard.sources import tables


@pytest.fixture(scope="module", params=["sf_mid", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def test_conflicting_ids_bruteforce(spark, root):
    rows = batch.parse_transactions(spark, root).collect()
    versions = defaultdict(set)
    count = defaultdict(int)
    for r in rows:
        d = r.asDict()
        versions[d["transaction_id"]].add(tuple(d[k] for k in (
            "user_id", "time_stamp", "credit_card_number", "amount", "is_local", "local_store_name",
            "local_address", "local_zipcode", "online_store_name", "billing_zipcode", "category",
            "description", "alerted")))
        count[d["transaction_id"]] += 1
    expected = {t: (len(v), count[t]) for t, v in versions.items() if len(v) > 1}
    got = {r.transaction_id: (r.versions, r.messages)
           for r in batch.conflicting_transaction_ids(spark, root).collect()}
    assert got == expected


def test_ignored_customer_updates_bruteforce(spark, root):
    accounts = {r.user_id: r for r in tables.accounts(spark, root).collect()}
    expected = {}
    for r in batch.parse_customers(spark, root).collect():
        a = accounts.get(r.user_id)
        if a is None:
            continue
        changed = sorted(k for k in ("zipcode", "credit_card_limit", "current_balance", "is_traveling")
                         if getattr(r, k) != getattr(a, k))
        if changed:
            expected[r.line_id] = (r.user_id, changed)
    got = {r.line_id: (r.user_id, list(r.changed)) for r in batch.ignored_customer_updates(spark, root).collect()}
    assert got == expected


def test_ordered_histories_bruteforce(spark, root):
    rows = batch.enriched_transactions(spark, root).select("user_id", "time_stamp", "transaction_id").collect()
    hist = defaultdict(list)
    for r in rows:
        hist[r.user_id].append((r.time_stamp, r.transaction_id))
    expected = {u: [t for _, t in sorted(v)] for u, v in hist.items()}
    got = {r.user_id: list(r.history) for r in batch.ordered_user_histories(spark, root).collect()}
    assert got == expected
    assert {r.user_id: r.n_transactions for r in batch.ordered_user_histories(spark, root).collect()} == \
        {u: len(v) for u, v in expected.items()}


def test_approx_quantiles_within_one_percent_rank(spark, root):
    ledger = tables.ledger(spark, root).select("alerted", "amount").collect()
    groups = defaultdict(list)
    for r in ledger:
        groups[r.alerted].append(r.amount)
    for r in batch.approx_amount_quantiles(spark, root).collect():
        values = sorted(groups[r.alerted])
        n = len(values)
        for q, got in zip((0.25, 0.5, 0.75, 0.99), (r.p25, r.p50, r.p75, r.p99)):
            target = q * n
            ranks = [i for i, v in enumerate(values, start=1) if v == got]
            assert ranks, (r.alerted, q, got)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n) + 1


def test_approx_daily_active_users_within_five_percent(spark, root):
    exact = {r.day: r.n for r in batch.dedupe_transactions(spark, root).groupBy(
        F.to_date("time_stamp").alias("day")).agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {r.day: r.active_users for r in batch.approx_daily_active_users(spark, root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_balance_reconciliation_all_balanced(spark, root):
    rows = batch.balance_reconciliation(spark, root).collect()
    assert rows and all(r.balanced for r in rows)
    closing = {r.user_id: r.current_balance for r in batch.closing_accounts(spark, root).collect()}
    assert {r.user_id: r.closing_balance for r in rows} == closing


def test_screening_reconciliation_accounts_for_every_message(spark, root):
    got = {r.outcome: r.messages for r in batch.screening_reconciliation(spark, root).collect()}
    assert set(got) == set(batch.OUTCOMES)
    assert sum(got.values()) == tables.read_table(spark, root, tables.TRANSACTION_MESSAGES).count()
    assert got["screened"] == batch.sequential_authorization(spark, root).count()
    assert got["rejected"] == batch.transaction_rejects(spark, root).count()
    assert got["zip_rejected"] == batch.home_zip_rejects(spark, root).count()


def test_updated_accounts_keeps_every_account(spark, root):
    acct = tables.accounts(spark, root)
    upd = batch.updated_accounts(spark, root)
    assert upd.count() == acct.count()
    unchanged = upd.join(batch.closing_accounts(spark, root).select("user_id"), "user_id", "left_anti")
    assert unchanged.exceptAll(acct.join(batch.closing_accounts(spark, root).select("user_id"),
                                         "user_id", "left_anti").select(*upd.columns)).count() == 0


def test_publish_round_trip(spark, root):
    ledger = tables.ledger(spark, root)
    msgs = publish.to_messages(ledger)
    topic = msgs.select(F.lit(0).alias("msg_partition"), F.col("transaction_id").alias("msg_offset"),
                        F.lit(None).cast("timestamp").alias("msg_time"), F.col("key").alias("msg_key"), "value")
    back = parse.classify_messages(topic)
    # Stored in-store rows whose store zip is not numeric are the only ones the topic rules refuse.
    refused = back.where(F.col("reason").isNotNull())
    assert refused.where(F.col("reason") != "bad_zipcode").count() == 0
    assert refused.where(~((F.col("is_local") == "YES")
                           & ~F.coalesce(F.col("local_zipcode").rlike(r"^\s*[0-9]+\s*$"), F.lit(False)))).count() == 0
    cols = [c for c in ledger.columns]
    restored = back.where(F.col("reason").isNull()).select(*cols)
    kept = ledger.join(refused.select("transaction_id"), "transaction_id", "left_anti").select(*cols)
    truncated = kept.withColumn("time_stamp", F.date_trunc("second", "time_stamp"))
    assert restored.exceptAll(truncated).count() == 0 and truncated.exceptAll(restored).count() == 0
    keys = msgs.join(ledger.select("transaction_id", "user_id"), "transaction_id")
    assert keys.where(F.col("key") != F.col("user_id").cast("string")).count() == 0


def test_late_arrivals_threshold(spark, root):
    rows = batch.late_arrivals(spark, root).collect()
    assert all(r.lag_seconds >= 3600 for r in rows)
    assert all((r.msg_time - r.time_stamp) > dt.timedelta(hours=1) for r in rows)


def test_replayed_transactions_are_in_ledger(spark, root):
    ids = {r.transaction_id for r in batch.replayed_transactions(spark, root).collect()}
    stored = {r[0] for r in duckdb.sql(f"select transaction_id from '{root}/ledger.parquet'").fetchall()}
    kept = {r.transaction_id for r in batch.dedupe_transactions(spark, root).collect()}
    assert ids == kept & stored
