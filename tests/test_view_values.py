"""The values of the single screening steps and customer views, worked out in plain Python from the parsed rows."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from swipeguard.plans import batch, jobs
from swipeguard.schemas import LEDGER_COLUMNS
from swipeguard.sources import tables
from tests.plain_rules import zip_number_value, zip_verdict_value


@pytest.fixture(scope="module", params=["sf_small", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def same(found, expected):
    assert Counter(tuple(r) for r in found.collect()) == Counter(expected)


@pytest.fixture(scope="module")
def purchases(spark, root):
    """New purchases of known users, each with its account, joined by hand."""
    stored = {r.transaction_id for r in tables.ledger(spark, root).select("transaction_id").collect()}
    accounts = {}
    for a in tables.accounts(spark, root).collect():
        accounts.setdefault(a.user_id, []).append(a)
    rows = batch.dedupe_transactions(spark, root).collect()
    return [(r, a) for r in rows if r.transaction_id not in stored for a in accounts.get(r.user_id, [])]


def gap(purchase, account):
    home, store = zip_number_value(account.zipcode), zip_number_value(purchase.local_zipcode)
    return None if home is None or store is None else abs(home - store)


def test_channels_and_zip_rules(spark, root, purchases):
    shop = [(r, a) for r, a in purchases if r.is_local == "YES"]
    far = [(r, a) for r, a in shop if (gap(r, a) or 0) > 10000]
    same(batch.purchase_channels(spark, root), [(r.transaction_id, r.is_local, r.is_local == "YES") for r, _ in purchases])
    same(batch.zip_gaps(spark, root), [(r.transaction_id, r.user_id, a.zipcode, r.local_zipcode, gap(r, a)) for r, a in shop])
    same(batch.remote_purchases(spark, root), [(r.transaction_id, r.user_id, gap(r, a)) for r, a in far if a.is_traveling == "NO"])
    same(batch.travel_exemptions(spark, root),
         [(r.transaction_id, r.user_id, gap(r, a), a.is_traveling) for r, a in far if a.is_traveling != "NO"])
    same(batch.billing_mismatches(spark, root), [(r.transaction_id, r.user_id, r.billing_zipcode, a.zipcode)
                                                 for r, a in purchases if r.is_local != "YES" and r.billing_zipcode != a.zipcode])


def test_active_accounts(spark, root, purchases):
    users = {r.user_id for r, _ in purchases}
    same(batch.active_accounts(spark, root), [tuple(a) for a in tables.accounts(spark, root).collect() if a.user_id in users])


def test_limit_declines(spark, root, purchases):
    """Each account's purchases one after another; those over the limit leave the balance as it was."""
    expected, balance = [], {}
    for r, a in sorted(purchases, key=lambda p: (p[0].time_stamp, p[0].transaction_id)):
        if zip_verdict_value(r.is_local, a.zipcode, r.local_zipcode, r.billing_zipcode, a.is_traveling) is None:
            now = balance.setdefault(r.user_id, a.current_balance)
            if now + r.amount > a.credit_card_limit:
                expected.append((r.transaction_id, r.user_id, r.amount, now, a.credit_card_limit))
            else:
                balance[r.user_id] = now + r.amount
    assert expected
    same(batch.limit_declines(spark, root), expected)


def screened(purchases):
    """The ledger rows of purchases with their accounts, decided one after another."""
    rows, balance = [], {}
    for r, a in sorted(purchases, key=lambda p: (p[0].time_stamp, p[0].transaction_id)):
        now = balance.setdefault(r.user_id, a.current_balance)
        verdict = zip_verdict_value(r.is_local, a.zipcode, r.local_zipcode, r.billing_zipcode, a.is_traveling)
        if verdict == "bad_zipcode":
            continue
        if verdict is None:
            verdict = "limit reached" if now + r.amount > a.credit_card_limit else "NO"
        if verdict == "NO":
            balance[r.user_id] = now + r.amount
        rows.append((*(verdict if c == "alerted" else r[c] for c in LEDGER_COLUMNS), balance[r.user_id]))
    return rows


def test_ledger_after_a_run(spark, root, purchases):
    stored = [(*(r[c] for c in LEDGER_COLUMNS), None) for r in tables.ledger(spark, root).collect()]
    same(batch.ledger_append(spark, root), stored + screened(purchases))


def test_new_customers_are_screened_after_their_load(spark, root, purchases):
    known, new = {a.user_id for a in tables.accounts(spark, root).collect()}, {}
    for r in sorted(batch.parse_customers(spark, root).collect(), key=lambda r: r.line_id):
        if r.user_id not in known:
            new.setdefault(r.user_id, r)
    stored = {r.transaction_id for r in tables.ledger(spark, root).select("transaction_id").collect()}
    theirs = [(r, new[r.user_id]) for r in batch.dedupe_transactions(spark, root).collect()
              if r.user_id in new and r.transaction_id not in stored]
    assert theirs
    expected = screened(purchases + theirs)
    same(batch.load_and_screen(spark, root), expected)
    same(jobs.load_and_screen_tables(spark, root).select(*LEDGER_COLUMNS, "balance_after"), expected)


def test_stored_verdicts_against_current_accounts(spark, root):
    accounts = {a.user_id: a for a in tables.accounts(spark, root).collect()}
    expected = []
    for r in tables.ledger(spark, root).collect():
        if a := accounts.get(r.user_id):
            verdict = zip_verdict_value(r.is_local, a.zipcode, r.local_zipcode, r.billing_zipcode, a.is_traveling)
            verdict = None if verdict == "bad_zipcode" else verdict
            if r.alerted not in ((verdict,) if verdict else ("NO", "limit reached")):
                expected.append((r.transaction_id, r.alerted, verdict))
    same(batch.ledger_verdict_audit(spark, root), expected)


def test_customer_file_views(spark, root):
    valid, rejects = batch.parse_customers(spark, root).collect(), batch.customer_rejects(spark, root).collect()
    first = {}
    for r in sorted(valid, key=lambda r: r.line_id):
        first.setdefault(r.user_id, r)
    found = batch.dedupe_customers(spark, root)
    same(found, [tuple(r[c] for c in found.columns) for r in first.values()])
    same(batch.loaded_customer_count(spark, root), [(len(valid), len(rejects), len(first))])
    same(batch.customer_reject_counts(spark, root), [(*k, n) for k, n in Counter((r.source_file, r.reason) for r in rejects).items()])
    known = {a.user_id for a in tables.accounts(spark, root).collect()}
    same(batch.account_seed(spark, root), [(u, r.zipcode, r.credit_card_limit, r.current_balance, r.is_traveling, Decimal(0))
                                           for u, r in first.items() if u not in known])
