"""Screenings compared with each other, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from swipeguard.operators.comparisons import impossible_trips
from swipeguard.plans import batch
from swipeguard.sources import tables
from tests.plain_rules import zip_verdict_value

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=["sf_small", "odd_root"])
def purchases(spark, request):
    """A folder and its screenable purchases with their account state."""
    root = request.getfixturevalue(request.param)
    arrivals = batch.dedupe_transactions(spark, root).select("transaction_id", "msg_time", "msg_partition", "msg_offset")
    return root, batch.enriched_transactions(spark, root).drop("msg_time", "msg_partition", "msg_offset").join(
        arrivals, "transaction_id").collect()


def _decide(rows, order, threshold=10000):
    """Verdict of each purchase, decided one by one."""
    balance, verdicts = {}, {}
    for r in sorted(rows, key=order):
        verdict = zip_verdict_value(r.is_local, r.zipcode, r.local_zipcode, r.billing_zipcode, r.is_traveling, threshold)
        if verdict == "bad_zipcode":
            continue
        now = balance.setdefault(r.user_id, r.current_balance)
        if verdict is None:
            verdict = "limit reached" if now + r.amount > r.credit_card_limit else "NO"
            if verdict == "NO":
                balance[r.user_id] = now + r.amount
        verdicts[r.transaction_id] = verdict
    return verdicts


def test_threshold_backtest(spark, purchases):
    root, rows = purchases
    now, new = (_decide(rows, lambda r: (r.time_stamp, r.transaction_id), t) for t in (10000, 800))
    expected = defaultdict(list)
    for r in rows:
        if r.transaction_id in now:
            expected[now[r.transaction_id], new[r.transaction_id]].append(r)
    got = {(r.alerted_now, r.alerted_new): (r.transactions, r.accounts, r.amount_total)
           for r in batch.zip_threshold_backtest(spark, root).collect()}
    assert got == {k: (len(v), len({r.user_id for r in v}), sum((r.amount for r in v), Decimal(0))) for k, v in expected.items()}


def test_late_arrivals_change_verdicts(spark, purchases):
    root, rows = purchases
    arrived = _decide(rows, lambda r: (r.msg_time, r.msg_partition, r.msg_offset))
    bought = _decide(rows, lambda r: (r.time_stamp, r.transaction_id))
    expected = {t: (v, bought[t]) for t, v in arrived.items() if v != bought[t]}
    found = batch.late_arrival_verdicts(spark, root)
    assert found.columns == ["transaction_id", "user_id", "time_stamp", "msg_time", "amount", "stream_alerted", "batch_alerted"]
    assert {r.transaction_id: (r.stream_alerted, r.batch_alerted) for r in found.collect()} == expected


def _trips(rows, window=3600, threshold=10000):
    found, previous = set(), {}
    for r in sorted(rows, key=lambda r: (r.time_stamp, r.transaction_id)):
        zip_code = (r.local_zipcode or "").strip()
        if r.is_local != "YES" or not (zip_code.isascii() and zip_code.isdigit()):
            continue
        last = previous.get(r.user_id)
        if last and r.time_stamp - last[1] <= dt.timedelta(seconds=window) and abs(int(zip_code) - last[2]) > threshold:
            found.add((r.transaction_id, r.user_id, last[0], int((r.time_stamp - last[1]).total_seconds()),
                       abs(int(zip_code) - last[2]), r.alerted))
        previous[r.user_id] = (r.transaction_id, r.time_stamp, int(zip_code))
    return found


def test_impossible_trips_over_stored_and_new_purchases(spark, purchases):
    root, _ = purchases
    new = batch.screen_transactions(spark, root)
    rows = tables.ledger(spark, root).select(*new.columns[:-1]).unionByName(new.drop("balance_after")).collect()
    got = [tuple(r) for r in batch.impossible_trips(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == _trips(rows)


def test_impossible_trips_at_the_edges(spark):
    """Made-up purchases: a window exactly full, one just over it, equal times, and zips that can't be compared."""
    def buy(i, user, seconds, zip_code, local="YES"):
        return i, user, T0 + dt.timedelta(seconds=seconds), local, zip_code, "NO"

    rows = spark.createDataFrame([
        buy(1, 1, 10, "10000"), buy(2, 1, 3610, " 90000 "), buy(3, 1, 7210.5, "10000"),  # second one is over the window
        buy(4, 2, 3599, "00001"), buy(5, 2, 3599, "50000"), buy(6, 2, 3601, "x"), buy(7, 2, 3602, "00001"),
        buy(8, 3, 5, "10000"), buy(9, 3, 6, "90000", None), buy(10, 3, 7, "20000"), buy(11, 3, 8, None),
    ], "transaction_id long, user_id long, time_stamp timestamp, is_local string, local_zipcode string, alerted string")
    assert {tuple(r)[:5] for r in impossible_trips(rows).collect()} == {
        (2, 1, 1, 3600, 80000), (5, 2, 4, 0, 49999), (7, 2, 5, 3, 49999)}
