"""Golden cases for the screening order: every boundary and precedence of the rules.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from swipeguard.operators import screening
from swipeguard.schemas import ACCOUNT_SCHEMA, LEDGER_SCHEMA

T0 = dt.datetime(2024, 1, 1, 9, 0, 0, tzinfo=dt.timezone.utc)

ACCOUNTS = [
    (1, "50000", D("1000.00"), D("900.00"), "NO", D("0.00")),
    (2, "50000", D("1000.00"), D("0.00"), "YES", D("0.00")),
    (3, "02134", D("500.00"), D("100.00"), "NO", D("0.00")),
    (4, "50000", D("0.30"), D("0.10"), "NO", D("0.00")),
    (5, "50000", D("100.00"), D("25.00"), "NO", D("0.00")),
]

# (id, user, amount, is_local, local_zip, billing_zip, expected verdict, expected balance_after)
PURCHASES = [
    (1, 1, "200.00", "NO", "NA", "50000", "limit reached", "900.00"),
    (2, 1, "60.00", "NO", "NA", "50000", "NO", "960.00"),
    (3, 1, "10.00", "YES", "60000", "NA", "NO", "970.00"),
    (4, 1, "500.00", "YES", "39999", "NA", "remote local", "970.00"),
    (5, 1, "500.00", "NO", "NA", "50001", "wrong billing", "970.00"),
    (6, 1, "30.00", "NO", "NA", "50000", "NO", "1000.00"),
    (7, 1, "0.01", "NO", "NA", "50000", "limit reached", "1000.00"),
    (8, 1, "-50.00", "NO", "NA", "50000", "NO", "950.00"),
    (9, 2, "100.00", "YES", "90000", "NA", "NO", "100.00"),
    (10, 2, "950.00", "YES", "90000", "NA", "limit reached", "100.00"),
    (11, 2, "5.00", "NO", "NA", "90000", "wrong billing", "100.00"),
    (12, 3, "5.00", "NO", "NA", "2134", "wrong billing", "100.00"),
    (13, 3, "5.00", "yes", "02134", "NA", "wrong billing", "100.00"),
    (14, 4, "0.20", "NO", "NA", "50000", "NO", "0.30"),
    (15, 9, "5.00", "NO", "NA", "50000", None, None),
]

CLOSING = {1: ("950.00", "950.00"), 2: ("100.00", "100.00"), 3: ("100.00", "0.00"), 4: ("0.30", "0.30")}


def _frames(spark):
    accounts = spark.createDataFrame(ACCOUNTS, ACCOUNT_SCHEMA)
    rows = []
    for tid, user, amount, local, lzip, bzip, _, _ in PURCHASES:
        store = "store_1" if local.upper() == "YES" else "NA"
        online = "NA" if local.upper() == "YES" else "shop_1"
        rows.append((tid, user, T0, f"card_{user}", D(amount), local, store, "addr_1" if store != "NA" else "NA",
                     lzip, online, bzip, "cat_1", "desc", "NO"))
    purchases = spark.createDataFrame(rows, LEDGER_SCHEMA)
    return accounts, purchases


@pytest.fixture(scope="module")
def run(spark):
    accounts, purchases = _frames(spark)
    return screening.screen(purchases, accounts, ledger=None)


def test_verdicts_and_balances(run):
    got = {r.transaction_id: (r.alerted, str(r.balance_after)) for r in run.verdicts().collect()}
    expected = {tid: (v, b) for tid, _, _, _, _, _, v, b in PURCHASES if v is not None}
    assert got == expected


def test_unknown_user_has_no_row(run):
    assert 15 not in {r.transaction_id for r in run.verdicts().collect()}


def test_closing_accounts(run):
    got = {r.user_id: (str(r.current_balance), str(r.total_purchase)) for r in run.closing_accounts().collect()}
    assert got == CLOSING


def test_running_sum_would_differ(run):
    # A declined purchase consumes no credit: the second purchase of account 1 is approved.
    got = {r.transaction_id: r.alerted for r in run.verdicts().collect()}
    assert got[1] == "limit reached" and got[2] == "NO"


def test_result_does_not_depend_on_partitioning(spark):
    accounts, purchases = _frames(spark)
    a = screening.screen(purchases.repartition(7), accounts.repartition(3), None, partitions=5).verdicts()
    b = screening.screen(purchases.coalesce(1), accounts.coalesce(1), None, partitions=1).verdicts()
    assert sorted(a.collect()) == sorted(b.collect())


def test_home_zip_not_numeric_is_set_aside(spark):
    accounts = spark.createDataFrame([(7, "NA", D("100.00"), D("0.00"), "NO", D("0.00"))], ACCOUNT_SCHEMA)
    rows = [(70, 7, T0, "c", D("1.00"), "YES", "s", "a", "12345", "NA", "NA", "k", "d", "NO"),
            (71, 7, T0, "c", D("1.00"), "NO", "NA", "NA", "NA", "o", "99999", "k", "d", "NO")]
    run = screening.screen(spark.createDataFrame(rows, LEDGER_SCHEMA), accounts, None)
    assert [r.transaction_id for r in run.zip_rejects.collect()] == [70]
    assert {r.transaction_id: r.alerted for r in run.verdicts().collect()} == {71: "wrong billing"}
