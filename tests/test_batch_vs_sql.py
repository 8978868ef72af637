"""Batch views against their SQL statements, on the scale tables and the odd tables."""

from __future__ import annotations

import pytest

from swipeguard.plans import batch, batch_sql
from tests.compare import assert_same_rows, duck

CASES = [
    ("parse_transactions", batch_sql.PARSE_TRANSACTIONS_SQL),
    ("transaction_rejects", batch_sql.TRANSACTION_REJECTS_SQL),
    ("reject_reason_counts", batch_sql.REJECT_REASON_COUNTS_SQL),
    ("dedupe_transactions", batch_sql.DEDUPE_TRANSACTIONS_SQL),
    ("zip_verdicts", batch_sql.ZIP_VERDICTS_SQL),
    ("sequential_authorization", batch_sql.SEQUENTIAL_AUTHORIZATION_SQL),
    ("screen_transactions", batch_sql.SCREEN_TRANSACTIONS_SQL),
    ("closing_accounts", batch_sql.CLOSING_ACCOUNTS_SQL),
    ("verdict_counts", batch_sql.VERDICT_COUNTS_SQL),
    ("parse_customers", batch_sql.PARSE_CUSTOMERS_SQL),
    ("customer_rejects", batch_sql.CUSTOMER_REJECTS_SQL),
    ("new_customers", batch_sql.NEW_CUSTOMERS_SQL),
    ("recent_alerts", batch_sql.RECENT_ALERTS_SQL),
    ("recent_transactions", batch_sql.RECENT_TRANSACTIONS_SQL),
    ("ledger_with_accounts", batch_sql.LEDGER_WITH_ACCOUNTS_SQL),
    ("alerts_by_category", batch_sql.ALERTS_BY_CATEGORY_SQL),
    ("daily_verdict_counts", batch_sql.DAILY_VERDICT_COUNTS_SQL),
    ("account_activity_summary", batch_sql.ACCOUNT_ACTIVITY_SUMMARY_SQL),
    ("alerted_ledger", batch_sql.ALERTED_LEDGER_SQL),
    ("redelivered_messages", batch_sql.REDELIVERED_MESSAGES_SQL),
    ("unknown_user_transactions", batch_sql.UNKNOWN_USER_TRANSACTIONS_SQL),
    ("busiest_accounts", batch_sql.BUSIEST_ACCOUNTS_SQL),
    ("late_arrivals", batch_sql.LATE_ARRIVALS_SQL),
    ("unusual_purchases", batch_sql.UNUSUAL_PURCHASES_SQL),
    ("misused_cards", batch_sql.MISUSED_CARDS_SQL),
    ("merchant_decline_rates", batch_sql.MERCHANT_DECLINE_RATES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
def test_matches_sql_statement(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    df = getattr(batch, name)(spark, root)
    assert_same_rows(df, duck(root), sql)
