"""The distributed fold against a plain Python fold, on random made-up histories.

Amounts include refunds, zeros and exact hits on the limit; some accounts start
over their limit; the balance-free verdicts are random. Both partitioned forms of
the fold (whole accounts, split accounts) must give the Python answer.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from swipeguard.operators.authorize import authorize

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("transaction_id bigint, user_id bigint, time_stamp timestamp, amount decimal(18,2), "
          "credit_card_limit decimal(18,2), current_balance decimal(18,2), total_purchase decimal(18,2), "
          "early string")


def _history(seed: int):
    rnd = random.Random(seed)
    rows, tid = [], 0
    for user in range(1, 60):
        limit = rnd.choice([0, 1000, 5000, 100000, 10 ** 7])
        opening = rnd.choice([0, limit, limit + 500, limit // 2, -3000])
        n = rnd.choice([1, 3, 20, 400]) if user > 2 else 2500
        for _ in range(n):
            tid += 1
            amount = rnd.choice([0, -1500, 1, 99, 2500, 7300, 60000])
            early = rnd.choice([None] * 8 + ["remote local", "wrong billing"])
            rows.append((tid, user, T0 + dt.timedelta(seconds=rnd.randrange(10 ** 6)), D(amount) / 100,
                         D(limit) / 100, D(opening) / 100, D(0), early))
    return rows


def _python_fold(rows):
    out = {}
    by_user = {}
    for r in rows:
        by_user.setdefault(r[1], []).append(r)
    for user, items in by_user.items():
        items.sort(key=lambda r: (r[2], r[0]))
        balance = items[0][5]
        for tid, _, _, amount, limit, _, _, early in items:
            if early is not None:
                verdict = early
            elif balance + amount > limit:
                verdict = "limit reached"
            else:
                balance += amount
                verdict = "NO"
            out[tid] = (verdict, balance)
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("partitions", [1, 7])
def test_fold_matches_python(spark, seed, partitions):
    rows = _history(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = {r.transaction_id: (r.alerted, r.balance_after)
           for r in authorize(df, partitions=partitions).collect()}
    assert got == _python_fold(rows)
