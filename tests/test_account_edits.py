"""Account versions and edits that come in late, against a plain walk through the edits."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D
from itertools import groupby

import pytest

from swipeguard.plans import jobs
from swipeguard.schemas import ACCOUNT_EDIT_SCHEMA, ACCOUNT_SCHEMA, LEDGER_SCHEMA

T0 = dt.datetime(2026, 3, 2)


def account_versions(accounts, edits):
    """Rows (user, version, from, to, the four fields, total) of all accounts, one edit after another."""
    rows = []
    for user, *state, total in accounts:
        own = sorted((e for e in edits if e[2] == user), key=lambda e: (e[1], e[0]))
        found = [(None, list(state))]
        for time, same in groupby(own, key=lambda e: e[1]):
            new = list(found[-1][1])
            for e in same:
                new = [b if a is None else a for a, b in zip(e[3:], new, strict=True)]
            if new != found[-1][1]:
                found.append((time, new))
        ends = [time for time, _ in found[1:]] + [None]
        rows += [(user, i + 1, time, end, *new, total) for i, ((time, new), end) in enumerate(zip(found, ends, strict=True))]
    return rows


@pytest.mark.parametrize("commits", [1, 3])
def test_history_does_not_depend_on_how_edits_arrive(spark, tmp_path, commits):
    rng = random.Random(3)
    accounts = [(u, rng.choice([None, "00001"]), D("10.00"), D(u), rng.choice([None, "NO"]), D(0)) for u in range(1, 30)]
    edits = [(i, T0 + dt.timedelta(seconds=rng.randrange(40)), rng.randrange(1, 35), *(
        rng.choice([None, None, v]) for v in (rng.choice(["00001", ""]), D(rng.randrange(3)), D(rng.randrange(3)), rng.choice(["YES", "yes"])))) for i in range(300)]
    spark.createDataFrame(accounts, ACCOUNT_SCHEMA).write.parquet(f"{tmp_path}/accounts")
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(f"{tmp_path}/ledger")
    store = jobs.open_store(spark, f"{tmp_path}/store", f"{tmp_path}/accounts", f"{tmp_path}/ledger")
    assert jobs.account_history(store).count() == len(accounts)
    rng.shuffle(edits)
    for i in range(commits):
        jobs.edit_accounts(spark.createDataFrame(edits[i::commits], ACCOUNT_EDIT_SCHEMA), store)
    expected = account_versions(accounts, edits)
    found = [tuple(r) for r in jobs.account_history(store).collect()]
    assert len(found) == len(expected) and set(found) == set(expected)
    last = {row[0]: row[4:] for row in expected}
    assert {r.user_id: tuple(r)[1:] for r in store.read(jobs.ACCOUNTS).collect()} == last
    assert {r.user_id for r in store.read(jobs.UNKNOWN_EDITS).collect()} == {e[2] for e in edits} - set(last)
