"""Splitting a hot account over partitions gives exactly the whole-account fold.

The purchases are made up for the test: one busy account with a large limit (split
into segments), one busy account whose limit is reached part-way (whose balance is
walked in order first), and small accounts around them.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from swipeguard.operators import authorize, screening
from swipeguard.operators.authorize import plan_segments
from swipeguard.schemas import ACCOUNT_SCHEMA, LEDGER_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def frames(spark):
    rnd = random.Random(7)
    accounts = [(1, "10000", D("5000000.00"), D("0.00"), "NO", D("0.00")),
                (2, "10000", D("900.00"), D("100.00"), "NO", D("0.00"))]
    accounts += [(u, "10000", D("500.00"), D("50.00"), "NO", D("0.00")) for u in range(3, 40)]
    rows = []
    tid = 0
    for user, n in [(1, 3000), (2, 2500)] + [(u, 20) for u in range(3, 40)]:
        for _ in range(n):
            tid += 1
            amount = D(rnd.choice([-2500, 0, 199, 1250, 4999, 12000])) / 100
            local = rnd.random() < 0.3
            rows.append((tid, user, T0 + dt.timedelta(seconds=rnd.randrange(10 ** 6)), "c", amount,
                         "YES" if local else "NO", "s", "a", str(10000 + rnd.choice([5, 20000])) if local else "NA",
                         "o", "10000" if rnd.random() < 0.9 else "10001", "k", "d", "NO"))
    return (spark.createDataFrame(accounts, ACCOUNT_SCHEMA),
            spark.createDataFrame(rows, LEDGER_SCHEMA).repartition(5))


def _plain_fold(accounts, purchases):
    """Verdict and balance of every purchase, one after another in plain Python."""
    state, decided = {a.user_id: [a.current_balance, a.credit_card_limit] for a in accounts.collect()}, set()
    for r in sorted(purchases.collect(), key=lambda r: (r.time_stamp, r.transaction_id)):
        balance, limit = state[r.user_id]
        if r.is_local == "YES":
            verdict = "remote local" if int(r.local_zipcode) > 20000 else None
        else:
            verdict = "wrong billing" if r.billing_zipcode != "10000" else None
        verdict = verdict or ("limit reached" if balance + r.amount > limit else "NO")
        if verdict == "NO":
            state[r.user_id][0] = balance + r.amount
        decided.add((r.transaction_id, r.user_id, verdict, state[r.user_id][0]))
    return decided


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_split_accounts_equal_a_plain_fold(frames, partitions):
    accounts, purchases = frames
    run = screening.screen(purchases, accounts, None, partitions=partitions)
    assert {tuple(r) for r in run.verdicts().collect()} == _plain_fold(accounts, purchases)


def test_verdicts_survive_a_skewed_join(spark, frames):
    """A join whose hot partition Spark splits hands an account's purchases on in pieces."""
    forced = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {k: spark.conf.get(k) for k in forced}
    try:
        for k, v in forced.items():
            spark.conf.set(k, v)
        accounts, purchases = frames
        assert {tuple(r) for r in screening.screen(purchases, accounts, None).verdicts().collect()} == _plain_fold(accounts, purchases)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_plan_segments_walks_headroom():
    # (pid, user, rows, candidates, total, need, opening, limit)
    summaries = [(0, 1, 10, 10, 500, 600, 0, 1000), (1, 1, 10, 10, 300, 350, 0, 1000),
                 (2, 1, 5, 5, 100, 100, 0, 1000),
                 (0, 2, 10, 10, 500, 600, 0, 700), (1, 2, 10, 10, 300, 350, 0, 700), (2, 2, 4, 4, 1, 1, 0, 700)]
    starts, walked = plan_segments(summaries)
    # Account 1 splits everywhere; account 2 runs out of headroom in its second
    # segment, which still gets its exact opening and starts the walk.
    assert starts == {(1, 1): (500, 500, 10), (2, 1): (800, 800, 20), (1, 2): (500, 500, 10)}
    assert walked == {2: (1, 200)}


@pytest.mark.parametrize("block", [1, 7, 512])
def test_walk_reads_amounts_only_and_leaves_all_rows_parallel(spark, frames, monkeypatch, block):
    """Two thirds of the purchases belong to accounts that live at their limit, in any number of partitions."""
    monkeypatch.setattr(authorize, "BLOCK_PURCHASES", block)
    accounts, purchases = frames
    walked, shown = [], authorize._walked_openings
    monkeypatch.setattr(authorize, "_walked_openings", lambda *args: walked.append(args[3]) or shown(*args))
    run = screening.screen(purchases.where("user_id <= 2"), accounts.withColumn("credit_card_limit", F.lit(D("900.00"))), None, partitions=9)
    assert {tuple(r) for r in run.verdicts().collect()} == _plain_fold(accounts.withColumn("credit_card_limit", F.lit(D("900.00"))), purchases.where("user_id <= 2"))
    assert walked[0].keys() == {1, 2}
    # Every partition of the fold decides its own part of the busy accounts.
    assert run.decided.where("user_id = 1").select(F.spark_partition_id()).distinct().count() >= 4


def test_measuring_segments_reads_no_texts(frames, monkeypatch):
    measure = authorize._measure_edges

    def narrow_only(batches):
        for batch in batches:
            assert not {"description", "local_address"} & set(batch.schema.names)
            yield from measure([batch])

    monkeypatch.setattr(authorize, "_measure_edges", narrow_only)
    accounts, purchases = frames
    assert screening.screen(purchases, accounts, None, partitions=1).decided.count() == purchases.count()


def test_measuring_looks_only_at_accounts_that_may_go_on(monkeypatch):
    """Of 500 accounts in a partition, the first and the latest may go on in another one."""
    users = [u for u in range(500) for _ in range(4)]
    rows = pa.table({"user_id": users, "_pid": pa.array([3] * 2000, pa.int32()), "_has_early": [False] * 2000, "_amount_c": [5] * 2000,
                     "_open_c": [10] * 2000, "_limit_c": [90] * 2000})
    sums, measured = [], authorize.np.cumsum
    monkeypatch.setattr(authorize.np, "cumsum", lambda amounts: sums.append(1) or measured(amounts))
    found = [r for batch in authorize._measure_edges(rows.to_batches(1002)) for r in batch.to_pylist()]
    assert [tuple(r.values()) for r in found] == [(3, 0, 4, 4, 20, 20, 10, 90), (3, 499, 4, 4, 20, 20, 10, 90)]
    assert len(sums) == 4
