"""Bursts, linked customers, late account edits and fraud cases, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest

from swipeguard.operators import fraud
from swipeguard.operators.bursts import purchase_bursts
from swipeguard.plans import batch
from swipeguard.sources import tables
from swipeguard.streaming import bursts as stream
from tests.plain_rules import zip_verdict_value
from tests.test_account_edits import account_versions

T0 = dt.datetime(2026, 3, 2)


@pytest.fixture(scope="module", params=["sf_small", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def plain_bursts(rows, gap=1800, minimum=4):
    of_user = defaultdict(list)
    for user, time, amount in rows:
        of_user[user].append((time, amount))
    found = set()
    for user, bought in of_user.items():
        series = []
        for time, amount in [*sorted(bought), (dt.datetime(9999, 1, 1, tzinfo=bought[0][0].tzinfo), D(0))]:
            if series and time - series[-1][0] >= dt.timedelta(seconds=gap):
                if len(series) >= minimum:
                    found.add((user, series[0][0], series[-1][0], len(series), sum(a for _, a in series)))
                series = []
            series.append((time, amount))
    return found


def test_bursts_of_the_topic(spark, root):
    rows = batch.dedupe_transactions(spark, root).select("user_id", "time_stamp", "amount")
    expected = plain_bursts(map(tuple, rows.collect()))
    found = [tuple(r) for r in purchase_bursts(rows).collect()]
    assert expected and len(found) == len(expected) and set(found) == expected


@pytest.mark.parametrize("batches", [1, 7])
def test_late_purchases_replace_burst_alerts(spark, tmp_path, batches):
    """Made-up purchases in no order; pauses of exactly the gap, equal times, and refunds."""
    rng = random.Random(batches)
    rows = [(u, T0 + dt.timedelta(minutes=10 * rng.randrange(60 * u)), D(rng.randrange(-5, 50))) for u in range(6) for _ in range(20 * u)]
    schema = "user_id bigint, time_stamp timestamp, amount decimal(18,2)"
    for i in range(batches):
        for _ in range(2):  # the second call is a repeat after a restart
            stream.add_batch(spark.createDataFrame(rows[i::batches], schema), i, str(tmp_path))
    found = [tuple(r) for r in stream.read_alerts(spark, str(tmp_path)).collect()]
    expected = plain_bursts(rows)
    assert len(found) == len(expected) and set(found) == expected
    withdrawn = stream.read_changes(spark, str(tmp_path)).where("transactions is null").count()
    assert (withdrawn > 0) == (batches > 1)


def plain_groups(customers):
    """Customers by group, found by following shared numbers from one to the next."""
    holders, numbers = defaultdict(set), defaultdict(set)
    for user, ssn, card in customers:
        for kind, text, length in (("ssn", ssn, 9), ("card", card, 16)):
            digits = re.sub("[ -]", "", text or "")
            if user is not None and re.fullmatch(f"[0-9]{{{length}}}", digits) and len(set(digits)) > 1:
                holders[kind, digits].add(user)
                numbers[user].add((kind, digits))
    found, seen = set(), set()
    for user in sorted(numbers):
        group, todo = set(), [user]
        while todo:
            one = todo.pop()
            if one not in seen:
                seen.add(one)
                group.add(one)
                todo += [u for n in numbers[one] for u in holders[n]]
        if len(group) > 1:
            found |= {(u, min(group), len(group)) for u in group}
    return found


def test_linked_customers(spark, root):
    master = tables.customer_master(spark, root).select("user_id", "ssn", "credit_card_number")
    expected = plain_groups(map(tuple, master.collect()))
    found = [tuple(r) for r in batch.linked_customers(spark, root).collect()]
    assert expected and len(found) == len(expected) and set(found) == expected


def test_a_long_chain_of_customers_is_one_group(spark):
    """Made-up numbers: each customer shares a card with the one before or a social security number with the next."""
    chain = [(i, f"{100000000 + i // 2}", f"{10**15 + (i + 1) // 2:016d}") for i in range(150)]
    apart = [(1000, "000-00-0000", "NA"), (1001, "000 00 0000", "NA"), (1002, None, "٣" * 15 + "1"), (1003, "", "٣" * 15 + "1")]
    rows = spark.createDataFrame(chain + apart, "user_id bigint, ssn string, credit_card_number string")
    assert {tuple(r) for r in fraud.linked_customers(rows).collect()} == {(i, 0, 150) for i in range(150)}


def test_false_alarms(spark, root):
    edits, accounts = tables.read_table(spark, root, "account_edits"), tables.accounts(spark, root)
    touched = edits.select("user_id")
    rows = batch.enriched_transactions(spark, root).join(touched, on="user_id", how="left_semi").collect()
    edits = edits.select("edit_id", "edit_time", "user_id", "zipcode", "credit_card_limit", "current_balance", "is_traveling")
    versions = defaultdict(list)
    for user, _, start, _, zipcode, _, _, traveling, _ in account_versions(
            [tuple(r) for r in accounts.join(touched, on="user_id", how="left_semi").collect()], [tuple(e) for e in edits.collect()]):
        versions[user].append((start, zipcode, traveling))
    expected = set()
    for r in rows:
        def judge(version, row=r):
            return zip_verdict_value(row.is_local, version[1], row.local_zipcode, row.billing_zipcode, version[2])

        now = judge([v for v in versions[r.user_id] if v[0] is None or v[0] <= r.time_stamp][-1])
        better = [v[0] for v in versions[r.user_id] if v[0] and dt.timedelta(0) < v[0] - r.time_stamp <= dt.timedelta(hours=48)
                  and judge(v) is None]
        if now in ("remote local", "wrong billing") and better:
            expected.add((r.transaction_id, r.user_id, r.time_stamp, now, better[0], int((better[0] - r.time_stamp).total_seconds())))
    found = [tuple(r) for r in batch.false_alarms(spark, root).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_false_alarms_at_the_edges(spark):
    """Made-up edits: one at the end of the window, one just after it, one at the time of purchase, and an unusable zip."""
    def at(hours):
        return T0 + dt.timedelta(hours=hours)

    buys = [(i, i, at(0), "NO", "NA", "00009") for i in (1, 2, 3, 4)]
    states = [(i, None, at(end), "00001", "NO") for i, end in ((1, 48), (2, 48.001), (3, 0), (4, 1))] + [
        (1, at(48), None, "00009", "NO"), (2, at(48.001), None, "00009", "NO"), (3, at(0), None, "00009", "NO"),
        (4, at(1), at(2), "00002", "NO"), (4, at(2), at(3), "00009", "NO"), (4, at(3), None, "00001", "NO")]
    found = fraud.false_alarms(
        spark.createDataFrame(buys, "transaction_id long, user_id long, time_stamp timestamp, is_local string, local_zipcode string, billing_zipcode string"),
        spark.createDataFrame(states, "user_id long, valid_from timestamp, valid_to timestamp, zipcode string, is_traveling string"))
    assert {(r.transaction_id, r.alerted, r.seconds_late) for r in found.collect()} == {
        (1, "wrong billing", 48 * 3600), (4, "wrong billing", 7200)}


def largest_step(plan) -> int:
    """The most rows that any step of a plan has put out."""
    kind = plan.getClass().getSimpleName()
    inner = [plan.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [plan.plan()] if kind.endswith("QueryStageExec") else []
    below = [plan.children().apply(i) for i in range(plan.children().size())]
    own = plan.metrics().get("numOutputRows")
    return max([own.get().value() if own.isDefined() else 0, *map(largest_step, inner + below)])


def test_false_alarms_of_a_busy_account_that_is_edited_all_the_time(spark):
    """Made-up purchases and edits of one account within two days; no purchase may meet all edits."""
    pick = random.Random(5)
    start = dt.datetime(2026, 3, 3)
    zips = [None, "x", "0", "1", " 10001", "10002", "20001", "20002", "30003", "99999", str(2**63 - 1), str(2**63 - 10001)]
    times = [start + dt.timedelta(minutes=5 * i) for i in range(400)]
    states = [(1, a, b, pick.choice(zips), pick.choice(["NO"] * 30 + ["YES", None])) for a, b in zip([None, *times], [*times, None], strict=True)]
    buys = [(i, 1, start + dt.timedelta(minutes=pick.randrange(2000)), pick.choice(["YES", "NO"]), pick.choice(zips), pick.choice(zips)) for i in range(1500)]
    found = fraud.false_alarms(
        spark.createDataFrame(buys, "transaction_id long, user_id long, time_stamp timestamp, is_local string, local_zipcode string, billing_zipcode string"),
        spark.createDataFrame(states, "user_id long, valid_from timestamp, valid_to timestamp, zipcode string, is_traveling string"))
    expected = set()
    for i, _, at, local, store, billing in buys:
        verdicts = [(a, zip_verdict_value(local, home, store, billing, traveling)) for _, a, _, home, traveling in states]
        now = [v for a, v in verdicts if a is None or a <= at][-1]
        better = [a for a, v in verdicts if a and at < a <= at + dt.timedelta(hours=48) and v is None]
        if now in ("remote local", "wrong billing") and better:
            expected.add((i, now, better[0]))
    rows = found.collect()
    assert len(rows) == len(expected) and {(r.transaction_id, r.alerted, r.cleared_at) for r in rows} == expected
    assert largest_step(found._jdf.queryExecution().executedPlan()) < 60_000


def test_fraud_cases_add_up_what_the_single_views_find(spark, root):
    findings = {
        "zip_declines": batch.screen_transactions(spark, root).where("alerted in ('remote local', 'wrong billing')"),
        "trips": batch.impossible_trips(spark, root),
        "bursts": purchase_bursts(batch.dedupe_transactions(spark, root)),
        "unusual": batch.unusual_purchases(spark, root),
        "foreign_cards": batch.misused_cards(spark, root),
    }
    counts = {sign: Counter(r.user_id for r in rows.select("user_id").collect()) for sign, rows in findings.items()}
    group = {r.user_id: r.group_id for r in batch.linked_customers(spark, root).collect()}
    users = {u for c in counts.values() for u in c if u is not None}
    together = Counter(group[u] for u in users if u in group)
    expected = {(u, *(c[u] for c in counts.values()), sum(u in c for c in counts.values()), together[group[u]] - 1 if u in group else 0)
                for u in users}
    found = [tuple(r) for r in batch.fraud_cases(spark, root).collect()]
    assert len(found) == len(expected) and set(found) == expected
