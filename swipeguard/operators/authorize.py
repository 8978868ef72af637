"""Sequential authorization: the credit-limit decision, per account, in order.

A purchase is approved only if the balance plus its amount stays within the limit,
and only approved purchases move the balance. Each decision therefore depends on
all earlier decisions of the same account: it is an ordered fold, not a running
sum, and no window frame or associative aggregate expresses it. (Its transfer
function over the opening balance is piecewise with a number of pieces that grows
much faster than the number of purchases, so a general parallel prefix is not
practical either.)

Plan. The balance-free verdicts are computed first for all rows at once
(``functions.rules``). The fold streams over Arrow record batches of a partition
sorted by (account, order) with one running balance, so memory stays bounded by
the batch size; text columns pass through without conversion, and money is folded
in integer cents. Where an account's headroom covers the largest running sum of its
purchases in a batch, all are approved at once by a cumulative sum; only accounts
that may reach their limit are walked purchase by purchase.

Rows are range-partitioned by (account, order): small accounts sit whole inside one
partition, while a hot account is cut into consecutive segments spread over many.

A segment that does not start an account needs the balance the previous segment
ended with. A cheap first pass measures, for the accounts that straddle partition
boundaries only, each segment's total and its *need*: the largest running sum of
its amounts, i.e. the smallest headroom (limit minus balance) with which every
purchase of the segment is approved. Walking an account's segments in order on
the driver (a few numbers per partition), whenever the headroom at a segment's
start covers its need, the segment approves everything and the next opening is
exact: opening + total.

From the first segment whose need the headroom does not cover, an account must be
walked in order. Only its balance is: parallel tasks pack the amounts of the purchases
that could be approved into blocks, each with its total, its need and its smallest
amount, and one task per account passes over those blocks. A block that fits whole is
added at once, and one whose smallest amount is over the headroom is skipped; only the
others are opened. That gives every segment its exact opening, and then all segments
fold in parallel with all their columns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swipeguard.functions.values import cents, money_from_cents
from swipeguard.schemas import APPROVED, LIMIT_REACHED
from swipeguard.session import checkpoint_root, ship_with_closures

ship_with_closures("swipeguard")

BATCH_ORDER = ("time_stamp", "transaction_id")

# Segment summary emitted by the measuring pass for accounts at partition edges.
_SEGMENT_SCHEMA = T.StructType([
    T.StructField("pid", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("candidates", T.LongType()),
    T.StructField("total_c", T.LongType()),
    T.StructField("need_c", T.LongType()),
    T.StructField("open_c", T.LongType()),
    T.StructField("limit_c", T.LongType()),
])


def _columns(batch, *names):
    return [batch.column(n).to_numpy(zero_copy_only=False) for n in names]


def _measure_edges(batches):
    """Per partition: total, need and row counts of the first and the last account's segments."""
    pid = None
    stats = {}
    order = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        users, early = _columns(batch, "user_id", "_has_early")
        amounts = batch.column("_amount_c").fill_null(0).to_numpy(zero_copy_only=False)
        pid = int(batch.column("_pid")[0].as_py())
        effective = np.where(early, 0, amounts).astype(np.int64)
        # Accounts in the middle of a batch lie whole inside the partition, so only its first and last one are measured.
        changes = np.flatnonzero(users[1:] != users[:-1]) + 1
        spans = [(0, int(changes[0])), (int(changes[-1]), len(users))] if len(changes) else [(0, len(users))]
        for s, e in spans:
            user = int(users[s])
            if user not in stats:
                if len(order) >= 2:
                    # Only the first and the latest account of a partition can straddle an edge.
                    middle = order.pop()
                    stats.pop(middle)
                order.append(user)
                stats[user] = [0, 0, 0, None, batch.column("_open_c")[s].as_py(), batch.column("_limit_c")[s].as_py()]
            st = stats[user]
            run = np.cumsum(effective[s:e]) + st[2]
            cand = int((~early[s:e]).sum())
            if cand:
                peak = int(run[~early[s:e]].max())
                st[3] = peak if st[3] is None else max(st[3], peak)
            st[0] += e - s
            st[1] += cand
            st[2] = int(run[-1])
    rows = [(pid, u, *stats[u]) for u in order]
    if rows:
        cols = list(zip(*rows))
        yield pa.RecordBatch.from_arrays(
            [pa.array(cols[0], pa.int32()), pa.array(cols[1], pa.int64()),
             *[pa.array(c, pa.int64()) for c in cols[2:]]],
            schema=pa.schema([(f.name, pa.int32() if f.name == "pid" else pa.int64())
                              for f in _SEGMENT_SCHEMA.fields]))


def plan_segments(summaries):
    """Opening state of every continuing segment that sums alone can tell, and where accounts must be walked.

    ``summaries`` are rows of (pid, user_id, rows, candidates, total_c, need_c,
    open_c, limit_c). Returns ({(pid, user): (opening_c, last_approved_c, seq)},
    {user: (pid, headroom_c)}): the second holds the partition of the first segment
    whose need the headroom does not cover. That segment's own opening is still exact.
    """
    by_user = {}
    for s in summaries:
        by_user.setdefault(s[1], []).append(s)
    starts, walked = {}, {}
    for user, segs in by_user.items():
        segs.sort(key=lambda s: s[0])
        balance, limit = segs[0][6], segs[0][7]
        last_approved, seq = None, 0
        for k, (pid, _, rows, cand, total, need, _, _) in enumerate(segs):
            if k > 0:
                starts[(pid, user)] = (balance, last_approved, seq)
            if k == len(segs) - 1:
                break
            # With an unknown balance or limit, everything is approved and nothing moves.
            known = balance is not None and limit is not None
            if cand and known and limit - balance < need:
                walked[user] = (pid, limit - balance)
                break
            if cand:
                balance = balance + total if known else balance
                last_approved = balance
            seq += rows
    return starts, walked


# Purchases in a block of the walk.
BLOCK_PURCHASES = 512

_BLOCK_SCHEMA = "user_id long, pid int, block long, total_c long, need_c long, least_c long, unknown boolean, amounts array<long>"


def _blocks(walked: dict):
    """Pack the amounts of walked accounts' purchases that have no verdict yet, in order, from their first such segment on."""

    def pack(batches):
        number = 0
        for batch in batches:
            users, pids, early = _columns(batch, "user_id", "_pid", "_has_early")
            cut = np.flatnonzero(np.concatenate(([True], users[1:] != users[:-1], [True]))) if len(users) else np.zeros(1, int)
            rows = []
            for s, e in zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True):
                user, pid = int(users[s]), int(pids[s])
                if user not in walked or pid < walked[user][0]:
                    continue
                open_ = batch.column("_amount_c").slice(s, e - s).filter(pa.array(~early[s:e]))
                for at in range(0, len(open_), BLOCK_PURCHASES):
                    part = open_.slice(at, BLOCK_PURCHASES)
                    amounts = part.drop_null().to_numpy()
                    run = np.cumsum(amounts)
                    total, need, least = (int(run[-1]), int(run.max()), int(amounts.min())) if len(run) else (0, None, None)
                    rows.append((user, pid, number, total, need, least, part.null_count > 0, amounts))
                    number += 1
            if rows:
                types = [pa.int64(), pa.int32(), *[pa.int64()] * 4, pa.bool_(), pa.list_(pa.int64())]
                names = ["user_id", "pid", "block", "total_c", "need_c", "least_c", "unknown", "amounts"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return pack


def _walker(walked: dict):
    """Pass over whole accounts' blocks in order; tell what each segment leaves: its headroom, and whether it approved anything."""

    def walk(batches):
        left = {}  # (user, pid) of the latest segment: (headroom, approved)
        for batch in batches:
            amounts = batch.column("amounts")
            plain = [batch.column(i).to_pylist() for i in range(7)]
            done = []
            for i, (user, pid, _, total, need, least, unknown) in enumerate(zip(*plain, strict=True)):
                if (user, pid) not in left:
                    done += left.items()
                    left = {(user, pid): (next((h for (u, _), (h, _) in left.items() if u == user), walked[user][1]), False)}
                headroom, approved = left[(user, pid)]
                approved = approved or unknown
                if need is not None and headroom >= need:
                    headroom, approved = headroom - total, True
                elif least is not None and headroom >= least:
                    for amount in amounts[i].as_py():
                        if amount <= headroom:
                            headroom, approved = headroom - amount, True
                left[(user, pid)] = (headroom, approved)
            if done:
                yield _leavings(done)
        if left:
            yield _leavings(left.items())

    return walk


def _leavings(segments) -> pa.RecordBatch:
    users, pids, headrooms, approved = zip(*[(*key, *state) for key, state in segments], strict=True)
    return pa.RecordBatch.from_arrays([pa.array(users, pa.int64()), pa.array(pids, pa.int32()), pa.array(headrooms, pa.int64()), pa.array(approved)],
                                      ["user_id", "pid", "headroom_c", "approved"])


def _walked_openings(ranged: DataFrame, summaries: list, starts: dict, walked: dict, partitions: int | None) -> dict:
    """Opening states of the segments after an account's first one that the headroom does not cover."""
    narrow = ranged.where(F.col("user_id").isin(list(walked))).select("user_id", "_pid", "_has_early", "_amount_c")
    blocks = narrow.mapInArrow(_blocks(walked), _BLOCK_SCHEMA)
    blocks = blocks.repartition(partitions, "user_id") if partitions else blocks.repartition("user_id")
    left = {(r.pid, r.user_id): (r.headroom_c, r.approved) for r in blocks.sortWithinPartitions("user_id", "pid", "block").mapInArrow(
        _walker(walked), "user_id long, pid int, headroom_c long, approved boolean").collect()}
    found = {}
    for user, (first, headroom) in walked.items():
        segs = sorted(s for s in summaries if s[1] == user and s[0] >= first)
        limit = segs[0][7]
        _, last_approved, seq = starts.get((first, user), (None, None, 0))
        for (pid, _, rows, *_), after in zip(segs, segs[1:]):
            # A segment without open purchases has no blocks and leaves things as they are.
            headroom, approved = left.get((pid, user), (headroom, False))
            last_approved = limit - headroom if approved else last_approved
            seq += rows
            found[(after[0], user)] = (limit - headroom, last_approved, seq)
    return found


def _folder(starts: dict):
    """The fold of one sorted partition, given opening states of continuing segments."""

    def fold(batches):
        user, state = None, None  # the account read last, and its (balance, last approved balance, position)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            users, pids, early = _columns(batch, "user_id", "_pid", "_has_early")
            amounts, limits, openings = [batch.column(c) for c in ("_amount_c", "_limit_c", "_open_c")]
            first = np.concatenate(([0], np.flatnonzero(users[1:] != users[:-1]) + 1))
            sizes = np.diff(np.append(first, len(users)))
            opening, limit = openings.take(pa.array(first)).to_pylist(), limits.take(pa.array(first)).to_pylist()
            states = []
            for i, at in enumerate(first.tolist()):
                key = (int(pids[at]), int(users[at]))
                states.append(state if key[1] == user else starts.get(key, (opening[i], None, 0)))
                user = key[1]

            # Approve whole accounts where nothing can reach the limit.
            known = amounts.is_valid().to_numpy(zero_copy_only=False) | early
            cents_ = amounts.fill_null(0).to_numpy(zero_copy_only=False)
            moved = np.where(early, 0, cents_)
            run = np.cumsum(moved)
            run -= np.repeat(run[first] - moved[first], sizes)
            peak = np.maximum.reduceat(np.where(early, np.iinfo(np.int64).min, run), first)
            tried = np.cumsum(~early)
            tried -= np.repeat(tried[first] - ~early[first], sizes)
            plain = np.minimum.reduceat(known, first) & np.array(
                [s[0] is not None and top is not None and s[0] + p <= top
                 for s, top, p in zip(states, limit, peak.tolist(), strict=True)])
            balance = np.array([s[0] or 0 for s in states], dtype=np.int64)
            last = np.array([s[1] or 0 for s in states], dtype=np.int64)
            approved = ~early
            after = run + np.repeat(balance, sizes)
            total = np.where(tried > 0, after, np.repeat(last, sizes))
            no_after = np.zeros(len(users), dtype=bool)
            no_total = (tried == 0) & np.repeat([s[1] is None for s in states], sizes)
            position = np.arange(1, len(users) + 1) - np.repeat(first, sizes) + np.repeat([s[2] for s in states], sizes)

            for i in np.flatnonzero(~plain).tolist():
                now, latest, _ = states[i]
                for j in range(first[i], first[i] + sizes[i]):
                    if not early[j]:
                        # Unknown money is never over the limit (the comparison is unknown,
                        # as in SQL): approved, with the balance unchanged.
                        unknown = now is None or limit[i] is None or not known[j]
                        approved[j] = unknown or now + int(cents_[j]) <= limit[i]
                        if approved[j]:
                            now = now if unknown else now + int(cents_[j])
                            latest = now
                    after[j], no_after[j] = now or 0, now is None
                    total[j], no_total[j] = latest or 0, latest is None
            state = (None if no_after[-1] else int(after[-1]), None if no_total[-1] else int(total[-1]), int(position[-1]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(approved), pa.array(after, mask=no_after), pa.array(total, mask=no_total), pa.array(position)],
                names=[*batch.schema.names, "_approved", "_after_c", "_total_c", "_seq"])

    return fold


def _fold_schema(prepared: DataFrame) -> T.StructType:
    return T.StructType(prepared.schema.fields + [
        T.StructField("_approved", T.BooleanType()),
        T.StructField("_after_c", T.LongType()),
        T.StructField("_total_c", T.LongType()),
        T.StructField("_seq", T.LongType()),
    ])


def _fold(prepared: DataFrame, order, partitions: int | None) -> DataFrame:
    """Range-partitioned fold in which hot accounts are cut into segments (see module notes)."""
    spark = prepared.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The range partition index is stored with the rows: a task's own partition id
    # differs from it once the fold runs inside a larger stage (a union, say).
    ranged = (prepared.repartitionByRange(n, "user_id", *order)
              .sortWithinPartitions("user_id", *order)
              .withColumn("_pid", F.spark_partition_id()))
    # Both passes must see the same partitions, and a lost executor must not change
    # them, so the arranged rows are written once to the shared checkpoint folder.
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    narrow = ranged.select("_pid", "user_id", "_has_early", "_amount_c", "_open_c", "_limit_c")
    summaries = [tuple(r) for r in narrow.mapInArrow(_measure_edges, _SEGMENT_SCHEMA).collect()]
    starts, walked = plan_segments(summaries)
    if walked:
        starts |= _walked_openings(ranged, summaries, starts, walked, partitions)
    return ranged.mapInArrow(_folder(starts), _fold_schema(ranged)).drop("_pid")


def authorize(candidates: DataFrame, order=BATCH_ORDER, partitions: int | None = None,
              columns: list[str] | None = None) -> DataFrame:
    """Decide every candidate purchase in order, per account.

    ``candidates`` carries ``user_id``, the ``order`` columns, ``amount``,
    ``credit_card_limit``, ``current_balance`` (the opening balance) and ``early``
    (the balance-free verdict or null). Adds ``alerted``, ``balance_after``,
    ``approved``, ``total_after`` (balance after the latest approval so far, null
    before any) and ``user_seq`` (position in the account's order). Input rows
    must be unique per account and order key.

    The input is written once to the checkpoint folder. ``columns`` names those of
    ``candidates`` that the caller needs in the result; no others are shuffled.
    """
    columns = candidates.columns if columns is None else columns
    needed = {*columns, "user_id", "early", *order}
    prepared = candidates.select(
        *[c for c in candidates.columns if c in needed],
        cents(F.col("amount")).alias("_amount_c"),
        cents(F.col("credit_card_limit")).alias("_limit_c"),
        cents(F.col("current_balance")).alias("_open_c"),
        F.col("early").isNotNull().alias("_has_early"),
    )
    folded = _fold(prepared, order, partitions)
    verdict = F.coalesce(F.col("early"), F.when(F.col("_approved"), F.lit(APPROVED)).otherwise(F.lit(LIMIT_REACHED)))
    keep = [c for c in columns
            if c not in ("alerted", "balance_after", "approved", "total_after", "user_seq")]
    return folded.select(
        *keep,
        verdict.alias("alerted"),
        money_from_cents(F.col("_after_c")).alias("balance_after"),
        F.col("_approved").alias("approved"),
        money_from_cents(F.col("_total_c")).alias("total_after"),
        F.col("_seq").alias("user_seq"),
    )
