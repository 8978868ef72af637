"""The table-changing jobs and the streams: commits, reruns, restarts and batch equivalence."""

from __future__ import annotations

import glob
import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from swipeguard.operators import dedupe, screening
from swipeguard.plans import batch, jobs
from swipeguard.sources import tables
from swipeguard.streaming import screening as S


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix)


def _deliver(spark, root: str, files: int) -> list[str]:
    """Lay the stored topic out as ``files`` Parquet files in delivery order; return them in order."""
    out = _fresh("topic-")
    order = ["msg_time", "msg_partition", "msg_offset"]
    (tables.read_table(spark, root, tables.TRANSACTION_MESSAGES)
     .repartitionByRange(files, *order).sortWithinPartitions(*order)
     .write.mode("overwrite").parquet(f"{out}/all"))
    return sorted(glob.glob(f"{out}/all/part-*"))


def _land(paths: list[str], landing: str, start: int) -> None:
    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(paths):
        target = os.path.join(landing, os.path.basename(p))
        shutil.copy(p, target)
        os.utime(target, (start + i, start + i))


def test_uncommitted_folders_are_invisible(spark, sf_small):
    store = jobs.open_store(spark, _fresh("store-"), tables.table_path(sf_small, "accounts"),
                            tables.table_path(sf_small, "ledger"))
    before = store.read(jobs.LEDGER).count()
    store.write(tables.ledger(spark, sf_small), jobs.LEDGER, 1)   # a run that died before its commit
    assert store.read(jobs.LEDGER).count() == before
    report = jobs.screen_messages(spark, tables.messages(spark, sf_small), store)
    assert report.committed and store.read(jobs.LEDGER).count() == before + report.written
    assert report.valid == batch.parse_transactions(spark, sf_small).count()
    assert report.rejected == batch.transaction_rejects(spark, sf_small).count()


@pytest.fixture(scope="module")
def arrival_order_batch(spark, sf_small):
    run = screening.screen(batch.dedupe_transactions(spark, sf_small), tables.accounts(spark, sf_small),
                           tables.ledger(spark, sf_small), order=S.ARRIVAL)
    return run.ledger_rows().collect()


@pytest.mark.parametrize("files", [1, 5])
def test_stream_equals_batch_in_arrival_order(spark, sf_small, arrival_order_batch, files):
    parts = _deliver(spark, sf_small, files)
    landing = _fresh("landing-")
    _land(parts, landing, 1_000_000)
    loc, _ = S.start_screening(spark, landing, tables.accounts(spark, sf_small), tables.ledger(spark, sf_small),
                               _fresh("stream-"), max_files_per_trigger=1, available_now=True)
    got = S.screened_ledger_rows(spark, loc).collect()
    assert sorted(got) == sorted(arrival_order_batch)
    replayed = {r.transaction_id for r in S.read_outcomes(spark, loc, S.REPLAYED).collect()}
    assert replayed == {r.transaction_id for r in batch.replayed_transactions(spark, sf_small).collect()}
    unknown = {r.transaction_id for r in S.read_outcomes(spark, loc, S.UNKNOWN_USER).collect()}
    assert unknown == {r.transaction_id for r in batch.unknown_user_transactions(spark, sf_small).collect()}


def test_stream_restart_charges_nothing_twice(spark, sf_small, arrival_order_batch):
    parts = _deliver(spark, sf_small, 4)
    landing, root = _fresh("landing-"), _fresh("stream-")
    accounts, ledger = tables.accounts(spark, sf_small), tables.ledger(spark, sf_small)
    _land(parts[:2], landing, 1_000_000)
    loc, _ = S.start_screening(spark, landing, accounts, ledger, root, max_files_per_trigger=1, available_now=True)
    commits = sorted(glob.glob(os.path.join(loc.checkpoint, "decisions", "commits", "[0-9]*")))
    # Stopped after the batch wrote its files but before it was marked done.
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _land(parts[2:], landing, 2_000_000)
    S.start_screening(spark, landing, accounts, ledger, root, max_files_per_trigger=1, available_now=True)
    got = S.screened_ledger_rows(spark, loc)
    assert got.groupBy("transaction_id").count().where(F.col("count") > 1).count() == 0
    assert sorted(got.collect()) == sorted(arrival_order_batch)


def test_recent_alerts_board_tracks_the_stream(spark, sf_small):
    from swipeguard.streaming import reports as stream_reports

    parts = _deliver(spark, sf_small, 3)
    landing = _fresh("landing-")
    _land(parts, landing, 1_000_000)
    accounts, ledger = tables.accounts(spark, sf_small), tables.ledger(spark, sf_small)
    loc, _ = S.start_screening(spark, landing, accounts, ledger, _fresh("stream-"), max_files_per_trigger=1,
                               available_now=True)
    board_root = _fresh("board-")
    q = stream_reports.start_recent_alerts_board(spark, loc, ledger, accounts, board_root, f"{board_root}/_ck",
                                                 available_now=True)
    q.awaitTermination()
    last = max(int(p.split("=")[-1]) for p in glob.glob(f"{board_root}/batch=*"))
    board = {r.transaction_id for r in spark.read.parquet(f"{board_root}/batch={last}").collect()}
    final = stream_reports.recent_alerts_after_stream(spark, loc, ledger, accounts)
    declined_ids = {r.t_id for r in final.collect()}
    assert len(board) == 10
    assert declined_ids == board


def test_watermark_dedupe_keeps_state_bounded_and_rows_unique(spark, sf_small):
    from swipeguard.streaming import intake

    parts = _deliver(spark, sf_small, 4)
    landing, out = _fresh("landing-"), _fresh("wm-")
    _land(parts, landing, 1_000_000)
    intake.start_watermark_dedupe(spark, landing, f"{out}/rows", f"{out}/_ck", delay="1 hour",
                                  max_files_per_trigger=1, available_now=True).awaitTermination()
    rows = spark.read.parquet(f"{out}/rows")
    assert rows.groupBy("transaction_id").count().where(F.col("count") > 1).count() == 0
    parsed = batch.parse_transactions(spark, sf_small)
    assert rows.exceptAll(parsed).count() == 0
    assert rows.count() <= batch.dedupe_transactions(spark, sf_small).count()


def test_command_line_screen_and_rerun(spark, sf_small, capsys):
    from swipeguard.__main__ import main

    store = _fresh("cli-store-")
    args = ["screen", "--messages", tables.table_path(sf_small, "transaction_messages"),
            "--accounts", tables.table_path(sf_small, "accounts"),
            "--ledger", tables.table_path(sf_small, "ledger"), "--store", store]
    assert main(args) == 0
    first = capsys.readouterr().out.strip().splitlines()[-1]
    assert main(args) == 0
    second = capsys.readouterr().out.strip().splitlines()[-1]
    import json
    assert json.loads(first)["screened"] == batch.screen_transactions(spark, sf_small).count()
    assert json.loads(second)["screened"] == 0 and json.loads(second)["version"] is None


def test_empty_topic_screens_nothing(spark, sf_small):
    root = _fresh("empty-")
    tables.read_table(spark, sf_small, tables.TRANSACTION_MESSAGES).limit(0).write.parquet(f"{root}/topic")
    found = jobs.run_screening_job(spark, f"{root}/topic", tables.table_path(sf_small, "accounts"),
                                   tables.table_path(sf_small, "ledger"), f"{root}/store")
    assert found.count() == 0
    assert not glob.glob(f"{root}/store/_staging/*/*")


def test_repeats_are_dropped_however_late_and_however_batches_are_cut(spark, sf_small, monkeypatch):
    """Once with the batch's ids sent to all tasks, once with both sides shuffled; a repeated batch changes nothing."""
    messages, expected = tables.messages(spark, sf_small), sorted(batch.dedupe_transactions(spark, sf_small).collect())
    for bound in (dedupe.BROADCAST_KEYS, 0):
        monkeypatch.setattr(dedupe, "BROADCAST_KEYS", bound)
        loc = S.ScreeningLocations(_fresh("intake-"))
        parts = [messages.where(F.col("msg_time") < "2026-03-04"), messages.where("msg_time >= '2026-03-04'")]
        for number in (0, 0, 1, 1):
            S.take_in(parts[number], number, loc, tables.ledger(spark, sf_small))
        assert sorted(S.read_kept(spark, loc).collect()) == expected
        assert S.read_rejects(spark, loc).count() == batch.transaction_rejects(spark, sf_small).count()
        assert not glob.glob(f"{loc.root}/*/_draft*")


def test_counts_of_all_batches_remain(spark, sf_small):
    """More micro-batches than Spark keeps progress reports of."""
    before = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1")
    try:
        parts, landing, root = _deliver(spark, sf_small, 3), _fresh("landing-"), _fresh("stream-")
        accounts, ledger = tables.accounts(spark, sf_small), tables.ledger(spark, sf_small)
        for i, part in enumerate(parts):
            _land([part], landing, 1_000_000 + i)
            loc, _ = S.start_screening(spark, landing, accounts, ledger, root, available_now=True)
        counts = {r.batch_id: r.screened for r in S.batch_counts(spark, loc).collect()}
        assert sorted(counts) == [0, 1, 2] and min(counts.values()) > 0
        assert sum(counts.values()) == S.screened_ledger_rows(spark, loc).count()
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", before)


def test_a_batch_of_one_file_is_dealt_to_all_cores(spark, tmp_path):
    """Made-up messages in a single file, which one task would parse alone."""
    from swipeguard.sources import topic
    made_up = spark.range(100).selectExpr("0 as msg_partition", "id as msg_offset", "timestamp'2026-03-02' as msg_time", "'k' as msg_key", "'{}' as value")
    made_up.coalesce(1).write.parquet(str(tmp_path / "topic"))
    parts = []
    topic.read_topic_stream(spark, str(tmp_path / "topic")).writeStream.foreachBatch(
        lambda batch, _: parts.append(sum(r["count"] > 0 for r in batch.groupBy(F.spark_partition_id()).count().collect()))).option(
        "checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    assert parts == [spark.sparkContext.defaultParallelism]


def test_replayed_purchases_are_found_without_sending_a_table_to_every_task(spark, tmp_path):
    """A made-up purchase that the ledger holds with another amount."""
    from swipeguard.schemas import TRANSACTION_KEYS
    text = json.dumps({k: "NA" for k in TRANSACTION_KEYS} | {"transaction_id": "5", "user_id": "1", "time_stamp": "20260302 000000", "amount": 2.5})
    spark.range(1).select(F.lit(0).alias("msg_partition"), F.lit(0).cast("long").alias("msg_offset"), F.lit("2026-03-02").cast("timestamp").alias("msg_time"),
                          F.lit("k").alias("msg_key"), F.lit(text).alias("value")).write.parquet(str(tmp_path / "transaction_messages.parquet"))
    spark.range(9).selectExpr("id as transaction_id", "1L as user_id", "timestamp'2026-03-02' as time_stamp", "cast(3 as decimal(18,2)) as amount",
                              "'NO' as alerted").write.parquet(str(tmp_path / "ledger.parquet"))
    found = batch.replayed_transactions(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [(5, 1, "NO", False)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_a_customer_load_compares_only_the_users_of_its_file(spark, tmp_path, monkeypatch):
    """Made-up accounts 0 to 99; the file names one of them and one new user."""
    from swipeguard.operators import customers
    from swipeguard.schemas import CUSTOMER_KEYS, CUSTOMER_LINE_SCHEMA
    spark.range(100).selectExpr("id as user_id", "'00001' as zipcode", "cast(10 as decimal(18,2)) as credit_card_limit",
                                "cast(0 as decimal(18,2)) as current_balance", "'NO' as is_traveling",
                                "cast(0 as decimal(18,2)) as total_purchase").write.parquet(str(tmp_path / "accounts"))
    spark.range(0).selectExpr("id as transaction_id").write.parquet(str(tmp_path / "ledger"))
    lines = [(i, "f", i, json.dumps({k: "1" for k in CUSTOMER_KEYS} | {"user_id": str(user)})) for i, user in enumerate((7, 1000))]
    known, insert = [], customers.new_customers
    monkeypatch.setattr(customers, "new_customers", lambda valid, users, *a: known.extend(r[0] for r in users.collect()) or insert(valid, users, *a))
    store = jobs.open_store(spark, str(tmp_path / "store"), str(tmp_path / "accounts"), str(tmp_path / "ledger"))
    assert jobs.load_customer_file(spark, spark.createDataFrame(lines, CUSTOMER_LINE_SCHEMA), store).written == 1
    assert known == [7]
    assert {r[0] for r in store.stored_keys(jobs.ACCOUNTS, store.latest()).collect()} == {*range(100), 1000}


def test_all_outcomes_come_from_one_reading_of_the_kept_purchases(spark, tmp_path):
    # Made-up purchases: approved, already stored, without an account, with a home zip that is no number, and over the limit.
    when = "timestamp'2024-01-01 00:00:00'"
    rows = spark.createDataFrame(
        [(1, 1, "NO", "40", "10000", "sent", False), (2, 1, "NO", "40", "10000", "sent", True), (3, 9, "NO", "40", "10000", "sent", False),
         (4, 2, "YES", "40", "NA", "sent", False), (5, 1, "NO", "70", "10000", "sent", False), (6, 1, "NO", "60", "10000", "sent", False)],
        "transaction_id long, user_id long, is_local string, amount string, billing_zipcode string, alerted string, _stored boolean")
    rest = {c: F.lit("10000") for c in S._kept_schema(spark).names if c not in rows.columns}
    kept = rows.withColumns({**rest, "time_stamp": F.expr(when), "msg_time": F.expr(when), "msg_partition": F.lit(0), "msg_offset": F.col("transaction_id")})
    kept.select(*[F.col(f.name).cast(f.dataType) for f in S._kept_schema(spark)]).write.parquet(f"{tmp_path}/kept")
    accounts = spark.sql("select id as user_id, if(id = 1, '10000', 'none') as zipcode, 100.00BD as credit_card_limit, "
                         "0.00BD as current_balance, 'NO' as is_traveling, 0.00BD as total_purchase from range(1, 3)")
    outcomes = S.outcomes_of(spark.read.parquet(f"{tmp_path}/kept"), accounts, 7)
    got = {r.transaction_id: (r.outcome, r.alerted, r.balance_after and int(r.balance_after)) for r in outcomes.collect()}
    assert got == {1: (S.SCREENED, "NO", 40), 2: (S.REPLAYED, "sent", None), 3: (S.UNKNOWN_USER, "sent", None),
                   4: (S.ZIP_REJECTED, "sent", None), 5: (S.SCREENED, "limit reached", 40), 6: (S.SCREENED, "NO", 100)}
    assert not outcomes.inputFiles()  # all of them were arranged together, so nothing is left to be read again


def test_intake_holds_the_texts_of_rejected_messages_only(spark, sf_small, tmp_path, monkeypatch):
    held = []
    rejected = S.parse.rejected_messages
    monkeypatch.setattr(S.parse, "rejected_messages", lambda rows: held.append(
        rows.groupBy(F.col("reason").isNull()).agg(F.count("value")).collect()) or rejected(rows))
    S.take_in(tables.messages(spark, sf_small), 0, S.ScreeningLocations(str(tmp_path)))
    texts = dict(map(tuple, held[0]))
    assert texts[True] == 0
    assert texts[False] == batch.transaction_rejects(spark, sf_small).where("value is not null").count() > 0
