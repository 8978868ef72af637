"""Raw customer files: line numbers over split files, and loading a folder twice."""

from __future__ import annotations

import json

import pytest

from swipeguard.plans import jobs
from swipeguard.schemas import ACCOUNT_COLUMNS, CUSTOMER_KEYS
from swipeguard.sources.raw_files import read_lines


@pytest.mark.parametrize("block", ["7", "128m"])
def test_lines_keep_their_numbers_however_files_are_split(spark, tmp_path, block):
    files = {"in/a=b/x+y%20 é.jsonl": "one\n\ntwo\r\nthree, long enough for several blocks\n\n", "in/z.jsonl": "last", "b.jsonl": "\n", "empty": ""}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, newline="")
    expected = {(name, i, line) for name, text in files.items() for i, line in enumerate(text.removesuffix("\n").split("\n"), 1) if text}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        got = [(r.source_file, r.line_number, r.value) for r in read_lines(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(expected) and set(got) == expected


def test_a_folder_loads_once(spark, tmp_path):
    """Made-up customers: the first valid line by file, then number, counts, and known users stay as they are."""
    def line(user, name):
        return json.dumps({k: "1" for k in CUSTOMER_KEYS} | {"user_id": str(user), "name": name}) + "\n"

    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "b.jsonl").write_text(line(1, "later file") + line(2, "two") + line(9, "known"))
    (folder / "a.jsonl").write_text("\nnot json\n" + line(1, "first") + line(1, "later line"))
    accounts, ledger = str(tmp_path / "accounts"), str(tmp_path / "ledger")
    money = "decimal(18,2)"
    types = {"user_id": "bigint", "credit_card_limit": money, "current_balance": money, "total_purchase": money}
    spark.sql("select " + ", ".join(f"cast({9 if c == 'user_id' else 0} as {types.get(c, 'string')}) {c}" for c in ACCOUNT_COLUMNS)).write.parquet(accounts)
    spark.range(0).write.parquet(ledger)
    store = jobs.open_store(spark, str(tmp_path / "store"), accounts, ledger)
    report = jobs.load_customer_folder(spark, str(folder), store)
    assert (report.valid, report.rejected, report.written) == (5, 2, 2)
    loaded = {(r.user_id, r.source_file, r.line_number, r.name) for r in store.read(jobs.CUSTOMERS).collect()}
    assert loaded == {(1, "a.jsonl", 3, "first"), (2, "b.jsonl", 2, "two")}
    rejects = {(r.source_file, r.line_number, r.reason) for r in store.read(jobs.LINE_QUARANTINE).collect()}
    assert rejects == {("a.jsonl", 1, "bad_json"), ("a.jsonl", 2, "bad_json")}
    assert {r.user_id for r in store.read(jobs.ACCOUNTS).collect()} == {1, 2, 9}
    again = jobs.load_customer_folder(spark, str(folder), store)
    assert not again.committed and again.written == 0
