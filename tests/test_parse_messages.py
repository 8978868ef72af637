"""Validation of raw topic messages and customer lines, one dirty change at a time.

Every message and line here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from swipeguard.operators import parse

GOOD = {
    "transaction_id": "100000000", "user_id": "1000001", "time_stamp": "20240101 090000",
    "credit_card_number": "card_1", "amount": 12.5, "is_local": "YES", "local_store_name": "store_7",
    "local_address": "address_3", "local_zipcode": "50420", "online_store_name": "NA",
    "billing_zipcode": "NA", "category": "cat_9", "description": "aB3xZ", "alerted": "NO",
}


def _with(**changes):
    doc = dict(GOOD)
    for k, v in changes.items():
        if v is _DROP:
            doc.pop(k)
        else:
            doc[k] = v
    return json.dumps(doc)


_DROP = object()

CASES = [
    ("unchanged", json.dumps(GOOD), None),
    ("extra key", _with(device="phone"), None),
    ("null description", _with(description=None), None),
    ("amount as text", _with(amount="12.50"), None),
    ("ids as numbers", _with(transaction_id=100000000, user_id=1000001), None),
    ("missing key", _with(category=_DROP), "missing_key"),
    ("amount junk", _with(amount="abc"), "bad_number"),
    ("amount null", _with(amount=None), "bad_number"),
    ("amount NaN text", _with(amount="NaN"), "bad_number"),
    ("amount comma", _with(amount="12,50"), "bad_number"),
    ("user junk", _with(user_id="abc"), "bad_id"),
    ("user spaced", _with(user_id="100 0001"), "bad_id"),
    ("time junk", _with(time_stamp="x"), "bad_timestamp"),
    ("time impossible", _with(time_stamp="20260345 251500"), "bad_timestamp"),
    ("time iso", _with(time_stamp="20240101T090000Z"), "bad_timestamp"),
    ("store zip NA", _with(local_zipcode="NA"), "bad_zipcode"),
    ("store zip plus four", _with(local_zipcode="50420-1234"), "bad_zipcode"),
    ("online zip NA passes", _with(is_local="NO", local_zipcode="NA"), None),
    ("lower-case yes is online", _with(is_local="yes", local_zipcode="NA"), None),
    ("array", "[1]", "bad_json"),
    ("null text", "null", "bad_json"),
    ("number", "42", "bad_json"),
    ("empty", "", "bad_json"),
    ("truncated", json.dumps(GOOD)[:40], "bad_json"),
    ("missing value", None, "bad_json"),
    ("text after the object", json.dumps(GOOD) + " x}", "bad_json"),
    ("two objects", json.dumps(GOOD) * 2, "bad_json"),
    ("two objects with a comma", json.dumps(GOOD) + "," + json.dumps(GOOD), "bad_json"),
    ("brackets after the object", json.dumps(GOOD) + "] }", "bad_json"),
    ("braces after the object", json.dumps(GOOD) + "} }", "bad_json"),
    ("white space around", " \n" + json.dumps(GOOD) + "\n ", None),
    ("brackets inside", _with(description="}] {[}"), None),
    ("repeated key, last value counts", json.dumps(GOOD)[:-1] + ', "amount": "x"}', "bad_number"),
    ("repeated key, last value is good", '{"amount": "x", ' + json.dumps(GOOD)[1:], None),
    ("amount with a line end", _with(amount="1.5\n"), "bad_number"),
    ("id with a line end", _with(user_id="2\n"), "bad_id"),
    ("missing key before bad amount", _with(category=_DROP, amount="abc"), "missing_key"),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(0, i, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "p", v) for i, (_, v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, msg_time timestamp, "
                                     "msg_key string, value string")
    return {r.msg_offset: r for r in parse.classify_messages(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_reason(classified, i):
    assert classified[i].reason == CASES[i][2]


def test_typed_values(classified):
    good = classified[0]
    assert good.transaction_id == 100000000 and good.user_id == 1000001
    assert good.amount == D("12.50")
    assert good.time_stamp.astimezone(dt.timezone.utc).replace(tzinfo=None) == dt.datetime(2024, 1, 1, 9, 0, 0)
    assert classified[2].description is None
    assert classified[3].amount == D("12.50")


def test_amount_rounds_half_up(spark):
    rows = [(0, i, None, None, _with(amount=a)) for i, a in enumerate([0.005, "10.115", -0.005, 0.0049])]
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, msg_time timestamp, "
                                     "msg_key string, value string")
    got = [r.amount for r in parse.classify_messages(df).orderBy("msg_offset").collect()]
    assert got == [D("0.01"), D("10.12"), D("-0.01"), D("0.00")]


def test_customer_lines(spark):
    good = {"user_id": "1000001", "name": "n", "ssn": "s", "credit_card_number": "c", "address": "a",
            "zipcode": "50000", "credit_card_limit": 1000.0, "current_balance": "900.00",
            "is_traveling": "NO", "description": "NA", "background": "NA"}
    cases = [
        (json.dumps(good), None),
        (json.dumps({**good, "user_id": 1000001}), None),
        (json.dumps({k: v for k, v in good.items() if k != "zipcode"}), "missing_key"),
        (json.dumps({**good, "current_balance": "1,000.00"}), "bad_number"),
        (json.dumps({**good, "credit_card_limit": None}), "bad_number"),
        (json.dumps({**good, "user_id": "C1001234"}), "bad_id"),
        (json.dumps({**good, "user_id": "-1"}), "bad_id"),
        ("   ", "bad_json"),
        ('{"user_id": "1001', "bad_json"),
    ]
    rows = [(i, "f.jsonl", i + 1, v) for i, (v, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "line_id bigint, source_file string, line_number int, value string")
    got = {r.line_id: r.reason for r in parse.classify_customer_lines(df).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(cases)}


@pytest.mark.parametrize("text,cents", [("0.00499999999999999999999", "0.00"), ("0.005", "0.01"), ("-0.00500000000000000000001", "-0.01"),
                                        ("1234567890123456.78499999999999999999", "1234567890123456.78"), ("12345678901234567890", None)])
def test_amounts_are_rounded_once(spark, text, cents):
    from pyspark.sql import functions as F

    from swipeguard.functions.values import to_cents_money

    found = spark.range(1).select(to_cents_money(F.lit(text)).alias("m")).first().m
    assert found == (None if cents is None else D(cents))
