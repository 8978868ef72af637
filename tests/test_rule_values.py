"""The Python form of the balance-free verdict agrees with the column form on tricky values.

The zip codes and flags below are made up for the test.
"""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from swipeguard.functions.rules import zip_verdict
from tests.plain_rules import zip_verdict_value

ZIPS = [None, "", "NA", "50000", "05000", " 50000", "50000 ", "50000-1234", "5000o", "60001", "39999",
        "\t60000\n", "99999999999999999999", " 50000", "５０"]
LOCAL = [None, "YES", "yes", " YES", "NO", "Y"]
TRAVEL = [None, "NO", "YES", "no", "NO "]


def test_python_and_column_verdicts_agree(spark):
    rows = [(i, loc, home, store, bill, tr) for i, (loc, home, store, bill, tr) in enumerate(
        itertools.product(LOCAL, ZIPS, ZIPS[:9], ZIPS[:6], TRAVEL))]
    df = spark.createDataFrame(rows, "i int, is_local string, home string, store string, bill string, tr string")
    got = df.select("i", zip_verdict(F.col("is_local"), F.col("home"), F.col("store"), F.col("bill"),
                                     F.col("tr")).alias("v")).collect()
    by_id = {r.i: r.v for r in got}
    for i, loc, home, store, bill, tr in rows:
        assert zip_verdict_value(loc, home, store, bill, tr) == by_id[i], (loc, home, store, bill, tr)
