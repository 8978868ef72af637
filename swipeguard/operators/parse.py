"""Validation and typing of raw transaction messages and customer lines.

Each input row is classified once: it either yields typed columns (``reason`` is
null) or a reject reason, the first failing check in a fixed order. Valid rows and
rejects come from the same projection, so a job can write both from one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeguard.functions import json_fields as J
from swipeguard.functions.rules import in_store
from swipeguard.functions.values import parse_wire_time, to_cents_money, trimmed_digits
from swipeguard.session import use_utc
from swipeguard.schemas import (
    CUSTOMER_KEYS,
    CUSTOMER_TEXT,
    MESSAGE_COLUMNS,
    PARSED_TRANSACTION_COLUMNS,
    TRANSACTION_KEYS,
    TRANSACTION_TEXT,
)


def _parse_once(rows: DataFrame, keep, keys, value: str = "value") -> DataFrame:
    """Parse the JSON text of each row exactly once into ``_doc``, and read its ``keys`` once, as text, into ``_text``.

    Both are produced by one-row generators rather than projections: the
    optimizer pushes filters through projections by copying the aliased
    expression into the condition, which would repeat the parse once per field
    the validation reads, but it never moves a filter below the generator that
    defines the column it tests.
    """
    use_utc(rows.sparkSession)
    one = F.array(F.struct(J.parse_document(F.col(value)).alias("_doc")))
    read = F.array(F.struct(J.texts(F.col("_doc"), keys).alias("_text")))
    return rows.select(*keep, value, F.inline(one)).select("*", F.inline(read))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every topic message once: its 14 typed fields, the topic position, ``value`` and ``reason``."""
    value = F.col("value")
    docs = _parse_once(messages, MESSAGE_COLUMNS, TRANSACTION_KEYS)
    doc, text = F.col("_doc"), F.col("_text")
    typed = docs.select(
        *MESSAGE_COLUMNS,
        "value",
        J.is_json_object(value, doc).alias("_is_object"),
        J.has_all_fields(doc, text, TRANSACTION_KEYS).alias("_has_keys"),
        J.is_money(doc, text, "amount").alias("_money_ok"),
        (J.is_id(doc, text, "transaction_id") & J.is_id(doc, text, "user_id")).alias("_ids_ok"),
        text["transaction_id"].try_cast("bigint").alias("transaction_id"),
        text["user_id"].try_cast("bigint").alias("user_id"),
        parse_wire_time(text["time_stamp"]).alias("time_stamp"),
        to_cents_money(text["amount"]).alias("amount"),
        *[text[k].alias(k) for k in TRANSACTION_TEXT],
    )
    reason = J.first_failure([
        ("bad_json", F.col("_is_object")),
        ("missing_key", F.col("_has_keys")),
        ("bad_number", F.col("_money_ok") & F.col("amount").isNotNull()),
        ("bad_id", F.col("_ids_ok") & F.col("transaction_id").isNotNull() & F.col("user_id").isNotNull()),
        ("bad_timestamp", F.col("time_stamp").isNotNull()),
        ("bad_zipcode", ~in_store(F.col("is_local")) | trimmed_digits(F.col("local_zipcode"))),
    ])
    return typed.select(*PARSED_TRANSACTION_COLUMNS, "value", reason.alias("reason"))


def valid_transactions(classified: DataFrame) -> DataFrame:
    """The typed rows of messages that passed every check (repeats kept)."""
    return classified.where(F.col("reason").isNull()).select(*PARSED_TRANSACTION_COLUMNS)


def rejected_messages(classified: DataFrame) -> DataFrame:
    """The quarantine: one row per failed message with its first failing reason."""
    return classified.where(F.col("reason").isNotNull()).select(*MESSAGE_COLUMNS, "value", "reason")


def parse_transactions(messages: DataFrame) -> DataFrame:
    return valid_transactions(classify_messages(messages))


def transaction_rejects(messages: DataFrame) -> DataFrame:
    return rejected_messages(classify_messages(messages))


LINE_COLUMNS = ("line_id", "source_file", "line_number")


def classify_customer_lines(lines: DataFrame) -> DataFrame:
    """Every customer line once: its 11 typed fields, line position, ``value`` and ``reason``."""
    value = F.col("value")
    docs = _parse_once(lines, LINE_COLUMNS, CUSTOMER_KEYS)
    doc, text = F.col("_doc"), F.col("_text")
    typed = docs.select(
        *LINE_COLUMNS,
        "value",
        J.is_json_object(value, doc).alias("_is_object"),
        J.has_all_fields(doc, text, CUSTOMER_KEYS).alias("_has_keys"),
        (J.is_money(doc, text, "credit_card_limit") & J.is_money(doc, text, "current_balance")).alias("_money_ok"),
        J.is_id(doc, text, "user_id").alias("_id_ok"),
        text["user_id"].try_cast("bigint").alias("user_id"),
        to_cents_money(text["credit_card_limit"]).alias("credit_card_limit"),
        to_cents_money(text["current_balance"]).alias("current_balance"),
        *[text[k].alias(k) for k in CUSTOMER_TEXT],
    )
    reason = J.first_failure([
        ("bad_json", F.col("_is_object")),
        ("missing_key", F.col("_has_keys")),
        ("bad_number", F.col("_money_ok") & F.col("credit_card_limit").isNotNull()
         & F.col("current_balance").isNotNull()),
        ("bad_id", F.col("_id_ok") & F.col("user_id").isNotNull()),
    ])
    return typed.select(*LINE_COLUMNS, *CUSTOMER_KEYS, "value", reason.alias("reason"))


def valid_customers(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*LINE_COLUMNS, *CUSTOMER_KEYS)


def rejected_customer_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "value", "reason")


def parse_customers(lines: DataFrame) -> DataFrame:
    return valid_customers(classify_customer_lines(lines))


def customer_rejects(lines: DataFrame) -> DataFrame:
    return rejected_customer_lines(classify_customer_lines(lines))
