"""Column layouts of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)

# The 14 keys of a transaction message, in ledger column order.
TRANSACTION_KEYS = (
    "transaction_id", "user_id", "time_stamp", "credit_card_number", "amount",
    "is_local", "local_store_name", "local_address", "local_zipcode",
    "online_store_name", "billing_zipcode", "category", "description", "alerted",
)

# Text fields of a transaction, kept verbatim.
TRANSACTION_TEXT = (
    "credit_card_number", "is_local", "local_store_name", "local_address", "local_zipcode",
    "online_store_name", "billing_zipcode", "category", "description", "alerted",
)

# The 11 keys of a customer record, in customer-master column order.
CUSTOMER_KEYS = (
    "user_id", "name", "ssn", "credit_card_number", "address", "zipcode",
    "credit_card_limit", "current_balance", "is_traveling", "description", "background",
)

CUSTOMER_TEXT = (
    "name", "ssn", "credit_card_number", "address", "zipcode", "is_traveling",
    "description", "background",
)

ACCOUNT_COLUMNS = (
    "user_id", "zipcode", "credit_card_limit", "current_balance", "is_traveling", "total_purchase",
)

MESSAGE_COLUMNS = ("msg_partition", "msg_offset", "msg_time")

LEDGER_COLUMNS = TRANSACTION_KEYS
SCREENED_COLUMNS = TRANSACTION_KEYS + ("balance_after",)
PARSED_TRANSACTION_COLUMNS = TRANSACTION_KEYS + MESSAGE_COLUMNS

REPORT_COLUMNS = (
    "time", "c_id", "c_zip", "c_balance", "c_limit", "c_tvl", "t_id", "t_amount",
    "lc_t_zip", "ol_bill_zip", "msg",
)

# Verdicts, in precedence order after the account lookup.
REMOTE_LOCAL = "remote local"
WRONG_BILLING = "wrong billing"
LIMIT_REACHED = "limit reached"
APPROVED = "NO"
BAD_ZIPCODE = "bad_zipcode"

# Reject reasons, in the order the checks run.
TRANSACTION_REASONS = ("bad_json", "missing_key", "bad_number", "bad_id", "bad_timestamp", "bad_zipcode")
CUSTOMER_REASONS = ("bad_json", "missing_key", "bad_number", "bad_id")

TOPIC_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

CUSTOMER_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

ACCOUNT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("credit_card_limit", MONEY),
    T.StructField("current_balance", MONEY),
    T.StructField("is_traveling", T.StringType()),
    T.StructField("total_purchase", MONEY),
])

ACCOUNT_EDIT_SCHEMA = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("edit_time", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("credit_card_limit", MONEY),
    T.StructField("current_balance", MONEY),
    T.StructField("is_traveling", T.StringType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("time_stamp", T.TimestampType()),
    T.StructField("credit_card_number", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("is_local", T.StringType()),
    T.StructField("local_store_name", T.StringType()),
    T.StructField("local_address", T.StringType()),
    T.StructField("local_zipcode", T.StringType()),
    T.StructField("online_store_name", T.StringType()),
    T.StructField("billing_zipcode", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("alerted", T.StringType()),
])

SCREENED_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("balance_after", MONEY)])

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("ssn", T.StringType()),
    T.StructField("credit_card_number", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("credit_card_limit", MONEY),
    T.StructField("current_balance", MONEY),
    T.StructField("is_traveling", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("background", T.StringType()),
])
