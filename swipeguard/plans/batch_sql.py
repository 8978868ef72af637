"""The batch views stated in plain SQL (DuckDB dialect), as an independent check.

Each constant states what one view in ``plans.batch`` returns, over the tables of
a folder registered as views under their own names. They share building blocks
(JSON checks, first-arrival ranking, screenable rows) and state the ordered credit
decision as a recursive query, one step per purchase, which makes them an
independent check of the distributed implementation rather than a copy of it.
"""

from __future__ import annotations

_TX_KEYS = ("'transaction_id', 'user_id', 'time_stamp', 'credit_card_number', 'amount', 'is_local', "
            "'local_store_name', 'local_address', 'local_zipcode', 'online_store_name', "
            "'billing_zipcode', 'category', 'description', 'alerted'")
_CUST_KEYS = ("'user_id', 'name', 'ssn', 'credit_card_number', 'address', 'zipcode', "
              "'credit_card_limit', 'current_balance', 'is_traveling', 'description', 'background'")

_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"
_PLAIN_DECIMAL = r"'-?[0-9]+(\.[0-9]+)?'"

# Every message with its typed fields and first failing check (null when valid).
_CLASSIFIED_MESSAGES = f"""
msg_json AS (
  SELECT msg_partition, msg_offset, msg_time, value,
         CASE WHEN json_valid(value) AND try(json_type(value)) = 'OBJECT'
                   AND regexp_matches(value, '^\\s*\\{{') AND regexp_matches(value, '\\}}\\s*$')
              THEN TRY_CAST(value AS JSON) END AS j
  FROM transaction_messages
),
msg_fields AS (
  SELECT *,
         list_has_all(json_keys(j), [{_TX_KEYS}]) AS has_keys,
         json_type(j, '$.amount') AS amount_type, j->>'$.amount' AS amount_text,
         json_type(j, '$.transaction_id') AS tid_type, j->>'$.transaction_id' AS tid_text,
         json_type(j, '$.user_id') AS uid_type, j->>'$.user_id' AS uid_text,
         j->>'$.time_stamp' AS ts_text
  FROM msg_json
),
msg_typed AS (
  SELECT *,
         CASE WHEN amount_type IN {_NUMBER_TYPES}
                   OR (amount_type = 'VARCHAR' AND regexp_full_match(amount_text, {_PLAIN_DECIMAL}))
              THEN CAST(round(TRY_CAST(amount_text AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END AS amount_value,
         CASE WHEN tid_type IN ('BIGINT', 'UBIGINT')
                   OR (tid_type = 'VARCHAR' AND regexp_full_match(tid_text, '[0-9]+'))
              THEN TRY_CAST(tid_text AS BIGINT) END AS tid_value,
         CASE WHEN uid_type IN ('BIGINT', 'UBIGINT')
                   OR (uid_type = 'VARCHAR' AND regexp_full_match(uid_text, '[0-9]+'))
              THEN TRY_CAST(uid_text AS BIGINT) END AS uid_value,
         CASE WHEN regexp_full_match(ts_text, '[0-9]{{8}} [0-9]{{6}}')
              THEN timezone('UTC', try_strptime(ts_text, '%Y%m%d %H%M%S')) END AS ts_value
  FROM msg_fields
),
classified AS (
  SELECT msg_partition, msg_offset, msg_time, value,
         CASE WHEN j IS NULL THEN 'bad_json'
              WHEN NOT has_keys THEN 'missing_key'
              WHEN amount_value IS NULL THEN 'bad_number'
              WHEN tid_value IS NULL OR uid_value IS NULL THEN 'bad_id'
              WHEN ts_value IS NULL THEN 'bad_timestamp'
              WHEN j->>'$.is_local' = 'YES'
                   AND NOT coalesce(regexp_full_match(j->>'$.local_zipcode', '\\s*[0-9]+\\s*'), false)
                THEN 'bad_zipcode'
         END AS reason,
         tid_value AS transaction_id, uid_value AS user_id, ts_value AS time_stamp,
         j->>'$.credit_card_number' AS credit_card_number, amount_value AS amount,
         j->>'$.is_local' AS is_local, j->>'$.local_store_name' AS local_store_name,
         j->>'$.local_address' AS local_address, j->>'$.local_zipcode' AS local_zipcode,
         j->>'$.online_store_name' AS online_store_name, j->>'$.billing_zipcode' AS billing_zipcode,
         j->>'$.category' AS category, j->>'$.description' AS description, j->>'$.alerted' AS alerted
  FROM msg_typed
),
parsed AS (
  SELECT transaction_id, user_id, time_stamp, credit_card_number, amount, is_local, local_store_name,
         local_address, local_zipcode, online_store_name, billing_zipcode, category, description, alerted,
         msg_partition, msg_offset, msg_time
  FROM classified WHERE reason IS NULL
),
deduped AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY msg_time, msg_partition, msg_offset) AS rk
    FROM parsed) WHERE rk = 1
)"""

_ZIP_GAP = ("abs(CASE WHEN regexp_full_match(a.zipcode, '\\s*[0-9]+\\s*') "
            "THEN TRY_CAST(trim(a.zipcode, ' \t\n\r') AS BIGINT) END "
            "- CASE WHEN regexp_full_match(d.local_zipcode, '\\s*[0-9]+\\s*') "
            "THEN TRY_CAST(trim(d.local_zipcode, ' \t\n\r') AS BIGINT) END)")

# Screenable purchases with their account state and balance-free verdict.
_SCREENABLE = f"""{_CLASSIFIED_MESSAGES},
screenable AS (
  SELECT d.*, a.zipcode, a.credit_card_limit, a.current_balance, a.is_traveling, a.total_purchase,
         {_ZIP_GAP} AS zip_gap,
         coalesce(d.is_local = 'YES', false) AS in_store
  FROM deduped d JOIN accounts a USING (user_id)
  WHERE d.transaction_id NOT IN (SELECT transaction_id FROM ledger)
),
verdicts AS (
  SELECT *,
         CASE WHEN in_store AND zip_gap IS NULL THEN 'bad_zipcode'
              WHEN in_store AND zip_gap > 10000 AND is_traveling = 'NO' THEN 'remote local'
              WHEN NOT in_store AND billing_zipcode IS DISTINCT FROM zipcode THEN 'wrong billing'
         END AS early
  FROM screenable
)"""

# The ordered credit decision: one recursive step per purchase of an account.
_DECIDED = f"""WITH RECURSIVE {_SCREENABLE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time_stamp, transaction_id) AS rn
  FROM verdicts WHERE early IS DISTINCT FROM 'bad_zipcode'
),
step(user_id, rn, transaction_id, alerted, balance_after) AS (
  SELECT user_id, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, current_balance
  FROM accounts WHERE user_id IN (SELECT user_id FROM ranked)
  UNION ALL
  SELECT r.user_id, r.rn, r.transaction_id,
         coalesce(r.early, CASE WHEN p.balance_after + r.amount > r.credit_card_limit
                                THEN 'limit reached' ELSE 'NO' END),
         CAST(CASE WHEN r.early IS NULL AND p.balance_after + r.amount <= r.credit_card_limit
                   THEN p.balance_after + r.amount ELSE p.balance_after END AS DECIMAL(18,2))
  FROM step p JOIN ranked r ON r.user_id = p.user_id AND r.rn = p.rn + 1
),
decided AS (
  SELECT r.*, s.alerted AS verdict, s.balance_after
  FROM ranked r JOIN step s ON s.transaction_id = r.transaction_id
)"""

PARSE_TRANSACTIONS_SQL = f"WITH {_CLASSIFIED_MESSAGES}\nSELECT * FROM parsed"

TRANSACTION_REJECTS_SQL = (f"WITH {_CLASSIFIED_MESSAGES}\n"
                           "SELECT msg_partition, msg_offset, msg_time, value, reason "
                           "FROM classified WHERE reason IS NOT NULL")

DEDUPE_TRANSACTIONS_SQL = f"WITH {_CLASSIFIED_MESSAGES}\nSELECT * FROM deduped"

ZIP_VERDICTS_SQL = f"WITH {_SCREENABLE}\nSELECT transaction_id, user_id, early FROM verdicts"

SEQUENTIAL_AUTHORIZATION_SQL = (f"{_DECIDED}\n"
                                "SELECT transaction_id, user_id, verdict AS alerted, balance_after FROM decided")

SCREEN_TRANSACTIONS_SQL = f"""{_DECIDED}
SELECT transaction_id, user_id, time_stamp, credit_card_number, amount, is_local, local_store_name,
       local_address, local_zipcode, online_store_name, billing_zipcode, category, description,
       verdict AS alerted, balance_after
FROM decided"""

CLOSING_ACCOUNTS_SQL = f"""{_DECIDED}
SELECT user_id,
       arg_max(balance_after, (time_stamp, transaction_id)) AS current_balance,
       coalesce(arg_max(balance_after, (time_stamp, transaction_id)) FILTER (WHERE verdict = 'NO'),
                max(total_purchase)) AS total_purchase
FROM decided GROUP BY user_id"""

# Customer lines: typed fields and first failing check.
_CLASSIFIED_LINES = f"""
line_json AS (
  SELECT line_id, source_file, line_number, value,
         CASE WHEN json_valid(value) AND try(json_type(value)) = 'OBJECT'
                   AND regexp_matches(value, '^\\s*\\{{') AND regexp_matches(value, '\\}}\\s*$')
              THEN TRY_CAST(value AS JSON) END AS j
  FROM customer_lines
),
line_typed AS (
  SELECT *,
         list_has_all(json_keys(j), [{_CUST_KEYS}]) AS has_keys,
         CASE WHEN json_type(j, '$.credit_card_limit') IN {_NUMBER_TYPES}
                   OR (json_type(j, '$.credit_card_limit') = 'VARCHAR'
                       AND regexp_full_match(j->>'$.credit_card_limit', {_PLAIN_DECIMAL}))
              THEN CAST(round(TRY_CAST(j->>'$.credit_card_limit' AS DECIMAL(38,18)), 2) AS DECIMAL(18,2))
         END AS limit_value,
         CASE WHEN json_type(j, '$.current_balance') IN {_NUMBER_TYPES}
                   OR (json_type(j, '$.current_balance') = 'VARCHAR'
                       AND regexp_full_match(j->>'$.current_balance', {_PLAIN_DECIMAL}))
              THEN CAST(round(TRY_CAST(j->>'$.current_balance' AS DECIMAL(38,18)), 2) AS DECIMAL(18,2))
         END AS balance_value,
         CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT')
                   OR (json_type(j, '$.user_id') = 'VARCHAR' AND regexp_full_match(j->>'$.user_id', '[0-9]+'))
              THEN TRY_CAST(j->>'$.user_id' AS BIGINT) END AS uid_value
  FROM line_json
),
lines_classified AS (
  SELECT line_id, source_file, line_number, value,
         CASE WHEN j IS NULL THEN 'bad_json'
              WHEN NOT has_keys THEN 'missing_key'
              WHEN limit_value IS NULL OR balance_value IS NULL THEN 'bad_number'
              WHEN uid_value IS NULL THEN 'bad_id' END AS reason,
         uid_value AS user_id, j->>'$.name' AS name, j->>'$.ssn' AS ssn,
         j->>'$.credit_card_number' AS credit_card_number, j->>'$.address' AS address,
         j->>'$.zipcode' AS zipcode, limit_value AS credit_card_limit, balance_value AS current_balance,
         j->>'$.is_traveling' AS is_traveling, j->>'$.description' AS description,
         j->>'$.background' AS background
  FROM line_typed
),
first_customers AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_id) AS rk
    FROM lines_classified WHERE reason IS NULL) WHERE rk = 1
)"""

PARSE_CUSTOMERS_SQL = f"""WITH {_CLASSIFIED_LINES}
SELECT line_id, source_file, line_number, user_id, name, ssn, credit_card_number, address, zipcode,
       credit_card_limit, current_balance, is_traveling, description, background
FROM lines_classified WHERE reason IS NULL"""

CUSTOMER_REJECTS_SQL = f"""WITH {_CLASSIFIED_LINES}
SELECT line_id, source_file, line_number, value, reason FROM lines_classified WHERE reason IS NOT NULL"""

NEW_CUSTOMERS_SQL = f"""WITH {_CLASSIFIED_LINES}
SELECT user_id, name, ssn, credit_card_number, address, zipcode, credit_card_limit, current_balance,
       is_traveling, description, background
FROM first_customers WHERE user_id NOT IN (SELECT user_id FROM accounts)"""

_REPORT_COLUMNS = """l.time_stamp AS time, l.user_id AS c_id, a.zipcode AS c_zip, a.current_balance AS c_balance,
       a.credit_card_limit AS c_limit, a.is_traveling AS c_tvl, l.transaction_id AS t_id, l.amount AS t_amount,
       l.local_zipcode AS lc_t_zip, l.billing_zipcode AS ol_bill_zip, l.alerted AS msg"""

RECENT_ALERTS_SQL = f"""SELECT {_REPORT_COLUMNS}
FROM ledger l JOIN accounts a USING (user_id)
WHERE l.alerted <> 'NO' ORDER BY l.transaction_id DESC LIMIT 10"""

RECENT_TRANSACTIONS_SQL = f"""SELECT {_REPORT_COLUMNS}
FROM ledger l JOIN accounts a USING (user_id)
ORDER BY l.transaction_id DESC LIMIT 10"""

LEDGER_WITH_ACCOUNTS_SQL = f"""SELECT {_REPORT_COLUMNS}
FROM ledger l JOIN accounts a USING (user_id)"""

ALERTS_BY_CATEGORY_SQL = """SELECT category, alerted, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM ledger GROUP BY category, alerted"""

DAILY_VERDICT_COUNTS_SQL = """SELECT CAST(timezone('UTC', time_stamp) AS DATE) AS day, alerted,
       count(*) AS transactions, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total
FROM ledger GROUP BY ALL"""

ACCOUNT_ACTIVITY_SUMMARY_SQL = """SELECT user_id, count(*) AS transactions,
       count(*) FILTER (WHERE alerted = 'NO') AS approved,
       count(*) FILTER (WHERE alerted IS DISTINCT FROM 'NO') AS declined,
       CAST(coalesce(sum(amount) FILTER (WHERE alerted = 'NO'), 0) AS DECIMAL(38,2)) AS approved_amount,
       min(time_stamp) AS first_time, max(time_stamp) AS last_time
FROM ledger GROUP BY user_id"""

ALERTED_LEDGER_SQL = "SELECT * FROM ledger WHERE alerted <> 'NO'"

REDELIVERED_MESSAGES_SQL = """SELECT value, count(*) AS deliveries, min(msg_time) AS first_time,
       max(msg_time) AS last_time
FROM transaction_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1"""

REJECT_REASON_COUNTS_SQL = (f"WITH {_CLASSIFIED_MESSAGES}\n"
                            "SELECT reason, count(*) AS rejects FROM classified "
                            "WHERE reason IS NOT NULL GROUP BY reason")

UNKNOWN_USER_TRANSACTIONS_SQL = f"""WITH {_CLASSIFIED_MESSAGES}
SELECT transaction_id, user_id, time_stamp, amount FROM deduped
WHERE transaction_id NOT IN (SELECT transaction_id FROM ledger)
  AND user_id NOT IN (SELECT user_id FROM accounts)"""

BUSIEST_ACCOUNTS_SQL = f"""WITH {_CLASSIFIED_MESSAGES}
SELECT user_id, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total
FROM deduped GROUP BY user_id ORDER BY transactions DESC, user_id LIMIT 20"""

LATE_ARRIVALS_SQL = f"""WITH {_CLASSIFIED_MESSAGES}
SELECT msg_partition, msg_offset, transaction_id, time_stamp, msg_time,
       CAST(floor(epoch_us(msg_time - time_stamp) / 1000000) AS BIGINT) AS lag_seconds
FROM parsed WHERE msg_time - time_stamp > INTERVAL 1 HOUR"""

VERDICT_COUNTS_SQL = f"""{_DECIDED}
SELECT verdict AS alerted, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total
FROM decided GROUP BY verdict"""

MERCHANT_DECLINE_RATES_SQL = """SELECT CASE WHEN is_local = 'YES' THEN 'in_store' ELSE 'online' END AS channel,
       CASE WHEN is_local = 'YES' THEN local_store_name ELSE online_store_name END AS merchant,
       count(*) AS transactions,
       count(*) FILTER (WHERE alerted IS DISTINCT FROM 'NO') AS declined,
       count(*) FILTER (WHERE alerted IS DISTINCT FROM 'NO') / count(*) AS decline_rate
FROM ledger GROUP BY ALL"""

UNUSUAL_PURCHASES_SQL = f"""{_DECIDED},
usual AS (SELECT user_id, CAST(quantile_cont(CAST(amount * 100 AS BIGINT), 0.5) / 100 AS DECIMAL(19,3)) AS usual_amount
          FROM ledger WHERE alerted = 'NO' AND amount > 0 GROUP BY user_id HAVING count(*) >= 5)
SELECT transaction_id, user_id, amount, usual_amount
FROM decided JOIN usual USING (user_id) WHERE verdict = 'NO' AND amount > 10 * usual_amount"""


def _digits(column: str) -> str:
    """A card number without spaces and hyphens, if 16 digits remain that are not all the same."""
    plain = f"replace(replace({column}, ' ', ''), '-', '')"
    return f"CASE WHEN regexp_full_match({plain}, '[0-9]{{16}}') AND replace({plain}, left({plain}, 1), '') <> '' THEN {plain} END"


MISUSED_CARDS_SQL = f"""{_DECIDED},
own AS (SELECT user_id, {_digits("credit_card_number")} AS card FROM customer_master),
used AS (SELECT user_id, {_digits("credit_card_number")} AS card, amount, time_stamp
         FROM (SELECT user_id, credit_card_number, amount, time_stamp FROM ledger
               UNION ALL SELECT user_id, credit_card_number, amount, time_stamp FROM decided))
SELECT u.user_id, u.card AS credit_card_number, (SELECT min(user_id) FROM own o WHERE o.card = u.card) AS owner_id,
       count(*) AS transactions, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total,
       min(time_stamp) AS first_time, max(time_stamp) AS last_time
FROM used u JOIN own USING (user_id) WHERE u.card <> own.card GROUP BY u.user_id, u.card"""
