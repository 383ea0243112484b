"""SQL (DuckDB) stating what the ledger change-capture jobs return."""

# Decoded change rows of the ledger topic (envelopes bare or wrapped).
CHANGES_CTE = """
raw AS (
  SELECT partition, "offset", decode(value) AS txt FROM ledger_cdc
  WHERE topic = 'cdc.bank.BANK.TRANSACTIONS' AND value IS NOT NULL
),
env AS (
  SELECT partition, "offset",
    CASE WHEN json_type(txt, '$.payload') = 'OBJECT' THEN json_extract(txt, '$.payload') ELSE txt::JSON END AS e
  FROM raw
),
changes AS (
  SELECT partition, "offset",
    CAST(coalesce(json_extract_string(e, '$.after.ID'), json_extract_string(e, '$.before.ID')) AS BIGINT) AS id,
    json_extract_string(e, '$.op') AS op,
    CAST(json_extract_string(e, '$.source.scn') AS BIGINT) AS scn,
    make_timestamp(CAST(json_extract_string(e, '$.ts_ms') AS BIGINT) * 1000) AS change_ts,
    CASE WHEN json_type(e, '$.before') = 'OBJECT' THEN
      {'id': CAST(json_extract_string(e, '$.before.ID') AS BIGINT),
       'account_id': CAST(json_extract_string(e, '$.before.ACCOUNT_ID') AS BIGINT),
       'amount': CAST(json_extract_string(e, '$.before.AMOUNT') AS DECIMAL(15,2)),
       'transaction_type': json_extract_string(e, '$.before.TRANSACTION_TYPE'),
       'transaction_date': make_timestamp(CAST(json_extract_string(e, '$.before.TRANSACTION_DATE') AS BIGINT)),
       'description': json_extract_string(e, '$.before.DESCRIPTION')} END AS before,
    CASE WHEN json_type(e, '$.after') = 'OBJECT' THEN
      {'id': CAST(json_extract_string(e, '$.after.ID') AS BIGINT),
       'account_id': CAST(json_extract_string(e, '$.after.ACCOUNT_ID') AS BIGINT),
       'amount': CAST(json_extract_string(e, '$.after.AMOUNT') AS DECIMAL(15,2)),
       'transaction_type': json_extract_string(e, '$.after.TRANSACTION_TYPE'),
       'transaction_date': make_timestamp(CAST(json_extract_string(e, '$.after.TRANSACTION_DATE') AS BIGINT)),
       'description': json_extract_string(e, '$.after.DESCRIPTION')} END AS after
  FROM env WHERE json_extract_string(e, '$.op') IN ('r', 'c', 'u', 'd')
)"""

ROUTED_SQL = """
WITH env AS (
  SELECT topic, partition, "offset", decode(value) AS txt FROM ledger_cdc WHERE value IS NOT NULL
),
src AS (
  SELECT topic, partition, "offset",
    coalesce(json_extract_string(txt, '$.payload.source.schema'), json_extract_string(txt, '$.source.schema')) AS s,
    coalesce(json_extract_string(txt, '$.payload.source.table'), json_extract_string(txt, '$.source.table')) AS t
  FROM env
)
SELECT topic, partition, "offset", s AS source_schema, t AS source_table, 'cdc.bank.' || s || '.' || t AS routed_topic
FROM src WHERE s || '.' || t IN ('BANK.TRANSACTIONS')"""

CURRENT_LEDGER_SQL = "WITH " + CHANGES_CTE + """,
events AS (
  SELECT id, 'r' AS op, 0 AS scn, -1 AS partition, -1 AS "offset",
         {'id': id, 'account_id': account_id, 'amount': amount, 'transaction_type': transaction_type,
          'transaction_date': transaction_date::TIMESTAMP, 'description': description} AS after
  FROM ledger_rows
  UNION ALL
  SELECT id, op, scn, partition, "offset", after FROM changes
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY scn DESC, partition DESC, "offset" DESC) AS rn
  FROM events WHERE id IS NOT NULL
)
SELECT id, after.account_id AS account_id, after.amount AS amount, after.transaction_type AS transaction_type,
       after.transaction_date AS transaction_date, after.description AS description
FROM ranked WHERE rn = 1 AND op <> 'd'"""

ACCOUNT_TOTALS_SQL = """
SELECT account_id, count(*) AS txn_rows, CAST(sum(amount) AS DECIMAL(25,2)) AS net_amount,
       count_if(transaction_type = 'WITHDRAWAL') AS withdrawals
FROM (""" + CURRENT_LEDGER_SQL + """
) AS current_ledger GROUP BY account_id"""

DECODED_CHANGES_SQL = "WITH " + CHANGES_CTE + """
SELECT partition, "offset", id, op, scn, change_ts, before, after FROM changes"""

SNAPSHOT_EVENTS_SQL = """
SELECT id, 'r' AS op, CAST(0 AS BIGINT) AS scn, TIMESTAMP '2026-03-01 00:00:00' AS change_ts,
       CAST(NULL AS STRUCT(id BIGINT, account_id BIGINT, amount DECIMAL(15,2), transaction_type VARCHAR,
                           transaction_date TIMESTAMP, description VARCHAR)) AS before,
       {'id': id, 'account_id': account_id, 'amount': amount, 'transaction_type': transaction_type,
        'transaction_date': transaction_date::TIMESTAMP, 'description': description} AS after
FROM ledger_rows"""

WITH_TOMBSTONES_SQL = "WITH " + CHANGES_CTE + """
SELECT partition, "offset", 0 AS seq, id, op, scn, true AS has_value FROM changes
UNION ALL
SELECT partition, "offset", 1, id, NULL, scn, false FROM changes WHERE op = 'd'"""

ROW_IMAGES_SQL = "WITH " + CHANGES_CTE + """
SELECT partition, "offset", id, before, after,
  list_sort(list_filter([
    CASE WHEN before.account_id IS DISTINCT FROM after.account_id THEN 'account_id' END,
    CASE WHEN before.amount IS DISTINCT FROM after.amount THEN 'amount' END,
    CASE WHEN before.transaction_type IS DISTINCT FROM after.transaction_type THEN 'transaction_type' END,
    CASE WHEN before.transaction_date IS DISTINCT FROM after.transaction_date THEN 'transaction_date' END,
    CASE WHEN before.description IS DISTINCT FROM after.description THEN 'description' END], lambda x: x IS NOT NULL))
    AS changed_columns
FROM changes WHERE op = 'u'"""

HISTORY_SQL = "WITH " + CHANGES_CTE + """,
events AS (
  SELECT id, 'r' AS op, 0 AS scn, TIMESTAMP '2026-03-01 00:00:00' AS change_ts,
         {'id': id, 'account_id': account_id, 'amount': amount, 'transaction_type': transaction_type,
          'transaction_date': transaction_date::TIMESTAMP, 'description': description} AS after
  FROM ledger_rows
  UNION ALL
  SELECT id, op, scn, change_ts, after FROM changes
),
numbered AS (
  SELECT *, count_if(op <> 'd') OVER w AS version, lead(change_ts) OVER w AS valid_to, lead(op) OVER w IS NULL AS is_current
  FROM (SELECT DISTINCT ON (id, scn) * FROM events WHERE id IS NOT NULL) WINDOW w AS (PARTITION BY id ORDER BY scn)
)
SELECT id, version, after.account_id AS account_id, after.amount AS amount, after.transaction_type AS transaction_type,
       after.transaction_date AS transaction_date, after.description AS description, change_ts AS valid_from, valid_to, is_current
FROM numbered WHERE op <> 'd'"""
