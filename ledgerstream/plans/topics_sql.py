"""SQL (DuckDB) stating what the log jobs return; tables are views under their own names."""

DRAINED_SQL = """
SELECT topic, partition, "offset", key, value, "timestamp"::TIMESTAMP AS "timestamp"
FROM txn_log WHERE topic = 'payments.txns'"""

RESUMED_SQL = """
WITH stored AS (
  SELECT partition_id, max("offset") AS o FROM offset_store WHERE topic = 'payments.txns' GROUP BY 1
)
SELECT l.topic, l.partition, l."offset", l.key, l.value, l."timestamp"::TIMESTAMP AS "timestamp"
FROM txn_log l LEFT JOIN stored s ON l.partition = s.partition_id
WHERE l.topic = 'payments.txns' AND l."offset" >= coalesce(s.o, 0)"""

UPDATED_OFFSETS_SQL = """
WITH stored AS (
  SELECT partition_id, max("offset") AS o FROM offset_store WHERE topic = 'payments.txns' GROUP BY 1
),
read_now AS (
  SELECT l.topic, l.partition AS partition_id, max(l."offset") + 1 AS new_offset
  FROM txn_log l LEFT JOIN stored s ON l.partition = s.partition_id
  WHERE l.topic = 'payments.txns' AND l."offset" >= coalesce(s.o, 0) GROUP BY 1, 2
),
old AS (SELECT DISTINCT topic, partition_id, "offset", updated_at FROM offset_store)
SELECT coalesce(o.topic, r.topic) AS topic, coalesce(o.partition_id, r.partition_id) AS partition_id,
       CAST(coalesce(r.new_offset, o."offset") AS BIGINT) AS "offset",
       CASE WHEN r.new_offset IS NOT NULL THEN TIMESTAMP '2026-03-05 00:00:00' ELSE o.updated_at::TIMESTAMP END AS updated_at
FROM old o FULL OUTER JOIN read_now r ON o.topic = r.topic AND o.partition_id = r.partition_id"""

LAG_SQL = """
WITH ends AS (
  SELECT topic, partition AS partition_id, max("offset") + 1 AS log_end_offset
  FROM txn_log WHERE topic = 'payments.txns' GROUP BY 1, 2
),
stored AS (
  SELECT topic, partition_id, max("offset") AS stored_offset FROM offset_store GROUP BY 1, 2
)
SELECT e.topic, e.partition_id, s.stored_offset, e.log_end_offset,
       e.log_end_offset - coalesce(s.stored_offset, 0) AS lag
FROM ends e LEFT JOIN stored s USING (topic, partition_id)"""

COUNTS_SQL = """
WITH c AS (SELECT partition AS partition_id, count(*) AS records FROM txn_log WHERE topic = 'payments.txns' GROUP BY 1),
k AS (SELECT DISTINCT partition_id FROM offset_store WHERE topic = 'payments.txns')
SELECT coalesce(c.partition_id, k.partition_id) AS partition_id, coalesce(c.records, 0) AS records
FROM c FULL OUTER JOIN k ON c.partition_id = k.partition_id"""

COMPACTED_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS rn
  FROM ledger_cdc WHERE key IS NOT NULL
)
SELECT topic, partition, key, "offset", value, "timestamp"::TIMESTAMP AS "timestamp"
FROM ranked WHERE rn = 1 AND value IS NOT NULL"""

SPLIT_LINES_SQL = """
WITH t AS (SELECT partition, "offset", try(decode(value)) AS line
           FROM line_log WHERE topic = 'demo.lines')
SELECT partition, "offset",
       CASE WHEN strpos(line, ':') > 0 THEN substr(line, 1, strpos(line, ':') - 1) END AS line_key,
       CASE WHEN strpos(line, ':') > 0 THEN substr(line, strpos(line, ':') + 1) ELSE line END AS line_value
FROM t"""

FORMATTED_LINES_SQL = """
SELECT partition, "offset", coalesce(decode(key), '') || ':' || coalesce(decode(value), '') AS line
FROM line_log"""

POLLS_SQL = """
WITH starts AS (SELECT partition_id, max("offset") AS start FROM offset_store WHERE topic = 'payments.txns' GROUP BY 1),
numbered AS (
  SELECT l.partition AS partition_id, l."offset", row_number() OVER (PARTITION BY l.partition ORDER BY l."offset") - 1 AS position
  FROM txn_log l LEFT JOIN starts s ON s.partition_id = l.partition
  WHERE l.topic = 'payments.txns' AND l."offset" >= coalesce(s.start, 0)
)
SELECT partition_id, position // 500 AS poll, count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") + 1 AS next_offset
FROM numbered GROUP BY 1, 2"""

ARCHIVE_MANIFEST_SQL = """
WITH records AS (
  SELECT 'txn_log' AS log, topic, partition, "offset", timestamp FROM txn_log
  UNION ALL SELECT 'line_log', topic, partition, "offset", timestamp FROM line_log
  UNION ALL SELECT 'ledger_cdc', topic, partition, "offset", timestamp FROM ledger_cdc
),
spaced AS (SELECT *, "offset" - lag("offset") OVER (PARTITION BY log, topic, partition ORDER BY "offset") - 1 AS skipped FROM records)
SELECT log, topic, partition AS partition_id, timestamp::TIMESTAMP::DATE AS day, count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, sum(coalesce(skipped, 0))::BIGINT AS missing_offsets
FROM spaced GROUP BY ALL"""
