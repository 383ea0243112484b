"""SQL (DuckDB) stating what the payment-log and dashboard jobs return.

Each constant states, over tables registered as views under their own names,
what the job of the same name returns.  Tests compare the Spark jobs with
them.  Shared steps are common table expressions.
"""

# Every record of the payment topic with its typed fields and reject reason.
PAYMENT_RECORDS_CTE = r"""
raw AS (
  SELECT topic, partition AS partition_id, "offset", value, try(decode(value)) AS txt
  FROM txn_log WHERE topic = 'payments.txns'
),
doc AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j FROM raw
),
fields AS (
  SELECT *,
    json_type(j, '$.merchant_id') AS mk, json_type(j, '$.amount') AS ak, json_type(j, '$.event_time') AS ek,
    json_extract_string(j, '$.amount') AS a_txt, json_extract_string(j, '$.event_time') AS e_txt
  FROM doc
),
typed AS (
  SELECT *,
    CASE WHEN ak IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              OR (ak = 'VARCHAR' AND regexp_full_match(a_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
         THEN TRY_CAST(TRY_CAST(a_txt AS DECIMAL(38,18)) AS DECIMAL(18,2)) END AS amount_value,
    CASE WHEN ek IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(trunc(TRY_CAST(e_txt AS DOUBLE)) AS BIGINT)
         WHEN ek = 'VARCHAR' AND regexp_full_match(e_txt, '[0-9]+') THEN TRY_CAST(e_txt AS BIGINT) END AS et
  FROM fields
),
records AS (
  SELECT partition_id, "offset", value,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN txt IS NULL THEN 'bad_utf8'
         WHEN j IS NULL THEN 'bad_json'
         WHEN mk IS DISTINCT FROM 'VARCHAR' THEN 'missing_merchant'
         WHEN ak IS NULL OR ak = 'NULL' THEN 'missing_amount'
         WHEN amount_value IS NULL THEN 'bad_amount'
         WHEN ek IS NULL OR ek = 'NULL' THEN 'missing_event_time'
         WHEN et IS NULL THEN 'bad_event_time' END AS reject_reason,
    CASE WHEN json_type(j, '$.txn_id') = 'VARCHAR' THEN json_extract_string(j, '$.txn_id') END AS txn_id,
    CASE WHEN mk = 'VARCHAR' THEN json_extract_string(j, '$.merchant_id') END AS merchant_id,
    CASE WHEN json_type(j, '$.account_id') = 'VARCHAR' THEN json_extract_string(j, '$.account_id') END AS account_id,
    amount_value AS amount,
    CASE WHEN json_type(j, '$.currency') = 'VARCHAR' THEN json_extract_string(j, '$.currency') END AS currency,
    make_timestamp(et * 1000000) AS event_time
  FROM typed
),
decoded AS (
  SELECT partition_id, "offset", txn_id, merchant_id, account_id, amount, currency, event_time, value
  FROM records WHERE reject_reason IS NULL
)"""

# Windows, per-batch watermarks (poll of 500), lateness and published windows.
LATE_FLAG_CTE = PAYMENT_RECORDS_CTE + r""",
windowed AS (
  SELECT *, make_timestamp((epoch(event_time)::BIGINT - epoch(event_time)::BIGINT % 15) * 1000000) AS window_start
  FROM decoded
),
batches AS (
  SELECT partition_id, "offset" // 500 AS batch_no,
         max(CASE WHEN reject_reason IS NULL THEN event_time END) AS batch_max
  FROM records GROUP BY ALL
),
marks AS (
  SELECT partition_id, batch_no,
    max(batch_max) OVER (PARTITION BY partition_id ORDER BY batch_no
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_event_time,
    max(batch_max) OVER (PARTITION BY partition_id ORDER BY batch_no
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM batches
),
flagged AS (
  SELECT w.*, w.window_start + INTERVAL 15 SECOND AS window_end,
         coalesce(w.window_start + INTERVAL 15 SECOND <= m.prev_max - INTERVAL 30 SECOND, false) AS late
  FROM windowed w JOIN marks m ON w.partition_id = m.partition_id AND w."offset" // 500 = m.batch_no
),
final_marks AS (
  SELECT partition_id, max(event_time) - INTERVAL 30 SECOND AS wm FROM decoded GROUP BY 1
),
late_flag AS (
  SELECT f.window_start, f.window_end, f.partition_id, f.merchant_id,
         count(*) AS txn_count, CAST(sum(f.amount) AS DECIMAL(28,2)) AS total_amount,
         CASE WHEN count_if(f.late) > 0 THEN 'Y' END AS is_late, count_if(f.late) AS late_events
  FROM flagged f JOIN final_marks m USING (partition_id)
  WHERE f.window_end <= m.wm
  GROUP BY ALL
)"""

# Stored aggregates with the whole log's published windows merged in additively.
CURRENT_AGGREGATES_CTE = LATE_FLAG_CTE + r""",
stored AS (SELECT DISTINCT * FROM merchant_agg),
current_agg AS (
  SELECT coalesce(s.window_start, d.window_start) AS window_start,
    CASE WHEN d.window_start IS NULL THEN s.window_end ELSE d.window_start + INTERVAL 15 SECOND END AS window_end,
    coalesce(s.partition_id, d.partition_id) AS partition_id,
    coalesce(s.merchant_id, d.merchant_id) AS merchant_id,
    CASE WHEN d.window_start IS NULL THEN s.txn_count ELSE coalesce(s.txn_count, 0) + d.txn_count END AS txn_count,
    CAST(CASE WHEN d.window_start IS NULL THEN s.total_amount
              ELSE coalesce(s.total_amount, 0) + d.total_amount END AS DECIMAL(18,2)) AS total_amount,
    CASE WHEN d.window_start IS NULL THEN s.is_late
         WHEN s.is_late = 'Y' OR d.is_late = 'Y' THEN 'Y' END AS is_late
  FROM stored s FULL OUTER JOIN late_flag d
    ON s.window_start = d.window_start AND s.merchant_id = d.merchant_id AND s.partition_id = d.partition_id
)"""

DECODED_TRANSACTIONS_SQL = "WITH " + PAYMENT_RECORDS_CTE + """
SELECT partition_id, "offset", txn_id, merchant_id, account_id, amount, currency, event_time::TIMESTAMP AS event_time
FROM decoded"""

RECORD_VALIDITY_SQL = "WITH " + PAYMENT_RECORDS_CTE + """
SELECT partition_id, "offset", reject_reason FROM records"""

WINDOW_TOTALS_SQL = "WITH " + LATE_FLAG_CTE + """
SELECT window_start::TIMESTAMP AS window_start, (window_start + INTERVAL 15 SECOND)::TIMESTAMP AS window_end,
       partition_id, merchant_id, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM windowed GROUP BY ALL"""

BATCH_WATERMARKS_SQL = "WITH " + LATE_FLAG_CTE + """
SELECT partition_id, batch_no, max_event_time::TIMESTAMP AS max_event_time,
       (max_event_time - INTERVAL 30 SECOND)::TIMESTAMP AS watermark
FROM marks"""

PUBLISHED_WINDOWS_SQL = "WITH " + LATE_FLAG_CTE + """
SELECT window_start::TIMESTAMP AS window_start, window_end::TIMESTAMP AS window_end, partition_id, merchant_id,
       txn_count, total_amount
FROM late_flag"""

LATE_FLAGGED_WINDOWS_SQL = "WITH " + LATE_FLAG_CTE + """
SELECT window_start::TIMESTAMP AS window_start, window_end::TIMESTAMP AS window_end, partition_id, merchant_id,
       txn_count, total_amount, is_late, late_events
FROM late_flag"""

CURRENT_AGGREGATES_SQL = "WITH " + CURRENT_AGGREGATES_CTE + """
SELECT window_start::TIMESTAMP AS window_start, window_end::TIMESTAMP AS window_end, partition_id, merchant_id,
       txn_count, total_amount, is_late
FROM current_agg"""

REBUILT_AGGREGATES_SQL = "WITH " + LATE_FLAG_CTE + """
SELECT window_start::TIMESTAMP AS window_start, window_end::TIMESTAMP AS window_end, partition_id, merchant_id,
       txn_count, CAST(total_amount AS DECIMAL(18,2)) AS total_amount, is_late
FROM late_flag"""

KPIS_TODAY_SQL = "WITH " + CURRENT_AGGREGATES_CTE + """
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS total_gmv,
       CAST(coalesce(sum(txn_count), 0) AS BIGINT) AS total_txns,
       CAST(count(DISTINCT merchant_id) AS BIGINT) AS active_merchants
FROM current_agg WHERE window_start >= TIMESTAMPTZ '2026-03-04 00:00:00+00'"""

LATE_CORRECTIONS_TODAY_SQL = "WITH " + CURRENT_AGGREGATES_CTE + """
SELECT CAST(coalesce(count_if(is_late = 'Y'), 0) AS BIGINT) AS late_count,
       CASE WHEN coalesce(count_if(is_late = 'Y'), 0) = 0 THEN 'ALL_FINALIZED' ELSE 'LATE_CORRECTIONS' END AS status
FROM current_agg WHERE window_start >= TIMESTAMPTZ '2026-03-04 00:00:00+00'"""

GMV_HOURLY_TREND_SQL = "WITH " + CURRENT_AGGREGATES_CTE + """
SELECT date_trunc('hour', window_start::TIMESTAMP) AS hour_slot, CAST(sum(total_amount) AS DECIMAL(28,2)) AS gmv
FROM current_agg WHERE window_start >= TIMESTAMPTZ '2026-03-03 12:30:00+00'
GROUP BY 1 ORDER BY 1"""

MERCHANT_DAILY_SQL = "WITH " + CURRENT_AGGREGATES_CTE + """
SELECT CAST(window_start::TIMESTAMP AS DATE) AS business_date, CAST(sum(total_amount) AS DECIMAL(28,2)) AS gmv,
       CAST(sum(txn_count) AS BIGINT) AS txns
FROM current_agg WHERE merchant_id = 'M00000000'
GROUP BY 1 ORDER BY 1"""

MERCHANT_TOTALS_SQL = "WITH " + CURRENT_AGGREGATES_CTE + """
SELECT merchant_id, CAST(sum(txn_count) AS BIGINT) AS no_of_txns,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS aggregated_amount
FROM current_agg GROUP BY 1 ORDER BY aggregated_amount DESC, merchant_id"""

TOP_MERCHANTS_TODAY_SQL = "WITH " + CURRENT_AGGREGATES_CTE + """,
today AS (
  SELECT merchant_id, CAST(sum(total_amount) AS DECIMAL(28,2)) AS gmv, CAST(sum(txn_count) AS BIGINT) AS txns
  FROM current_agg WHERE window_start >= TIMESTAMPTZ '2026-03-04 00:00:00+00' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY gmv DESC, merchant_id) AS INTEGER) AS rank, merchant_id, gmv, txns
FROM today ORDER BY gmv DESC, merchant_id LIMIT 10"""

RECENT_WINDOWS_SQL = CURRENT_AGGREGATES_SQL + " ORDER BY window_start DESC"

LATE_EVENTS_SQL = "WITH " + LATE_FLAG_CTE + """
SELECT partition_id, "offset", event_time::TIMESTAMP AS event_time, decode(value) AS payload
FROM flagged WHERE late"""

# The continuous job's aggregates: records from the stored offsets on, each
# partition's watermark from the records read, merged into the stored table.
RESUMED_AGGREGATES_CTE = CURRENT_AGGREGATES_CTE.replace(
    "FROM txn_log WHERE topic = 'payments.txns'",
    """FROM txn_log l WHERE topic = 'payments.txns' AND "offset" >= coalesce((
      SELECT max(o."offset") FROM offset_store o WHERE o.topic = 'payments.txns' AND o.partition_id = l.partition), 0)""",
)

LIVE_KPIS_SQL = "WITH " + RESUMED_AGGREGATES_CTE + """
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS total_gmv,
       CAST(coalesce(sum(txn_count), 0) AS BIGINT) AS total_txns,
       CAST(count(DISTINCT merchant_id) AS BIGINT) AS active_merchants
FROM current_agg WHERE window_start >= TIMESTAMPTZ '2026-03-04 00:00:00+00'"""

AGGREGATES_BY_DATE_SQL = "WITH " + CURRENT_AGGREGATES_CTE + """
SELECT window_start::TIMESTAMP::DATE AS window_date, window_start::TIMESTAMP AS window_start, window_end::TIMESTAMP AS window_end,
       partition_id, merchant_id, txn_count, total_amount, is_late
FROM current_agg"""

DASHBOARD_PANELS_SQL = """
WITH agg AS (SELECT merchant_id, window_start::TIMESTAMP AS started, txn_count, total_amount, is_late FROM merchant_agg),
today AS (SELECT * FROM agg WHERE started >= TIMESTAMP '2026-02-25 00:00:00'),
ranking AS (
  SELECT merchant_id, coalesce(sum(total_amount), 0) AS gmv, coalesce(sum(txn_count), 0) AS txns,
         row_number() OVER (ORDER BY coalesce(sum(total_amount), 0) DESC, merchant_id) AS entries
  FROM today GROUP BY merchant_id QUALIFY entries <= 10
),
panels AS (
  SELECT 'KPIS' AS panel, NULL AS merchant_id, NULL AS slot, sum(total_amount) AS gmv, sum(txn_count) AS txns,
         count(DISTINCT merchant_id) AS entries FROM today
  UNION ALL SELECT 'LATE', NULL, NULL, sum(total_amount), sum(txn_count), count(*) FROM today WHERE is_late = 'Y'
  UNION ALL SELECT 'RANKING', merchant_id, NULL, gmv, txns, entries FROM ranking
  UNION ALL SELECT 'TREND', NULL, date_trunc('hour', started), sum(total_amount), sum(txn_count), count(*)
    FROM agg WHERE started >= TIMESTAMP '2026-02-24 12:30:00' GROUP BY date_trunc('hour', started)
  UNION ALL SELECT 'DAILY', merchant_id, date_trunc('day', started), sum(total_amount), sum(txn_count), count(*)
    FROM agg WHERE merchant_id IN (SELECT merchant_id FROM ranking) GROUP BY merchant_id, date_trunc('day', started)
)
SELECT panel, merchant_id, slot::TIMESTAMP AS slot, CAST(coalesce(gmv, 0) AS DECIMAL(28,2)) AS gmv, CAST(coalesce(txns, 0) AS BIGINT) AS txns,
       entries FROM panels"""

WAREHOUSE_PAYMENTS_SQL = "WITH " + PAYMENT_RECORDS_CTE + """,
identified AS (
  SELECT d.*, l.timestamp AS sent_at, CASE WHEN d.txn_id IS NULL THEN concat(d.partition_id, ':', d."offset") ELSE hex(l.value) END AS payment
  FROM decoded d JOIN txn_log l ON l.topic = 'payments.txns' AND l.partition = d.partition_id AND l."offset" = d."offset"
)
SELECT partition_id, "offset", txn_id, upper(trim(merchant_id, ' ')) AS merchant_id, account_id, amount,
       upper(trim(currency, ' ')) AS currency, event_time::TIMESTAMP AS event_time, CAST(event_time::TIMESTAMP AS DATE) AS business_date,
       count(*) OVER (PARTITION BY txn_id IS NULL, payment) AS copies
FROM identified
QUALIFY row_number() OVER (PARTITION BY txn_id IS NULL, payment ORDER BY sent_at, partition_id, "offset") = 1"""

AUDITED_AGGREGATES_SQL = "WITH " + PAYMENT_RECORDS_CTE + """,
ends AS (SELECT partition_id, max("offset") AS upto FROM offset_store WHERE topic = 'payments.txns' GROUP BY 1),
consumed AS (SELECT d.*, d.event_time::TIMESTAMP AS paid_at FROM decoded d JOIN ends e USING (partition_id) WHERE d."offset" < e.upto),
in_log AS (
  SELECT time_bucket(INTERVAL 15 SECOND, paid_at, TIMESTAMP '1970-01-01') AS window_start, partition_id, merchant_id, count(*) AS n, sum(amount) AS total
  FROM consumed GROUP BY ALL
),
in_table AS (SELECT DISTINCT window_start::TIMESTAMP AS window_start, partition_id, merchant_id, txn_count, total_amount FROM merchant_agg),
bounds AS (
  SELECT partition_id, max(paid_at) - INTERVAL 30 SECOND AS closed_by,
    (SELECT min(timestamp)::TIMESTAMP FROM txn_log WHERE topic = 'payments.txns' AND partition = c.partition_id) AS kept_from
  FROM consumed c GROUP BY partition_id
),
compared AS (
  SELECT window_start, partition_id, merchant_id, coalesce(txn_count, 0) AS stored_count, coalesce(n, 0) AS log_count,
    CAST(coalesce(total_amount, 0) AS DECIMAL(28,2)) AS stored_amount, CAST(coalesce(total, 0) AS DECIMAL(28,2)) AS log_amount
  FROM in_table FULL JOIN in_log USING (window_start, partition_id, merchant_id)
)
SELECT c.* FROM compared c JOIN bounds b USING (partition_id)
WHERE window_start >= kept_from AND window_start + INTERVAL 15 SECOND <= closed_by AND (stored_count <> log_count OR stored_amount <> log_amount)"""
