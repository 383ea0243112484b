"""SQL (DuckDB) stating what the banking jobs return; tables are views under their own names."""

# Feeds with each record once (redeliveries are exact copies).
FEEDS_CTE = """
card AS (SELECT DISTINCT * FROM card_feed),
core AS (SELECT DISTINCT * FROM core_feed),
app AS (SELECT DISTINCT * FROM app_feed),
sales AS (
  SELECT * FROM card
  WHERE response_code = '00' AND terminal_type IN ('POS', 'ECOM') AND merchant_id IS NOT NULL
)"""

UNIFIED_EVENTS_SQL = "WITH " + FEEDS_CTE + """
SELECT 'CARD' AS source, auth_id AS event_id, customer_id, event_ts::TIMESTAMP AS event_ts, terminal_type AS kind,
       'DR' AS direction, amount, merchant_id, terminal_country AS country FROM card
UNION ALL
SELECT 'CORE', txn_ref, customer_id, booked_at::TIMESTAMP, txn_code, direction, amount, NULL, branch_country FROM core
UNION ALL
SELECT 'APP', session_event_id, customer_id, event_ts::TIMESTAMP, upper(trim(action)),
       CASE WHEN amount IS NOT NULL THEN 'DR' END, amount, merchant_id, NULL FROM app"""

HOURLY_SALES_SQL = "WITH " + FEEDS_CTE + """
SELECT merchant_id, date_trunc('hour', event_ts::TIMESTAMP) AS hour_start,
       CAST(sum(amount) AS DECIMAL(28,2)) AS sales, count(*) AS txn_count
FROM sales GROUP BY 1, 2"""

DAILY_SERIES_CTE = FEEDS_CTE + """,
per_day AS (
  SELECT merchant_id, CAST(event_ts::TIMESTAMP AS DATE) AS day, count(*) AS txn_count, sum(amount) AS sales
  FROM sales WHERE CAST(event_ts::TIMESTAMP AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2026-02-28'
  GROUP BY 1, 2
),
calendar AS (
  SELECT merchant_id, CAST(unnest(generate_series(min(day), DATE '2026-02-28', INTERVAL 1 DAY)) AS DATE) AS day
  FROM per_day GROUP BY 1
),
series AS (
  SELECT c.merchant_id, c.day, coalesce(p.txn_count, 0) AS txn_count,
         CAST(coalesce(p.sales, 0) AS DECIMAL(28,2)) AS sales,
         row_number() OVER (PARTITION BY c.merchant_id ORDER BY c.day) - 1 AS day_no
  FROM calendar c LEFT JOIN per_day p USING (merchant_id, day)
),
trail AS (
  SELECT *,
    avg(txn_count::DOUBLE) OVER w AS mean_count,
    avg(sales::DOUBLE) OVER w AS mean_sales,
    stddev_samp(sales::DOUBLE) OVER w AS std_sales
  FROM series WINDOW w AS (PARTITION BY merchant_id ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)"""

TXN_DROPS_SQL = "WITH " + DAILY_SERIES_CTE + """
SELECT merchant_id, day, txn_count, mean_count AS trailing_mean FROM trail
WHERE day_no >= 7 AND mean_count > 0 AND txn_count < 0.5 * mean_count"""

CASHFLOW_ANOMALIES_SQL = "WITH " + DAILY_SERIES_CTE + """
SELECT merchant_id, day, sales, mean_sales AS trailing_mean, std_sales AS trailing_std FROM trail
WHERE day_no >= 7 AND std_sales > 0 AND abs(sales::DOUBLE - mean_sales) > 3 * std_sales"""

HEALTH_SQL = "WITH " + FEEDS_CTE + """,
weeks AS (
  SELECT merchant_id,
    CAST(sum(CASE WHEN event_ts >= TIMESTAMPTZ '2026-02-22 00:00:00+00' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS last_week_sales,
    CAST(sum(CASE WHEN event_ts < TIMESTAMPTZ '2026-02-22 00:00:00+00' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS prev_week_sales
  FROM sales
  WHERE event_ts >= TIMESTAMPTZ '2026-02-15 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-03-01 00:00:00+00'
  GROUP BY 1
)
SELECT merchant_id, last_week_sales, prev_week_sales,
  CASE WHEN prev_week_sales > 0 AND last_week_sales < 0.75 * prev_week_sales THEN 'CHURN_RISK'
       WHEN prev_week_sales > 0 AND last_week_sales >= prev_week_sales THEN 'WORKING_CAPITAL_OFFER'
       ELSE 'WATCH' END AS status
FROM weeks"""

CHANNEL_SALES_SQL = "WITH " + FEEDS_CTE + """,
c AS (SELECT merchant_id, CAST(event_ts::TIMESTAMP AS DATE) AS day, sum(amount) AS s, count(*) AS n FROM sales GROUP BY 1, 2),
q AS (
  SELECT merchant_id, CAST(event_ts::TIMESTAMP AS DATE) AS day, sum(amount) AS s, count(*) AS n FROM app
  WHERE upper(trim(action)) = 'QR_PAY' AND merchant_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(c.merchant_id, q.merchant_id) AS merchant_id, coalesce(c.day, q.day) AS day,
       CAST(coalesce(c.s, 0) AS DECIMAL(28,2)) AS card_sales, coalesce(c.n, 0) AS card_txns,
       CAST(coalesce(q.s, 0) AS DECIMAL(28,2)) AS qr_sales, coalesce(q.n, 0) AS qr_txns
FROM c FULL OUTER JOIN q ON c.merchant_id = q.merchant_id AND c.day = q.day"""

VELOCITY_ALERTS_SQL = "WITH " + FEEDS_CTE + """,
atm AS (SELECT * FROM card WHERE terminal_type = 'ATM')
SELECT a.auth_id, a.customer_id, a.event_ts::TIMESTAMP AS event_ts, count(*) AS withdrawals,
       count(DISTINCT b.terminal_country) AS countries
FROM atm a JOIN atm b ON a.customer_id = b.customer_id
  AND b.event_ts BETWEEN a.event_ts - INTERVAL 60 SECOND AND a.event_ts
GROUP BY 1, 2, 3 HAVING count(*) >= 3 AND count(DISTINCT b.terminal_country) >= 2"""

AUTHORIZATIONS_SQL = "WITH " + FEEDS_CTE + """,
recent AS (
  SELECT a.auth_id, count(*) - 1 AS others FROM card a JOIN card b ON a.customer_id = b.customer_id
    AND b.event_ts BETWEEN a.event_ts - INTERVAL 600 SECOND AND a.event_ts
  GROUP BY 1
),
scored AS (
  SELECT c.auth_id, c.customer_id, c.event_ts::TIMESTAMP AS event_ts,
    CAST((CASE WHEN c.amount >= 1000 THEN 40 ELSE 0 END)
       + (CASE WHEN c.terminal_country IS NOT NULL AND h.home_country IS NOT NULL
                    AND c.terminal_country <> h.home_country THEN 30 ELSE 0 END)
       + (CASE WHEN r.others >= 5 THEN 30 ELSE 0 END) AS INTEGER) AS risk_score
  FROM card c JOIN recent r USING (auth_id) LEFT JOIN (SELECT DISTINCT customer_id, home_country FROM account_holders) h
    USING (customer_id)
)
SELECT *, CASE WHEN risk_score >= 60 THEN 'DECLINE' ELSE 'APPROVE' END AS decision FROM scored"""

STRUCTURING_SQL = "WITH " + FEEDS_CTE + """,
d AS (SELECT * FROM core WHERE txn_code = 'CASH_DEPOSIT' AND direction = 'CR' AND amount < 10000)
SELECT a.txn_ref, a.customer_id, a.booked_at::TIMESTAMP AS booked_at, count(*) AS deposits,
       CAST(sum(b.amount) AS DECIMAL(28,2)) AS deposit_total
FROM d a JOIN d b ON a.customer_id = b.customer_id AND b.booked_at BETWEEN a.booked_at - INTERVAL 72 HOUR AND a.booked_at
GROUP BY 1, 2, 3 HAVING count(*) >= 3 AND sum(b.amount) >= 10000"""

RAPID_MOVEMENT_SQL = "WITH " + FEEDS_CTE + """,
i AS (SELECT * FROM core WHERE txn_code = 'TRANSFER_IN' AND direction = 'CR' AND amount >= 500),
o AS (SELECT * FROM core WHERE txn_code IN ('TRANSFER_OUT', 'CASH_WITHDRAWAL'))
SELECT i.txn_ref, i.customer_id, i.booked_at::TIMESTAMP AS booked_at, i.amount AS amount_in,
       CAST(coalesce(sum(o.amount), 0) AS DECIMAL(28,2)) AS amount_out
FROM i LEFT JOIN o ON i.customer_id = o.customer_id
  AND o.booked_at > i.booked_at AND o.booked_at <= i.booked_at + INTERVAL 24 HOUR
GROUP BY 1, 2, 3, 4 HAVING coalesce(sum(o.amount), 0) >= 0.8 * i.amount"""

MULE_ACCOUNTS_SQL = "WITH " + FEEDS_CTE + """,
weekly AS (
  SELECT customer_id, CAST(date_trunc('week', booked_at::TIMESTAMP) AS DATE) AS week_start,
    count(DISTINCT CASE WHEN txn_code = 'TRANSFER_IN' THEN counterparty_id END) AS senders,
    CAST(coalesce(sum(CASE WHEN txn_code = 'TRANSFER_IN' THEN amount END), 0) AS DECIMAL(28,2)) AS inflow,
    CAST(coalesce(sum(CASE WHEN txn_code IN ('TRANSFER_OUT', 'CASH_WITHDRAWAL') THEN amount END), 0) AS DECIMAL(28,2)) AS outflow
  FROM core GROUP BY 1, 2
)
SELECT * FROM weekly WHERE senders >= 5 AND outflow >= 0.8 * inflow"""

SCORES_CTE = FEEDS_CTE + """,
parts AS (
  SELECT customer_id, CASE WHEN txn_code = 'SALARY' THEN 1 ELSE 0 END AS salary,
         CASE WHEN direction = 'DR' THEN amount ELSE 0 END AS debit,
         CASE WHEN txn_code = 'CASH_WITHDRAWAL' THEN amount ELSE 0 END AS cash
  FROM core WHERE booked_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AND booked_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'
  UNION ALL
  SELECT customer_id, 0, amount, CASE WHEN terminal_type = 'ATM' THEN amount ELSE 0 END
  FROM card WHERE response_code = '00'
    AND event_ts >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-03-01 00:00:00+00'
),
totals AS (SELECT customer_id, sum(salary) AS s, sum(debit) AS d, sum(cash) AS c FROM parts GROUP BY 1),
shares AS (
  SELECT h.customer_id, CAST(coalesce(t.s, 0) AS BIGINT) AS salary_credits,
         CASE WHEN coalesce(t.d, 0) <> 0 THEN t.c::DOUBLE / t.d::DOUBLE ELSE 0.0 END AS cash_share
  FROM (SELECT DISTINCT customer_id FROM account_holders) h LEFT JOIN totals t USING (customer_id)
),
scores AS (
  SELECT *, CAST(least(900, greatest(300, round(600 + 50 * least(salary_credits, 3) - 200 * cash_share))) AS INTEGER) AS score
  FROM shares
)"""

SCORES_SQL = "WITH " + SCORES_CTE + " SELECT customer_id, salary_credits, cash_share, score FROM scores"

LIMITS_SQL = "WITH " + SCORES_CTE + """,
months AS (
  SELECT customer_id,
    sum(CASE WHEN date_trunc('month', booked_at::TIMESTAMP) = TIMESTAMP '2025-12-01' THEN amount ELSE 0 END)::DOUBLE AS m0,
    sum(CASE WHEN date_trunc('month', booked_at::TIMESTAMP) = TIMESTAMP '2026-01-01' THEN amount ELSE 0 END)::DOUBLE AS m1,
    sum(CASE WHEN date_trunc('month', booked_at::TIMESTAMP) = TIMESTAMP '2026-02-01' THEN amount ELSE 0 END)::DOUBLE AS m2
  FROM core WHERE direction = 'CR' GROUP BY 1
),
cv AS (
  SELECT s.customer_id, s.score, coalesce(m.m0, 0) AS m0, coalesce(m.m1, 0) AS m1, coalesce(m.m2, 0) AS m2
  FROM scores s LEFT JOIN months m USING (customer_id)
),
stats AS (
  SELECT customer_id, score, (m0 + m1 + m2) / 3 AS mean,
    sqrt((power(m0 - (m0 + m1 + m2) / 3, 2) + power(m1 - (m0 + m1 + m2) / 3, 2) + power(m2 - (m0 + m1 + m2) / 3, 2)) / 2) AS sd
  FROM cv
),
limits AS (
  SELECT customer_id, score, CASE WHEN mean <> 0 THEN sd / mean END AS inflow_cv,
    CASE WHEN score >= 750 THEN 15000.0 WHEN score >= 650 THEN 5000.0 WHEN score >= 550 THEN 1000.0 ELSE 0.0 END AS base
  FROM stats
)
SELECT customer_id, score, inflow_cv,
  CAST(CASE WHEN inflow_cv < 0.25 THEN base * 1.2 ELSE base END AS DECIMAL(18,2)) AS credit_limit,
  (CASE WHEN inflow_cv < 0.25 THEN base * 1.2 ELSE base END) > 0 AND score >= 650 AS preapproved,
  (CASE WHEN inflow_cv < 0.25 THEN base * 1.2 ELSE base END) > 0 AS bnpl_eligible
FROM limits"""

PROFILES_SQL = "WITH " + FEEDS_CTE + """,
people AS (SELECT DISTINCT customer_id, home_country, segment FROM account_holders),
c AS (
  SELECT k.customer_id,
    count_if(response_code = '00' AND terminal_type IN ('POS', 'ECOM')) AS card_txns,
    sum(CASE WHEN response_code = '00' AND terminal_type IN ('POS', 'ECOM') THEN amount END) AS card_spend,
    count_if(response_code = '00' AND terminal_type = 'ATM') AS atm_withdrawals,
    max(event_ts) AS last_ts,
    bool_or(response_code = '00' AND amount >= 1000) AS large,
    bool_or(coalesce(terminal_country <> p.home_country, false)) AS abroad
  FROM card k LEFT JOIN people p USING (customer_id) GROUP BY 1
),
o AS (
  SELECT customer_id, sum(CASE WHEN direction = 'CR' THEN amount END) AS credits,
    sum(CASE WHEN direction = 'DR' THEN amount END) AS debits, max(booked_at) AS last_ts,
    bool_or(direction = 'DR' AND amount >= 10000) AS large
  FROM core GROUP BY 1
),
a AS (SELECT customer_id, count(*) AS n, max(event_ts) AS last_ts FROM app GROUP BY 1)
SELECT p.customer_id, p.home_country, p.segment,
  coalesce(c.card_txns, 0) AS card_txns, CAST(coalesce(c.card_spend, 0) AS DECIMAL(28,2)) AS card_spend,
  coalesce(c.atm_withdrawals, 0) AS atm_withdrawals,
  CAST(coalesce(o.credits, 0) AS DECIMAL(28,2)) AS credits, CAST(coalesce(o.debits, 0) AS DECIMAL(28,2)) AS debits,
  coalesce(a.n, 0) AS app_events,
  greatest(c.last_ts, o.last_ts, a.last_ts)::TIMESTAMP AS last_event_ts,
  coalesce(c.large, false) OR coalesce(o.large, false) AS large_payment,
  coalesce(c.abroad, false) AS abroad
FROM people p LEFT JOIN c USING (customer_id) LEFT JOIN o USING (customer_id) LEFT JOIN a USING (customer_id)"""

OFFERS_SQL = "WITH " + FEEDS_CTE + """,
ev AS (
  SELECT customer_id, 'CARD' AS channel, mcc AS code, amount, event_ts AS event_at FROM card WHERE response_code = '00'
  UNION ALL SELECT customer_id, 'CORE', txn_code, amount, booked_at FROM core
  UNION ALL SELECT customer_id, 'APP', upper(trim(action)), amount, event_ts FROM app
),
hits AS (
  SELECT e.customer_id, r.rule_id, r.offer_code, r.priority, e.event_at
  FROM ev e JOIN offer_rules r ON r.active AND r.channel = e.channel AND r.trigger_code = e.code
   AND coalesce(e.amount, 0) >= r.min_amount
),
per_rule AS (
  SELECT customer_id, rule_id, offer_code, priority, count(*) AS trigger_events, min(event_at) AS first_triggered_at
  FROM hits GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY priority, rule_id) AS rn FROM per_rule
)
SELECT customer_id, rule_id, offer_code, trigger_events, first_triggered_at::TIMESTAMP AS first_triggered_at
FROM ranked WHERE rn = 1"""

ENGAGEMENT_SQL = "WITH " + FEEDS_CTE + """,
c AS (
  SELECT customer_id, count_if(upper(trim(action)) = 'APP_OPEN') AS app_opens,
    count_if(upper(trim(action)) = 'BILL_PAY') AS bill_pays, count_if(upper(trim(action)) = 'QR_PAY') AS qr_pays,
    count_if(upper(trim(action)) = 'TRANSFER') AS transfers
  FROM app GROUP BY 1
),
j AS (
  SELECT coalesce(h.customer_id, c.customer_id) AS customer_id, coalesce(app_opens, 0) AS app_opens,
    coalesce(bill_pays, 0) AS bill_pays, coalesce(qr_pays, 0) AS qr_pays, coalesce(transfers, 0) AS transfers
  FROM (SELECT DISTINCT customer_id FROM account_holders) h FULL OUTER JOIN c ON h.customer_id = c.customer_id
)
SELECT *, app_opens + 3 * bill_pays + 2 * qr_pays + 2 * transfers AS score,
  CASE WHEN app_opens + 3 * bill_pays + 2 * qr_pays + 2 * transfers >= 200 THEN 'PREMIUM'
       WHEN app_opens + 3 * bill_pays + 2 * qr_pays + 2 * transfers >= 50 THEN 'LOYALTY'
       WHEN app_opens + 3 * bill_pays + 2 * qr_pays + 2 * transfers >= 10 THEN 'FEE_WAIVER' ELSE 'NONE' END AS tier
FROM j"""

SALARY_STOPS_SQL = "WITH " + FEEDS_CTE + """
SELECT customer_id, count(*) AS salary_credits, max(booked_at)::TIMESTAMP AS last_salary_at FROM core
WHERE txn_code = 'SALARY' AND booked_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'
GROUP BY 1 HAVING count(*) >= 2 AND max(booked_at) < TIMESTAMPTZ '2026-02-04 00:00:00+00'"""

BALANCE_DECAYS_SQL = "WITH " + FEEDS_CTE + """,
moves AS (
  SELECT customer_id,
    sum(CASE WHEN booked_at < TIMESTAMPTZ '2026-02-15 00:00:00+00'
             THEN CASE direction WHEN 'CR' THEN amount WHEN 'DR' THEN -amount ELSE 0 END ELSE 0 END) AS to_earlier,
    sum(CASE direction WHEN 'CR' THEN amount WHEN 'DR' THEN -amount ELSE 0 END) AS to_now
  FROM core WHERE booked_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AND booked_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'
  GROUP BY 1
),
b AS (
  SELECT h.customer_id, CAST(h.opening_balance + coalesce(m.to_earlier, 0) AS DECIMAL(28,2)) AS earlier_balance,
         CAST(h.opening_balance + coalesce(m.to_now, 0) AS DECIMAL(28,2)) AS current_balance
  FROM (SELECT DISTINCT customer_id, opening_balance FROM account_holders WHERE opening_balance IS NOT NULL) h
  LEFT JOIN moves m USING (customer_id)
)
SELECT * FROM b WHERE earlier_balance > 0 AND current_balance < 0.7 * earlier_balance"""

MISSED_INSTALMENTS_SQL = """
WITH due AS (SELECT DISTINCT * FROM loan_schedule WHERE due_date + 3 < DATE '2026-03-01'),
paid AS (
  SELECT DISTINCT loan_id, CAST(booked_at::TIMESTAMP AS DATE) AS paid_on FROM core_feed
  WHERE txn_code = 'EMI' AND direction = 'DR' AND loan_id IS NOT NULL
)
SELECT d.loan_id, d.instalment_no, d.customer_id, d.due_date FROM due d
WHERE NOT EXISTS (
  SELECT 1 FROM paid p WHERE p.loan_id = d.loan_id AND p.paid_on BETWEEN d.due_date - 5 AND d.due_date + 3
)"""

ABNORMAL_WITHDRAWALS_SQL = "WITH " + FEEDS_CTE + """,
w AS (
  SELECT auth_id, customer_id, event_ts, amount,
    count(*) OVER f AS prior_n, avg(amount::DOUBLE) OVER f AS prior_mean
  FROM card WHERE response_code = '00' AND terminal_type = 'ATM'
  WINDOW f AS (PARTITION BY customer_id ORDER BY event_ts, auth_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT auth_id, customer_id, event_ts::TIMESTAMP AS event_ts, amount, prior_mean FROM w
WHERE prior_n >= 5 AND amount::DOUBLE > 3 * prior_mean"""

EARLY_WARNINGS_SQL = """
WITH signals AS (
  SELECT customer_id, 'SALARY_STOP' AS signal FROM (""" + SALARY_STOPS_SQL + """) s1
  UNION SELECT customer_id, 'BALANCE_DECAY' FROM (""" + BALANCE_DECAYS_SQL + """) s2
  UNION SELECT customer_id, 'MISSED_EMI' FROM (""" + MISSED_INSTALMENTS_SQL + """) s3
  UNION SELECT customer_id, 'ABNORMAL_WITHDRAWAL' FROM (""" + ABNORMAL_WITHDRAWALS_SQL + """) s4
)
SELECT customer_id, list_sort(list(DISTINCT signal)) AS signals, CAST(count(DISTINCT signal) AS INTEGER) AS signal_count
FROM signals GROUP BY 1"""

ACTIVE_MERCHANTS_SQL = "WITH " + FEEDS_CTE + """
SELECT CAST(event_ts::TIMESTAMP AS DATE) AS day, CAST(count(DISTINCT merchant_id) AS DOUBLE) AS active_merchants_est
FROM sales GROUP BY 1"""

HEAVY_HITTERS_SQL = "WITH " + FEEDS_CTE + """,
counts AS (SELECT merchant_id, count(*) AS est_count FROM sales GROUP BY 1)
SELECT merchant_id, est_count FROM counts WHERE est_count >= 0.01 * (SELECT count(*) FROM sales)"""

RINGS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT customer_id AS a, counterparty_id AS b FROM core_feed
  WHERE txn_code = 'TRANSFER_OUT' AND counterparty_id IS NOT NULL AND amount >= 1000 AND customer_id <> counterparty_id
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(node, other) AS (
  SELECT a, a FROM edges
  UNION
  SELECT e.b, r.other FROM reach r JOIN edges e ON r.node = e.a
),
rings AS (SELECT node, min(other) AS ring_id FROM reach GROUP BY 1),
sizes AS (SELECT ring_id, count(*) AS ring_size FROM rings GROUP BY 1)
SELECT node AS customer_id, ring_id, ring_size FROM rings JOIN sizes USING (ring_id) WHERE ring_size >= 3"""

TRACED_FUNDS_SQL = """
WITH RECURSIVE mules AS (""" + MULE_ACCOUNTS_SQL + """
),
starts AS (SELECT customer_id, min(week_start)::TIMESTAMP AS start_at FROM mules GROUP BY 1),
t AS (
  SELECT DISTINCT txn_ref, customer_id, counterparty_id, booked_at::TIMESTAMP AS booked_at FROM core_feed
  WHERE txn_code = 'TRANSFER_OUT' AND counterparty_id IS NOT NULL
),
paths(source, node, reached_at, hops) AS (
  SELECT s.customer_id, t.counterparty_id, t.booked_at, 1
  FROM t JOIN starts s ON t.customer_id = s.customer_id AND t.booked_at >= s.start_at
  UNION ALL
  SELECT p.source, t.counterparty_id, t.booked_at, p.hops + 1
  FROM paths p JOIN t ON t.customer_id = p.node AND t.booked_at > p.reached_at WHERE p.hops < 3
)
SELECT source AS source_customer, node AS reached_customer, CAST(min(hops) AS INTEGER) AS min_hops,
       min(reached_at) AS first_reached_at
FROM paths WHERE node <> source GROUP BY 1, 2"""

CLOSING_BALANCES_SQL = """
WITH core AS (SELECT DISTINCT * FROM core_feed),
days AS (SELECT unnest(generate_series(DATE '2025-12-01', DATE '2026-02-28', INTERVAL 1 DAY))::DATE AS day),
grid AS (SELECT DISTINCT customer_id, opening_balance, day FROM account_holders CROSS JOIN days WHERE opening_balance IS NOT NULL),
moves AS (
  SELECT customer_id, booked_at::TIMESTAMP::DATE AS day, sum(amount) FILTER (direction = 'CR') AS credits,
         sum(amount) FILTER (direction = 'DR') AS debits
  FROM core WHERE booked_at::TIMESTAMP >= TIMESTAMP '2025-12-01' GROUP BY ALL
)
SELECT g.customer_id, g.day,
  CAST(coalesce((SELECT credits FROM moves m WHERE m.customer_id = g.customer_id AND m.day = g.day), 0) AS DECIMAL(28,2)) AS credits,
  CAST(coalesce((SELECT debits FROM moves m WHERE m.customer_id = g.customer_id AND m.day = g.day), 0) AS DECIMAL(28,2)) AS debits,
  CAST(g.opening_balance + coalesce((SELECT sum(coalesce(credits, 0) - coalesce(debits, 0)) FROM moves m
       WHERE m.customer_id = g.customer_id AND m.day <= g.day), 0) AS DECIMAL(28,2)) AS balance
FROM grid g"""

ARREARS_SQL = """
WITH payments AS (
  SELECT DISTINCT txn_ref, loan_id, booked_at::TIMESTAMP AS booked_at, amount FROM core_feed
  WHERE txn_code = 'EMI' AND direction = 'DR' AND loan_id IS NOT NULL AND amount > 0 AND booked_at::TIMESTAMP < TIMESTAMP '2026-03-01'
),
totals AS (
  SELECT p.loan_id, p.booked_at, (SELECT sum(q.amount) FROM payments q WHERE q.loan_id = p.loan_id AND q.booked_at <= p.booked_at) AS total
  FROM payments p
),
schedule AS (SELECT DISTINCT * FROM loan_schedule WHERE emi_amount > 0),
owed AS (
  SELECT s.*, (SELECT sum(t.emi_amount) FROM schedule t WHERE t.loan_id = s.loan_id
               AND (t.due_date, t.instalment_no) <= (s.due_date, s.instalment_no)) AS total
  FROM schedule s WHERE due_date < DATE '2026-03-01'
),
filled AS (
  SELECT o.*, (SELECT min(booked_at) FROM totals t WHERE t.loan_id = o.loan_id AND t.total >= o.total) AS settled_at,
    greatest(0, least(emi_amount, coalesce((SELECT max(t.total) FROM totals t WHERE t.loan_id = o.loan_id), 0) - total + emi_amount)) AS paid
  FROM owed o
)
SELECT loan_id, instalment_no, customer_id, due_date, CAST(emi_amount AS DECIMAL(18,2)) AS emi_amount, CAST(paid AS DECIMAL(18,2)) AS paid,
  CAST(emi_amount - paid AS DECIMAL(18,2)) AS arrears, settled_at,
  greatest(0, coalesce(settled_at::DATE, DATE '2026-03-01') - due_date) AS days_past_due
FROM filled"""

CARD_BURSTS_SQL = """
WITH reads AS (SELECT DISTINCT * FROM terminal_reads WHERE merchant_id IS NOT NULL AND terminal_id IS NOT NULL)
SELECT r.read_id, r.merchant_id, r.terminal_id, r.read_at::TIMESTAMP AS read_at, count(DISTINCT (o.customer_id, o.card_last4)) AS cards
FROM reads r JOIN reads o ON o.merchant_id = r.merchant_id AND o.terminal_id = r.terminal_id
  AND o.read_at BETWEEN r.read_at - INTERVAL 300 SECOND AND r.read_at
GROUP BY ALL HAVING cards >= 5"""

COPIED_CARD_TERMINALS_SQL = """
WITH frauds AS (SELECT customer_id, card_last4, min(event_ts) AS fraud_at FROM card_feed WHERE is_disputed GROUP BY ALL),
reads AS (
  SELECT r.*, (r.customer_id, r.card_last4) AS card,
    coalesce(read_at BETWEEN fraud_at - INTERVAL 720 HOUR AND fraud_at - INTERVAL 1 HOUR, false) AS suspect
  FROM terminal_reads r LEFT JOIN frauds USING (customer_id, card_last4) WHERE terminal_id IS NOT NULL
)
SELECT merchant_id, terminal_id, count(DISTINCT card) AS cards, count(DISTINCT card) FILTER (suspect) AS hit_cards,
  hit_cards / cards AS hit_share, (min(read_at) FILTER (suspect))::TIMESTAMP AS first_read_at,
  (max(read_at) FILTER (suspect))::TIMESTAMP AS last_read_at
FROM reads GROUP BY merchant_id, terminal_id HAVING hit_cards >= 2"""

TRACED_AMOUNTS_SQL = """
WITH RECURSIVE mules AS (""" + MULE_ACCOUNTS_SQL + """
),
starts AS (SELECT customer_id, min(week_start)::TIMESTAMP AS start_at FROM mules GROUP BY 1),
t AS (
  SELECT DISTINCT txn_ref, customer_id, counterparty_id, booked_at::TIMESTAMP AS booked_at, amount FROM core_feed
  WHERE txn_code = 'TRANSFER_OUT' AND counterparty_id IS NOT NULL
),
paths(source, node, reached_at, amount, path) AS (
  SELECT s.customer_id, t.counterparty_id, t.booked_at, t.amount, [t.txn_ref]
  FROM t JOIN starts s ON t.customer_id = s.customer_id AND t.booked_at >= s.start_at
  UNION ALL
  SELECT p.source, t.counterparty_id, t.booked_at, least(p.amount, t.amount), list_append(p.path, t.txn_ref)
  FROM paths p JOIN t ON t.customer_id = p.node AND t.booked_at > p.reached_at WHERE len(p.path) < 3
)
SELECT source AS source_customer, node AS reached_customer, reached_at, CAST(len(path) AS INTEGER) AS hops, amount, path
FROM paths WHERE node <> source
QUALIFY row_number() OVER (PARTITION BY source, node ORDER BY reached_at, len(path), path) = 1"""

CASE_FILES_SQL = """
WITH core AS (SELECT DISTINCT * FROM core_feed),
structuring AS (""" + STRUCTURING_SQL + """),
rapid AS (""" + RAPID_MOVEMENT_SQL + """),
mules AS (""" + MULE_ACCOUNTS_SQL + """),
rings AS (""" + RINGS_SQL + """),
traced AS (""" + TRACED_FUNDS_SQL + """),
alerts AS (
  SELECT customer_id, 'STRUCTURING' AS rule, booked_at AS alert_ts FROM structuring
  UNION ALL SELECT customer_id, 'RAPID_MOVEMENT', booked_at FROM rapid
  UNION ALL SELECT customer_id, 'MULE_ACCOUNT', week_start::TIMESTAMP FROM mules
),
proofs AS (
  SELECT c.customer_id, c.txn_ref FROM core c JOIN structuring s ON s.customer_id = c.customer_id
    AND c.booked_at::TIMESTAMP BETWEEN s.booked_at - INTERVAL 72 HOUR AND s.booked_at
  WHERE c.txn_code = 'CASH_DEPOSIT' AND c.direction = 'CR' AND c.amount < 10000
  UNION SELECT customer_id, txn_ref FROM rapid
  UNION SELECT c.customer_id, c.txn_ref FROM core c JOIN rapid r ON r.customer_id = c.customer_id
    AND c.booked_at::TIMESTAMP > r.booked_at AND c.booked_at::TIMESTAMP <= r.booked_at + INTERVAL 24 HOUR
  WHERE c.txn_code IN ('TRANSFER_OUT', 'CASH_WITHDRAWAL')
  UNION SELECT c.customer_id, c.txn_ref FROM core c JOIN mules m ON m.customer_id = c.customer_id
    AND m.week_start = date_trunc('week', c.booked_at::TIMESTAMP)
  WHERE c.txn_code IN ('TRANSFER_IN', 'TRANSFER_OUT', 'CASH_WITHDRAWAL')
)
SELECT a.customer_id, any_value(h.display_name) AS display_name, list_sort(list(DISTINCT a.rule)) AS rules, count(*) AS alerts,
  min(a.alert_ts) AS first_alert_ts, max(a.alert_ts) AS last_alert_ts, any_value(r.ring_id) AS ring_id, any_value(r.ring_size) AS ring_size,
  (SELECT count(*) FROM traced t WHERE t.source_customer = a.customer_id) AS reached_customers,
  (SELECT list_sort(list(p.txn_ref)) FROM proofs p WHERE p.customer_id = a.customer_id) AS evidence
FROM alerts a LEFT JOIN (SELECT DISTINCT customer_id, display_name FROM account_holders) h USING (customer_id) LEFT JOIN rings r USING (customer_id)
GROUP BY a.customer_id"""

DAILY_FEATURES_SQL = "WITH " + FEEDS_CTE + """,
days AS (SELECT unnest(generate_series(DATE '2025-12-01', DATE '2026-02-28', INTERVAL 1 DAY))::DATE AS day),
records AS (
  SELECT customer_id, event_ts::TIMESTAMP::DATE AS happened, received_at::TIMESTAMP::DATE AS arrived, terminal_type AS kind, merchant_id, amount
  FROM card WHERE response_code = '00'
  UNION ALL SELECT customer_id, booked_at::TIMESTAMP::DATE, posted_at::TIMESTAMP::DATE, direction, NULL, amount FROM core
  UNION ALL SELECT customer_id, booked_at::TIMESTAMP::DATE, posted_at::TIMESTAMP::DATE, 'ATM', NULL, amount FROM core WHERE txn_code = 'CASH_WITHDRAWAL'
  UNION ALL SELECT customer_id, event_ts::TIMESTAMP::DATE, received_at::TIMESTAMP::DATE, 'OPEN', NULL, 0 FROM app WHERE upper(trim(action, ' ')) = 'APP_OPEN'
)
SELECT h.customer_id, d.day, count(*) FILTER (kind IN ('POS', 'ECOM')) AS card_txns,
  CAST(coalesce(sum(amount) FILTER (kind IN ('POS', 'ECOM')), 0) AS DECIMAL(28,2)) AS card_spend,
  count(DISTINCT merchant_id) FILTER (kind IN ('POS', 'ECOM')) AS merchants,
  CAST(coalesce(sum(amount) FILTER (kind = 'ATM'), 0) AS DECIMAL(28,2)) AS cash_out,
  CAST(coalesce(sum(amount) FILTER (kind = 'CR'), 0) AS DECIMAL(28,2)) AS inflow,
  CAST(coalesce(sum(amount) FILTER (kind = 'DR'), 0) AS DECIMAL(28,2)) AS outflow,
  count(*) FILTER (kind = 'OPEN') AS app_opens
FROM (SELECT DISTINCT customer_id FROM account_holders) h CROSS JOIN days d
LEFT JOIN records r ON r.customer_id = h.customer_id AND r.happened BETWEEN d.day - 29 AND d.day AND r.arrived <= d.day
GROUP BY 1, 2"""

RECOMMENDED_MERCHANTS_SQL = "WITH " + FEEDS_CTE + """,
visits AS (SELECT DISTINCT customer_id, merchant_id FROM sales),
sizes AS (SELECT merchant_id, count(*) AS n FROM visits GROUP BY 1),
alike AS (
  SELECT a.merchant_id AS a, b.merchant_id AS b, CAST(round(count(*) / sqrt(any_value(x.n) * any_value(y.n)), 6) AS DECIMAL(18,6)) AS similarity
  FROM visits a JOIN visits b ON a.customer_id = b.customer_id AND a.merchant_id <> b.merchant_id
  JOIN sizes x ON x.merchant_id = a.merchant_id JOIN sizes y ON y.merchant_id = b.merchant_id GROUP BY 1, 2
),
neighbours AS (SELECT * FROM alike WHERE similarity > 0 QUALIFY row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) <= 20),
scored AS (
  SELECT v.customer_id, n.b AS merchant_id, CAST(sum(n.similarity) AS DECIMAL(18,6)) AS score FROM visits v JOIN neighbours n ON n.a = v.merchant_id
  WHERE NOT EXISTS (SELECT 1 FROM visits k WHERE k.customer_id = v.customer_id AND k.merchant_id = n.b) GROUP BY 1, 2
)
SELECT customer_id, merchant_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, merchant_id) AS INTEGER) AS rank, score
FROM scored QUALIFY rank <= 5"""
