-- Monthly figures per market and system.
-- uses: timed_payments
SELECT
    market_id, report_month, payment_system, count(*) AS txn_count,
    sum(amount_rs)::DECIMAL(24, 2) AS amount_rs, count(DISTINCT bank_code) AS banks_live,
    count(*) / 1e6 AS volume_mn, sum(amount_rs)::DOUBLE / 1e7 AS value_cr
FROM timed_payments
GROUP BY ALL
