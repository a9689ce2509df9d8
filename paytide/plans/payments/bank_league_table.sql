-- The monthly UPI table of banks.
-- uses: timed_payments
WITH league AS (
    SELECT
        report_month, bank_code, count(*) AS txn_count, sum(amount_rs)::DECIMAL(24, 2) AS amount_rs,
        count(*) / sum(count(*)) OVER peers * 100 AS share_of_volume_pct,
        (rank() OVER (peers ORDER BY count(*) DESC))::INT AS volume_rank
    FROM timed_payments
    WHERE payment_system = 'UPI' AND bank_code IS NOT NULL
    GROUP BY report_month, bank_code
    WINDOW peers AS (PARTITION BY report_month)
)
SELECT league.*, earlier.volume_rank AS previous_rank
FROM league
LEFT JOIN league AS earlier
    ON earlier.bank_code = league.bank_code
    AND earlier.report_month = league.report_month - INTERVAL 1 MONTH
