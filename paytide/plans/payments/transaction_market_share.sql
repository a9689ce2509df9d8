-- Country-wide shares and ranks of the six systems, by count and by value.
-- uses: timed_payments tracked_systems
WITH grid AS (
    SELECT report_month, unnest((SELECT list(payment_system) FROM tracked_systems)) AS payment_system
    FROM (SELECT DISTINCT report_month FROM timed_payments JOIN tracked_systems USING (payment_system))
),
totals AS (
    SELECT
        report_month, payment_system, count(payment_id) AS txn_count,
        coalesce(sum(amount_rs), 0)::DECIMAL(24, 2) AS amount_rs
    FROM grid
    LEFT JOIN timed_payments USING (report_month, payment_system)
    GROUP BY ALL
)
SELECT
    *,
    txn_count / sum(txn_count) OVER peers * 100 AS share_of_volume_pct,
    amount_rs::DOUBLE / nullif(sum(amount_rs) OVER peers, 0) * 100 AS share_of_value_pct,
    (rank() OVER (peers ORDER BY txn_count DESC))::INT AS volume_rank,
    (rank() OVER (peers ORDER BY amount_rs DESC))::INT AS value_rank
FROM totals
WINDOW peers AS (PARTITION BY report_month)
