-- The payments of each market and month that were received after it had closed.
-- uses: timed_payments
SELECT
    market_id, report_month,
    count(*) FILTER (NOT is_late) AS on_time_count,
    count(*) FILTER (is_late) AS late_count,
    coalesce(sum(amount_rs) FILTER (is_late), 0)::DECIMAL(24, 2) AS late_amount_rs,
    late_count / nullif(on_time_count, 0) * 100 AS restatement_pct,
    max(received_at) AS complete_at
FROM (SELECT *, received_at >= report_month + INTERVAL 1 MONTH AS is_late FROM timed_payments)
GROUP BY market_id, report_month
