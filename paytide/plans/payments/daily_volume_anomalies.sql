-- Each market's daily count against the 28 days before.
-- uses: timed_payments
WITH counts AS (
    SELECT market_id, paid_at::DATE AS paid_on, count(*) AS paid FROM timed_payments GROUP BY ALL
),
calendar AS (
    SELECT
        market_id,
        unnest(generate_series(min(paid_on), max(paid_on), INTERVAL 1 DAY))::DATE AS paid_on
    FROM counts
    GROUP BY market_id
)
SELECT
    *,
    if(count(*) OVER baseline = 28, avg(txn_count) OVER baseline, NULL) AS baseline_mean,
    if(count(*) OVER baseline = 28, stddev_samp(txn_count) OVER baseline, NULL) AS baseline_stddev,
    (txn_count - baseline_mean) / nullif(baseline_stddev, 0) AS z_score,
    if(abs(z_score) > 1.5 + 1e-9, 'ANOMALY', 'NORMAL') AS anomaly_flag
FROM (
    SELECT market_id, paid_on, coalesce(paid, 0) AS txn_count
    FROM calendar
    LEFT JOIN counts USING (market_id, paid_on)
)
WINDOW baseline AS (
    PARTITION BY market_id ORDER BY paid_on ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
)
