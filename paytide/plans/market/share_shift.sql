-- The drift of each system's volume share per calendar month.
-- uses: market_share
SELECT
    market_id, payment_system, count(*) AS months_count, min(report_month) AS first_month,
    max(report_month) AS last_month,
    arg_min(share_of_volume_pct, report_month) AS first_share_pct,
    arg_max(share_of_volume_pct, report_month) AS last_share_pct,
    CASE WHEN count(*) > 1
        THEN regr_slope(share_of_volume_pct, date_diff('month', DATE '2020-01-01', report_month))
    END AS points_per_month
FROM market_share
WHERE share_of_volume_pct IS NOT NULL
GROUP BY ALL
