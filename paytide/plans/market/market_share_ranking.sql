-- The systems ranked by volume within each market and month.
-- uses: market_share tracked_systems
SELECT
    market_id, report_month, monthname(report_month) AS month_name,
    year(report_month)::INT AS calendar_year, payment_system AS system_name, system_category,
    volume_mn, value_cr, share_of_volume_pct, share_of_value_pct,
    (rank() OVER (PARTITION BY market_id, report_month ORDER BY volume_mn DESC NULLS FIRST))::INT
        AS volume_rank
FROM market_share
JOIN tracked_systems USING (payment_system)
