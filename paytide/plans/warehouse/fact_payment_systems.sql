-- The system rows that get both keys and whose shares fit.
-- uses: market_share dim_date tracked_systems
SELECT
    market_id, date_id, system_id, volume_mn, value_cr,
    share_of_volume_pct::DECIMAL(6, 2) AS share_of_volume_pct,
    share_of_value_pct::DECIMAL(6, 2) AS share_of_value_pct
FROM market_share
JOIN dim_date USING (report_month)
JOIN tracked_systems USING (payment_system)
WHERE greatest(abs(share_of_volume_pct), abs(share_of_value_pct), 0) < 1e4
