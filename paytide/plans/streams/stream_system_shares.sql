-- Shares and ranks once every system's figures have arrived.
-- uses: market_share_ranking
SELECT
    market_id, report_month, system_name AS payment_system, volume_mn, value_cr,
    share_of_volume_pct, share_of_value_pct, volume_rank,
    (count(*) OVER (PARTITION BY market_id, report_month))::INT AS systems_reported
FROM market_share_ranking
