-- The monthly rows that fit the warehouse's types, keyed by date.
-- uses: series_metrics dim_date
SELECT
    market_id, date_id, banks_live, volume_mn, value_cr,
    volume_mom_pct::DECIMAL(8, 2) AS volume_mom_pct,
    value_mom_pct::DECIMAL(8, 2) AS value_mom_pct,
    avg_txn_value_rs::DECIMAL(10, 2) AS avg_txn_value_rs,
    volume_yoy_pct::DECIMAL(8, 2) AS volume_yoy_pct
FROM series_metrics
JOIN dim_date USING (report_month)
WHERE greatest(abs(volume_mom_pct), abs(value_mom_pct), abs(volume_yoy_pct), 0) < 1e6
    AND coalesce(abs(avg_txn_value_rs), 0) < 1e8
