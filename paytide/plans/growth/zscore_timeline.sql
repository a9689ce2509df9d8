-- Every month with the z-score of its growth, if it has one.
-- uses: series_metrics zscore_anomalies
SELECT market_id, report_month, months.volume_mn, months.volume_mom_pct, z_score
FROM series_metrics AS months
LEFT JOIN zscore_anomalies USING (market_id, report_month)
