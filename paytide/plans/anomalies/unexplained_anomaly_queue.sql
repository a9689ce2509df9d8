-- The ten most extreme flagged markets of each month without a known event.
-- uses: zscore_anomalies
SELECT
    report_month, market_id,
    (row_number() OVER (flagged ORDER BY abs(z_score) DESC, market_id))::INT AS queue_rank,
    volume_mom_pct, z_score, if(volume_mom_pct > 0, 'SPIKE', 'DIP') AS direction,
    count(*) OVER flagged AS flagged_markets
FROM zscore_anomalies
ANTI JOIN known_events USING (report_month)
WHERE anomaly_flag = 'ANOMALY'
WINDOW flagged AS (PARTITION BY report_month)
QUALIFY queue_rank <= 10
