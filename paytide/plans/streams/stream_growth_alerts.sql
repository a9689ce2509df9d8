-- The alerts that stand once every month has arrived.
-- uses: series_metrics
SELECT
    market_id, report_month, volume_mom_pct,
    (count(*) OVER history)::INT AS history_months,
    (volume_mom_pct - avg(volume_mom_pct) OVER history)
        / nullif(stddev_samp(volume_mom_pct) OVER history, 0) AS z_score,
    if(volume_mom_pct > 0, 'SPIKE', 'DIP') AS direction,
    coalesce(context, 'Investigate — no known cause') AS context
FROM series_metrics
LEFT JOIN known_events USING (report_month)
WHERE volume_mom_pct IS NOT NULL
WINDOW history AS (
    PARTITION BY market_id ORDER BY report_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY history_months >= 6
    AND min(volume_mom_pct) OVER history < max(volume_mom_pct) OVER history
    AND abs(z_score) > 1.5 + 1e-9
