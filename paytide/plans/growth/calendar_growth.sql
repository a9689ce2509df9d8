-- Each series on a full calendar, with growth on the true previous month and year.
-- uses: series_metrics
WITH calendar AS (
    SELECT
        market_id,
        unnest(generate_series(min(report_month), max(report_month), INTERVAL 1 MONTH))::DATE
            AS report_month
    FROM series_metrics
    GROUP BY market_id
)
SELECT
    market_id, report_month, financial_year IS NULL AS is_missing, volume_mn,
    round_even((volume_mn::DOUBLE / nullif(lag(volume_mn) OVER months, 0) - 1) * 100 * 100, 0)
        / 100 AS calendar_mom_pct,
    round_even((volume_mn::DOUBLE / nullif(lag(volume_mn, 12) OVER months, 0) - 1) * 100 * 100, 0)
        / 100 AS calendar_yoy_pct,
    volume_mom_pct AS row_mom_pct,
    volume_yoy_pct AS row_yoy_pct
FROM calendar
LEFT JOIN series_metrics USING (market_id, report_month)
WINDOW months AS (PARTITION BY market_id ORDER BY report_month)
