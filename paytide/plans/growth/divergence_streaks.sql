-- Runs of calendar months in which volume and value moved in opposite directions.
-- uses: series_metrics
WITH patterned AS (
    SELECT
        *,
        CASE
            WHEN volume_mom_pct > 0 AND value_mom_pct < 0 THEN 'volume_up_value_down'
            WHEN volume_mom_pct < 0 AND value_mom_pct > 0 THEN 'volume_down_value_up'
        END AS pattern
    FROM series_metrics
),
marked AS (
    SELECT
        *,
        pattern IS DISTINCT FROM lag(pattern) OVER months
            OR date_diff('month', lag(report_month) OVER months, report_month) > 1 AS begins
    FROM patterned
    WINDOW months AS (PARTITION BY market_id ORDER BY report_month)
)
SELECT
    market_id, min(report_month) AS first_month, max(report_month) AS last_month, pattern,
    count(*)::INT AS months_count, max(abs(volume_mom_pct - value_mom_pct)) AS max_divergence
FROM (
    SELECT *, sum(begins::INT) OVER (PARTITION BY market_id ORDER BY report_month) AS streak
    FROM marked
)
WHERE pattern IS NOT NULL
GROUP BY market_id, pattern, streak
