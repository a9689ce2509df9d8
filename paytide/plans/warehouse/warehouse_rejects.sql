-- The rows that a load leaves out, counted by the first rule that they break.
-- uses: series_metrics market_share
SELECT table_name, reject_reason, count(*) AS row_count
FROM (
    SELECT
        'fact_upi_monthly' AS table_name,
        CASE
            WHEN greatest(abs(volume_mom_pct), abs(value_mom_pct), abs(volume_yoy_pct)) >= 1e6
                THEN 'growth_too_large'
            WHEN abs(avg_txn_value_rs) >= 1e8 THEN 'ticket_too_large'
        END AS reject_reason
    FROM series_metrics
    UNION ALL
    SELECT
        'fact_payment_systems',
        CASE
            WHEN report_month IS NULL THEN 'no_date_key'
            WHEN total_volume_mn IS NULL THEN 'no_system_key'
            WHEN greatest(abs(share_of_volume_pct), abs(share_of_value_pct)) >= 1e4
                THEN 'share_too_large'
        END
    FROM system_figures
    LEFT JOIN market_share USING (market_id, report_month, payment_system)
    UNION ALL
    SELECT
        'fact_news_sentiment',
        CASE
            WHEN headline IS NULL THEN 'no_headline'
            WHEN length(source) > 50 THEN 'source_too_long'
        END
    FROM news_articles
)
WHERE reject_reason IS NOT NULL
GROUP BY ALL
