-- The rows of each feed that would break each rule of the warehouse.
-- uses: series_metrics dim_date tracked_systems
SELECT
    'monthly_figures' AS table_name, 'growth_fits' AS rule, count(*) AS checked_rows,
    count(*) FILTER (greatest(abs(volume_mom_pct), abs(value_mom_pct), abs(volume_yoy_pct)) >= 1e6)
        AS violations
FROM series_metrics
UNION ALL
SELECT 'monthly_figures', 'ticket_fits', count(*), count(*) FILTER (abs(avg_txn_value_rs) >= 1e8)
FROM series_metrics
UNION ALL
SELECT 'system_figures', 'month_not_null', count(*), count(*) - count(report_month)
FROM system_figures
UNION ALL
SELECT 'system_figures', 'system_known', count(*), count(*) - count(system_id)
FROM system_figures
LEFT JOIN tracked_systems USING (payment_system)
UNION ALL
SELECT 'monthly_revisions', 'month_not_null', count(*), count(*) - count(report_month)
FROM monthly_revisions
UNION ALL
SELECT 'monthly_revisions', 'id_unique', count(*), count(*) - count(DISTINCT revision_id)
FROM monthly_revisions
UNION ALL
SELECT
    'monthly_revisions', 'month_unique', count(*),
    count(report_month)
        - count(DISTINCT (market_id, report_month)) FILTER (report_month IS NOT NULL)
FROM monthly_revisions
UNION ALL
SELECT 'monthly_revisions', 'month_known', count(*), count(report_month) - count(date_id)
FROM monthly_revisions
LEFT JOIN dim_date USING (report_month)
UNION ALL
SELECT 'news_articles', 'headline_not_null', count(*), count(*) - count(headline)
FROM news_articles
UNION ALL
SELECT 'news_articles', 'source_length', count(*), count(*) FILTER (length(source) > 50)
FROM news_articles
