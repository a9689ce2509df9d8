-- Rows, months and systems per feed and market.
SELECT
    dataset, market_id, count(*) AS row_count, min(report_month) AS first_month,
    max(report_month) AS last_month, count(DISTINCT report_month) AS month_count,
    date_diff('month', first_month, last_month) + 1 - month_count AS missing_months,
    list_sort(list_distinct(list(payment_system))) AS systems
FROM (
    SELECT 'monthly_figures' AS dataset, * FROM monthly_figures
    UNION ALL BY NAME
    SELECT 'system_figures' AS dataset, * FROM system_figures
)
GROUP BY dataset, market_id
