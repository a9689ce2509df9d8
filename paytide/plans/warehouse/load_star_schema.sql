-- What each warehouse table holds after a load, and how much of its input it refused.
-- uses: dim_date tracked_systems fact_upi_monthly fact_payment_systems fact_news_sentiment
SELECT
    'dim_date' AS table_name, count(*) AS row_count, 0 AS rejected_count, count(*) AS date_count
FROM dim_date
UNION ALL
SELECT 'dim_payment_system', count(*), 0, NULL
FROM tracked_systems
UNION ALL
SELECT
    'fact_upi_monthly', count(*), (SELECT count(*) FROM monthly_figures) - count(*),
    count(DISTINCT date_id)
FROM fact_upi_monthly
UNION ALL
SELECT
    'fact_payment_systems', count(*), (SELECT count(*) FROM system_figures) - count(*),
    count(DISTINCT date_id)
FROM fact_payment_systems
UNION ALL
SELECT
    'fact_news_sentiment', count(*), (SELECT count(*) FROM news_articles) - count(*),
    count(DISTINCT date_id)
FROM fact_news_sentiment
