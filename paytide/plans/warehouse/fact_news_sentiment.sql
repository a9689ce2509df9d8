-- The storable articles, linked to the calendar where their month is in it.
-- uses: dated_articles dim_date
SELECT
    article_id, date_id, article_month, headline, fraud_type, source, url AS article_url, scraped_at
FROM dated_articles
LEFT JOIN dim_date ON report_month = article_month
WHERE headline IS NOT NULL AND coalesce(length(source), 0) <= 50
