-- Articles and distinct stories by month and fraud type.
-- uses: dated_articles
SELECT
    article_month, fraud_type, count(*) AS article_count,
    count(DISTINCT url) FILTER (url <> '') AS story_count,
    count(*) / sum(count(*)) OVER (PARTITION BY article_month) * 100 AS share_pct
FROM dated_articles
GROUP BY article_month, fraud_type
