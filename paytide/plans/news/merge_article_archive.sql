-- One row per story, as it was last scraped.
-- uses: dated_articles
SELECT
    url, article_id, headline, date_text, source, fraud_type,
    min(scraped_at) OVER story AS first_seen, max(scraped_at) OVER story AS last_seen
FROM dated_articles
WHERE url <> '' AND headline IS NOT NULL
WINDOW story AS (PARTITION BY url)
QUALIFY row_number() OVER (story ORDER BY scraped_at DESC NULLS LAST, article_id DESC) = 1
