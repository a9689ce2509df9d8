-- Every article with its fraud type and the month of its printed date.
-- uses: tag_fraud_type
SELECT
    articles.*, fraud_type,
    date_trunc('month', CASE
        WHEN regexp_full_match(printed, '\d{4}-\d\d-\d\d') THEN try_strptime(printed, '%Y-%m-%d')
        WHEN regexp_full_match(printed, '[A-Za-z]+ \d\d?, \d{4}|\d\d? [A-Za-z]+ \d{4}')
            THEN try_strptime(printed, ['%B %d, %Y', '%b %d, %Y', '%d %B %Y', '%d %b %Y'])
    END)::DATE AS article_month
FROM (
    SELECT *, regexp_replace(date_text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS printed
    FROM news_articles
) AS articles
JOIN tag_fraud_type USING (article_id)
