-- Each article's type under the built-in keywords and under the analysts' rules.
-- uses: tag_fraud_type
WITH keywords AS (
    SELECT
        priority, fraud_type, unnest(keywords) AS keyword, generate_subscripts(keywords, 1) AS place
    FROM fraud_taxonomy
),
hits AS (
    SELECT
        article_id,
        first(fraud_type ORDER BY priority) AS best_type,
        first(keyword ORDER BY priority, place) AS matched_keyword,
        count(DISTINCT priority) AS rules
    FROM news_articles
    JOIN keywords ON keyword <> '' AND contains(lower(headline), lower(keyword))
    GROUP BY article_id
)
SELECT
    article_id, fraud_type AS old_type, coalesce(best_type, 'not_fraud') AS new_type,
    matched_keyword, coalesce(rules, 0)::INT AS rules_matched, old_type <> new_type AS is_changed
FROM tag_fraud_type
LEFT JOIN hits USING (article_id)
