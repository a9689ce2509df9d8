-- Fraud articles by type.
-- uses: tag_fraud_type
SELECT
    fraud_type, count(*) AS article_count, (rank() OVER (ORDER BY count(*) DESC))::INT AS count_rank
FROM tag_fraud_type
WHERE fraud_type <> 'not_fraud'
GROUP BY fraud_type
