-- The correlation of each month's anomaly rate with the fraud news of nearby months.
-- uses: zscore_anomalies fraud_news_monthly
WITH questions AS (
    SELECT fraud_type, unnest([-1, 0, 1]) AS lag_months
    FROM unnest([
        'phishing', 'sim_swap', 'vishing', 'qr_fraud', 'account_takeover', 'money_mule',
        'general_fraud', 'all_fraud'
    ]) AS kinds (fraud_type)
),
rates AS (
    SELECT
        report_month, avg((anomaly_flag = 'ANOMALY')::INT) AS rate, unnest([-1, 0, 1]) AS lag_months
    FROM zscore_anomalies
    GROUP BY report_month
),
pairs AS (
    SELECT
        fraud_type, lag_months, rate,
        (
            SELECT coalesce(sum(article_count), 0)
            FROM fraud_news_monthly AS news
            WHERE article_month = report_month + to_months(lag_months)
                AND news.fraud_type <> 'not_fraud'
                AND questions.fraud_type IN (news.fraud_type, 'all_fraud')
        ) AS articles
    FROM questions
    LEFT JOIN rates USING (lag_months)
)
SELECT
    fraud_type, lag_months, count(rate) AS months_count, sum(articles)::BIGINT AS article_count,
    CASE WHEN count(DISTINCT rate) > 1 AND count(DISTINCT articles) > 1
        THEN corr(rate, articles)
    END AS correlation
FROM pairs
GROUP BY ALL
