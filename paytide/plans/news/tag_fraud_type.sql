-- The first fraud type with a keyword in each headline.
SELECT
    article_id, headline,
    CASE
        WHEN regexp_matches(words, 'phishing|fake link|fake upi|fake id') THEN 'phishing'
        WHEN regexp_matches(words, 'sim swap|sim cloning|number port') THEN 'sim_swap'
        WHEN regexp_matches(words, 'vishing|voice call fraud|phone fraud') THEN 'vishing'
        WHEN regexp_matches(words, 'qr code|fake qr|scan and pay fraud') THEN 'qr_fraud'
        WHEN regexp_matches(words, 'account takeover|hacked account|unauthorized access')
            THEN 'account_takeover'
        WHEN regexp_matches(words, 'money mule|mule account') THEN 'money_mule'
        WHEN regexp_matches(words, 'upi fraud|digital payment fraud|online fraud')
            THEN 'general_fraud'
        ELSE 'not_fraud'
    END AS fraud_type
FROM (SELECT *, lower(headline) AS words FROM news_articles)
