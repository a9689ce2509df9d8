-- Every payment-system fact beside its dimensions, its monthly fact and its month's fraud news.
-- uses: dim_date tracked_systems fact_upi_monthly fact_payment_systems fact_news_sentiment
SELECT
    market_id, report_month, financial_year, quarter, payment_system AS system_name,
    system_category, systems.volume_mn, systems.value_cr, share_of_volume_pct, banks_live,
    volume_mom_pct AS upi_volume_mom_pct,
    (
        SELECT count(*)
        FROM fact_news_sentiment AS news
        WHERE news.date_id = systems.date_id AND fraud_type <> 'not_fraud'
    ) AS fraud_articles
FROM fact_payment_systems AS systems
JOIN dim_date USING (date_id)
JOIN tracked_systems USING (system_id)
LEFT JOIN fact_upi_monthly USING (market_id, date_id)
