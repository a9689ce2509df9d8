-- Totals by financial year and quarter, for all systems, each category and each system.
-- uses: market_share_ranking dim_date
SELECT
    financial_year, quarter::INT AS quarter, system_category, system_name,
    coalesce(sum(volume_mn), 0)::DECIMAL(22, 2) AS volume_mn,
    coalesce(sum(value_cr), 0)::DECIMAL(25, 2) AS value_cr,
    count(DISTINCT market_id) AS market_count
FROM market_share_ranking
JOIN dim_date USING (report_month)
GROUP BY financial_year, ROLLUP (dim_date.quarter), ROLLUP (system_category, system_name)
