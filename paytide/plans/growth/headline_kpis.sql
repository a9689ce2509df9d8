-- Key findings per market.
-- uses: series_metrics zscore_anomalies market_share
WITH history AS (
    SELECT
        market_id, count(*) AS months, min(report_month) AS first_month,
        max(report_month) AS last_month,
        arg_min(avg_txn_value_rs, report_month) AS first_ticket_rs,
        arg_max(avg_txn_value_rs, report_month) AS last_ticket_rs,
        count(*) FILTER (anomaly_flag = 'ANOMALY') AS anomalies
    FROM series_metrics
    LEFT JOIN zscore_anomalies USING (market_id, report_month)
    GROUP BY market_id
),
shares AS (
    SELECT
        market_id,
        avg(share_of_volume_pct) FILTER (payment_system = 'UPI') AS upi_volume_share_pct,
        avg(share_of_value_pct) FILTER (payment_system = 'UPI') AS upi_value_share_pct,
        avg(share_of_volume_pct) FILTER (payment_system = 'RTGS') AS rtgs_volume_share_pct,
        avg(share_of_value_pct) FILTER (payment_system = 'RTGS') AS rtgs_value_share_pct
    FROM market_share
    GROUP BY market_id
)
SELECT
    market_id, coalesce(months, 0) AS months_count, first_month, last_month, first_ticket_rs,
    last_ticket_rs, coalesce(anomalies, 0) AS anomaly_months, upi_volume_share_pct,
    upi_value_share_pct, rtgs_volume_share_pct, rtgs_value_share_pct
FROM history
FULL JOIN shares USING (market_id)
