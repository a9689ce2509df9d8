-- The 15 percent of each market's months that lie farthest from its average month.
-- uses: standardize_features
SELECT
    *,
    quantile_cont(score, 0.15) OVER (PARTITION BY market_id) AS threshold,
    score - threshold AS anomaly_raw,
    if(anomaly_raw < -1e-9, -1, 1) AS anomaly_score,
    if(anomaly_raw < -1e-9, 'ANOMALY', 'NORMAL') AS anomaly_flag
FROM (
    SELECT
        market_id, report_month,
        -sqrt(
            volume_mom_pct_std ^ 2 + value_mom_pct_std ^ 2 + vol_val_divergence_std ^ 2
            + avg_txn_delta_std ^ 2 + fy_position_std ^ 2
        ) AS score
    FROM standardize_features
)
