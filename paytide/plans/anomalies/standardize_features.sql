-- The features in population standard deviations from their market's mean.
-- uses: anomaly_features
SELECT
    market_id, report_month,
    any_value(scaled) FILTER (feature = 'volume_mom_pct') AS volume_mom_pct_std,
    any_value(scaled) FILTER (feature = 'value_mom_pct') AS value_mom_pct_std,
    any_value(scaled) FILTER (feature = 'vol_val_divergence') AS vol_val_divergence_std,
    any_value(scaled) FILTER (feature = 'avg_txn_delta') AS avg_txn_delta_std,
    any_value(scaled) FILTER (feature = 'fy_position') AS fy_position_std
FROM (
    SELECT
        *,
        stddev_pop(x) OVER market AS spread,
        if(spread < 1e-9, 0, (x - avg(x) OVER market) / spread) AS scaled
    FROM (
        UNPIVOT anomaly_features
        ON volume_mom_pct, value_mom_pct, vol_val_divergence, avg_txn_delta, fy_position
        INTO NAME feature VALUE x
    )
    WINDOW market AS (PARTITION BY market_id, feature)
)
GROUP BY ALL
