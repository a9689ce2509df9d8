-- Each market's UPI growth timeline from its payments.
-- uses: rollup_transactions
SELECT
    market_id, report_month,
    printf('FY%d-%02d', start_year, (start_year + 1) % 100) AS financial_year,
    txn_count, amount_rs, banks_live,
    round_even((txn_count / lag(txn_count) OVER months - 1) * 100 * 100, 0) / 100 AS volume_mom_pct,
    round_even((amount / nullif(lag(amount) OVER months, 0) - 1) * 100 * 100, 0) / 100
        AS value_mom_pct,
    round_even(amount_rs::DOUBLE / txn_count * 100, 0) / 100 AS avg_txn_value_rs,
    round_even((txn_count / lag(txn_count, 12) OVER months - 1) * 100 * 100, 0) / 100
        AS volume_yoy_pct,
    (sum(txn_count) OVER (fiscal ORDER BY report_month))::BIGINT AS fy_cumulative_count,
    (rank() OVER (fiscal ORDER BY txn_count DESC))::INT AS volume_rank_in_fy
FROM (
    SELECT
        *,
        last_value(amount_rs::DOUBLE IGNORE NULLS)
            OVER (PARTITION BY market_id ORDER BY report_month) AS amount,
        year(report_month - INTERVAL 3 MONTH) AS start_year
    FROM rollup_transactions
    WHERE payment_system = 'UPI'
)
WINDOW
    months AS (PARTITION BY market_id ORDER BY report_month),
    fiscal AS (PARTITION BY market_id, start_year)
