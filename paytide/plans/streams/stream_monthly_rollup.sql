-- The totals once every payment has arrived.
-- uses: rollup_transactions
SELECT * EXCLUDE (volume_mn, value_cr)
FROM rollup_transactions
