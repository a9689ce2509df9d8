-- Each payment that has a time, once, with its month.
SELECT DISTINCT *, date_trunc('month', paid_at)::DATE AS report_month
FROM payments
WHERE paid_at IS NOT NULL
