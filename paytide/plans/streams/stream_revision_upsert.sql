-- The figures that stand once every revision has arrived.
-- uses: revised_figures
SELECT market_id, report_month, banks_live, volume_mn, value_cr, revision_id, received_at
FROM revised_figures
