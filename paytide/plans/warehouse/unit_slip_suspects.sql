-- Positive figures that lie a power of ten away from the level of most of the nearby months.
SELECT market_id, report_month, figure, reported, power_of_ten, reported / 10 ^ power_of_ten AS suggested
FROM (
    SELECT
        *,
        list_sort(list(log10(reported)) OVER nearby) AS levels,
        levels[(len(levels) + 1) // 2] AS usual,
        round(log10(reported) - usual)::INT AS power_of_ten
    FROM (
        SELECT market_id, report_month, 'volume_mn' AS figure, volume_mn::DOUBLE AS reported
        FROM monthly_figures
        UNION ALL
        SELECT market_id, report_month, 'value_cr', value_cr::DOUBLE
        FROM monthly_figures
    )
    WHERE reported > 0
    WINDOW nearby AS (PARTITION BY market_id, figure ORDER BY report_month ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
)
WHERE power_of_ten <> 0
    AND abs(log10(reported) - usual - power_of_ten) <= log10(1.5) + 1e-9
    AND 2 * len([level FOR level IN levels IF abs(level - usual) < 0.5]) > len(levels)
