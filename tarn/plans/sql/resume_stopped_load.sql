WITH moments AS (
    SELECT 'stopped' AS moment, * FROM full_grouped WHERE loaded_at < TIMESTAMPTZ '2021-04-01 00:00:00+00'
    UNION ALL
    SELECT 'finished', * FROM full_grouped
)
SELECT moment, report_date, country_region, row_ord, confirmed, deaths
FROM moments
QUALIFY row_number() OVER (PARTITION BY moment, report_date, country_region ORDER BY loaded_at DESC, row_ord) = 1
