WITH sides AS (
    SELECT *, loaded_at >= TIMESTAMPTZ '2021-04-01 00:00:00+00' AS incoming FROM usa_county_wise
)
SELECT county, state_name, report_date, row_ord, confirmed, deaths, incoming AS inserted,
       count(*) FILTER (incoming) OVER same_key - CAST(incoming AS INT) AS ignored_rows
FROM sides
WINDOW same_key AS (PARTITION BY county, state_name, report_date)
QUALIFY row_number() OVER (same_key ORDER BY incoming, row_ord) = 1
