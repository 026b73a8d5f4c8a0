WITH sides AS (
    SELECT *, loaded_at >= TIMESTAMPTZ '2021-04-01 00:00:00+00' AS incoming FROM covid_19_clean_complete
)
SELECT report_date, country_region, province_state, row_ord, confirmed, deaths, recovered,
       CASE WHEN bool_and(incoming) OVER same_key THEN 'inserted' WHEN incoming THEN 'updated' ELSE 'kept' END
           AS outcome
FROM sides
WINDOW same_key AS (PARTITION BY report_date, country_region, province_state)
QUALIFY row_number() OVER (same_key ORDER BY incoming DESC, row_ord) = 1
