WITH winners AS (
    SELECT *, make_timestamp(epoch_us(loaded_at)) AS valid_from,
           [total_cases, total_deaths, total_recovered, active_cases] AS totals
    FROM worldometer_data
    QUALIFY row_ord = min(row_ord) OVER (PARTITION BY country_region, loaded_at)
), versions AS (
    SELECT * FROM winners
    QUALIFY totals IS DISTINCT FROM lag(totals) OVER (PARTITION BY country_region ORDER BY valid_from)
)
SELECT country_region, CAST(row_number() OVER by_load AS INT) AS version_no, valid_from,
       lead(valid_from) OVER by_load AS valid_to, total_cases, total_deaths, total_recovered, active_cases
FROM versions
WINDOW by_load AS (PARTITION BY country_region ORDER BY valid_from)
