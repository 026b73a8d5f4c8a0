WITH merged AS (
    SELECT * FROM full_grouped
    QUALIFY row_number() OVER (PARTITION BY report_date, country_region ORDER BY loaded_at DESC, row_ord) = 1
)
SELECT report_date, count(*) AS regions,
       CAST(sum(new_cases) AS BIGINT) AS new_cases,
       CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
       CAST(sum(new_recovered) AS BIGINT) AS new_recovered
FROM merged
GROUP BY report_date
