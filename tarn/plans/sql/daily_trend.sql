SELECT report_date,
       CAST(sum(new_cases) AS BIGINT) AS new_cases,
       CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
       CAST(sum(new_recovered) AS BIGINT) AS new_recovered
FROM day_wise
GROUP BY report_date
ORDER BY report_date NULLS LAST
