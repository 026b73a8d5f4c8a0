SELECT CAST(sum(total_cases) AS BIGINT) AS total_cases,
       CAST(sum(total_deaths) AS BIGINT) AS total_deaths,
       CAST(sum(total_recovered) AS BIGINT) AS total_recovered,
       CAST(sum(active_cases) AS BIGINT) AS active_cases
FROM worldometer_data
