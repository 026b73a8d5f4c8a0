WITH regions AS (
    SELECT * FROM worldometer_data
    WHERE country_region <> 'World'
    QUALIFY row_number() OVER (PARTITION BY country_region ORDER BY loaded_at DESC, row_ord) = 1
)
SELECT continent, count(*) AS regions, CAST(sum(r.total_cases) AS BIGINT) AS total_cases,
       sum(r.total_cases) FILTER (population IS NOT NULL)
           / nullif(sum(population) FILTER (r.total_cases IS NOT NULL), 0) * 100 AS cases_per_population,
       sum(total_recovered) FILTER (r.total_cases IS NOT NULL)
           / nullif(sum(r.total_cases) FILTER (total_recovered IS NOT NULL), 0) * 100 AS recovery_rate,
       sum(total_deaths) FILTER (r.total_cases IS NOT NULL)
           / nullif(sum(r.total_cases) FILTER (total_deaths IS NOT NULL), 0) * 100 AS death_rate
FROM regions r
GROUP BY continent
