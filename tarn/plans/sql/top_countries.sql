SELECT CAST(row_number() OVER (ORDER BY total_cases DESC NULLS LAST, country_region, row_ord) AS INT) AS rank,
       country_region, total_cases, total_deaths, total_recovered, active_cases, population,
       total_cases / nullif(population, 0) * 100 AS cases_per_population
FROM worldometer_data
WHERE country_region <> 'World'
QUALIFY rank <= 20
