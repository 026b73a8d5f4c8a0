SELECT CAST(row_number() OVER (ORDER BY total_cases DESC, country_region NULLS LAST, row_ord) AS INT) AS rank,
       country_region, total_recovered / total_cases * 100 AS recovery_rate,
       total_deaths / total_cases * 100 AS death_rate
FROM worldometer_data
WHERE total_cases > 1000
QUALIFY rank <= 20
