SELECT 'youtube_' || lower(country) || 'videos' AS table_name, count(*) AS row_count FROM trending_videos GROUP BY 1
UNION ALL SELECT 'worldometer_data', count(*) FROM worldometer_data
UNION ALL SELECT 'day_wise', count(*) FROM day_wise
UNION ALL SELECT 'full_grouped', count(*) FROM full_grouped
UNION ALL SELECT 'covid_19_clean_complete', count(*) FROM covid_19_clean_complete
UNION ALL SELECT 'usa_county_wise', count(*) FROM usa_county_wise
