WITH cells (table_name, column_name, spelling) AS (
    SELECT 'trending_videos', 'channel_title', channel_title FROM trending_videos
    UNION ALL SELECT 'worldometer_data', 'country_region', country_region FROM worldometer_data
    UNION ALL SELECT 'full_grouped', 'country_region', country_region FROM full_grouped
    UNION ALL SELECT 'covid_19_clean_complete', 'country_region', country_region FROM covid_19_clean_complete
    UNION ALL SELECT 'covid_19_clean_complete', 'province_state', province_state FROM covid_19_clean_complete
    UNION ALL SELECT 'usa_county_wise', 'county', county FROM usa_county_wise
    UNION ALL SELECT 'usa_county_wise', 'state_name', state_name FROM usa_county_wise
), counted AS (
    SELECT *, count(*) AS row_count FROM cells WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER same_name AS spellings,
       first_value(spelling) OVER (same_name ORDER BY row_count DESC, spelling) AS usual_spelling
FROM counted
WINDOW same_name AS (PARTITION BY table_name, column_name, lower(nfc_normalize(trim(spelling, ' '))))
QUALIFY spellings > 1
