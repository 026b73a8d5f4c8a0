WITH sightings AS (
    SELECT *,
           CASE WHEN regexp_full_match(trending_date, '\d\d\.\d\d\.\d\d')
                THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS trending_day
    FROM trending_videos
    WHERE video_id <> '#NAME?' AND trending_day IS NOT NULL
)
SELECT video_id, CAST(count(DISTINCT country) AS INT) AS country_count,
       string_agg(DISTINCT country, ',' ORDER BY country) AS countries,
       min(trending_day) AS first_day, max(trending_day) AS last_day,
       CAST(count(DISTINCT trending_day) AS INT) AS trending_days,
       first(country ORDER BY trending_day, country) AS first_country, max(views) AS peak_views
FROM sightings
GROUP BY video_id
