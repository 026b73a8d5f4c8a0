WITH sightings AS (
    SELECT *,
           CASE WHEN regexp_full_match(trending_date, '\d\d\.\d\d\.\d\d')
                THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS trending_day
    FROM trending_videos
    WHERE video_id <> '#NAME?' AND trending_day IS NOT NULL
), debuts AS (
    SELECT country, video_id, min(trending_day) AS debut, count(*) OVER (PARTITION BY country) AS videos
    FROM sightings
    GROUP BY country, video_id
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared_videos,
       count(*) / (a.videos + b.videos - count(*)) AS jaccard,
       count(*) FILTER (a.debut < b.debut) AS a_first, count(*) FILTER (a.debut > b.debut) AS b_first,
       count(*) FILTER (a.debut = b.debut) AS same_day
FROM debuts a JOIN debuts b ON a.video_id = b.video_id AND a.country < b.country
GROUP BY a.country, b.country, a.videos, b.videos
