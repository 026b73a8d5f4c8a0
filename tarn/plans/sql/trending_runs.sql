WITH sightings AS (
    SELECT *,
           CASE WHEN regexp_full_match(trending_date, '\d\d\.\d\d\.\d\d')
                THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS trending_day
    FROM trending_videos
    WHERE video_id <> '#NAME?' AND trending_day IS NOT NULL
), gaps AS (
    SELECT country, video_id, trending_day,
           trending_day - lag(trending_day) OVER (PARTITION BY country, video_id ORDER BY trending_day) - 1 AS gap
    FROM (SELECT DISTINCT country, video_id, trending_day FROM sightings)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 0) OVER (PARTITION BY country, video_id ORDER BY trending_day) + 1 AS run
    FROM gaps
)
SELECT country, video_id, CAST(run AS INT) AS run_no, min(trending_day) AS first_day, max(trending_day) AS last_day,
       CAST(count(*) AS INT) AS run_days, CAST(nullif(max(gap), 0) AS INT) AS days_away
FROM numbered
GROUP BY country, video_id, run
