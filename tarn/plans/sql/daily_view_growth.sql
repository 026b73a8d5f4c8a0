WITH sightings AS (
    SELECT *,
           CASE WHEN regexp_full_match(trending_date, '\d\d\.\d\d\.\d\d')
                THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS trending_day
    FROM trending_videos
    WHERE video_id <> '#NAME?' AND trending_day IS NOT NULL
), daily AS (
    SELECT * FROM sightings
    QUALIFY row_number() OVER (PARTITION BY country, video_id, trending_day ORDER BY loaded_at DESC, row_ord) = 1
), gains AS (
    SELECT country, video_id, trending_day, CAST(trending_day - lag(trending_day) OVER by_day AS INT) AS gap_days,
           views - lag(views) OVER by_day AS views_gained
    FROM daily
    WHERE views >= 0
    WINDOW by_day AS (PARTITION BY country, video_id ORDER BY trending_day)
)
SELECT *, views_gained / gap_days AS views_per_day,
       rank() OVER (PARTITION BY country, trending_day ORDER BY views_gained / gap_days DESC) AS rank
FROM gains
WHERE gap_days IS NOT NULL
