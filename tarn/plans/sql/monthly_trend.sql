WITH published AS (
    SELECT country, video_id,
           CASE WHEN regexp_full_match(publish_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                                     || '(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
                THEN make_timestamp(epoch_us(TRY_CAST(publish_time AS TIMESTAMPTZ))) END AS published_at
    FROM trending_videos
)
SELECT country, strftime(published_at, '%Y-%m') AS month, count(video_id) AS video_count
FROM published
GROUP BY 1, 2
ORDER BY 1, 2 NULLS LAST
