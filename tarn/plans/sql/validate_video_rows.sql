WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(publish_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                                     || '(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
                THEN make_timestamp(epoch_us(TRY_CAST(publish_time AS TIMESTAMPTZ))) END AS published_at,
           CASE WHEN regexp_full_match(trending_date, '\d\d\.\d\d\.\d\d')
                THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS trending_day
    FROM trending_videos LEFT JOIN video_categories USING (category_id)
)
SELECT row_ord, country, video_id,
       concat_ws(',',
           CASE WHEN video_id IS NULL OR video_id IN ('', '#NAME?') THEN 'bad_id' END,
           CASE WHEN channel_title IS NULL OR channel_title = '' THEN 'no_channel' END,
           CASE WHEN category_name IS NULL THEN 'unknown_category' END,
           CASE WHEN published_at IS NULL THEN 'bad_publish_time' END,
           CASE WHEN trending_day IS NULL THEN 'bad_trending_date' END,
           CASE WHEN views IS NULL OR likes IS NULL OR comment_count IS NULL THEN 'missing_count' END,
           CASE WHEN views < 0 OR likes < 0 OR comment_count < 0 THEN 'negative_count' END,
           CASE WHEN views = 0 THEN 'zero_views' END
       ) AS reasons
FROM parsed
WHERE reasons <> ''
