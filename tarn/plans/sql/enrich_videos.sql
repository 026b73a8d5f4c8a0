SELECT row_ord, coalesce(c.category_name, CAST(v.category_id AS VARCHAR)) AS category_name,
       CASE WHEN regexp_full_match(publish_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                                 || '(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
            THEN make_timestamp(epoch_us(TRY_CAST(publish_time AS TIMESTAMPTZ))) END AS published_at,
       strftime(published_at, '%Y-%m') AS publish_month,
       CASE WHEN regexp_full_match(trending_date, '\d\d\.\d\d\.\d\d')
            THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS trending_day,
       (CAST(likes AS DOUBLE) + comment_count) / nullif(views, 0) * 100 AS engagement_rate
FROM trending_videos v LEFT JOIN video_categories c USING (category_id)
