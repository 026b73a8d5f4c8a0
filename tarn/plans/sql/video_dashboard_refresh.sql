WITH merged AS (
    SELECT country, video_id, channel_title, views,
           coalesce(c.category_name, CAST(v.category_id AS VARCHAR)) AS category,
           (CAST(likes AS DOUBLE) + comment_count) / nullif(views, 0) * 100 AS rate,
           CASE WHEN regexp_full_match(publish_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                                     || '(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
                THEN make_timestamp(epoch_us(TRY_CAST(publish_time AS TIMESTAMPTZ))) END AS published_at
    FROM trending_videos v LEFT JOIN video_categories c USING (category_id)
    QUALIFY row_number() OVER (PARTITION BY country, video_id ORDER BY loaded_at DESC, row_ord) = 1
), labelled AS (
    SELECT *, 'all' AS panel, CAST(NULL AS VARCHAR) AS label FROM merged
    UNION ALL SELECT *, 'category', category FROM merged
    UNION ALL SELECT *, 'month', strftime(published_at, '%Y-%m') FROM merged
    UNION ALL SELECT *, 'channel', channel_title FROM merged WHERE channel_title IS NOT NULL
), panels AS (
    SELECT country, panel, label, count(*) AS row_count, count(video_id) AS video_count,
           CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views, avg(rate) AS avg_engagement_pct
    FROM labelled
    GROUP BY country, panel, label
)
SELECT *
FROM panels
QUALIFY panel <> 'channel' OR row_number() OVER (PARTITION BY country, panel ORDER BY total_views DESC, label) <= 5
